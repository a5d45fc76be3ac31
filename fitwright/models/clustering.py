"""K-means clustering of vectors, with centroid distances and ranking within clusters."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zip_with

from fitwright.functions.arrays import array_sum
from fitwright.functions.columns import constant
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.models.estimators import EstimatorModel, vector_shards
from fitwright.operators.ranking import add_row_numbers
from fitwright.session import run_concurrently


def cluster_embeddings(
    df: DataFrame,
    key: str,
    num_clusters: int = 5,
    num_runs: int = 2,
    max_iter: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster ``features`` and add ``cluster_id``, using the run with the fewest empty clusters, then lowest cost."""
    with vector_shards(df.withColumn("label", lit(0)), key) as train_df:

        def fit_run(run: int) -> tuple:
            """Fit one run. The cost is rounded so runs that find the same clusters tie despite floating-point noise."""
            model = KMeans(k=num_clusters, maxIter=max_iter, seed=seed + run).fit(
                train_df
            )
            return (
                model.summary.clusterSizes.count(0),
                float(f"{model.summary.trainingCost:.9g}"),
                run,
                model,
            )

        *_, best_model = min(
            run_concurrently(
                df.sparkSession, *[partial(fit_run, run) for run in range(num_runs)]
            )
        )
    predictions_df = EstimatorModel([best_model]).predict(df)
    return predictions_df.withColumn("cluster_id", col("output")[0].cast("int")).drop(
        "output"
    )


def with_centroid_distance(df: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Euclidean distance from a row's ``features`` to its cluster's centroid."""
    centroids = (
        df.groupBy("cluster_id")
        .agg(Summarizer.mean(array_to_vector(col("features"))))
        .collect()
    )
    centroid_map = constant(
        {str(cluster_id): mean.tolist() for cluster_id, mean in centroids},
        "map<string,array<double>>",
    )
    centroid = centroid_map[col("cluster_id").cast("string")]
    return df.withColumn(
        "distance",
        array_sum(zip_with("features", centroid, lambda x, m: (x - m) * (x - m))),
    )


def rank_cluster_members(df: DataFrame, key: str) -> DataFrame:
    """Add ``member_no``, the 1-based row number within each ``cluster_id`` ordered by key, and ``cluster_size``.

    A cluster can hold a large fraction of the data, so its members are never collected into an array.
    """
    numbered_df = add_row_numbers(
        df, [key], ["cluster_id"], position="member_no", size="cluster_size"
    )
    return numbered_df.withColumn("member_no", col("member_no") + 1)
