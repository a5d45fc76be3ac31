"""Frozen-model inference and clustering jobs for stored sentence embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitwright.functions.arrays import is_valid_vector
from fitwright.models.clustering import cluster_embeddings, with_centroid_distance
from fitwright.models.network import Network
from fitwright.sources.tables import JobOutput, read_table

KEY = "vec_id"


def frozen_model_inference(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a saved binary classifier to each embedding and write its last hidden layer activations and score.

    Rows whose embedding is not a valid network input are kept, with null outputs.
    """
    output = JobOutput(spark, "frozen_model_inference", output_dir)
    network = Network.load(spark, model_dir)
    outputs_df = network.embed(_vectors(spark, data_dir, network.architecture.inputs))
    return output.write(
        "features",
        outputs_df.select(
            KEY, col("embedding").alias("features"), col("output")[1].alias("score")
        ),
    )


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, clusters: int = 5, width: int = 64
) -> DataFrame:
    """Cluster the embeddings with k-means and add each one's squared distance to its cluster centroid."""
    vectors_df = _vectors(spark, data_dir, width).where(col("features").isNotNull())
    return with_centroid_distance(cluster_embeddings(vectors_df, KEY, clusters)).drop(
        "features"
    )


def _vectors(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    """Read each embedding as ``features``, which is null unless it has exactly ``width`` finite values."""
    embedding = col("embedding")
    features = when(is_valid_vector(embedding, width), embedding.cast("array<double>"))
    return read_table(spark, data_dir, "embeddings").select(
        KEY, features.alias("features")
    )


JOBS = [frozen_model_inference, kmeans_embeddings]
