"""A bucketed store of snapshot features for joining any model's columns to a population without a shuffle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct

from fitwright import storage
from fitwright.operators.prepare import match_column_case
from fitwright.plans.census import KEY, build_census_spec, read_census
from fitwright.plans.scoring import PERSON_SNAPSHOT_KEY, TOP_FEATURES
from fitwright.session import run_concurrently, get_shuffle_partitions
from fitwright.sources.bucketed import join_bucketed, write_bucketed_table
from fitwright.sources.tables import JobOutput, read_table

FEATURES, POPULATION = "features", "population"


def build_feature_store(
    spark: SparkSession, data_dir: str, store_dir: str, buckets: int | None = None
) -> None:
    """Write census features and the population as co-bucketed tables, deduplicated by person and snapshot.

    ``records`` is the number of census records per key. ``buckets`` defaults to the number of shuffle partitions.
    """
    records = read_census(spark, data_dir)
    latest_features = max_by(struct(*build_census_spec(records).features), KEY).alias(
        "newest"
    )
    features_by_key = (
        records.groupBy(*PERSON_SNAPSHOT_KEY)
        .agg(count("*").alias("records"), latest_features)
        .select(*PERSON_SNAPSHOT_KEY, "records", "newest.*")
    )
    population = match_column_case(
        read_table(spark, data_dir, "score_population"), PERSON_SNAPSHOT_KEY
    ).to(features_by_key.select(*PERSON_SNAPSHOT_KEY).schema)
    write_table = partial(
        write_bucketed_table,
        key=PERSON_SNAPSHOT_KEY,
        buckets=buckets or get_shuffle_partitions(spark),
    )
    run_concurrently(
        spark,
        partial(write_table, features_by_key, storage.join(store_dir, FEATURES)),
        partial(
            write_table,
            population.dropna().distinct(),
            storage.join(store_dir, POPULATION),
        ),
    )


def fetch_stored_features(
    spark: SparkSession, store_dir: str, features: Sequence[str] = TOP_FEATURES
) -> DataFrame:
    """Fetch the requested features for the stored population, using column pruning and a shuffle-free bucketed join.

    Person and snapshot keys with multiple census records are ambiguous and are excluded.
    """
    joined = join_bucketed(
        spark,
        storage.join(store_dir, FEATURES),
        storage.join(store_dir, POPULATION),
        "left_semi",
    )
    return match_column_case(joined.where(col("records") == 1), features).select(
        *PERSON_SNAPSHOT_KEY, *features
    )


def bucketed_feature_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = TOP_FEATURES,
    buckets: int | None = None,
) -> DataFrame:
    """Build a feature ``store``, then fetch the population's top features from it."""
    store_dir = JobOutput(spark, "bucketed_feature_join", output_dir).path("store")
    build_feature_store(spark, data_dir, store_dir, buckets)
    return fetch_stored_features(spark, store_dir, features)


JOBS = [build_feature_store, fetch_stored_features, bucketed_feature_join]
