"""Skew-tolerant joins and deduplication."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fitwright.functions.columns import named
from fitwright.session import get_shuffle_partitions

# A lookup table is broadcast only if it is within both the row limit and the byte limit.
MAX_BROADCAST_ROWS_SETTING = "spark.fitwright.broadcast.maxRows"
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 128 * 2**20

HOT_KEY_SHARE = 0.001
ROWS_PER_TASK = 500_000


def collect_if_small(df: DataFrame, row_bytes: int = 1) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table if it is small enough to broadcast; otherwise return None.

    Collection stops at the row limit. For wide rows, pass ``row_bytes`` to stop at the byte limit too.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )
    limit = min(max_rows, MAX_BROADCAST_BYTES // row_bytes)
    head = df.limit(limit + 1).toArrow()
    return (
        head if head.num_rows <= limit and head.nbytes <= MAX_BROADCAST_BYTES else None
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_bytes: int = 1,
) -> DataFrame:
    """Add the columns of ``lookup`` to ``rows`` with a null-safe join.

    A small lookup table is broadcast to avoid shuffling ``rows``. A large one falls back to :func:`salted_join`.
    """
    collected = collect_if_small(lookup, row_bytes)
    if collected is None:
        return salted_join(rows, lookup, keys, how)
    return _null_safe_join(
        rows,
        broadcast(rows.sparkSession.createDataFrame(collected, lookup.schema)),
        keys,
        how,
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key of ``rows`` to spread it across all tasks.

    One frequent-items pass finds at most ``1 / HOT_KEY_SHARE`` hot keys. Only their lookup rows are replicated.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*[named(key).cast(rows.schema[key].dataType) for key in keys])
    hot_keys_df = rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE)
    is_hot = key_hash.isin(hot_keys_df.first()[0])
    salted_df = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Hash-partition by a high-cardinality key, targeting at most about ``ROWS_PER_TASK`` rows per partition.

    Later aggregations and joins on that key reuse this shuffle. When keys rarely repeat, map-side aggregation
    saves nothing, and would hold an entire input split of a compressed file in its hash table.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(rows.count() / ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, key)


def get_latest_records(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` per key. Rows with the same key and version must be identical.

    Uses an aggregation rather than a window, so each task deduplicates its rows before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_values = [
        max_by(named(name), named(version)).alias(name) for name in value_cols
    ]
    return rows.groupBy(*keys).agg(*latest_values)


def attach_labels(predictions: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Join predictions to ground-truth labels by key, never by position. Unmatched keys are dropped.

    Neither side is ever broadcast. Both grow with the dataset, and Spark underestimates the size of a few narrow
    columns from a highly compressed file, even when their hash table would exhaust driver memory.
    """
    return predictions.join(labels.hint("merge"), key)


def join_features(
    population: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the feature rows whose join keys, such as entity and snapshot date, appear in the population.

    Keys must match exactly and be non-null. Population keys are deduplicated before the shuffle.
    """
    return features.join(
        population.select(*keys).dropna().distinct(), list(keys), "left_semi"
    )


def union_splits(column: str = "split", **parts: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns, tagging each row with its split name. Duplicates are kept."""
    union_df, *remaining_dfs = [
        df.withColumn(column, lit(name)) for name, df in parts.items()
    ]
    for df in remaining_dfs:
        union_df = union_df.unionByName(df)
    return union_df


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = [named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
