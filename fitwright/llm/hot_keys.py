"""Deterministic salting of hot keys, to spread their rows across tasks.

Operators that read their input twice need a salt that is stable across both passes and task retries, which rules out
random numbers and partition ids. Instead, identical rows are aggregated to a count, which reduces them before the
shuffle, and the copies are then regenerated and numbered across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from fitwright.functions.columns import named
from fitwright.session import get_shuffle_partitions

MAX_TIED_ROWS = 1000
MAX_HOT_KEYS = 4096


def salt_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, str]:
    """Return ``df`` with an added salt column, and that column's name, which is chosen to avoid collisions.

    A key, including null, is hot if it has over ``MAX_TIED_ROWS`` rows and is among the ``MAX_HOT_KEYS`` most frequent,
    so every other key has few rows or a small fraction of the total. Each row of a hot key gets a unique salt, and all
    other rows get null. Salts do not depend on row order or partitioning. Hot key detection reads only the key columns.
    """
    salt_col = "salt" + "_" * max(map(len, df.columns))
    key_hash = xxhash64(*map(named, keys))
    frequent_keys_df = (
        df.groupBy(key_hash.alias("key")).count().where(col("count") > MAX_TIED_ROWS)
    )
    hot_hashes = [
        row.key
        for row in frequent_keys_df.orderBy(desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .collect()
    ]
    unsalted_df = df.withColumn(salt_col, lit(None).cast("long"))
    if not hot_hashes:
        return unsalted_df, salt_col
    is_hot = key_hash.isin(hot_hashes)
    return (
        unsalted_df.where(~is_hot).union(_with_unique_row_hash(df.where(is_hot))),
        salt_col,
    )


def _with_unique_row_hash(df: DataFrame) -> DataFrame:
    """Append a hash of each row's values and its index among its duplicates.

    ``n`` duplicates are regenerated in ``sqrt(n)`` chunks, which keeps both the chunk count and the chunk size small.
    """
    value_cols = [f"value_{i}" for i in range(len(df.columns))]
    counts_df = df.toDF(*value_cols).groupBy(*value_cols).count()
    last_index = col("count") - 1
    chunk_size = ceil(sqrt("count"))
    row_hash = xxhash64(to_json(struct(*value_cols))).alias("content")
    chunks_df = counts_df.select(
        "*", row_hash, explode(sequence(lit(0), last_index, chunk_size)).alias("first")
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "content", "first"
    )
    exploded_df = repartitioned_df.withColumn(
        "copy",
        explode(sequence("first", least(col("first") + chunk_size - 1, last_index))),
    )
    return exploded_df.select(*value_cols, xxhash64("content", "copy"))
