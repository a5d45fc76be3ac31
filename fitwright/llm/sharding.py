"""Shuffle a corpus into shards using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation of the corpus, which is split into shards
whose row counts differ by at most one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
)

from fitwright.functions.columns import named
from fitwright.functions.draws import DEFAULT_SEED, random_bits
from fitwright.llm.hot_keys import salt_hot_keys
from fitwright.llm.rows import nest_row, text_or_empty, tie_breaker, unnest_row
from fitwright.operators.ranking import running_totals
from fitwright.storage import checkpoint

BUCKET_BYTES = 32 * 2**20
RECORD_OVERHEAD = 16


def record_size(text: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus a fixed per-record overhead."""
    return octet_length(text_or_empty(text)).cast("long") + RECORD_OVERHEAD


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = DEFAULT_SEED,
    bucket_bytes: int = BUCKET_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive 0-based position in its shard. Records are shuffled once.

    The result depends only on the rows and arguments, not on row order or the cluster. The hash covers both key and
    text, so identical texts and null or duplicate keys are spread across buckets. Duplicate rows get different slots;
    a few duplicates share a bucket, while heavily duplicated rows are salted to spread them out too. Null text is
    treated as empty. Other columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced.
    With fewer rows than shards, some shards are empty. A very long text is never split, so it inflates its bucket
    and its shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs, salt = salt_hot_keys(docs, [key])
    row_hash = random_bits(named(key), text_or_empty(text), salt, seed=seed)
    row_stats = checkpoint(
        docs.select(row_hash.alias("bits"), record_size(text).alias("size"))
    )
    total_rows, total_bytes = row_stats.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    bucket = pmod("bits", lit(max(num_shards, -(-total_bytes // bucket_bytes)))).alias(
        "bucket"
    )
    counts = running_totals(row_stats.groupBy(bucket).count(), "bucket", ["count"])
    offsets = counts.select(
        "bucket", "count", (col("running_count") - col("count")).alias("start")
    )

    bucketed = (
        nest_row(docs, bits=row_hash, others=tie_breaker(docs, text))
        .select("*", bucket)
        .join(offsets, "bucket")
    )
    index = (
        row_number().over(Window.partitionBy("bucket").orderBy("bits", "others")) - 1
    )
    indexed = bucketed.withColumn("index", index)
    permuted = indexed.select(
        "row", (col("start") + _permuted_index(seed)).alias("position")
    )
    sharded = permuted.withColumn(
        "shard", expr(f"position * {num_shards} div {max(total_rows, 1)}")
    )
    slot = col("position") - expr(
        f"(shard * {total_rows} + {num_shards - 1}) div {num_shards}"
    )
    return unnest_row(sharded, shard=col("shard").cast("int"), slot=slot).drop(salt)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*map(named, sharded.columns))
    )


def fisher_yates(count: int, rng: np.random.Generator) -> np.ndarray:
    """Return a uniform random permutation by swapping each index, last to first, with a random one at or before it."""
    permutation = list(range(count))
    for i, j in zip(
        range(count - 1, 0, -1), rng.integers(np.arange(count, 1, -1)).tolist()
    ):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return np.array(permutation, np.int64)


def _permuted_index(seed: int) -> Column:
    """Map ``index`` to its shuffled position in a ``bucket`` of ``count`` records. The records stay in the JVM."""

    @arrow_udf("long")
    def permute(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_bucket, perm = None, None
        for batch in batches:
            buckets, counts, indices = (column.to_numpy() for column in batch)
            positions = np.empty(len(buckets), np.int64)
            for bucket, first_row in zip(*np.unique(buckets, return_index=True)):
                if bucket != current_bucket:
                    current_bucket = bucket
                    perm = fisher_yates(
                        counts[first_row], np.random.default_rng([seed % 2**64, bucket])
                    )
                positions[buckets == bucket] = perm[indices[buckets == bucket]]
            yield pa.array(positions)

    return permute("bucket", "count", "index")
