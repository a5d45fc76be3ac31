"""Reproducible text samples that are small enough to fit a model on a single machine."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from fitwright.functions.draws import random_bits
from fitwright.sources.tables import small_table
from fitwright.storage import checkpoint


def bounded_sample(
    texts: DataFrame, eligible: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> list[Row]:
    """Sample up to ``max_rows`` distinct rows, in random order, whose full texts total at most ``max_bytes``.

    ``texts`` has ``key`` and a non-null ``text``. ``eligible`` has the keys to sample from, plus any columns to add.
    Keys are sampled first, so only their texts are shuffled. A text that exceeds the remaining budget is skipped.
    """
    sampled_keys = _first(eligible.where(col("key").isNotNull()), max_rows, seed).drop(
        "draw"
    )
    candidates = checkpoint(texts.join(broadcast(sampled_keys), "key").distinct())
    candidates = candidates.withColumn("member", xxhash64(*candidates.columns))
    selected, remaining_bytes = [], max_bytes
    for row_hash, size, _ in _first(
        candidates.select("member", octet_length("text")), max_rows, seed
    ).collect():
        if size <= remaining_bytes:
            selected.append((row_hash, len(selected)))
            remaining_bytes -= size
    positions = small_table(
        candidates.sparkSession, selected, "member long, place long"
    )
    return sorted(
        candidates.join(broadcast(positions), "member").collect(),
        key=lambda row: row.place,
    )


def _first(df: DataFrame, limit: int, seed: int) -> DataFrame:
    return (
        df.distinct()
        .withColumn("draw", random_bits("*", seed=seed))
        .orderBy("draw")
        .limit(limit)
    )
