"""Run queries against a stored index, one block of queries at a time.

Each block is broadcast and the index is scanned in place, so neither is shuffled.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from fitwright.llm.strips import slice_by_cost
from fitwright.storage import checkpoint

BLOCK_BYTES = 32 * 2**20
BUCKETS_PER_BLOCK = 16


def iter_query_blocks(
    queries: DataFrame, key: str, row_size: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield all rows of a checkpointed DataFrame in blocks of about ``block_bytes``, or nothing if it is empty.

    Rows are hashed into buckets by their unique ``key``, and ``row_size`` is summed per bucket up front. Each block
    is a range of consecutive buckets and exceeds the limit by at most one bucket.
    """
    num_buckets = BUCKETS_PER_BLOCK * (
        (queries.agg(F.sum(row_size)).first()[0] or 0) // block_bytes + 1
    )
    bucket = pmod(xxhash64(key), lit(num_buckets))
    if bucket_stats := sorted(queries.groupBy(bucket).agg(F.sum(row_size)).collect()):
        bucket_ids, bucket_sizes = zip(*bucket_stats)
        for span in slice_by_cost(np.array(bucket_sizes), block_bytes):
            yield queries.where(
                bucket.between(bucket_ids[span][0], bucket_ids[span][-1])
            ).toArrow().sort_by(key)


def ask(
    index: DataFrame,
    block: Any,
    search: Callable[[Any, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    k: int,
    score_type: str,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Run ``search`` for a query block on each index partition and return the top ``k`` matches per query.

    The output columns are ``query``, ``rank``, ``found`` and ``score``. An ``earlier`` result is merged in before
    ranking, and ties go to the smaller ``found``. The result is checkpointed so the broadcast can be destroyed.
    """
    # Use cloudpickle because a plain broadcast would not ship the block's class definitions, and executors may not
    # have this package installed.
    broadcast = index.sparkSession.sparkContext.broadcast(cloudpickle.dumps(block))
    try:
        schema = f"query long, found long, score {score_type}"
        matches = index.mapInArrow(
            lambda batches: search(cloudpickle.loads(broadcast.value), batches), schema
        )
        if earlier is not None:
            matches = matches.union(earlier.drop("rank"))
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "found")
        )
        return checkpoint(
            matches.select("query", rank.alias("rank"), "found", "score").where(
                col("rank") <= k
            )
        )
    finally:
        broadcast.destroy()


def union_block_results(
    index: DataFrame, results: Iterator[DataFrame], score_type: str
) -> DataFrame:
    """Union the results of :func:`ask` for zero or more blocks into one DataFrame."""
    empty_df = index.sparkSession.range(0).selectExpr(
        "id AS query", "int(id) AS rank", "id AS found"
    )
    return reduce(
        DataFrame.union, results, empty_df.withColumn("score", lit(0).cast(score_type))
    )
