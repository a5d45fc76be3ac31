"""Top-k search of query vectors against all candidates, each of which is indexed and stored once.

Candidates are hash-partitioned by ID into shards of bounded size, so duplicate vectors cause no skew. Each block of
queries is broadcast to the stored shards in waves of increasing size. After each wave, a query's k-th best score
becomes its pruning threshold: later shards can stop early and return only the few candidates that reach it.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, spark_partition_id, xxhash64

from fitwright.functions.columns import named
from fitwright.functions.matrices import to_matrix
from fitwright.llm.query_blocks import ask, union_block_results, iter_query_blocks
from fitwright.llm.vectors import split_by_vector_length
from fitwright.storage import checkpoint

SHARD_BYTES = 32 * 2**20
MIN_SHARDS = 4
# The first wave searches MIN_SHARDS shards. Each later wave multiplies the total searched by this factor.
WAVE_GROWTH = 16


class Vectors(NamedTuple):
    """Vectors of equal length, stored as matrix rows and sorted by their unique IDs."""

    ids: np.ndarray
    matrix: np.ndarray


# Parallel arrays of query IDs, candidate IDs and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class SearchMethod(NamedTuple):
    """Functions to ``index`` a shard as arrays and to ``search`` that index with a score threshold per query.

    ``no_bar`` is the initial threshold, lower than any score. ``index_bytes`` is the index overhead per candidate,
    excluding the vector itself.
    """

    index: Callable[[Vectors], Sequence[np.ndarray]]
    search: Callable[[Vectors, Sequence[np.ndarray], np.ndarray], Matches]
    score_type: str
    no_bar: float
    index_bytes: int


def select_valid_vectors(
    df: DataFrame, key: str, vector: str, condition: Callable[[Column], Column]
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows that meet ``condition``, keeping the smallest valid vector per ID."""
    vectors_df = df.select(
        named(key).cast("long").alias("id"), named(vector).alias("vector")
    )
    valid_df = vectors_df.where(col("id").isNotNull() & condition(col("vector")))
    return checkpoint(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def search_shards(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    method: SearchMethod,
    k: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each query's top ``k`` matches across all shards as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Shards and waves depend only on the data, so an approximate ``method`` gives the same result on any cluster.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    total_bytes = (
        candidates_df.agg(F.sum(_vector_bytes() + method.index_bytes)).first()[0] or 0
    )
    num_shards = max(MIN_SHARDS, -(-total_bytes // shard_bytes))
    index_df = _build_shard_index(candidates_df, method.index, num_shards)

    def search_partition(
        block: dict[int, tuple], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            row
            for batch in batches
            for row in batch.to_pylist()
            if row["length"] in block
        ):
            *query_arrays, thresholds = block[shard["length"]]
            matches = method.search(
                Vectors(*query_arrays),
                list(np.load(io.BytesIO(shard["content"])).values()),
                thresholds,
            )
            yield pa.record_batch(list(matches), ["query", "found", "score"])

    def search_query_block(query_table: pa.Table) -> DataFrame:
        queries_by_length = _group_vectors_by_length(query_table.to_batches())
        top_k_df = None
        num_searched = 0
        while num_searched < num_shards:
            thresholds = (
                dict(
                    top_k_df.where(col("rank") == k).select("query", "score").collect()
                )
                if num_searched
                else {}
            )
            block = {
                length: (
                    *vectors,
                    np.array(
                        [
                            thresholds.get(query_id, method.no_bar)
                            for query_id in vectors.ids.tolist()
                        ]
                    ),
                )
                for length, vectors in queries_by_length.items()
            }
            first_shard = num_searched
            num_searched = max(MIN_SHARDS, WAVE_GROWTH * num_searched)
            wave_df = index_df.where(
                col("shard").between(first_shard, num_searched - 1)
            )
            top_k_df = ask(
                wave_df, block, search_partition, k, method.score_type, earlier=top_k_df
            )
        return top_k_df

    blocks = iter_query_blocks(queries_df, "id", _vector_bytes() + 24 * k, block_bytes)
    return union_block_results(
        index_df, map(search_query_block, blocks), method.score_type
    ).toDF("query_id", "rank", "vec_id", "score")


def _build_shard_index(
    candidates_df: DataFrame,
    index_fn: Callable[[Vectors], Sequence[np.ndarray]],
    num_shards: int,
) -> DataFrame:
    """Build one serialized index (``content``) per ``shard`` and vector ``length``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, vectors in _group_vectors_by_length(list(batches)).items():
            buffer = io.BytesIO()
            np.savez(buffer, *index_fn(vectors))
            yield pa.record_batch({"length": [length], "content": [buffer.getvalue()]})

    partitioned_df = candidates_df.repartitionById(
        num_shards, pmod(xxhash64("id"), lit(num_shards)).cast("int")
    )
    index_df = partitioned_df.mapInArrow(index_partition, "length long, content binary")
    return checkpoint(index_df.withColumn("shard", spark_partition_id()))


def _vector_bytes() -> Column:
    return 8 * size("vector").cast("long") + 8


def _group_vectors_by_length(batches: Sequence[pa.RecordBatch]) -> dict[int, Vectors]:
    chunks = (
        split_by_vector_length(pa.concat_batches(batches).sort_by("id"))
        if batches
        else []
    )
    return {
        len(chunk["vector"][0]): Vectors(
            chunk["id"].to_numpy(), to_matrix(chunk["vector"])
        )
        for chunk in chunks
    }
