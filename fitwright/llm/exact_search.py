"""Exact top-k inner product search over integer vectors, using columnar branch and bound.

Candidates are stored in columnar layout, one array per dimension, in descending order of each dimension's sum of
squares. Scores are accumulated one block of dimensions at a time. The remaining dimensions can add at most the product
of the two residual norms, so a candidate whose upper bound is below a query's k-th best score is pruned, and the
remaining candidates are compacted (de Vries et al., 2002; Kuffo et al., 2025).
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, transform, when
from pyspark.sql.types import IntegralType

from fitwright.llm.query_blocks import BLOCK_BYTES
from fitwright.llm.vector_search import (
    SHARD_BYTES,
    Matches,
    SearchMethod,
    Vectors,
    search_shards,
    select_valid_vectors,
)
from fitwright.llm.vectors import is_finite_vector

DIMENSION_BLOCKS = 8
QUERIES_PER_PASS = 128
FIRST_STRIPE, MAX_STRIPE = 32, 1024
# While more than this fraction of a stripe's pairs is unpruned, a dense multiply is cheaper than gathering them.
COMPACTION_THRESHOLD = 0.05
ROUNDING_TOLERANCE = 1e-9
NO_SCORE = np.iinfo(np.int64).min
NO_THRESHOLD = NO_SCORE + 1


class Columns(NamedTuple):
    """Columnar vectors: ``values[block, dimension, vector]``, and the residual norms ``rest`` after each block."""

    values: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, dim_order: np.ndarray, dtype: type) -> "Columns":
        num_blocks = min(DIMENSION_BLOCKS, len(dim_order))
        padded = np.pad(
            matrix.T[dim_order], ((0, -len(dim_order) % num_blocks), (0, 0))
        )
        values = np.ascontiguousarray(padded, dtype).reshape(
            num_blocks, -1, len(matrix)
        )
        squared_norms = np.einsum("bdv,bdv->bv", values, values, dtype=np.float64)
        suffix_sums = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
        return cls(values, np.sqrt(np.vstack([suffix_sums, np.zeros(len(matrix))])))

    def part(self, vectors: slice) -> "Columns":
        return Columns(self.values[:, :, vectors], self.rest[:, vectors])


class ColumnShard(NamedTuple):
    """A shard of candidates: their dimension ``order``, their :class:`Columns` arrays, and their ``largest`` norm."""

    ids: np.ndarray
    order: np.ndarray
    values: np.ndarray
    rest: np.ndarray
    largest: float

    @classmethod
    def of(cls, candidates: Vectors) -> "ColumnShard":
        """Build a columnar shard using the smallest integer dtype that fits its values."""
        matrix = candidates.matrix
        squares = np.square(candidates.matrix, dtype=np.float64)
        dim_order = np.argsort(-squares.sum(axis=0))
        dtype = np.min_scalar_type(min(matrix.min(), ~matrix.max(), -1))
        return cls(
            candidates.ids,
            dim_order,
            *Columns.of(matrix, dim_order, dtype),
            np.sqrt(squares.sum(axis=1).max())
        )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null, is empty or has a null or non-finite component.
    """
    return when(
        is_finite_vector(vector),
        transform(vector, lambda value: floor(value.cast("double") * scale)),
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``key`` and an integer ``vector``; see :func:`quantize`. A candidate with the same key
    as the query is excluded, ties go to the smaller key, and a query with fewer than ``k`` candidates returns them all.

    Rows are dropped if the key is null or the vector is null, is empty or contains a null. Duplicate keys are
    deduplicated, keeping the smallest vector. Vectors of different lengths are never compared, other columns are
    ignored, and an empty input returns no rows. Vectors whose scores could overflow 64 bits raise an error.
    """
    query_df, candidate_df = (
        select_valid_vectors(df, key, vector, is_finite_vector)
        for df in (queries, candidates)
    )
    if not all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (query_df, candidate_df)
    ):
        raise TypeError("An exact search needs integer vectors; quantize them first.")

    def search(
        query_block: Vectors, shard_arrays: list[np.ndarray], least: np.ndarray
    ) -> Matches:
        return search_shard(query_block, ColumnShard(*shard_arrays), k, least)

    method = SearchMethod(
        ColumnShard.of, search, "long", NO_THRESHOLD, 8 * DIMENSION_BLOCKS
    )
    return search_shards(query_df, candidate_df, method, k, shard_bytes, block_bytes)


def search_shard(
    queries: Vectors,
    candidates: ColumnShard,
    k: int,
    least: np.ndarray | int = NO_THRESHOLD,
) -> Matches:
    """Return each query's top ``k`` candidates that meet its minimum score ``least``.

    Candidates are scanned in stripes of increasing size, and the pruning threshold is tightened after each stripe.
    """
    max_score = (
        np.linalg.norm(queries.matrix.astype(np.float64), axis=1).max()
        * candidates.largest
    )
    if max_score >= 2**63 * (1 - ROUNDING_TOLERANCE):
        raise OverflowError(
            "These vectors' inner products may not fit in 64 bits; quantize them more coarsely."
        )
    # float64 multiplication is faster, and every partial sum is exact below this bound.
    dtype = np.float64 if max_score < 2**52 else np.int64
    query_columns = Columns.of(queries.matrix, candidates.order, dtype)
    shard_columns = Columns(candidates.values.astype(dtype), candidates.rest)
    initial_thresholds = np.broadcast_to(least, len(queries.ids)) - 1

    top_scores = np.full((len(queries.ids), min(k, len(candidates.ids))), NO_SCORE)
    top_ids = np.zeros_like(top_scores)
    for batch_start in range(0, len(queries.ids), QUERIES_PER_PASS):
        batch = slice(batch_start, batch_start + QUERIES_PER_PASS)
        start = 0
        while start < len(candidates.ids):
            stripe = slice(start, start + min(max(start, FIRST_STRIPE), MAX_STRIPE))
            thresholds = np.maximum(top_scores[batch, -1], initial_thresholds[batch])
            rows, cols, scores = prune_candidates(
                query_columns.part(batch),
                shard_columns.part(stripe),
                thresholds - ROUNDING_TOLERANCE * max_score,
            )
            ids = candidates.ids[stripe][cols]
            scores = scores.astype(np.int64)
            # Later stripes have larger ids, so they lose ties.
            keep = (scores > thresholds[rows]) & (ids != queries.ids[batch][rows])
            top_ids[batch], top_scores[batch] = _merge_top_k(
                top_ids[batch], top_scores[batch], rows[keep], ids[keep], scores[keep]
            )
            start = stripe.stop
    has_score = top_scores != NO_SCORE
    return (
        np.repeat(queries.ids, has_score.sum(axis=1)),
        top_ids[has_score],
        top_scores[has_score],
    )


def prune_candidates(
    queries: Columns, stripe: Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and full score of each pair that survives pruning.

    A pair is pruned when the upper bound on its score falls below the query's threshold.
    """
    blocks = iter(zip(queries.values, stripe.values, queries.rest, stripe.rest))
    scores = 0
    for query_values, candidate_values, query_residuals, candidate_residuals in blocks:
        scores = scores + query_values.T @ candidate_values
        is_active = (
            scores + np.outer(query_residuals, candidate_residuals)
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_active) < COMPACTION_THRESHOLD * is_active.size:
            break
    rows, cols = np.nonzero(is_active)
    scores = scores[rows, cols]
    for query_values, candidate_values, query_residuals, candidate_residuals in blocks:
        scores += np.einsum(
            "dp,dp->p", query_values[:, rows], candidate_values[:, cols]
        )
        is_active = (
            scores + query_residuals[rows] * candidate_residuals[cols]
            >= thresholds[rows]
        )
        rows = rows[is_active]
        cols = cols[is_active]
        scores = scores[is_active]
    return rows, cols, scores


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new matches into each query's current top k and return the ids and scores, highest score first."""
    num_queries, k = top_scores.shape
    rows = np.append(np.repeat(np.arange(num_queries), k), rows)
    ids = np.append(top_ids, ids)
    scores = np.append(top_scores, scores)
    order = np.lexsort((ids, ~scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]
