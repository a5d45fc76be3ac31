"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree hashes a vector to a long string of random-hyperplane bits and stores the hashes in a sorted array, where a
common prefix is a contiguous range (Bawa et al., 2005). A query descends to its longest match in any tree, then
shortens the prefix in all trees in lockstep. It stops once any vector better than its k-th best would have been found
with the target probability (Aumüller et al., 2019). The recall guarantee therefore holds for any data distribution,
which affects only the cost: a query with close neighbours scores few vectors, while a query over uniformly
distributed vectors scores most of them.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fitwright.functions.draws import DEFAULT_SEED
from fitwright.llm.query_blocks import BLOCK_BYTES
from fitwright.llm.strips import ranges
from fitwright.llm.vector_search import (
    SHARD_BYTES,
    Matches,
    SearchMethod,
    Vectors,
    search_shards,
    select_valid_vectors,
)
from fitwright.llm.vectors import has_direction

HASH_BITS = 48
ENTRY_BYTES = 12
# Visited vectors are prefiltered in single precision, in batches small enough to fit in the CPU cache.
TOLERANCE_PER_DIMENSION = 4 * np.finfo(np.float32).eps
ROWS_PER_BATCH = 400
# The search defers scoring while it ascends, until this many new matches per requested neighbour are pending.
MATCHES_PER_RESULT = 16
# The descent inspects this many hashes on either side of the query's position in each tree.
NEIGHBOURS = 16


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters.

    ``recall`` is the minimum probability of finding each true neighbour. More trees achieve it at longer prefixes.
    """

    trees: int = 64
    recall: float = 0.95
    seed: int = DEFAULT_SEED


class ForestShard(NamedTuple):
    """A shard's candidate vectors and their index: the sorted hash ``strings`` and each hash's row in ``members``.

    Each hash is prefixed with its tree index, so a single sorted array holds all trees.
    """

    ids: np.ndarray
    matrix: np.ndarray
    strings: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, candidates: Vectors, settings: ForestSettings) -> "ForestShard":
        """Index every candidate of a shard in every tree."""
        transformed, _ = _mips_transform(candidates.matrix)
        hashes = np.empty((settings.trees, len(transformed)), np.int64)
        row_indices = np.empty(hashes.shape, np.min_scalar_type(len(transformed)))
        for tree, planes in enumerate(
            _random_hyperplanes(settings, transformed.shape[1])
        ):
            unsorted_hashes = tree << HASH_BITS | _pack_sign_bits(
                transformed @ planes.T
            )
            row_indices[tree] = np.argsort(unsorted_hashes)
            hashes[tree] = unsorted_hashes[row_indices[tree]]
        return cls(*candidates, hashes.ravel(), row_indices.ravel())


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
    shard_bytes: int = 2 * SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by inner product.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Every candidate is indexed in
    its shard's forest. The score is the double-precision inner product of the input vectors, summed from left to
    right. A candidate with the same integer ``key`` as the query is excluded, ties are broken by the smaller key, and
    a query with fewer than ``k`` candidates returns all of them.

    Rows are dropped if their key is null or their vector is null, empty, zero or contains a null or non-finite value.
    Duplicate keys are deduplicated by keeping the smallest vector. Vectors of different dimensions are never
    compared, other columns are ignored, and empty input produces no rows.
    """

    def search_block(
        block: Vectors, shard_arrays: list[np.ndarray], min_scores: np.ndarray
    ) -> Matches:
        return Forest(ForestShard(*shard_arrays), settings).search(block, k, min_scores)

    valid_queries, valid_candidates = (
        select_valid_vectors(df, key, vector, has_direction)
        for df in (queries, candidates)
    )
    build_index = partial(ForestShard.of, settings=settings)
    method = SearchMethod(
        build_index, search_block, "double", -math.inf, ENTRY_BYTES * settings.trees
    )
    return search_shards(
        valid_queries, valid_candidates, method, k, shard_bytes, block_bytes
    )


class Forest:
    """A searchable LSH forest over one shard."""

    def __init__(self, shard: ForestShard, settings: ForestSettings) -> None:
        self.settings, (self.ids, self.matrix, self.strings, self.members) = (
            settings,
            shard,
        )
        self.lifted, self.scale = _mips_transform(self.matrix)
        self.planes = _random_hyperplanes(settings, self.lifted.shape[1])
        self.roots = np.arange(settings.trees) << HASH_BITS

    def search(
        self, queries: Vectors, k: int, min_scores: np.ndarray | float = -math.inf
    ) -> Matches:
        """Run :meth:`nearest` for every query and concatenate the results."""
        query_args = zip(
            queries.ids,
            queries.matrix.astype(np.float64),
            np.broadcast_to(min_scores, len(queries.ids)),
        )
        ids, scores = zip(
            *(
                self.nearest(query_id, query, k, min_score)
                for query_id, query, min_score in query_args
            )
        )
        return (
            np.repeat(queries.ids, [len(match_ids) for match_ids in ids]),
            np.concatenate(ids),
            np.concatenate(scores),
        )

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` visited vectors that score at least ``min_score``."""
        rows, cosines = self.visit(
            query_id,
            query,
            k,
            max(-1.0, min_score / self.scale / np.linalg.norm(query)),
        )
        if len(rows) > k:
            rows = rows[
                cosines
                >= _kth_largest(cosines, k) - TOLERANCE_PER_DIMENSION * len(query)
            ]
        # Rescore every possible top-k candidate in double precision, with a fixed summation order.
        exact_scores = np.cumsum(self.matrix[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((rows, -exact_scores))[
            : min(k, np.count_nonzero(exact_scores >= min_score))
        ]
        return self.ids[rows[top_k]], exact_scores[top_k]

    def visit(
        self, query_id: int, query: np.ndarray, k: int, threshold: float = -1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and cosines of the vectors that match the query's prefix in any tree at the final depth.

        ``threshold`` is a cosine similarity that ``k`` vectors outside this shard are already known to reach.
        """
        unit_query = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        query_hashes = self.roots | _pack_sign_bits(self.planes @ unit_query)
        seen = self.ids == query_id
        rows = np.empty(0, np.int64)
        cosines = np.empty(0, np.float32)
        starts = ends = self.strings.searchsorted(query_hashes)
        for depth in range(self._descend(query_hashes, starts, k, threshold), -1, -1):
            width = 1 << (HASH_BITS - depth)
            lows, highs = self.strings.searchsorted(
                [query_hashes & -width, (query_hashes & -width) + width]
            )
            counts = np.concatenate([starts - lows, highs - ends])
            if (
                depth
                and counts.sum() < MATCHES_PER_RESULT * k
                and not self._is_deep_enough(depth, threshold)
            ):
                continue
            matched = np.zeros(len(seen), bool)
            matched.put(
                self.members.take(ranges(np.concatenate([lows, ends]), counts)), True
            )
            new_rows = np.flatnonzero(matched & ~seen)
            seen = seen | matched
            starts = lows
            ends = highs
            rows = np.append(rows, new_rows)
            batches = (
                new_rows[offset : offset + ROWS_PER_BATCH]
                for offset in range(0, len(new_rows), ROWS_PER_BATCH)
            )
            cosines = np.concatenate(
                [
                    cosines,
                    *(
                        self.lifted.take(batch, axis=0) @ unit_query
                        for batch in batches
                    ),
                ]
            )
            threshold = (
                max(threshold, _kth_largest(cosines, k))
                if len(cosines) >= k
                else threshold
            )
            if self._is_deep_enough(depth, threshold):
                break
        return rows, cosines

    def _descend(
        self, query_hashes: np.ndarray, positions: np.ndarray, k: int, threshold: float
    ) -> int:
        """Return the longest matched prefix length with enough matches to score, or where ``threshold`` ends the search.

        The longest matches are adjacent to the query in the sorted arrays, so longer prefixes need no lookup.
        """
        nearby_hashes = self.strings.take(
            positions[:, None] + np.arange(-NEIGHBOURS, NEIGHBOURS), mode="clip"
        )
        differences = np.sort(nearby_hashes ^ query_hashes[:, None], axis=None).take(
            [0, MATCHES_PER_RESULT * k - 1], mode="clip"
        )
        max_depth, min_depth = (
            max(0, HASH_BITS - difference.bit_length())
            for difference in differences.tolist()
        )
        return next(
            (
                depth
                for depth in range(max_depth, min_depth, -1)
                if self._is_deep_enough(depth, threshold)
            ),
            min_depth,
        )

    def _is_deep_enough(self, depth: int, cosine: float) -> bool:
        """Check whether prefixes of length ``depth`` achieve the target recall for a vector with this ``cosine``."""
        collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return (
            1 - collision_prob**depth
        ) ** self.settings.trees <= 1 - self.settings.recall


def _mips_transform(matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Map the rows onto the unit sphere with one extra dimension, and return them with the norm used to scale them.

    This reduces maximum inner product search to angular search: a larger inner product means a smaller angle to the
    query (Neyshabur and Srebro, 2015).
    """
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1)
    extra_dim = np.sqrt(1 - (norms / norms.max()) ** 2)
    return (
        np.column_stack([matrix / norms.max(), extra_dim]).astype(np.float32),
        norms.max(),
    )


def _random_hyperplanes(settings: ForestSettings, width: int) -> np.ndarray:
    return (
        np.random.default_rng(settings.seed)
        .standard_normal((settings.trees, HASH_BITS, width))
        .astype(np.float32)
    )


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return ((projections > 0) @ np.exp2(np.arange(HASH_BITS))).astype(np.int64)


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k]
