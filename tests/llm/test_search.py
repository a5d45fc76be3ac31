import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fitwright.llm import exact_search
from fitwright.llm.exact_search import (
    Columns,
    ColumnShard,
    exact_top_k,
    quantize,
    prune_candidates,
)
from fitwright.llm.prefix_forest import (
    Forest,
    ForestSettings,
    ForestShard,
    nearest_neighbours,
)
from fitwright.llm.vector_search import Vectors
from tests.llm import plain
from tests.support import collect_sorted_rows, evaluate_expression

VECTORS_SCHEMA = "vec_id long, embedding array<float>, id string, tile string"
VALID_VECTORS = {
    1: [1.0, 0.5],
    2: [1.0, 0.5],
    3: [1.0, 0.5],
    4: [-2.0, 0.25],
    -5: [0.0, 8.0],
    6: [1.0],
    7: [-3.0],
}
INVALID_VECTORS = {
    10: None,
    11: [],
    12: [1.0, None],
    13: [math.nan, 1.0],
    14: [1.0, -math.inf],
    None: [9.0, 9.0],
}
DUPLICATE_KEY_ROWS = [(1, [1.0, 0.5]), (4, [7.0, 7.0])]


@pytest.fixture
def odd_vectors(table):
    return table(
        [
            (*row, "x", None)
            for row in [
                *VALID_VECTORS.items(),
                *INVALID_VECTORS.items(),
                *DUPLICATE_KEY_ROWS,
                (0, [0, 0]),
            ]
        ],
        VECTORS_SCHEMA,
    )


def exact_top_k_pairs(vectors: Vectors, step: int, k: int) -> list[tuple]:
    scores = vectors.matrix[::step] @ vectors.matrix.T
    return [
        (query_id, vectors.ids[idx], query_scores[idx])
        for query_id, query_scores in zip(vectors.ids[::step], scores)
        for idx in [
            idx
            for idx in np.argsort(-query_scores, kind="stable")[: k + 1]
            if vectors.ids[idx] != query_id
        ][:k]
    ]


def subsample_vectors(vectors: Vectors, step: int) -> Vectors:
    return Vectors(vectors.ids[::step], vectors.matrix[::step])


@settings(max_examples=40, deadline=None)
@given(
    st.integers(1, 1500),
    st.integers(1, 40),
    st.sampled_from([1, 100, 2**28]),
    st.integers(1, 40),
)
def test_branch_and_bound_matches_brute_force(num_vectors, num_dims, max_abs_value, k):
    matrix = np.random.default_rng(num_vectors).integers(
        -max_abs_value, max_abs_value + 1, (num_vectors, num_dims)
    )
    vectors = Vectors(np.arange(num_vectors) * 3 - 10, matrix)
    shard = ColumnShard.of(vectors)
    expected = exact_top_k_pairs(vectors, 7, k)
    assert (
        list(zip(*exact_search.search_shard(subsample_vectors(vectors, 7), shard, k)))
        == expected
    )
    threshold = expected[len(expected) // 2][2] if expected else 0
    above_threshold = exact_search.search_shard(
        subsample_vectors(vectors, 7), shard, k, least=threshold
    )
    assert list(zip(*above_threshold)) == [
        pair for pair in expected if pair[2] >= threshold
    ]


def test_pruned_candidates_are_never_read_again():
    matrix = (
        np.random.default_rng(0).integers(-99, 100, (500, 16))
        * 2 ** np.arange(16)[::-1]
    )
    queries, candidates = (
        Columns.of(rows, np.arange(16), np.float64) for rows in (matrix[:1], matrix)
    )
    scores = matrix @ matrix[0]
    candidates.values[1:, :, scores < 0] = 1e15 * np.sign(queries.values[1:])
    _, candidate_indices, candidate_scores = prune_candidates(
        queries, candidates, np.sort(scores)[-5:-4]
    )
    assert (
        sorted(candidate_indices) == sorted(np.argsort(scores)[-5:])
        and (candidate_scores == scores[candidate_indices]).all()
    )


def test_raises_on_int64_score_overflow():
    vectors = Vectors(np.arange(2), np.full((2, 2), 2**40))
    with pytest.raises(OverflowError):
        exact_search.search_shard(vectors, ColumnShard.of(vectors), 1)


def test_quantize_rounds_down(table):
    df = table([([0.5, -0.001, 0.999],), ([1.0, math.inf],), (None,)], "v array<float>")
    assert evaluate_expression(df, quantize(col("v"), 256)) == [
        [128, -1, 255],
        None,
        None,
    ]


def test_exact_search_handles_edge_case_vectors(odd_vectors, both_sizes):
    quantized_df = odd_vectors.withColumn("embedding", quantize(col("embedding"), 4))
    expected = {
        vec_id: [math.floor(4 * value) for value in vector]
        for vec_id, vector in (VALID_VECTORS | {0: [0, 0]}).items()
    }
    assert collect_sorted_rows(
        exact_top_k(quantized_df, quantized_df, 3, shard_bytes=64, block_bytes=500)
    ) == plain.top_k(expected, expected, 3)


def test_exact_search_rejects_float_vectors(odd_vectors):
    with pytest.raises(TypeError, match="quantize"):
        exact_top_k(odd_vectors, odd_vectors, 3)


def test_forest_returns_all_valid_candidates_when_fewer_than_k(odd_vectors, both_sizes):
    assert collect_sorted_rows(
        nearest_neighbours(odd_vectors, odd_vectors, 20)
    ) == plain.top_k(VALID_VECTORS, VALID_VECTORS, 20)


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_empty_queries_or_candidates_return_no_rows(table, search):
    non_empty_df, empty_df = (
        table(rows, "vec_id long, embedding array<int>")
        for rows in ([(1, [1]), (2, [2])], [])
    )
    assert (
        collect_sorted_rows(search(non_empty_df, empty_df, 3))
        == collect_sorted_rows(search(empty_df, non_empty_df, 3))
        == []
    )


def build_forest(vectors: Vectors) -> Forest:
    return Forest(ForestShard.of(vectors, ForestSettings()), ForestSettings())


def scattered(random: np.random.Generator) -> np.ndarray:
    return random.standard_normal((4000, 48))


def of_unequal_length(random: np.random.Generator) -> np.ndarray:
    return scattered(random) * random.lognormal(0, 1, (4000, 1))


def clustered(random: np.random.Generator) -> np.ndarray:
    points = random.standard_normal((100, 48))[
        random.integers(100, size=4000)
    ] + 0.2 * scattered(random)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def a_third_copies(random: np.random.Generator) -> np.ndarray:
    points = scattered(random)
    points[::3] = points[0]
    return points


@pytest.mark.parametrize(
    "points", [scattered, of_unequal_length, clustered, a_third_copies]
)
def test_forest_meets_recall_target(points):
    vectors = Vectors(np.arange(4000), points(np.random.default_rng(1)))
    query_ids, neighbour_ids, _ = build_forest(vectors).search(
        subsample_vectors(vectors, 40), 10
    )
    expected = {
        (query_id, neighbour_id)
        for query_id, neighbour_id, _ in exact_top_k_pairs(vectors, 40, 10)
    }
    assert len(neighbour_ids) == len(expected) and len(
        expected & set(zip(query_ids, neighbour_ids))
    ) >= 0.95 * len(expected)


def test_forest_scores_few_candidates_on_clustered_data():
    vectors = Vectors(np.arange(4000), clustered(np.random.default_rng(2)))
    forest = build_forest(vectors)
    assert (
        np.mean(
            [
                len(forest.visit(query_id, query, 10)[0])
                for query_id, query in zip(*subsample_vectors(vectors, 40))
            ]
        )
        < 80
    )


def test_score_threshold_from_other_shards_prunes_search():
    vectors = Vectors(np.arange(4000), scattered(np.random.default_rng(3)))
    baseline_visits, pruned_visits = (
        len(build_forest(vectors).visit(0, vectors.matrix[0], 10, threshold)[0])
        for threshold in (-1.0, 0.7)
    )
    assert pruned_visits < baseline_visits / 5


@pytest.mark.parametrize(
    ("search", "stored"),
    [(exact_top_k, ColumnShard), (nearest_neighbours, ForestShard)],
)
def test_each_candidate_is_indexed_once_across_blocks_and_rounds(
    spark, table, monkeypatch, search, stored
):
    vectors = dict(
        enumerate(
            np.rint(9 * a_third_copies(np.random.default_rng(4))[:600, :8])
            .astype(int)
            .tolist()
        )
    )
    indexed_count = spark.sparkContext.accumulator(0)
    build_index = stored.of
    monkeypatch.setattr(
        stored,
        "of",
        lambda shard_vectors, **kwargs: indexed_count.add(len(shard_vectors.ids))
        or build_index(shard_vectors, **kwargs),
    )
    vectors_df = table(vectors.items(), "vec_id long, embedding array<int>")
    shard_bytes = 10_000 if search is exact_top_k else 60_000
    actual = collect_sorted_rows(
        search(
            vectors_df.where("vec_id % 20 = 0"),
            vectors_df,
            5,
            shard_bytes=shard_bytes,
            block_bytes=3000,
        )
    )
    expected = plain.top_k(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0},
        vectors,
        5,
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert (
        indexed_count.value == 600
        and len(actual) == len(expected)
        and recall >= (1 if search is exact_top_k else 0.95)
    )
