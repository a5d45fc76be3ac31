"""The corpus queries give the same rows when all that lives on executors disappears after every checkpoint."""

import pytest

from fitwright.llm import queries
from tests.support import collect_sorted_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_documents,
        queries.exact_neighbours,
        queries.quality_scores,
        queries.simhash_components,
        queries.approximate_neighbours,
        queries.personal_data,
        queries.source_mix,
        queries.shuffled_shards,
        queries.embedding_components,
        queries.benchmark_like_sample,
        queries.benchmark_matches,
    ],
    ids=lambda query: query.__name__,
)
def test_a_query_survives_losses(spark, tiny_dir, as_if_large, monkeypatch, query):
    frame = type(spark.range(0))
    undisturbed = collect_sorted_rows(query(spark, tiny_dir))
    checkpoint = frame.checkpoint

    def checkpoint_and_lose(rows):
        stored = checkpoint(rows)
        simulate_executor_loss(spark)
        return stored

    monkeypatch.setattr(frame, "checkpoint", checkpoint_and_lose)
    assert collect_sorted_rows(query(spark, tiny_dir)) == undisturbed
