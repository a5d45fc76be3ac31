"""Test that fits which only sum over rows process shards in chunks and match the unchunked results."""

import tracemalloc

import numpy as np
import pytest

from fitwright.models import linear, shards
from fitwright.models.histogram import passes
from fitwright.models.histogram.bins import Bins
from fitwright.models.histogram.boosting import fit_boosted_trees
from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.objectives import LogLoss
from fitwright.models.histogram.tree import Tree


@pytest.fixture
def block_rows(monkeypatch) -> list[int]:
    """Record the row count of the largest block in each pass."""
    max_block_sizes = []
    original_total = shards.Shards.total

    def recording_total(sharded_data: shards.Shards, term) -> np.ndarray:
        sizes_df = sharded_data.rows(
            lambda arrays: [{"rows": [len(arrays["label"])]}], "rows long"
        )
        max_block_sizes.append(max(row.rows for row in sizes_df.collect()))
        return original_total(sharded_data, term)

    monkeypatch.setattr(shards.Shards, "total", recording_total)
    return max_block_sizes


def test_chunked_logistic_regression_matches_unchunked(
    examples, random, block_rows, monkeypatch
):
    features = random.normal(size=(400, 2))
    df = examples(features, (features[:, 0] > random.normal(size=400)).astype(int))
    unchunked_model = linear.fit_logistic(df, "id", 2)
    monkeypatch.setattr(shards, "VALUES_PER_PIECE", 40)
    np.testing.assert_allclose(
        linear.fit_logistic(df, "id", 2).coefficients,
        unchunked_model.coefficients,
        atol=1e-12,
    )
    assert block_rows[0] >= 100 and block_rows[-1] == 20


def test_chunked_boosting_matches_unchunked(examples, random, block_rows, monkeypatch):
    features = random.normal(size=(400, 2))
    params = HistogramBoostingSettings(rounds=2, depth=2, leaves=None)
    df = examples(
        features,
        (features[:, 0] > random.normal(size=400)).astype(int),
        split=np.full(400, "train"),
    )
    unchunked_model = fit_boosted_trees(df, "id", 2, LogLoss(), params).model
    monkeypatch.setattr(shards, "VALUES_PER_PIECE", 40)
    chunked_model = fit_boosted_trees(df, "id", 2, LogLoss(), params).model
    np.testing.assert_allclose(
        chunked_model.apply(features), unchunked_model.apply(features), atol=1e-12
    )
    assert block_rows[0] >= 100 and block_rows[-1] == 20


def test_huber_regression_without_key_avoids_shuffle(examples, random, monkeypatch):
    features = random.normal(size=(400, 2))
    df = examples(features, features @ [2.0, -1.0] + random.standard_t(2, size=400))
    keyed_model = linear.fit_huber(df, "id", 2)
    monkeypatch.setattr(
        shards, "pin", lambda *_: pytest.fail("The rows were shuffled.")
    )
    np.testing.assert_allclose(
        linear.fit_huber(df, None, 2).coefficients, keyed_model.coefficients, atol=1e-12
    )


def test_boosting_pass_avoids_copying_feature_matrix(random):
    binned = np.asfortranarray(random.integers(2, size=(5000, 100), dtype=np.uint8))
    bins = Bins([[0.5]] * 100)
    arrays = {
        "bins": binned,
        "label": binned[:, 0],
        "weight": np.ones(5000),
        "margins": np.zeros((5000, 1)),
    }
    request = passes._Request(0, bins, "margins", [], [(Tree.leaf(0.0), [1])])
    tracemalloc.start()
    try:
        sums = request.sums(LogLoss(), arrays | {"fold": 0, "watched": False})
        assert tracemalloc.get_traced_memory()[1] < 4 * binned.size
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(sums[-bins.size :][1::2], binned.sum(axis=0))
