import math

import numpy as np
import pytest

from fitwright.operators import quantiles
from fitwright.operators.quantiles import compute_medians, compute_quantiles
from tests.plain_trees import compute_bin_thresholds


@pytest.fixture
def features() -> np.ndarray:
    """Return five columns: distinct values, many ties, an even finite count, one finite value, and all NaN."""
    matrix = np.random.default_rng(0).normal(size=(301, 5))
    matrix[:, 1] = np.round(matrix[:, 1])
    matrix[:3, 2] = [math.nan, math.inf, -math.inf]
    matrix[1:, 3] = matrix[:, 4] = math.nan
    return matrix


def test_quantiles_and_medians_match_reference_on_finite_values(
    table, features, both_sizes
):
    df = table(
        [*[(row,) for row in features.tolist()], ([None] * 5,), (None,)],
        "features array<double>",
    )
    assert compute_quantiles(df, 5, 255) == compute_bin_thresholds(features, 255)
    assert compute_medians(df, 5) == [
        *[np.median(column[np.isfinite(column)]) for column in features.T[:4]],
        None,
    ]


def test_empty_input_returns_no_quantiles(table):
    assert compute_quantiles(table([], "features array<double>"), 2, 4) == [[], []]


def test_selected_quantiles_avoid_full_sort(spark, monkeypatch):
    sorted_row_counts = []
    original_running_totals = quantiles.running_totals

    def spy_running_totals(counts_df, *args):
        sorted_row_counts.append(counts_df.count())
        return original_running_totals(counts_df, *args)

    monkeypatch.setattr(quantiles, "running_totals", spy_running_totals)
    df = spark.range(1, 100_001, numPartitions=2).selectExpr(
        "array(id, -id) AS features"
    )
    assert compute_medians(df, 2) == [50_000.5, -50_000.5]
    assert compute_quantiles(df, 2, 100, cuts=(1, 99)) == [
        [1_000, 99_000],
        [-99_001, -1_001],
    ]
    assert len(sorted_row_counts) == 2 and max(sorted_row_counts) < 200_000 / 5


@pytest.mark.parametrize("bracket", [(-math.inf, math.inf), (0.0, 0.0), (50.0, 60.0)])
def test_selected_quantiles_are_exact_regardless_of_bracket_bounds(
    table, features, monkeypatch, bracket
):
    monkeypatch.setattr(
        quantiles, "_brackets", lambda *args: np.tile(bracket, (len(args[-1]), 5, 1))
    )
    df = table(
        [*[(row,) for row in features.tolist()], ([None],), ([],), (None,)],
        "features array<double>",
    )
    expected = [
        sorted({*thresholds[:1], *thresholds[-1:]})
        for thresholds in compute_bin_thresholds(features, 10)
    ]
    assert compute_quantiles(df.coalesce(2), 5, 10, cuts=(1, 9)) == expected
