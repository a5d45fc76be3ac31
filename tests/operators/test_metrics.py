import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitwright.operators import metrics
from tests.support import average_precision, pairwise_roc_auc, collect_sorted_rows


@pytest.fixture
def noisy(table):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    scores = np.round(np.clip(0.2 * labels + rng.normal(0.4, 0.25, 600), 0, 1), 3)
    return (
        table(zip(labels.tolist(), scores.tolist()), "label int, score double"),
        labels,
        scores,
    )


def test_binary_summary_matches_reference_metrics(noisy, both_sizes):
    df, labels, scores = noisy
    summary = metrics.compute_binary_summary(df).first()
    assert summary.auc == pytest.approx(pairwise_roc_auc(labels, scores))
    assert summary.average_precision == pytest.approx(average_precision(labels, scores))
    assert summary.accuracy == pytest.approx(((scores > 0.5) == labels).mean())


def test_binned_auc_error_is_bounded_by_pairs_within_one_bin_width(noisy):
    df, labels, scores = noisy
    score_diffs = np.abs(scores[labels == 1, None] - scores[None, labels == 0])
    tolerance = ((score_diffs > 0) & (score_diffs <= 1 / 199)).mean() / 2
    assert (
        abs(
            metrics.compute_binned_roc_auc(df).first().auc
            - pairwise_roc_auc(labels, scores)
        )
        <= tolerance
    )


def test_ties_count_half_and_single_class_has_null_auc_and_rank(table, both_sizes):
    tied_rows = [("tied", 0, 0.1), ("tied", 0, 0.5), ("tied", 1, 0.5), ("tied", 1, 0.9)]
    other_rows = [("perfect", 0, 0.0), ("perfect", 1, 1.0), ("negatives", 0, 0.7)]
    leaderboard_df = metrics.compare_models(
        table(tied_rows + other_rows, "model string, label int, score double"),
        ["model"],
    )
    expected = [
        ("negatives", None, None, None),
        ("perfect", 1.0, 1.0, 1),
        ("tied", 0.875, 0.75, 2),
    ]
    assert (
        collect_sorted_rows(leaderboard_df, "model", "auc", "gini", "rank") == expected
    )


def test_score_at_threshold_is_negative_and_zero_division_returns_zero(table):
    metrics_df = metrics.compute_binary_metrics(
        table([(0, 0.5), (0, 0.1)], "label int, score double")
    )
    assert collect_sorted_rows(metrics_df) == [(0, 0, 2, 0, 1.0, 0.0, 0.0)]


def test_confusion_matrix_includes_zero_count_cells(table):
    matrix_df = metrics.confusion_matrix(
        table([(0, 0), (0, 1), (0, 1), (1, 1)], "label int, predicted int"), 2
    )
    assert collect_sorted_rows(matrix_df) == [
        (0, 0, 1, 0.5),
        (0, 1, 2, 0.5),
        (1, 0, 0, 0.5),
        (1, 1, 1, 0.5),
    ]


def test_log_loss_clips_scores_and_ignores_invalid_weights(table):
    df = table(
        [(1, 0.0, -1.0), (1, 0.5, 2.0), (0, 0.0, math.nan)],
        "label int, score double, weight double",
    )
    losses_df = df.withColumn("loss", metrics.binary_loss(col("label"), col("score")))
    summary = metrics.log_loss(losses_df, weight="weight").first()
    assert summary.log_loss == pytest.approx((math.log(1e7) + math.log(2)) / 3)
    assert summary.weighted_loss == pytest.approx(math.log(2))
    assert (
        metrics.log_loss(losses_df.where("score = 0"), weight="weight")
        .first()
        .weighted_loss
        is None
    )


def test_overall_rmse_pools_squared_errors_across_horizons(table):
    forecasts_df = table(
        [(1, 1.0, 4.0), (2, 1.0, -3.0)], "horizon int, actual double, forecast double"
    )
    assert collect_sorted_rows(metrics.compute_horizon_rmse(forecasts_df)) == [
        (0, 2, pytest.approx(3.535534)),
        (1, 1, 3.0),
        (2, 1, 4.0),
    ]
    assert (
        metrics.compute_regression_metrics(forecasts_df, prediction="forecast")
        .first()
        .r2
        is None
    )


@pytest.mark.parametrize(("mode", "sign"), [("min", 1), ("max", -1)])
def test_early_stopping_requires_strict_improvement_and_ignores_later_epochs(
    table, mode, sign
):
    runs = {
        "stops": [5, 4, 4, 6, 1],
        "recovers": [5, 6, 4, 7, 3],
        "stops_last": [1, 2, 3],
    }
    history = [
        (run, 10 * i, float(sign * loss))
        for run, losses in runs.items()
        for i, loss in enumerate(losses, 1)
    ]
    stop_epochs_df = metrics.find_early_stopping_epochs(
        table(history, "run string, epoch int, loss double"),
        ["run"],
        "epoch",
        "loss",
        2,
        mode,
    )
    expected = [
        ("recovers", 50, False, 50, 3),
        ("stops", 40, True, 20, 4),
        ("stops_last", 30, True, 10, 1),
    ]
    assert collect_sorted_rows(stop_epochs_df) == [
        (*fields, sign * loss) for *fields, loss in expected
    ]
