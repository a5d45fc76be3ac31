"""Test the boosting jobs by recomputing their metrics from the returned scores."""

import math
from dataclasses import replace

import numpy as np
import pytest
from fitwright.models.histogram.boosting import BoostedTrees
from fitwright.plans import payments
from tests.plain_trees import softmax
from tests.support import (
    accuracy,
    assert_binary_scores,
    average_precision,
    load,
    read_report,
    pairwise_roc_auc,
    collect_sorted_rows,
)


def test_fraud_boosting_stops_early_with_patience_ten_and_scores_with_best_round(
    spark, data_dir, tmp_path
):
    scored = (
        payments.fraud_boosted_early_stopping(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("payment_id")
    )
    assert_binary_scores(scored)
    valid = scored[scored.split == "valid"]
    test = scored[scored.split == "test"]
    report = read_report(tmp_path)
    staged_scores, [(last_round, best_round, best_loss)] = np.stack(
        valid.round_scores
    ), set(scored.iloc[:, -3:].itertuples(index=False))
    losses = -np.log(
        np.where(
            valid.is_fraud.to_numpy()[:, None], staged_scores, 1 - staged_scores
        ).clip(1e-7, 1 - 1e-7)
    ).mean(axis=0)
    rounds_since_best = [i - losses[: i + 1].argmin() for i in range(len(losses))]
    assert (best_round, best_loss, last_round) == (
        losses.argmin() + 1,
        pytest.approx(losses.min()),
        len(losses),
    )
    assert last_round == rounds_since_best.index(10) + 1
    assert [entry["watched_loss"] for entry in report["rounds"]] == pytest.approx(
        losses
    )
    assert scored.round_scores.notna().equals(scored.split == "valid")
    np.testing.assert_allclose(valid.score, staged_scores[:, best_round - 1])

    model = BoostedTrees.load(spark, str(tmp_path / "model"))
    features_df = payments.fraud_feature_prep(spark, data_dir)
    ids, features = zip(*collect_sorted_rows(features_df, "payment_id", "features"))
    np.testing.assert_allclose(
        model.apply(np.array(features))[:, 1], scored.score[list(ids)]
    )
    held_out = scored[scored.split != "train"]
    assert (
        len(model.rounds) == best_round
        and pairwise_roc_auc(held_out.is_fraud, held_out.score) >= 0.75
    )
    assert report["test"]["average_precision"] == pytest.approx(
        average_precision(test.is_fraud, test.score)
    )


def test_fraud_boosting_stops_at_max_rounds(spark, tiny_dir):
    scored = payments.fraud_boosted_early_stopping(
        spark, tiny_dir, boosting=replace(payments.BOOSTING, rounds=2)
    )
    assert collect_sorted_rows(scored.select("last_round").distinct()) == [(2,)]
