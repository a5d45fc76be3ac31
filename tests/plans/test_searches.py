"""Verify cross-validated boosting and evolutionary pipeline search by recomputing results from job outputs."""

import math

import numpy as np
import pandas as pd
import pytest

from fitwright.models.bundle import ModelBundle
from fitwright.plans import payments
from fitwright.sources.tables import read_table
from tests.support import (
    assert_binary_scores,
    load,
    read_report,
    pairwise_roc_auc,
    collect_sorted_rows,
)


def predict_with_saved_bundle(
    spark, data_dir: str, table_name: str, output_dir, key: str
) -> dict:
    bundle = ModelBundle.load(spark, str(output_dir / "bundle"))
    return dict(
        collect_sorted_rows(
            bundle.predict(read_table(spark, data_dir, table_name)), key, "output"
        )
    )


def test_every_payment_gets_held_out_score_from_best_depth_and_round(
    spark, data_dir, tmp_path
):
    scored = payments.fraud_boosted_cross_validation(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    raw = load(data_dir, "card_payments")
    report = read_report(tmp_path)
    assert sorted(scored.payment_id) == sorted(
        set(raw.payment_id[raw.is_fraud.isin([0, 1])])
    )
    assert_binary_scores(scored)

    [(depth, best_round, cv_loss)] = set(
        zip(scored.depth, scored.best_round, scored.cv_loss)
    )
    losses = [
        (entry["watched_loss"], name, entry["round"])
        for name, entries in report["rounds"].items()
        for entry in entries
    ]
    assert (
        min(losses) == (cv_loss, f"depth_{depth}", best_round)
        and len(report["rounds"]) == 3
    )
    for history in report["rounds"].values():
        min_loss_round = min(history, key=lambda entry: entry["watched_loss"])["round"]
        assert len(history) == min(
            min_loss_round + payments.CV_BOOSTING.patience, payments.CV_BOOSTING.rounds
        )

    out_of_fold = scored[scored.fold >= 0]
    test = scored[scored.fold == -1]
    assert cv_loss == pytest.approx(
        -np.log(
            np.where(out_of_fold.is_fraud, out_of_fold.score, 1 - out_of_fold.score)
        ).mean()
    )
    assert (
        len(test) == math.ceil(len(scored) / 5)
        and pairwise_roc_auc(scored.is_fraud, scored.score) >= 0.75
    )
    outputs = predict_with_saved_bundle(
        spark, data_dir, "card_payments", tmp_path, "payment_id"
    )
    np.testing.assert_allclose([outputs[key][1] for key in test.payment_id], test.score)
