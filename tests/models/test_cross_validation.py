import math
from dataclasses import replace

import numpy as np
import pytest

from fitwright.models.histogram.cross_validation import cross_validate_boosting
from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.objectives import LogLoss, SoftmaxLoss, SquaredError
from fitwright.models.shards import NoTrainingRowsError, Shards
from tests.models.test_boosting import make_edge_case_features
from tests.plain_trees import verify_regression_model, verify_tree_splits, softmax
from tests.support import collect_sorted_rows
from tests.test_lost_executors import simulate_executor_loss

STUMPS = HistogramBoostingSettings(
    rounds=5, learning_rate=0.5, depth=1, leaves=None, min_leaf_rows=5, bins=16
)


def test_fold_models_share_passes_and_match_brute_force(examples, random, passes):
    features = make_edge_case_features(random, 400)
    folds = np.arange(400) % 4 - 1
    labels = features[:, 0] * np.sign(features[:, 1]) + features[:, 1]
    df = examples(features, labels, fold=folds)
    candidates = {"stumps": STUMPS, "trees": replace(STUMPS, depth=2)}
    runs = cross_validate_boosting(df, "id", 4, SquaredError(), candidates, 3)
    assert (
        list(runs) == ["trees", "stumps"] and len(passes) == 1 + STUMPS.rounds * 2 + 1
    )
    for name, run in runs.items():
        for fold, model in enumerate([*run.fold_models, run.model]):
            train_mask = (folds >= 0) & (folds != fold)
            _, predictions = verify_regression_model(
                model, features[train_mask], labels[train_mask], candidates[name]
            )
            np.testing.assert_allclose(
                model.apply(features[train_mask])[:, 0], predictions, atol=1e-12
            )
        for entry in run.history:
            models = [
                model.first(entry["round"]) for model in (*run.fold_models, run.model)
            ]
            errors = np.array(
                [(model.apply(features)[:, 0] - labels) ** 2 for model in models]
            )
            assert entry["fold_losses"] == pytest.approx(
                [errors[fold, folds == fold].mean() for fold in range(3)]
            )
            assert entry["watched_loss"] == pytest.approx(
                errors[folds, np.arange(400)][folds >= 0].mean()
            )
            assert entry["train_loss"] == pytest.approx(errors[-1, folds >= 0].mean())


def test_candidates_stop_independently_and_predict_with_best_round_despite_executor_loss(
    spark, examples, random, monkeypatch
):
    original_total = Shards.total
    monkeypatch.setattr(
        Shards,
        "total",
        lambda shards, term: simulate_executor_loss(spark)
        or original_total(shards, term),
    )
    features = random.normal(size=(240, 3))
    folds = np.arange(240) % 3 - 1
    features[:, 0] = np.sign(features[:, 0])
    df = examples(features, 3 * features[:, 0] + random.normal(size=240), fold=folds)
    candidates = {
        name: replace(STUMPS, learning_rate=rate, patience=2)
        for name, rate in (("hasty", 1.0), ("slow", 0.1))
    }
    runs = cross_validate_boosting(df, "id", 3, SquaredError(), candidates, 2)
    assert [(name, run.best_round, len(run.history)) for name, run in runs.items()] == [
        ("hasty", 1, 3),
        ("slow", 5, 5),
    ]
    high_lr_run = runs["hasty"]
    expected = np.array(
        [
            model.first(1).apply(features)
            for model in (*high_lr_run.fold_models, high_lr_run.model)
        ]
    )
    actual = [
        output
        for _, output in collect_sorted_rows(high_lr_run.held_out(df), "id", "output")
    ]
    np.testing.assert_allclose(actual, expected[folds, np.arange(240)])


def test_weighted_multiclass_matches_brute_force_and_empty_fold_has_no_loss(
    examples, random
):
    features = make_edge_case_features(random, 300)
    folds = np.arange(300) % 2
    weights = random.exponential(2, 300)
    labels = np.digitize(features[:, 0] + features[:, 1], [-1, 1])
    params = replace(STUMPS, rounds=2, penalty=1.0)
    weights[:3] = 0, math.nan, -1
    df = examples(features, labels, fold=folds, weight=weights)
    run = cross_validate_boosting(df, "id", 4, SoftmaxLoss(3), {"only": params}, 3)[
        "only"
    ]
    for fold, model in enumerate(run.fold_models):
        train_mask = (folds != fold) & (weights > 0)
        x = features[train_mask]
        y = labels[train_mask]
        w = weights[train_mask]
        margins = np.zeros((train_mask.sum(), 3))
        for trees in model.rounds:
            for label, (tree, p) in enumerate(
                zip(trees, softmax(margins).T, strict=True)
            ):
                margins[:, label] += verify_tree_splits(
                    tree, x, w * ((y == label) - p), 2 * w * p * (1 - p), params
                )[1]
        np.testing.assert_allclose(model.apply(x), softmax(margins))
    *losses, empty_fold_loss = run.history[-1]["fold_losses"]
    fold_weights = [weights[(folds == fold) & (weights > 0)].sum() for fold in (0, 1)]
    assert empty_fold_loss is None and run.history[-1]["watched_loss"] == pytest.approx(
        np.average(losses, weights=fold_weights)
    )


def test_raises_when_all_rows_are_in_one_fold(examples):
    df = examples(np.zeros((4, 1)), np.zeros(4), fold=np.zeros(4, int))
    with pytest.raises(NoTrainingRowsError):
        cross_validate_boosting(df, "id", 1, LogLoss(), {"only": STUMPS}, 2)


@pytest.mark.parametrize(("bins", "folds"), [([16], 1), ([16, 32], 2), ([], 2)])
def test_rejects_too_few_folds_mismatched_bins_or_no_candidates(bins, folds):
    with pytest.raises(ValueError, match="two folds or more"):
        cross_validate_boosting(
            None,
            "id",
            1,
            LogLoss(),
            {str(num_bins): replace(STUMPS, bins=num_bins) for num_bins in bins},
            folds,
        )
