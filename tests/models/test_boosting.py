import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fitwright.models.histogram import growth
from fitwright.models.histogram.bins import Bins
from fitwright.models.histogram.boosting import (
    BoostedTrees,
    BoostingRun,
    fit_boosted_trees,
)
from fitwright.models.histogram.growth import TreeGrower, HistogramBoostingSettings
from fitwright.models.histogram.objectives import LogLoss, SoftmaxLoss, SquaredError
from fitwright.models.histogram.tree import Tree
from fitwright.models.shards import NoTrainingRowsError, Shards
from fitwright.models.trees import get_top_features
from tests.plain_trees import (
    verify_regression_model,
    verify_tree_splits,
    softmax,
    compute_bin_thresholds,
)
from tests.support import collect_model_outputs, collect_sorted_rows
from tests.test_lost_executors import simulate_executor_loss


def make_edge_case_features(rng: np.random.Generator, num_rows: int) -> np.ndarray:
    """Generate four features: continuous, heavily tied, partly missing (NaN or infinite) and constant."""
    features = rng.normal(size=(num_rows, 4))
    features[:, 1], features[:, 3] = np.round(features[:, 1]), 7
    features[::5, 2] = np.resize([math.nan, math.inf, -math.inf], len(features[::5]))
    return features


def grow_tree_in_memory(
    features: np.ndarray, residuals: np.ndarray, params: HistogramBoostingSettings
) -> tuple:
    """Grow a tree and return it with thresholds in feature units, plus the number of rows aggregated per pass."""
    bins = Bins(compute_bin_thresholds(features, params.bins))
    rows_per_pass = []
    binned = bins.of(features)
    grower = TreeGrower(bins, params)
    while grower.wanted:
        row_indices, slots = grower.tree().rows_in(grower.wanted, binned)
        histograms = np.zeros((len(grower.wanted), 3, bins.size))
        for row_idx, slot in zip(row_indices, slots):
            histograms[slot, :, bins.starts + binned[row_idx]] += [
                residuals[row_idx],
                1,
                1,
            ]
        grower.absorb(histograms)
        rows_per_pass.append(len(row_indices))
    tree = grower.tree()
    thresholds = [
        bins.thresholds[feature][bin_idx]
        for feature, bin_idx in zip(tree.features, tree.thresholds)
    ]
    return replace(tree, thresholds=thresholds), rows_per_pass


@settings(max_examples=60, deadline=None)
@given(
    st.integers(2, 300),
    st.sampled_from([1, 2, 7, 31, None]),
    st.sampled_from([1, 3, 62]),
    st.integers(1, 20),
)
def test_batched_growth_matches_sequential_splits(
    num_rows, leaves, depth, min_leaf_rows
):
    rng = np.random.default_rng(num_rows)
    params = HistogramBoostingSettings(
        leaves=leaves,
        depth=depth,
        min_leaf_rows=min_leaf_rows,
        penalty=num_rows % 2,
        bins=16,
    )
    features = make_edge_case_features(rng, num_rows)
    residuals = rng.normal(size=num_rows)
    verify_tree_splits(
        grow_tree_in_memory(features, residuals, params)[0],
        features,
        residuals,
        np.ones(num_rows),
        params,
    )


def test_each_pass_covers_a_level_and_aggregates_only_smaller_children(
    random, monkeypatch
):
    features = random.normal(size=(2000, 3))
    params = HistogramBoostingSettings(leaves=31)
    tree, rows_per_pass = grow_tree_in_memory(features, features.sum(axis=1), params)
    assert (
        len(tree.nodes) == 30
        and len(rows_per_pass) <= 7
        and rows_per_pass[0] == 2000
        and max(rows_per_pass[1:]) <= 1000
    )
    monkeypatch.setattr(growth, "MAX_CELLS_PER_PASS", 1)
    sequential_tree, rows_per_pass = grow_tree_in_memory(
        features, features.sum(axis=1), params
    )
    assert sequential_tree.numbers.tolist() == tree.numbers.tolist() and len(
        rows_per_pass
    ) == len(tree.nodes)


def test_regression_trees_match_brute_force_after_reload(
    spark, examples, random, tmp_path
):
    features = make_edge_case_features(random, 400)
    params = HistogramBoostingSettings(rounds=6, leaves=5, min_leaf_rows=8, bins=32)
    labels = (
        np.sin(2 * features[:, 0]) + features[:, 1] + 3 * np.isfinite(features[:, 2])
    )
    df = examples(features, labels, split=np.full(400, "train"))
    run = fit_boosted_trees(df, "id", 4, SquaredError(), params)
    run.best.save(spark, str(tmp_path))
    model = BoostedTrees.load(spark, str(tmp_path))
    leaves, predictions = verify_regression_model(model, features, labels, params)
    np.testing.assert_allclose(collect_model_outputs(model, df)[:, 0], predictions)
    assert collect_sorted_rows(df.select("id", model.leaves(col("features")))) == list(
        enumerate(leaves.tolist())
    )
    assert leaves.shape[1] == 6 and run.history[-1]["train_loss"] == pytest.approx(
        np.mean((labels - predictions) ** 2)
    )


def test_multiclass_trees_share_passes_and_match_brute_force(examples, random, passes):
    params = HistogramBoostingSettings(
        rounds=3, learning_rate=0.3, depth=2, leaves=None, min_leaf_rows=5, penalty=1.0
    )
    features = make_edge_case_features(random, 300)
    margins = np.zeros((300, 5))
    labels = np.digitize(
        features[:, 0] + features[:, 1] + random.normal(size=300), [-1, 0, 1]
    )
    df = examples(features, labels, split=np.full(300, "train"))
    model = fit_boosted_trees(df, "id", 4, SoftmaxLoss(5), params).model
    for trees in model.rounds:
        for label, (tree, p) in enumerate(zip(trees, softmax(margins).T, strict=True)):
            margins[:, label] += verify_tree_splits(
                tree, features, (labels == label) - p, 2 * p * (1 - p), params
            )[1]
    np.testing.assert_allclose(collect_model_outputs(model, df), softmax(margins))
    assert len(passes) == 1 + params.rounds * params.depth + 1


def test_validation_rows_only_affect_early_stopping_despite_executor_loss(
    spark, examples, random, monkeypatch
):
    features = random.normal(size=(300, 2))
    splits = np.array(["train", "valid", "test"] * 100)
    labels = (features[:, 0] + random.normal(size=300) > 0) * 1
    params = HistogramBoostingSettings(7, depth=1, patience=4)
    full_run = fit_boosted_trees(
        examples(features, labels, split=splits), "id", 2, LogLoss(), params
    )
    original_total = Shards.total
    monkeypatch.setattr(
        Shards,
        "total",
        lambda shards, term: simulate_executor_loss(spark)
        or original_total(shards, term),
    )
    flipped_df = examples(
        np.where(splits[:, None] == "train", features, -3 * features),
        labels,
        split=splits,
    )
    stopped_run = fit_boosted_trees(
        flipped_df.repartition(3), "id", 2, LogLoss(), params
    )
    assert (
        len(full_run.history),
        full_run.best_round,
        len(stopped_run.history),
        len(stopped_run.best.rounds),
    ) == (7, 7, 5, 1)
    np.testing.assert_array_equal(
        stopped_run.model.apply(features), full_run.model.first(5).apply(features)
    )


def test_weighted_splits_and_losses_match_brute_force_excluding_invalid_weights(
    examples, random
):
    features = make_edge_case_features(random, 400)
    params = HistogramBoostingSettings(3, leaves=4, min_leaf_rows=5, penalty=1.0)
    labels = (features[:, 0] + random.normal(size=400) > 0) * 1
    weights = random.exponential(3, size=400)
    weights[::7], splits = np.resize([0, -1, math.nan, math.inf], 58), np.resize(
        ["train", "train", "valid"], 400
    )
    run = fit_boosted_trees(
        examples(features, labels, split=splits, weight=weights),
        "id",
        4,
        LogLoss(),
        params,
    )

    train_mask, valid_mask = (
        (splits == name) & np.isfinite(weights) & (weights > 0)
        for name in ("train", "valid")
    )
    y, w = labels[train_mask], weights[train_mask]
    margins = np.full(len(y), math.log(w[y == 1].sum() / w[y == 0].sum()))
    for [tree] in run.model.rounds:
        p = 1 / (1 + np.exp(-margins))
        margins += verify_tree_splits(
            tree, features[train_mask], w * (y - p), w * p * (1 - p), params
        )[1]
    outputs = run.model.apply(features)
    np.testing.assert_allclose(outputs[train_mask, 1], 1 / (1 + np.exp(-margins)))
    losses = -np.log(outputs[np.arange(400), labels])
    for name, mask in (("train_loss", train_mask), ("watched_loss", valid_mask)):
        assert run.history[-1][name] == pytest.approx(
            np.average(losses[mask], weights=weights[mask])
        )


def test_resuming_saved_model_matches_uninterrupted_training(
    spark, examples, random, tmp_path
):
    features = make_edge_case_features(random, 300)
    params = HistogramBoostingSettings(rounds=2, depth=2, penalty=1.0)
    labels = np.digitize(
        features[:, 0] + features[:, 1] + random.normal(size=300), [-1, 1]
    )
    df = examples(
        features, labels, split=np.full(300, "train"), weight=random.uniform(1, 2, 300)
    )
    full_run = fit_boosted_trees(df, "id", 4, SoftmaxLoss(3), replace(params, rounds=4))
    full_run.model.first(2).save(spark, str(tmp_path))
    resumed_run = fit_boosted_trees(
        df,
        "id",
        4,
        SoftmaxLoss(3),
        params,
        initial=BoostedTrees.load(spark, str(tmp_path)),
    )
    np.testing.assert_allclose(
        resumed_run.best.apply(features), full_run.model.apply(features)
    )
    np.testing.assert_allclose(resumed_run.best.gains, full_run.model.gains)
    assert resumed_run.history == [
        pytest.approx(entry) for entry in full_run.history[1:]
    ]


def test_warm_start_fits_residuals_and_keeps_initial_model_if_validation_worsens(
    examples, random
):
    old_features = make_edge_case_features(random, 200)
    new_features = 2 * make_edge_case_features(random, 300)
    params = HistogramBoostingSettings(3, leaves=3, bins=16, patience=2)
    splits = np.resize(["train", "valid"], 300)
    initial = fit_boosted_trees(
        examples(old_features, old_features[:, 0], split=np.full(200, "train")),
        "id",
        4,
        SquaredError(),
        params,
    ).model
    initial_predictions = initial.apply(new_features)[:, 0]
    train_mask = splits == "train"

    def warm_start(labels: np.ndarray) -> BoostingRun:
        return fit_boosted_trees(
            examples(new_features, labels, split=splits),
            "id",
            4,
            SquaredError(),
            params,
            initial=initial,
        )

    improved_run = warm_start(initial_predictions + new_features[:, 1])
    residuals = new_features[train_mask, 1]
    for [tree] in improved_run.best.rounds[3:]:
        residuals = (
            residuals
            - verify_tree_splits(
                tree, new_features[train_mask], residuals, np.ones(150), params
            )[1]
        )
    assert improved_run.best_round == 6 and improved_run.history[-1][
        "train_loss"
    ] == pytest.approx(np.mean(residuals**2))
    degraded_run = warm_start(initial_predictions + train_mask * new_features[:, 1])
    assert [entry["round"] for entry in degraded_run.history] == [3, 4, 5]
    np.testing.assert_array_equal(
        degraded_run.best.apply(new_features), initial.apply(new_features)
    )


@pytest.mark.parametrize(("objective", "width"), [(LogLoss(), 2), (SquaredError(), 3)])
def test_warm_start_rejects_incompatible_model(examples, objective, width):
    initial = BoostedTrees(SquaredError(), [0.0], [[Tree.leaf(1.0)]], [[0.0, 0.0]])
    df = examples(np.zeros((2, width)), np.zeros(2), split=np.full(2, "train"))
    with pytest.raises(ValueError, match="its own objective"):
        fit_boosted_trees(df, "id", width, objective, initial=initial)


def test_feature_importances_equal_normalized_squared_error_reduction(examples, random):
    features = random.normal(size=(300, 3))
    params = HistogramBoostingSettings(rounds=4, learning_rate=1.0, depth=1)
    labels = 3 * np.sign(features[:, 2]) + features[:, 0]
    gains = np.zeros(3)
    model = fit_boosted_trees(
        examples(features, labels, split=np.full(300, "train")),
        "id",
        3,
        SquaredError(),
        params,
    ).model
    errors = [
        labels.var(),
        *[
            np.mean((model.first(num_rounds).apply(features)[:, 0] - labels) ** 2)
            for num_rounds in range(1, 5)
        ],
    ]
    np.add.at(gains, [tree.features[0] for [tree] in model.rounds], -np.diff(errors))
    assert model.importances() == pytest.approx(gains / gains.sum()) and model.first(
        1
    ).importances() == [0, 0, 1]
    assert [
        name for name, _ in get_top_features(model, ["weak", "noise", "strong"], 2)
    ] == ["strong", "weak"]


def test_best_round_breaks_ties_by_earliest_round():
    history = [
        {"round": round_num, "watched_loss": loss}
        for round_num, loss in enumerate([3, 2, 2, 4], start=1)
    ]
    assert BoostingRun(None, history).best_round == 2


def test_single_class_with_all_features_missing_gives_finite_scores(
    spark, examples, tmp_path
):
    df = examples(
        np.full((5, 2), math.nan), np.zeros(5, int), split=np.full(5, "train")
    )
    fit_boosted_trees(
        df, "id", 2, LogLoss(), HistogramBoostingSettings(rounds=2)
    ).model.save(spark, str(tmp_path))
    np.testing.assert_allclose(
        collect_model_outputs(BoostedTrees.load(spark, str(tmp_path)), df),
        [[1, 0]] * 5,
        atol=1e-6,
    )
    assert BoostedTrees.load(spark, str(tmp_path)).importances() == [0, 0]
    with pytest.raises(NoTrainingRowsError):
        fit_boosted_trees(df.withColumn("split", lit("valid")), "id", 2, LogLoss())


@pytest.mark.parametrize(
    "setting", [{"rounds": 0}, {"depth": 63}, {"patience": 0}, {"penalty": -1}]
)
def test_rejects_out_of_range_settings(setting):
    with pytest.raises(ValueError, match="Counts must be"):
        HistogramBoostingSettings(**setting)
