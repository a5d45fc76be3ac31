"""Helpers that verify fitted trees against a brute-force search over every leaf, feature and threshold."""

import numpy as np
import pytest

from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.tree import Tree


def compute_bin_thresholds(features: np.ndarray, num_bins: int) -> list[list[float]]:
    sorted_columns = [
        np.sort(column[np.isfinite(column)]).tolist() for column in features.T
    ]
    return [
        sorted(
            {
                values[-(-k * len(values) // num_bins) - 1]
                for k in range(1, num_bins)
                if values
            }
        )
        for values in sorted_columns
    ]


def enumerate_candidate_splits(
    features: np.ndarray, num_bins: int
) -> tuple[list[tuple[int, float]], np.ndarray]:
    """Return all (feature, threshold) splits and a row-by-split mask that is true where the row goes left."""
    splits = [
        (feature, value)
        for feature, thresholds in enumerate(compute_bin_thresholds(features, num_bins))
        for value in thresholds
    ]
    values = features[:, [feature for feature, _ in splits]]
    return splits, ~np.isfinite(values) | (
        values <= [threshold for _, threshold in splits]
    )


def verify_tree_splits(
    tree: Tree,
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: HistogramBoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Assert that each split had the best remaining gain and none is missing. Return per-row leaf IDs and updates."""
    splits, goes_left = enumerate_candidate_splits(features, settings.bins)
    row_stats = np.stack([residuals, hessians, np.ones(len(residuals))])
    leaf_ids = np.ones(len(residuals), np.int64)

    def compute_gains(node: int) -> np.ndarray:
        parent = row_stats[:, leaf_ids == node].sum(axis=1, keepdims=True)
        left = row_stats[:, leaf_ids == node] @ goes_left[leaf_ids == node]
        scores = [
            stats[0] ** 2 / np.maximum(stats[1] + settings.penalty, 1e-9)
            for stats in (left, parent - left, parent)
        ]
        is_valid = (
            np.minimum(left[2], parent[2] - left[2]) >= settings.min_leaf_rows
        ) & (node < 2**settings.depth)
        return np.where(is_valid, scores[0] + scores[1] - scores[2], 0)

    gains_by_leaf = {1: compute_gains(1)}
    for node, *split in zip(tree.nodes.tolist(), tree.features, tree.thresholds):
        best_gain = max(map(np.max, gains_by_leaf.values()))
        split_index = splits.index(tuple(split))
        assert (
            0
            < gains_by_leaf.pop(node)[split_index]
            == pytest.approx(best_gain, rel=1e-9)
        )
        leaf_ids[leaf_ids == node] = (
            2 * node + ~goes_left[leaf_ids == node, split_index]
        )
        gains_by_leaf |= {
            child: compute_gains(child) for child in (2 * node, 2 * node + 1)
        }
    assert len(gains_by_leaf) <= (settings.leaves or np.inf)
    assert (
        len(gains_by_leaf) == settings.leaves
        or max(map(np.max, gains_by_leaf.values())) < 1e-9
    )
    _, leaf_indices = np.unique(leaf_ids, return_inverse=True)
    leaf_values = np.bincount(leaf_indices, residuals) / (
        np.bincount(leaf_indices, hessians) + settings.penalty
    )
    return leaf_ids, settings.learning_rate * leaf_values[leaf_indices]


def verify_regression_model(
    model, features: np.ndarray, labels: np.ndarray, settings: HistogramBoostingSettings
) -> tuple:
    """Verify each boosting round and return the recomputed leaf IDs and predictions for the training rows."""
    predictions = np.full(len(labels), labels.mean())
    leaf_ids_by_round = []
    for [tree] in model.rounds:
        leaf_ids, updates = verify_tree_splits(
            tree, features, labels - predictions, np.ones(len(labels)), settings
        )
        predictions = predictions + updates
        leaf_ids_by_round = [*leaf_ids_by_round, leaf_ids]
    return np.column_stack(leaf_ids_by_round), predictions


def softmax(margins: np.ndarray) -> np.ndarray:
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
