"""Aggregation passes over shards of binned rows, which train any number of boosted models simultaneously.

Each pass aggregates the histograms requested by all trees in a round, so extra classes, folds or candidates add no
passes. A round's first pass also computes the loss of the preceding rounds, so validation adds none either. Tasks are
stateless: they apply the latest trees to the margins cached with their rows, and a lost shard is recomputed from its
rows and the trees.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fitwright import storage
from fitwright.functions.numeric import all_finite
from fitwright.models.histogram.bins import Bins, fill_missing_with_lowest
from fitwright.models.histogram.growth import (
    SUMS,
    TreeGrower,
    HistogramBoostingSettings,
)
from fitwright.models.histogram.objectives import Objective
from fitwright.models.histogram.tree import Tree
from fitwright.models.shards import (
    VALIDATION_BLOCK,
    Arrays,
    NoTrainingRowsError,
    Shards,
    as_arrays,
    packed_shards,
    with_default_weight,
)

TRAIN_SIDE = 0
# Total loss and total weight, first for the training rows and then for the validation rows.
NUM_LOSS_SUMS = 4
# Refresh the cached margins after this many rounds, or after the square root of the rounds so far if that is larger.
MARGIN_REFRESH_ROUNDS = 4

# One tree per margin.
BoostingRound = list[Tree]


@dataclass(eq=False)
class FoldFit:
    """Training state of a model that validates on ``fold`` and trains on all other rows. Thresholds are bin indices."""

    fold: int
    bins: Bins
    settings: HistogramBoostingSettings
    start: list[float]
    rounds: list[BoostingRound] = field(default_factory=list)
    gains: list[list[float]] = field(default_factory=list)

    def rounds_in_feature_units(self) -> list[BoostingRound]:
        """Return the rounds with thresholds converted from bin indices to raw feature values."""

        def convert_thresholds(tree: Tree) -> Tree:
            thresholds = [
                self.bins.thresholds[feature][bin_index]
                for feature, bin_index in zip(tree.features, tree.thresholds)
            ]
            return replace(tree, thresholds=np.array(thresholds))

        return [list(map(convert_thresholds, trees)) for trees in self.rounds]


class Booster:
    """Trains several fits together. Each round is :meth:`measure`, then :meth:`grow`. Cached margins lag a few rounds."""

    def __init__(
        self,
        base_shards: Shards,
        margin_cache: ExitStack,
        objective: Objective,
        fits: Sequence[FoldFit],
    ) -> None:
        self._base = base_shards
        self._cache = margin_cache
        self._objective = objective
        self._grown = 0
        self._margin_names = {fit: f"margins_{i}" for i, fit in enumerate(fits)}
        self._growths = {fit: [] for fit in fits}
        self._refresh()

    def measure(self) -> dict[FoldFit, np.ndarray]:
        """Start a round, and return each fit's total loss and weight for its training and validation rows."""
        self._growths = {
            fit: [TreeGrower(fit.bins, fit.settings) for _ in fit.start]
            for fit in self._growths
        }
        return self._one_pass(self._shards)

    def grow(self, fits: Sequence[FoldFit]) -> None:
        """Finish the round for ``fits``. All other fits are treated as stopped and excluded from later passes."""
        self._growths = {fit: self._growths[fit] for fit in fits}
        while self._wanting():
            self._one_pass(self._learning)
        for fit, growers in self._growths.items():
            fit.rounds.append([grower.tree() for grower in growers])
            fit.gains.append(sum(grower.gains() for grower in growers).tolist())
        self._grown += 1
        if self._grown - self._applied >= max(
            MARGIN_REFRESH_ROUNDS, math.isqrt(self._grown)
        ):
            self._refresh()

    def _wanting(self) -> list[FoldFit]:
        return [
            fit
            for fit, growers in self._growths.items()
            if any(grower.wanted for grower in growers)
        ]

    def _one_pass(self, shards: Shards) -> dict[FoldFit, np.ndarray]:
        requests = {fit: self._request(fit) for fit in self._wanting()}
        losses = {}
        totals = shards.total(
            partial(_compute_block_sums, self._objective, list(requests.values()))
        )
        for fit, sums in zip(
            requests,
            np.split(
                totals, np.cumsum([request.size for request in requests.values()])
            ),
        ):
            growers, histograms = self._growths[fit], sums[NUM_LOSS_SUMS:].reshape(
                -1, len(SUMS), fit.bins.size
            )
            end_offsets = np.cumsum([len(grower.wanted) for grower in growers])
            for grower, tree_histograms in zip(
                growers, np.split(histograms, end_offsets)
            ):
                grower.absorb(tree_histograms)
            losses[fit] = sums[:NUM_LOSS_SUMS].reshape(2, 2)
        return losses

    def _request(self, fit: FoldFit) -> "_Request":
        requested_leaves = [
            (grower.tree(), grower.wanted) for grower in self._growths[fit]
        ]
        return _Request(
            fit.fold,
            fit.bins,
            self._margin_names[fit],
            fit.rounds[self._applied :],
            requested_leaves,
        )

    def _refresh(self) -> None:
        self._cache.close()
        snapshots = {
            self._margin_names[fit]: replace(fit, rounds=list(fit.rounds), gains=[])
            for fit in self._growths
        }
        self._shards = self._base.mapped(partial(_with_margins, snapshots))
        self._cache.enter_context(storage.cached(self._shards.packed))
        self._learning, self._applied = self._shards.block(TRAIN_SIDE), self._grown


def select_boosting_rows(df: DataFrame, key: str, fold: Column) -> DataFrame:
    """Select the columns needed for boosting. If rows are weighted, keep only those with a finite, positive weight."""
    weighted_df = with_default_weight(df).where(
        all_finite(["weight"]) & (col("weight") > 0)
    )
    return weighted_df.select(key, "features", "label", "weight", fold.alias("fold"))


def build_binned_shards(
    df: DataFrame,
    key: str,
    fold_bins: Sequence[Bins],
    earlier: Sequence[BoostingRound] = (),
) -> AbstractContextManager[Shards]:
    """Pack the output of :func:`select_boosting_rows` into shards, with one byte per feature value and fold.

    ``fold_bins[i]`` holds the bins of the fits that validate on fold ``i``.
    """
    return packed_shards(
        df, key, partial(_build_binned_blocks, fold_bins, earlier), in_pieces=True
    )


def compute_out_of_fold_label_means(shards: Shards, folds: int) -> list[float]:
    """Return, for each fold, the weighted mean label of the rows outside that fold."""
    label_sums, weight_sums = (
        shards.block(TRAIN_SIDE)
        .total(partial(_compute_label_sums, folds))
        .reshape(2, folds)
    )
    if not weight_sums.all():
        raise NoTrainingRowsError
    return (label_sums / weight_sums).tolist()


def mean_loss(sums: np.ndarray) -> float | None:
    """Return the total loss divided by the total weight, or None if there were no rows."""
    total_loss, total_weight = sums
    return float(total_loss / total_weight) if total_weight else None


def update_margins(
    margins: np.ndarray, rounds: Sequence[BoostingRound], matrix: np.ndarray
) -> np.ndarray:
    """Return ``margins`` plus the contributions of ``rounds`` for each row of ``matrix``."""
    return sum(map(partial(round_steps, matrix), rounds), margins)


def round_steps(matrix: np.ndarray, trees: BoostingRound) -> np.ndarray:
    """Return one round's contribution to the margins for each row of ``matrix``."""
    return np.column_stack([tree.apply(matrix) for tree in trees])


@dataclass(frozen=True)
class _Request:
    """One fit's aggregates for a pass: ``NUM_LOSS_SUMS`` loss sums, then a histogram per ``wanted`` leaf of each tree."""

    fold: int
    bins: Bins
    margin_name: str
    recent: Sequence[BoostingRound]
    wanted: list[tuple[Tree, list[int]]]

    @property
    def size(self) -> int:
        return (
            NUM_LOSS_SUMS
            + sum(len(leaf_ids) for _, leaf_ids in self.wanted)
            * len(SUMS)
            * self.bins.size
        )

    def sums(self, objective: Objective, arrays: Arrays) -> np.ndarray:
        if arrays["fold"] != self.fold:
            return np.zeros(self.size)
        binned = arrays["bins"]
        labels = arrays["label"]
        row_weights = arrays["weight"]
        outputs = objective.outputs(
            update_margins(arrays[self.margin_name], self.recent, binned)
        )
        loss_sums = [
            (objective.losses(outputs, labels) * row_weights).sum(),
            row_weights.sum(),
        ]
        if arrays["watched"]:
            return np.pad(loss_sums, (2, self.size - NUM_LOSS_SUMS))
        parts, (residuals, hessians) = [loss_sums, [0, 0]], objective.slopes(
            outputs, labels
        )
        for (tree, leaf_ids), *derivatives in zip(
            self.wanted, residuals.T * row_weights, hessians.T * row_weights
        ):
            if leaf_ids:
                row_indices, slots = tree.rows_in(leaf_ids, binned)
                leaf_derivatives = [values[row_indices] for values in derivatives]
                parts.append(
                    self.bins.sums(
                        binned,
                        row_indices,
                        slots,
                        len(leaf_ids),
                        *leaf_derivatives,
                        None,
                    ).ravel()
                )
        return np.concatenate(parts)


def _build_binned_blocks(
    fold_bins: Sequence[Bins], earlier: Sequence[BoostingRound], shard: pa.RecordBatch
) -> Iterator[tuple[int, Arrays]]:
    """Yield the non-empty binned training and validation blocks of a shard for each fold.

    The ``earlier`` rounds have their own thresholds, so they are applied to the raw features rather than to the bins.
    """
    arrays = as_arrays(shard)
    for fold, bins in enumerate(fold_bins):
        for block, mask in (
            (TRAIN_SIDE, arrays["fold"] != fold),
            (VALIDATION_BLOCK, arrays["fold"] == fold),
        ):
            if mask.any():
                features = fill_missing_with_lowest(arrays["features"][mask])
                block_arrays = {
                    name: arrays[name][mask] for name in ("label", "weight")
                }
                column_major = np.asfortranarray(bins.of(features))
                block_arrays |= {
                    "bins": column_major,
                    "earlier": update_margins(np.zeros(1), earlier, features),
                }
                yield block, block_arrays | {
                    "fold": np.int64(fold),
                    "watched": np.bool_(block == VALIDATION_BLOCK),
                }


def _compute_label_sums(folds: int, arrays: Arrays) -> np.ndarray:
    sums = np.zeros((2, folds))
    sums[:, arrays["fold"]] = (arrays["label"] * arrays["weight"]).sum(), arrays[
        "weight"
    ].sum()
    return sums


def _with_margins(fits: Mapping[str, FoldFit], arrays: Arrays) -> Arrays:
    def compute_margins(fit: FoldFit) -> np.ndarray:
        return update_margins(
            np.tile(fit.start, (len(arrays["label"]), 1)) + arrays["earlier"],
            fit.rounds,
            arrays["bins"],
        )

    return arrays | {
        name: compute_margins(fit)
        for name, fit in fits.items()
        if fit.fold == arrays["fold"]
    }


def _compute_block_sums(
    objective: Objective, requests: Sequence[_Request], arrays: Arrays
) -> np.ndarray:
    return np.concatenate([request.sums(objective, arrays) for request in requests])
