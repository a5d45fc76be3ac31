"""Cross-validation of boosting hyperparameters and round count, in the same number of passes as a single fit.

A single validation split is noisy when a class is rare, and its rows are never used for training. Here every row is
held out from one fit and used to train all the others, and the final model is trained on all rows.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from fitwright.functions.matrices import map_vectors
from fitwright.models.histogram.bins import Bins
from fitwright.models.histogram.boosting import BoostedTrees, BoostingRun, should_stop
from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.objectives import Objective
from fitwright.models.histogram.passes import (
    Booster,
    FoldFit,
    build_binned_shards,
    compute_out_of_fold_label_means,
    mean_loss,
    select_boosting_rows,
)
from fitwright.session import run_concurrently
from fitwright.storage import checkpoint


@dataclass(frozen=True)
class CrossValidationRun(BoostingRun):
    """A ``model`` trained on all folds, plus one model per fold trained with that fold held out.

    Each round's ``watched_loss`` is the mean out-of-fold loss over all rows. Its ``fold_losses`` are the mean
    validation losses per fold, with None for an empty fold.
    """

    fold_models: list[BoostedTrees]

    @property
    def best_loss(self) -> float:
        """The validation loss at the best round."""
        return self.history[self.best_round - 1]["watched_loss"]

    def held_out(self, df: DataFrame) -> DataFrame:
        """Add out-of-fold predictions at the best round as ``output``. Rows with no valid ``fold`` use :attr:`best`."""
        fold = col("fold")
        num_folds = len(self.fold_models)
        model_index = when(fold.between(0, num_folds - 1), fold).otherwise(num_folds)
        models = [
            model.first(self.best_round) for model in (*self.fold_models, self.model)
        ]
        outputs = [
            map_vectors(when(model_index == i, col("features")), model.apply)
            for i, model in enumerate(models)
        ]
        return df.withColumn("output", coalesce(*outputs))


def cross_validate_boosting(
    df: DataFrame,
    key: str,
    width: int,
    objective: Objective,
    candidates: Mapping[str, HistogramBoostingSettings],
    num_folds: int,
) -> dict[str, CrossValidationRun]:
    """Cross-validate each candidate using the ``fold`` column, and return the runs sorted by best loss, then name.

    A candidate's folds train in lockstep and stop early together, once their pooled validation loss has not improved
    for ``patience`` rounds. Each fit derives its bins and initial margins from its own training rows, so a fold never
    leaks into the trees that predict it. Rows with a fold outside ``[0, num_folds)`` are ignored, and ``weight`` is
    handled as in :func:`~.boosting.fit_boosted_trees`.

    Candidates share a cache of ``num_folds + 1`` bytes per feature value, so they must all use the same ``bins``.
    """
    bin_counts = {settings.bins for settings in candidates.values()}
    if num_folds < 2 or len(bin_counts) != 1:
        raise ValueError(
            "There must be two folds or more, and one or more candidates with the same number of bins."
        )
    valid_df = checkpoint(
        select_boosting_rows(
            df.where(col("fold").between(0, num_folds - 1)), key, col("fold")
        )
    )
    # The extra fold is empty, so the fit that holds it out trains on all rows.
    train_dfs = [valid_df.where(col("fold") != fold) for fold in range(num_folds + 1)]
    fold_bins = run_concurrently(
        df.sparkSession,
        *[partial(Bins.fit, train_df, width, *bin_counts) for train_df in train_dfs]
    )

    with build_binned_shards(
        valid_df, key, fold_bins
    ) as shards, ExitStack() as margin_cache:
        initial_margins = [
            objective.start(mean)
            for mean in compute_out_of_fold_label_means(shards, num_folds + 1)
        ]
        fits = {
            name: [
                FoldFit(fold, bins, settings, initial_margins[fold])
                for fold, bins in enumerate(fold_bins)
            ]
            for name, settings in candidates.items()
        }
        booster = Booster(
            shards,
            margin_cache,
            objective,
            [fit for fold_fits in fits.values() for fit in fold_fits],
        )
        histories, active_names = {name: [] for name in candidates}, list(candidates)
        booster.measure()
        while active_names:
            booster.grow([fit for name in active_names for fit in fits[name]])
            losses = booster.measure()
            for name in active_names:
                histories[name].append(
                    _entry(
                        len(histories[name]) + 1, [losses[fit] for fit in fits[name]]
                    )
                )
            active_names = [
                name
                for name in active_names
                if not should_stop(fits[name][-1], histories[name])
            ]

    runs = {
        name: _build_folded_run(objective, fits[name], histories[name])
        for name in candidates
    }
    return {
        name: runs[name]
        for name in sorted(runs, key=lambda name: (runs[name].best_loss, name))
    }


def _entry(round_number: int, loss_sums: Sequence[np.ndarray]) -> dict:
    train_sums, validation_sums = np.swapaxes(loss_sums, 0, 1)
    return {
        "round": round_number,
        "train_loss": mean_loss(train_sums[-1]),
        "watched_loss": mean_loss(validation_sums.sum(axis=0)),
        "fold_losses": list(map(mean_loss, validation_sums[:-1])),
    }


def _build_folded_run(
    objective: Objective, fits: Sequence[FoldFit], history: list[dict]
) -> CrossValidationRun:
    *fold_models, model = [
        BoostedTrees(objective, fit.start, fit.rounds_in_feature_units(), fit.gains)
        for fit in fits
    ]
    return CrossValidationRun(model, history, fold_models)
