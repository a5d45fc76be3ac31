"""Second-order gradient boosting on shards of binned rows, with the validation loss evaluated after each round."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from fitwright import storage
from fitwright.functions.matrices import map_vectors, to_lists, to_matrix
from fitwright.models.histogram.bins import Bins, fill_missing_with_lowest
from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.objectives import OBJECTIVES, Objective
from fitwright.models.histogram.passes import (
    Booster,
    FoldFit,
    BoostingRound,
    update_margins,
    build_binned_shards,
    compute_out_of_fold_label_means,
    mean_loss,
    round_steps,
    select_boosting_rows,
)
from fitwright.models.histogram.tree import Tree

WATCHED_FOLD, TRAINING_FOLD = 0, 1


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted tree ensemble whose margins are the base score ``start`` plus each round's leaf values.

    Null and non-finite features go to the left child. ``gains`` holds the split gain per round and feature.
    """

    objective: Objective
    start: list[float]
    rounds: list[BoostingRound]
    gains: list[list[float]]

    def first(self, num_rounds: int) -> "BoostedTrees":
        """Return the model truncated to its first ``num_rounds`` rounds."""
        return replace(
            self, rounds=self.rounds[:num_rounds], gains=self.gains[:num_rounds]
        )

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain, or all zeros if there are no splits."""
        gains = np.sum(self.gains, axis=0)
        return (gains / (gains.sum() or 1)).tolist()

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the predictions for a feature matrix."""
        return self.objective.outputs(
            update_margins(
                np.array(self.start), self.rounds, fill_missing_with_lowest(features)
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``output`` column, predicted from each row's ``features``."""
        return df.withColumn("output", map_vectors(col("features"), self.apply))

    def staged(self, features: Column, output: int = -1) -> Column:
        """Return the prediction at index ``output`` after each boosting round, or null for null features."""

        def predict_staged(matrix: np.ndarray) -> np.ndarray:
            margin_updates = map(
                partial(round_steps, fill_missing_with_lowest(matrix)), self.rounds
            )
            _, *staged_margins = accumulate(
                margin_updates, initial=np.array(self.start)
            )
            return np.column_stack(
                [
                    self.objective.outputs(margins)[:, output]
                    for margins in staged_margins
                ]
            )

        return map_vectors(features, predict_staged)

    def leaves(self, features: Column) -> Column:
        """Return the leaf index in every tree, ordered by round and then by margin. Features must not be null."""

        @arrow_udf("array<long>")
        def predict_leaves(vectors: pa.Array) -> pa.Array:
            matrix = fill_missing_with_lowest(to_matrix(vectors))
            return to_lists(
                np.column_stack(
                    [
                        tree.numbers[tree.route(matrix)]
                        for trees in self.rounds
                        for tree in trees
                    ]
                )
            )

        return predict_leaves(features)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``boosted_trees.json``, which lists each tree's splits in the order they were made."""

        def tree_to_dict(tree: Tree) -> dict:
            return {name: values.tolist() for name, values in tree.arrays().items()}

        objective_data = {
            "objective": type(self.objective).__name__,
            "options": asdict(self.objective),
        }
        ensemble_data = {
            "start": self.start,
            "rounds": [list(map(tree_to_dict, trees)) for trees in self.rounds],
            "gains": self.gains,
        }
        storage.write_json(
            spark,
            storage.join(folder, "boosted_trees.json"),
            objective_data | ensemble_data,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""

        def tree_from_dict(tree_data: dict) -> Tree:
            return Tree(
                **{name: np.array(values) for name, values in tree_data.items()}
            )

        data = storage.read_json(spark, storage.join(folder, "boosted_trees.json"))
        objective = OBJECTIVES[data["objective"]](**data["options"])
        return cls(
            objective,
            data["start"],
            [list(map(tree_from_dict, trees)) for trees in data["rounds"]],
            data["gains"],
        )


@dataclass(frozen=True)
class BoostingRun:
    """The ``model`` with all trained rounds, and the ``train_loss`` and validation ``watched_loss`` after each round.

    For a warm start, the history begins with the initial model's last round, evaluated on the new data.
    """

    model: BoostedTrees
    history: list[dict]

    @property
    def best_round(self) -> int:
        """The round with the lowest validation loss (earliest on ties), or the last round without validation data."""
        return _best_round(self.history)

    @property
    def best(self) -> BoostedTrees:
        """The model truncated to the best round."""
        return self.model.first(self.best_round)


def fit_boosted_trees(
    df: DataFrame,
    key: str,
    width: int,
    objective: Objective,
    settings: HistogramBoostingSettings = HistogramBoostingSettings(),
    validation_split: str = "valid",
    initial: BoostedTrees | None = None,
) -> BoostingRun:
    """Train boosted trees to predict ``label`` from ``width`` ``features``, on rows whose ``split`` is ``train``.

    Rows in ``validation_split`` are used only for evaluation: they can trigger early stopping but do not affect bins
    or trees. All other rows are ignored. The input is read three times, so checkpoint expensive features first.

    An optional ``weight`` column scales each row's training or validation loss. Rows whose weight is not a finite,
    positive number are ignored. Binning and ``min_leaf_rows`` use row counts, not weights.

    Pass ``initial`` to warm start: new rounds are appended and the existing ones are left unchanged. The data may
    differ, since the bins are refitted. If no new round improves the validation loss, the run's best model is
    ``initial`` itself.
    """
    initial_rounds, initial_gains = (
        (initial.rounds, initial.gains) if initial else ([], [])
    )
    if initial and (
        initial.objective != objective
        or any(len(gains) != width for gains in initial_gains)
    ):
        raise ValueError(
            "A model can be continued only with its own objective and number of features."
        )
    fold = when(col("split") == "train", TRAINING_FOLD).otherwise(WATCHED_FOLD)
    selected_df = select_boosting_rows(
        df.where(col("split").isin("train", validation_split)), key, fold
    )
    bins = Bins.fit(
        selected_df.where(col("fold") == TRAINING_FOLD), width, settings.bins
    )
    with build_binned_shards(
        selected_df, key, [bins], initial_rounds
    ) as shards, ExitStack() as margin_cache:
        [mean_label] = compute_out_of_fold_label_means(shards, folds=1)
        fit = FoldFit(
            WATCHED_FOLD,
            bins,
            settings,
            initial.start if initial else objective.start(mean_label),
        )
        booster = Booster(shards, margin_cache, objective, [fit])
        history = []
        while True:
            train_loss, validation_loss = map(mean_loss, booster.measure()[fit])
            if num_rounds := len(initial_rounds) + len(fit.rounds):
                history.append(
                    {
                        "round": num_rounds,
                        "train_loss": train_loss,
                        "watched_loss": validation_loss,
                    }
                )
                if should_stop(fit, history):
                    break
            booster.grow([fit])
    model = BoostedTrees(
        objective,
        fit.start,
        initial_rounds + fit.rounds_in_feature_units(),
        initial_gains + fit.gains,
    )
    return BoostingRun(model, history)


def should_stop(fit: FoldFit, history: Sequence[dict]) -> bool:
    """Return whether the fit has reached its round limit or its validation loss has stalled for ``patience`` rounds."""
    rounds_since_best = history[-1]["round"] - _best_round(history)
    return (
        len(fit.rounds) == fit.settings.rounds
        or rounds_since_best == fit.settings.patience
    )


def _best_round(history: Sequence[dict]) -> int:
    losses = [
        (entry["watched_loss"], entry["round"])
        for entry in history
        if entry["watched_loss"] is not None
    ]
    return min(losses)[1] if losses else history[-1]["round"]
