"""Decision trees, random forests and gradient-boosted trees, built on MLlib's distributed histogram trainer."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitwright.functions.draws import DEFAULT_SEED
from fitwright.models.estimators import EstimatorModel, vector_shards
from fitwright.models.histogram.boosting import BoostedTrees
from fitwright.session import run_concurrently

# Per-task memory limit for the histograms of the nodes split in one pass.
HISTOGRAM_MEMORY_MB = 64


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Training takes ``trees * depth`` passes over the cached, binned rows."""

    trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 10
    bins: int = 32
    feature_share: float = 1.0
    seed: int = DEFAULT_SEED

    def classifier(self) -> Estimator:
        """Create an MLlib GBT classifier with log loss."""
        return GBTClassifier(**self._parameters())

    def regressor(self) -> Estimator:
        """Create an MLlib GBT regressor with squared error loss."""
        return GBTRegressor(**self._parameters())

    def _parameters(self) -> dict:
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.bins,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
        }


def fit_boosted_classifier(
    df: DataFrame,
    key: str,
    num_classes: int = 2,
    boosting: BoostingSettings = BoostingSettings(),
) -> EstimatorModel:
    """Fit gradient-boosted trees with log loss. For more than two classes, fit one-vs-rest models concurrently."""
    with vector_shards(df, key) as train_df:
        if num_classes == 2:
            return EstimatorModel([boosting.classifier().fit(train_df)])

        def fit_ovr(label: int):
            return boosting.classifier().fit(
                train_df.withColumn("label", (col("label") == label).cast("double"))
            )

        return EstimatorModel(
            run_concurrently(
                df.sparkSession, *[partial(fit_ovr, i) for i in range(num_classes)]
            )
        )


def fit_boosted_regressor(
    df: DataFrame, key: str, boosting: BoostingSettings = BoostingSettings()
) -> EstimatorModel:
    """Fit gradient-boosted trees with squared error loss."""
    with vector_shards(df, key) as train_df:
        return EstimatorModel([boosting.regressor().fit(train_df)])


def fit_trees(
    df: DataFrame,
    key: str,
    num_classes: int = 2,
    num_trees: int = 1,
    impurity: str = "gini",
    max_depth: int = 5,
    min_leaf_rows: int = 1,
    max_bins: int = 32,
    feature_fraction: float = 1.0,
    bootstrap: bool = True,
    seed: int = DEFAULT_SEED,
) -> EstimatorModel:
    """Fit a decision tree or random forest classifier. ``feature_fraction`` and ``bootstrap`` apply only to forests.

    Each level takes one pass over the data, so prefer :func:`fitwright.models.histogram.forest.fit_forest` for deep
    trees.
    """
    params = {
        "impurity": impurity,
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf_rows,
        "maxBins": max_bins,
        "maxMemoryInMB": HISTOGRAM_MEMORY_MB,
        "seed": seed,
    }
    rf_params = {
        "numTrees": num_trees,
        "featureSubsetStrategy": str(float(feature_fraction)),
        "bootstrap": bootstrap,
    }
    estimator = (
        DecisionTreeClassifier(**params)
        if num_trees == 1
        else RandomForestClassifier(**params, **rf_params)
    )
    with vector_shards(df, key, num_classes) as train_df:
        return EstimatorModel([estimator.fit(train_df)])


def fit_regression_tree(
    df: DataFrame,
    key: str,
    max_depth: int = 5,
    min_leaf_rows: int = 1,
    width: int | None = None,
) -> EstimatorModel:
    """Fit a regression tree with squared error loss. Pass the feature ``width`` to compute the features only once."""
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_rows, seed=DEFAULT_SEED
    )
    with vector_shards(df, key, width=width) as train_df:
        return EstimatorModel([estimator.fit(train_df)])


def get_top_features(
    model: EstimatorModel | BoostedTrees, names: Sequence[str], top_k: int
) -> list[tuple[str, float]]:
    """Return the ``top_k`` features with their importances (fraction of split gain), breaking ties by name."""
    return sorted(
        zip(names, model.importances(), strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )[:top_k]
