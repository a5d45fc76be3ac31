"""Adapters for MLlib, which expects vector columns where the rest of the library uses arrays."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from fitwright import storage
from fitwright.functions.arrays import l1_normalize
from fitwright.models.shards import pin

# A logit whose probability rounds to 1 in double precision.
SATURATED_LOGIT = 40.0
# L-BFGS stops when the gradient, or the improvement over recent iterations, is this small relative to the loss.
TOLERANCE = 1e-3
MAX_PASSES = 1000


class NotConvergedError(ArithmeticError):
    """Raised when a fit reaches its iteration limit before converging."""

    def __init__(self, max_iter: int) -> None:
        super().__init__(
            f"The fit did not converge in {max_iter} passes; raise the penalty or the tolerance."
        )


@contextmanager
def vector_shards(
    rows: DataFrame, key: str, classes: int | None = None, width: int | None = None
) -> Iterator[DataFrame]:
    """Yield the training data in MLlib format, cached and with a fixed partitioning.

    Passing ``classes`` saves MLlib a pass over the data and accounts for classes that are absent from it. Passing
    ``width``, the number of features, ensures that the features are computed only once.
    """
    optional_columns = [name for name in ("weight", "fold") if name in rows.columns]
    sharded_df, _ = pin(
        rows.select(key, "features", "label", *optional_columns), key, width
    )
    metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
    label = col("label").cast("double").alias("label", metadata=metadata)
    features = _as_vector().alias("features")
    # Once a checkpoint directory is set, MLlib truncates the lineage of long fits automatically.
    storage.get_shared_folder(rows.sparkSession)
    with storage.cached(
        sharded_df.select(features, label, *optional_columns)
    ) as train_df:
        yield train_df


def fit_logistic_to_convergence(
    train_df: DataFrame, tolerance: float = TOLERANCE, **settings
) -> LogisticRegressionModel:
    """Fit an MLlib logistic regression, raising :class:`NotConvergedError` if it does not reach ``tolerance``."""
    model = LogisticRegression(tol=tolerance, maxIter=MAX_PASSES, **settings).fit(
        train_df
    )
    if model.summary.totalIterations >= MAX_PASSES:
        raise NotConvergedError(MAX_PASSES)
    return model


def finite_intercepts(model: LogisticRegressionModel) -> list[float]:
    """Return the model's intercepts, replacing the infinite values that MLlib produces for single-class data."""
    return np.nan_to_num(
        model.interceptVector.toArray(), posinf=SATURATED_LOGIT, neginf=-SATURATED_LOGIT
    ).tolist()


@dataclass(frozen=True)
class EstimatorModel:
    """A fitted MLlib classifier or regressor, or a set of one-vs-rest binary classifiers."""

    members: list[Transformer]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``output`` column. One-vs-rest scores are normalized to sum to 1."""
        scored_df = rows.withColumn("_vector", _as_vector())
        output_columns = [f"_member_{i}" for i in range(len(self.members))]
        for name, member in zip(output_columns, self.members):
            scored_df = _with_output_column(member, name).transform(scored_df)
        if len(output_columns) > 1:
            output = l1_normalize(
                array(
                    *[vector_to_array(col(name))[1] + 1e-12 for name in output_columns]
                )
            )
        elif self.members[0].hasParam("probabilityCol"):
            output = vector_to_array(col(output_columns[0]))
        else:
            output = array(output_columns[0])
        return scored_df.withColumn("output", output).drop("_vector", *output_columns)

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain of a tree model."""
        gains = sum(member.featureImportances.toArray() for member in self.members)
        return (gains / (gains.sum() or 1.0)).tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the member models to ``folder``, which must not already contain a saved ``EstimatorModel``."""
        PipelineModel(self.members).write().session(spark).save(
            storage.join(folder, "estimators")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EstimatorModel":
        """Load a model written by :meth:`save`."""
        return cls(
            PipelineModel.read()
            .session(spark)
            .load(storage.join(folder, "estimators"))
            .stages
        )


def _as_vector() -> Column:
    return array_to_vector(col("features").cast("array<double>"))


def _with_output_column(model: Transformer, column: str) -> Transformer:
    """Return a copy of the model that outputs only its probabilities, or otherwise its prediction, to ``column``."""
    model_copy = model.copy().setFeaturesCol("_vector")
    if model_copy.hasParam("probabilityCol"):
        return (
            model_copy.setProbabilityCol(column)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
    return model_copy.setPredictionCol(column)
