"""Stacked classifiers, where each stage uses the predictions of earlier stages as additional features."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from fitwright import storage
from fitwright.functions.arrays import argmax
from fitwright.models.kinds import MODEL_KINDS, Model, get_model_kind


@dataclass(frozen=True)
class Stack:
    """Fitted classifiers in execution order, keyed by the name of their prediction column."""

    stages: dict[str, Model]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each stage's predicted class. ``output`` holds the probabilities from the last stage."""
        for name, model in self.stages.items():
            df = _apply_stage(df, name, model)
        return df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each stage to a subfolder named after it, then ``stack.json`` with the stage order and model kinds."""
        for name, model in self.stages.items():
            model.save(spark, storage.join(folder, name))
        kinds = {name: get_model_kind(model) for name, model in self.stages.items()}
        storage.write_json(spark, storage.join(folder, "stack.json"), kinds)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Stack":
        """Load a stack written by :meth:`save`."""
        kinds = storage.read_json(spark, storage.join(folder, "stack.json"))
        return cls(
            {
                name: MODEL_KINDS[kind].load(spark, storage.join(folder, name))
                for name, kind in kinds.items()
            }
        )


def fit_stack(
    df: DataFrame, trainers: Mapping[str, Callable[[DataFrame], Model]]
) -> Stack:
    """Fit each stage on ``features`` plus the predicted classes and probabilities of all earlier stages."""
    stages = {}
    for name, fit in trainers.items():
        df = storage.checkpoint(df) if stages else df
        stages[name] = fit(df)
        df = _apply_stage(df, name, stages[name])
    return Stack(stages)


def _apply_stage(df: DataFrame, name: str, model: Model) -> DataFrame:
    predictions_df = model.predict(df).withColumn(name, argmax(col("output")))
    return predictions_df.withColumn(
        "features", concat("features", array(col(name).cast("double")), "output")
    )
