"""Prediction columns and evaluation metrics shared by the training jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get

from fitwright.functions.arrays import argmax
from fitwright.operators import metrics


def to_binary_predictions(outputs_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, and add ``score`` (the probability of class 1) and the ``predicted`` class."""
    scored_df = outputs_df.select(*keep_cols, col("output")[1].alias("score"))
    return scored_df.withColumn("predicted", metrics.predicted_class(col("score")))


def to_multiclass_predictions(outputs_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, and add the class ``probabilities`` and the ``predicted`` class."""
    scored_df = outputs_df.select(*keep_cols, col("output").alias("probabilities"))
    return scored_df.withColumn("predicted", argmax(col("probabilities")))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.where(col("split").isin(*splits))


def compute_binary_metrics(predictions: DataFrame) -> dict:
    """Compute the confusion matrix, accuracy, precision, recall, log loss, AUC, Gini and average precision."""
    summary = metrics.compute_binary_summary(predictions).first().asDict()
    return summary | {
        "confusion_matrix": [
            [summary["tn"], summary["fp"]],
            [summary["fn"], summary["tp"]],
        ]
    }


def compute_multiclass_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the example count, accuracy and log loss of multiclass predictions, grouped by ``group_cols``."""
    loss = metrics.cross_entropy_loss(get("probabilities", "label"))
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("examples"),
        metrics.accuracy().alias("accuracy"),
        avg(loss).alias("log_loss"),
    )
