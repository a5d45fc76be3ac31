"""Evaluate logged predictions against the census labels, for all models and epochs at once.

A record may have been scored several times. Only its latest prediction is evaluated, and only if it is valid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, transform

from fitwright.functions.arrays import argmax, is_valid_vector, softmax
from fitwright.operators import metrics
from fitwright.operators.joins import (
    attach_labels,
    repartition_by_key,
    get_latest_records,
    lookup_join,
    union_splits,
)
from fitwright.plans.census import (
    KEY,
    MARITAL_CLASSES,
    WEIGHT,
    income_label,
    marital_label,
    read_census,
)
from fitwright.sources.tables import read_table

RUN_KEYS = ["model_name", "epoch_no"]
PREDICTION_LOG_SCHEMA = (
    "prediction_id bigint, model_name string, epoch_no int, record_id bigint, "
    "score double, logits array<double>, scored_at timestamp_ntz"
)
FINAL_MODEL_EPOCH = 0
NUM_CLASSES = len(MARITAL_CLASSES)
DECIMAL_PLACES = 9


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw prediction log."""
    return read_table(spark, data_dir, "prediction_log")


def has_valid_score() -> Column:
    """Check that the score is a probability in [0, 1], which excludes null, NaN and error codes."""
    return col("score").between(0, 1)


def is_final_model() -> Column:
    """Check whether a prediction comes from a final model rather than an epoch of a training run."""
    return col("epoch_no") == FINAL_MODEL_EPOCH


def read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest prediction per binary model, epoch and record, then drop invalid scores."""
    return _deduplicate_predictions(read_predictions(spark, data_dir), "score").where(
        has_valid_score()
    )


def binary_threshold_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion counts, accuracy, precision and recall of every binary model."""
    return metrics.compute_binary_metrics(
        _read_labelled_scores(spark, data_dir), RUN_KEYS, threshold
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every binary model's exact ROC and precision-recall curves, one point per distinct score."""
    return metrics.roc_curve(_read_labelled_scores(spark, data_dir), RUN_KEYS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all binary models by exact AUC, with their Gini, average precision and accuracy."""
    return metrics.compare_models(_read_labelled_scores(spark, data_dir), RUN_KEYS)


def approx_roc_area(
    spark: SparkSession, data_dir: str, thresholds: int = 200
) -> DataFrame:
    """Approximate each model's ROC AUC from evenly spaced thresholds, cheaply enough to run after every epoch."""
    return metrics.compute_binned_roc_auc(
        _read_labelled_scores(spark, data_dir), RUN_KEYS, thresholds
    )


def early_stopping_epochs(
    spark: SparkSession, data_dir: str, patience: int = 5
) -> DataFrame:
    """Find each training run's early stopping epoch and the best epoch to restore, based on log loss."""
    epoch_scores_df = _read_labelled_scores(spark, data_dir).where(
        col("epoch_no") > FINAL_MODEL_EPOCH
    )
    mean_loss = F.round(
        avg(metrics.binary_loss(col("label"), col("score"))), DECIMAL_PLACES
    )
    return metrics.find_early_stopping_epochs(
        epoch_scores_df.groupBy(*RUN_KEYS).agg(mean_loss.alias("loss")),
        ["model_name"],
        "epoch_no",
        "loss",
        patience,
    )


def softmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged logits to class probabilities and a predicted class, using a numerically stable softmax."""
    return _with_class_predictions(_read_latest_logits(spark, data_dir)).select(
        *RUN_KEYS, KEY, "probabilities", "predicted"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of every multiclass model, including zero-count cells."""
    return metrics.confusion_matrix(
        _read_labelled_classes(spark, data_dir), NUM_CLASSES, RUN_KEYS
    )


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest AUC and Gini per class, and the macro-averaged AUC, for every multiclass model."""
    return metrics.compute_multiclass_auc(
        _read_labelled_classes(spark, data_dir), RUN_KEYS
    )


def multiclass_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC and precision-recall curves per class for every multiclass model."""
    return metrics.roc_curve(
        metrics.versus_rest(_read_labelled_classes(spark, data_dir), RUN_KEYS),
        [*RUN_KEYS, "class_no"],
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and weighted log loss, from scores for binary models and logits for multiclass models."""
    label = col("label")
    losses_df = union_splits(
        "task",
        binary=_read_labelled_scores(spark, data_dir).select(
            *RUN_KEYS, WEIGHT, metrics.binary_loss(label, col("score")).alias("loss")
        ),
        multiclass=_read_labelled_classes(spark, data_dir).select(
            *RUN_KEYS, WEIGHT, metrics.logit_loss(label, col("logits")).alias("loss")
        ),
    )
    return metrics.log_loss(losses_df, [*RUN_KEYS, "task"], weight=WEIGHT)


def _deduplicate_predictions(predictions_df: DataFrame, output: str) -> DataFrame:
    partitioned_df = repartition_by_key(
        predictions_df.select(*RUN_KEYS, KEY, "prediction_id", output), KEY
    )
    return get_latest_records(partitioned_df, [*RUN_KEYS, KEY], "prediction_id").drop(
        "prediction_id"
    )


def _read_latest_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest prediction per multiclass model, epoch and record, then drop invalid logits.

    An invalid prediction still supersedes an earlier one, so only entire runs are filtered out before the shuffle.
    """
    predictions_df = read_predictions(spark, data_dir)
    multiclass_runs_df = (
        predictions_df.where(col("logits").isNotNull()).select(*RUN_KEYS).distinct()
    )
    return _deduplicate_predictions(
        lookup_join(predictions_df, multiclass_runs_df, RUN_KEYS, "inner"), "logits"
    ).where(is_valid_vector(col("logits"), NUM_CLASSES))


def _with_class_predictions(df: DataFrame) -> DataFrame:
    probabilities = transform(
        softmax(col("logits")), lambda probability: F.round(probability, DECIMAL_PLACES)
    )
    return df.withColumns(
        {"probabilities": probabilities, "predicted": argmax(col("logits"))}
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = read_census(spark, data_dir).select(
        KEY, WEIGHT, income_label().alias("label")
    )
    return attach_labels(read_latest_scores(spark, data_dir), labels_df, KEY)


def _read_labelled_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = (
        read_census(spark, data_dir)
        .select(KEY, WEIGHT, marital_label().alias("label"))
        .dropna(subset="label")
    )
    return _with_class_predictions(
        attach_labels(_read_latest_logits(spark, data_dir), labels_df, KEY)
    )


JOBS = [
    binary_threshold_metrics,
    roc_curve,
    model_leaderboard,
    approx_roc_area,
    early_stopping_epochs,
    softmax_predictions,
    confusion_matrix,
    multiclass_auc,
    multiclass_roc_curve,
    weighted_log_loss,
]
