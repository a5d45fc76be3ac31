"""Exact evaluation metrics, grouped by ``by`` columns such as model and epoch.

The operators share column names: ``label`` is the true class, ``score`` the probability of class 1,
``probabilities`` one value per class and ``predicted`` the predicted class. Rows are aggregated to counts per
distinct score before sorting, so ties add no cost and no group has to fit in a single task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from fitwright.functions.arrays import log_softmax_at
from fitwright.functions.numeric import clip, floor_div, huber, usable_weight
from fitwright.operators.ranking import rank_descending, running_totals

# Probabilities are clipped to [EPSILON, 1 - EPSILON] so that a confidently wrong prediction has a finite loss.
EPSILON = 1e-7


def predicted_class(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0."""
    return (score > threshold).cast("int")


def cross_entropy_loss(true_class_probability: Column) -> Column:
    """Compute the per-row cross-entropy from the predicted probability of the true class."""
    return -log(clip(true_class_probability, EPSILON, 1 - EPSILON))


def binary_loss(label: Column, score: Column) -> Column:
    """Compute the per-row binary cross-entropy."""
    return cross_entropy_loss(when(label == 1, score).otherwise(1 - score))


def logit_loss(label: Column, logits: Column) -> Column:
    """Compute the per-row multiclass cross-entropy from logits, without clipping."""
    return 0.0 - log_softmax_at(logits, label)


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of rows whose predicted class equals the label."""
    return avg((col("label") == col("predicted")).cast("int"))


def log_loss(
    df: DataFrame, by: Sequence[str] = (), loss: str = "loss", weight: str | None = None
) -> DataFrame:
    """Average a per-row loss as ``log_loss``. If a weight column is given, also compute ``weighted_loss``."""
    agg_exprs = [count("*").alias("examples"), avg(loss).alias("log_loss")]
    if weight:
        valid_weight = usable_weight(col(weight))
        agg_exprs.append(
            try_divide(F.sum(valid_weight * col(loss)), F.sum(valid_weight)).alias(
                "weighted_loss"
            )
        )
    return df.groupBy(*by).agg(*agg_exprs)


def confusion_counts(
    predicted_positive: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates from per-row positive and negative counts."""
    cells = {
        "tp": (predicted_positive, positives),
        "fp": (predicted_positive, negatives),
        "tn": (~predicted_positive, negatives),
        "fn": (~predicted_positive, positives),
    }
    return [zeroifnull(F.sum(when(*cell))).alias(name) for name, cell in cells.items()]


def compute_binary_metrics(
    df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion counts, accuracy, precision and recall. A zero denominator yields 0."""
    counts = confusion_counts(col("score") > threshold, col("label"), 1 - col("label"))
    return _with_rates(df.groupBy(*by).agg(*counts))


def confusion_matrix(
    df: DataFrame, num_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``examples`` per ``actual`` and ``predicted`` class, including empty cells, and add ``accuracy``."""
    cell_counts_df = df.groupBy(*by, "label", "predicted").count()
    cell_entry = struct(col("label") * num_classes + col("predicted"), "count")
    correct_count = when(col("label") == col("predicted"), col("count")).otherwise(0)
    grouped_df = cell_counts_df.groupBy(*by).agg(
        map_from_entries(collect_list(cell_entry)).alias("cells"),
        try_divide(F.sum(correct_count), F.sum("count")).alias("accuracy"),
    )
    cell_index = col("cell")
    return grouped_df.withColumn(
        "cell", explode(sequence(lit(0), lit(num_classes**2 - 1)))
    ).select(
        *by,
        floor_div(cell_index, num_classes).cast("int").alias("actual"),
        (cell_index % num_classes).alias("predicted"),
        zeroifnull(try_element_at("cells", cell_index)).alias("examples"),
        "accuracy",
    )


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as a ``threshold``."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return _compute_threshold_counts(df, by).select(
        *by,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "total_positives").alias("tpr"),
        try_divide(fp, "total_negatives").alias("fpr"),
        (tp / (tp + fp)).alias("precision"),
    )


def compute_binary_summary(
    df: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Extend :func:`compute_binary_metrics` with ``examples``, ``log_loss``, ``auc``, ``gini``, ``average_precision``.

    Tied scores count half toward ROC AUC. An area-under-curve metric is null if a class it requires is absent.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    loss = positives * cross_entropy_loss(score) + negatives * cross_entropy_loss(
        1 - score
    )
    metrics_df = (
        _compute_threshold_counts(df, by)
        .groupBy(*by)
        .agg(
            F.sum(positives + negatives).alias("examples"),
            *confusion_counts(score > threshold, positives, negatives),
            try_divide(F.sum(loss), F.sum(positives + negatives)).alias("log_loss"),
            _roc_auc().alias("auc"),
            (2 * _roc_auc() - 1).alias("gini"),
            _pr_auc().alias("average_precision"),
        )
    )
    return _with_rates(metrics_df)


def average_precision(df: DataFrame) -> float | None:
    """Return the exact area under the precision-recall curve over all rows, or None if there are no positives."""
    return _compute_threshold_counts(df, ()).agg(_pr_auc()).collect()[0][0]


def compute_binned_roc_auc(
    df: DataFrame, by: Sequence[str] = (), num_thresholds: int = 200
) -> DataFrame:
    """Count ``positives`` and ``negatives`` and approximate ``auc`` from evenly spaced thresholds in 0..1.

    Aggregates to at most ``num_thresholds`` rows per group, which avoids sorting the raw scores.
    """
    bins_df = _count_classes_by_score(
        df.withColumn("score", ceil(col("score") * (num_thresholds - 1))), by
    )
    window = Window.partitionBy(*by).orderBy(desc("score"))
    return (
        bins_df.withColumn("running_positives", F.sum("positives").over(window))
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _roc_auc().alias("auc"),
        )
    )


def versus_rest(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode each multiclass prediction into a one-vs-rest binary prediction per ``class_no``."""
    per_class_df = df.select(
        *by, "label", posexplode("probabilities").alias("class_no", "score")
    )
    return per_class_df.withColumn(
        "label", (col("label") == col("class_no")).cast("int")
    )


def compute_multiclass_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest ``auc`` and ``gini`` per ``class_no``, plus each group's macro average, ``mean_auc``."""
    summary_df = compute_binary_summary(versus_rest(df, by), [*by, "class_no"])
    positives = (col("tp") + col("fn")).alias("positives")
    mean_auc = avg("auc").over(Window.partitionBy(*by)).alias("mean_auc")
    return summary_df.select(*by, "class_no", positives, "auc", "gini", mean_auc)


def compare_models(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the main :func:`compute_binary_summary` metrics per model, with a ``rank`` by AUC to nine decimals."""
    summary_df = compute_binary_summary(df, by).select(
        *by, "examples", "accuracy", "auc", "gini", "average_precision"
    )
    ranked_df = rank_descending(
        summary_df.withColumn("_auc", F.round("auc", 9)), "_auc"
    )
    return ranked_df.withColumn("rank", col("rank").cast("int")).drop("_auc", "size")


def compute_regression_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    actual: str = "actual",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the row count ``points`` and the row-averaged ``mae``, ``mse``, ``rmse``, ``r2`` and ``huber``.

    ``r2`` is null if the actual values are constant.
    """
    error = col(prediction) - col(actual)
    mse = avg(error * error)
    return (
        df.where(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("points"),
            avg(F.abs(error)).alias("mae"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            when(
                F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))
            ).alias("r2"),
            avg(huber(error)).alias("huber"),
        )
    )


def compute_horizon_rmse(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``points`` and the ``rmse`` of ``forecast`` against ``actual`` per ``horizon``.

    Horizon 0 pools the squared errors of all horizons; it is not the mean of their RMSEs.
    """
    exploded_df = df.withColumn("horizon", explode(array(lit(0), col("horizon"))))
    metrics_df = compute_regression_metrics(
        exploded_df, [*by, "horizon"], prediction="forecast"
    )
    return metrics_df.select(*by, "horizon", "points", "rmse")


def find_early_stopping_epochs(
    history: DataFrame,
    by: Sequence[str],
    epoch: str,
    metric: str,
    patience: int = 5,
    mode: Literal["min", "max"] = "min",
) -> DataFrame:
    """Find each run's ``stop_epoch`` and ``stopped_early``, and its ``best_epoch`` and ``best_<metric>`` up to then.

    ``history`` has one row per run and epoch. A run stops after ``patience`` epochs without strict improvement.
    """
    cost = col(metric) if mode == "min" else -col(metric)
    run_window = Window.partitionBy(*by).orderBy(epoch)
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    is_improvement = coalesce(cost < F.min(cost).over(preceding_window), lit(True))
    steps_df = history.withColumns(
        {"step": row_number().over(run_window), "improves": is_improvement}
    )
    improving_step = when(col("improves"), col("step"))
    wait_df = steps_df.withColumn(
        "waited", col("step") - F.max(improving_step).over(run_window)
    )
    max_wait_df = wait_df.withColumn(
        "longest_wait", zeroifnull(F.max("waited").over(preceding_window))
    )
    return (
        max_wait_df.where(col("longest_wait") < patience)
        .groupBy(*by)
        .agg(
            F.max(epoch).alias("stop_epoch"),
            (F.max("waited") >= patience).alias("stopped_early"),
            max_by(epoch, improving_step).alias("best_epoch"),
            max_by(metric, improving_step).alias(f"best_{metric}"),
        )
    )


def _with_rates(counts_df: DataFrame) -> DataFrame:
    tp, fp, tn, fn = map(col, ["tp", "fp", "tn", "fn"])
    ratios = {
        "accuracy": (tp + tn, tp + fp + tn + fn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
    }
    return counts_df.withColumns(
        {name: zeroifnull(try_divide(*ratio)) for name, ratio in ratios.items()}
    )


def _count_classes_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _compute_threshold_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return running_totals(
        _count_classes_by_score(df.dropna(subset="score"), by),
        "score",
        ["positives", "negatives"],
        by,
    )


def _pr_auc() -> Column:
    precision = col("running_positives") / (
        col("running_positives") + col("running_negatives")
    )
    return try_divide(F.sum(col("positives") * precision), F.sum("positives"))


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = col("negatives") * (
        col("running_positives") - col("positives") / 2
    )
    return try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )
