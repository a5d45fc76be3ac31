"""Card payment jobs: dataset splitting, batching, feature preparation and fraud detection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitwright.functions.draws import DEFAULT_SEED, random_bits
from fitwright.functions.numeric import log_offset
from fitwright.models.bundle import ModelBundle
from fitwright.models.histogram.boosting import fit_boosted_trees
from fitwright.models.histogram.cross_validation import cross_validate_boosting
from fitwright.models.histogram.growth import HistogramBoostingSettings
from fitwright.models.histogram.objectives import LogLoss
from fitwright.models.network import Architecture, Network
from fitwright.models.training import Training, fit_network
from fitwright.operators import splits
from fitwright.operators.prepare import filter_population
from fitwright.operators.roles import FeatureSpec
from fitwright.operators.scaling import Scaler
from fitwright.operators.tabular import TabularEncoder
from fitwright.plans.reports import (
    to_binary_predictions,
    compute_binary_metrics,
    filter_splits,
)
from fitwright.sources.tables import JobOutput, read_table
from fitwright.storage import checkpoint

KEY = "payment_id"
ANONYMIZED_COLUMNS = [f"v{number}" for number in range(1, 29)]
INPUT_COLUMNS = [*ANONYMIZED_COLUMNS, "log_amount"]
SCHEMA = f"payment_id bigint, elapsed_s int, {' double, '.join(ANONYMIZED_COLUMNS)} double, amount double, is_fraud int"
# Clip standardized inputs to this many standard deviations so that an outlier cannot dominate a score.
CLIP_LIMIT = 5.0

TRAINING = Training(
    epochs=100,
    learning_rate=0.01,
    weight_decay=0.001,
    patience=10,
    monitor="valid_pr_area",
)
BOOSTING = HistogramBoostingSettings(
    rounds=100,
    learning_rate=0.2,
    depth=2,
    leaves=None,
    penalty=5.0,
    bins=64,
    patience=10,
)
CV_BOOSTING = replace(BOOSTING, rounds=60, learning_rate=0.3, patience=5)


def with_log_amount(payments: DataFrame) -> DataFrame:
    """Add ``log_amount``, since raw amounts span too many orders of magnitude to use directly."""
    return payments.withColumn("log_amount", log_offset(col("amount")))


def get_labelled_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a known label, deduplicated by payment ID and with ``log_amount`` added."""
    return with_log_amount(
        filter_population(payments, [KEY], "is_fraud", [0, 1]).dropDuplicates([KEY])
    )


def exact_size_splits(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign payments to exact-size random splits under four layouts, using one shared search for the boundaries."""
    return splits.assign_splits(
        _read_payment_ids(spark, data_dir),
        random_bits(KEY, seed=seed),
        two_way=splits.two_way_layout(0.25),
        three_way=splits.three_way_layout(0.2),
        holdout=splits.holdout_layout(0.2),
        fold=splits.folds(3),
    )


def epoch_shuffle_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 2048
) -> DataFrame:
    """Reshuffle the payments for each epoch and assign them to batches, keeping the final partial batch."""
    batches = splits.shuffle_batches(
        _read_payment_ids(spark, data_dir), KEY, batch_size, epochs
    )
    return batches.select("epoch_no", KEY, "position", "batch_no", "batch_size")


def fraud_feature_prep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the payments 64/16/20 and write features standardized with training statistics and then clipped."""
    output = JobOutput(spark, "fraud_feature_prep", output_dir)
    return output.write(
        "features", _build_features(spark, data_dir, output), partition_by=["split"]
    )


def fraud_detector_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = TRAINING,
) -> DataFrame:
    """Train a network to detect the rare fraud class, with early stopping on PR AUC, and score every split."""
    output = JobOutput(spark, "fraud_detector_training", output_dir)
    examples = _build_features(spark, data_dir, output).withColumnRenamed(
        "is_fraud", "label"
    )
    run = fit_network(
        examples,
        KEY,
        Network.initial(Architecture(len(INPUT_COLUMNS), (16,), 2)),
        training,
    )
    run.best.save(spark, output.path("model"))
    scored = to_binary_predictions(run.best.predict(examples), KEY, "split", "label")
    predictions = output.write(
        "predictions", scored.withColumnRenamed("label", "is_fraud")
    )
    valid_predictions = filter_splits(predictions, "valid").withColumnRenamed(
        "is_fraud", "label"
    )
    output.report(
        epochs=run.history,
        best_epoch=run.best_epoch,
        valid=compute_binary_metrics(valid_predictions),
    )
    return predictions


def fraud_boosted_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: HistogramBoostingSettings = BOOSTING,
) -> DataFrame:
    """Train boosted trees with early stopping on validation loss, save the best round's model and score every split.

    Validation rows also include their score after each round, so the full loss history can be recomputed.
    """
    output = JobOutput(spark, "fraud_boosted_early_stopping", output_dir)
    examples = _build_features(spark, data_dir, output).withColumn(
        "label", col("is_fraud")
    )
    run = fit_boosted_trees(examples, KEY, len(INPUT_COLUMNS), LogLoss(), boosting)
    run.best.save(spark, output.path("model"))
    scored = to_binary_predictions(
        run.best.predict(examples), KEY, "split", "is_fraud", "features"
    ).withColumns(
        {
            "round_scores": run.model.staged(
                when(col("split") == "valid", col("features"))
            ),
            "last_round": lit(len(run.history)),
            "best_round": lit(run.best_round),
            "best_loss": lit(run.history[run.best_round - 1]["watched_loss"]).cast(
                "double"
            ),
        }
    )
    predictions = output.write("predictions", scored.drop("features"))
    test_predictions = filter_splits(predictions, "test").withColumnRenamed(
        "is_fraud", "label"
    )
    output.report(
        rounds=run.history,
        best_round=run.best_round,
        test=compute_binary_metrics(test_predictions),
    )
    return predictions


def fraud_boosted_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (1, 2, 3),
    folds: int = 3,
    boosting: HistogramBoostingSettings = CV_BOOSTING,
) -> DataFrame:
    """Tune the depth and number of boosted trees by cross-validation, and return an out-of-fold score per payment.

    A 20% test set is held out as fold -1 and scored by the saved ``bundle``, which is trained on all other folds.
    Trees need no feature scaling, so nothing is fitted outside the folds and the bundle accepts raw payments.
    """
    output = JobOutput(spark, "fraud_boosted_cross_validation", output_dir)
    encoder = TabularEncoder(
        FeatureSpec(dict.fromkeys([*ANONYMIZED_COLUMNS, "amount"], "numeric")),
        zero_fill=False,
    )
    payments = encoder.transform(
        get_labelled_payments(read_table(spark, data_dir, "card_payments"))
    )
    examples = checkpoint(
        payments.select(KEY, "features", col("is_fraud").alias("label"))
    )
    cv_examples = splits.assign_kfold(examples, KEY, folds, test_share=0.2)
    candidates = {f"depth_{depth}": replace(boosting, depth=depth) for depth in depths}
    runs = cross_validate_boosting(
        cv_examples, KEY, len(encoder.spec.features), LogLoss(), candidates, folds
    )
    best_name, best_run = next(iter(runs.items()))
    ModelBundle("card_fraud", best_run.best, encoder, [KEY], "boosted_trees").save(
        spark, output.path("bundle")
    )

    best_summary = {
        "depth": candidates[best_name].depth,
        "best_round": best_run.best_round,
        "cv_loss": best_run.best_loss,
    }
    scored = to_binary_predictions(
        best_run.held_out(cv_examples), KEY, "fold", "label"
    ).withColumnRenamed("label", "is_fraud")
    predictions = output.write(
        "predictions",
        scored.withColumns({name: lit(value) for name, value in best_summary.items()}),
    )
    test_predictions = predictions.where(
        col("fold") == splits.TEST_FOLD
    ).withColumnRenamed("is_fraud", "label")
    output.report(
        rounds={name: run.history for name, run in runs.items()},
        winner=best_summary,
        test=compute_binary_metrics(test_predictions),
    )
    return predictions


def _read_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        read_table(spark, data_dir, "card_payments").select(KEY).distinct()
    )


def _build_features(spark: SparkSession, data_dir: str, output: JobOutput) -> DataFrame:
    payments = get_labelled_payments(read_table(spark, data_dir, "card_payments"))
    examples = splits.three_way_split(
        checkpoint(payments.select(KEY, "is_fraud", *INPUT_COLUMNS)), KEY, 0.2
    )
    scaler = Scaler.fit(filter_splits(examples, "train"), INPUT_COLUMNS)
    scaler.save(spark, output.path("scaler.json"))
    return examples.select(
        KEY, "split", "is_fraud", scaler.vector(CLIP_LIMIT).alias("features")
    )


JOBS = [
    exact_size_splits,
    epoch_shuffle_batches,
    fraud_feature_prep,
    fraud_detector_training,
    fraud_boosted_early_stopping,
    fraud_boosted_cross_validation,
]
