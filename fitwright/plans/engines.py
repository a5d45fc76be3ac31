"""Fault detection from engine sensor signals.

The boosted trees use the raw readings. A recording can start at any phase of the engine cycle, and a dense network
is not shift-invariant, so the network uses the signal's amplitude spectrum instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitwright.functions.signals import log_spectrum
from fitwright.models.network import Architecture, Network
from fitwright.models.training import CheckpointStore, Training, fit_network
from fitwright.models.trees import BoostingSettings, fit_boosted_classifier
from fitwright.operators.prepare import binary_label
from fitwright.plans.example_lines import (
    ENGINE_LINE_FORMAT,
    KEY,
    read_examples,
    with_validation_split,
)
from fitwright.plans.reports import (
    to_binary_predictions,
    compute_binary_metrics,
    filter_splits,
)
from fitwright.sources.tables import JobOutput
from fitwright.storage import checkpoint

NORMAL_LABEL = 1
NUM_FREQUENCY_BINS = ENGINE_LINE_FORMAT.width // 2 + 1

BOOSTING = BoostingSettings(trees=12, depth=3, min_leaf_rows=5, feature_share=0.3)
TRAINING = Training(
    epochs=10, learning_rate=0.002, decay=0.9, weight_decay=0.001, batch_size=32
)


def engine_fault_boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BOOSTING,
) -> DataFrame:
    """Train a boosted-tree fault classifier on the training file and score the test file."""
    output = JobOutput(spark, "engine_fault_boosted_classifier", output_dir)
    signals_df = _read_signals(spark, data_dir, output)
    model = fit_boosted_classifier(
        filter_splits(signals_df, "train"), KEY, boosting=boosting
    )
    predictions_df = output.write(
        "predictions",
        to_binary_predictions(
            model.predict(filter_splits(signals_df, "test")), KEY, "label"
        ),
    )
    output.report(test=compute_binary_metrics(predictions_df))
    return predictions_df


def engine_fault_best_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: Training = TRAINING,
) -> DataFrame:
    """Train a network, checkpoint it whenever validation loss improves, and score with the best checkpoint."""
    output = JobOutput(spark, "engine_fault_best_checkpoint", output_dir)
    signals_df = with_validation_split(
        _read_signals(spark, data_dir, output), 0.8, "train", "valid"
    )
    spectra_df = checkpoint(
        signals_df.withColumn("features", log_spectrum(col("features")))
    )
    checkpoints = CheckpointStore(spark, output.path("checkpoints"))
    initial_network = Network.initial(Architecture(NUM_FREQUENCY_BINS, (64,), 2))
    run = fit_network(
        spectra_df, KEY, initial_network, training, checkpoints.keep_if_best
    )
    best_network, best_metrics = checkpoints.load_best()
    scored_df = to_binary_predictions(
        best_network.predict(filter_splits(spectra_df, "valid", "test")),
        KEY,
        "split",
        "label",
    )
    checkpoint_columns = {
        "best_epoch": lit(best_metrics["epoch"]),
        "best_loss": lit(best_metrics["valid_loss"]).cast("double"),
    }
    predictions_df = output.write(
        "predictions", scored_df.drop("predicted").withColumns(checkpoint_columns)
    )
    output.report(
        epochs=run.history,
        test=compute_binary_metrics(filter_splits(predictions_df, "test")),
    )
    return predictions_df


def _read_signals(spark: SparkSession, data_dir: str, output: JobOutput) -> DataFrame:
    return read_examples(spark, data_dir, ENGINE_LINE_FORMAT, output).withColumn(
        "label", binary_label(col("label"), NORMAL_LABEL)
    )


JOBS = [engine_fault_boosted_classifier, engine_fault_best_checkpoint]
