"""Streaming fraud scoring for card payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitwright import storage
from fitwright.models.kinds import Model
from fitwright.operators.scaling import Scaler
from fitwright.plans.payments import (
    CLIP_LIMIT,
    KEY,
    get_labelled_payments,
    with_log_amount,
)
from fitwright.plans.reports import to_binary_predictions
from fitwright.streaming.queries import deduplicate_stream, start

SCORES_SCHEMA = "payment_id bigint, score double, alert int"


def fit_scaler_if_absent(
    history_df: DataFrame, input_cols: Sequence[str], output_dir: str
) -> None:
    """Fit a feature scaler on historical labelled payments and save it, unless one already exists."""
    spark = history_df.sparkSession
    path = storage.join(output_dir, "scaler.json")
    if not storage.exists(spark, path):
        Scaler.fit(get_labelled_payments(history_df), input_cols).save(spark, path)


def start_payment_scoring(
    payments: DataFrame,
    model: Model,
    output_dir: str,
    interval: str | None = None,
    memory: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each payment's score and alert to ``scores`` exactly once, using the saved scaler.

    Payments are scored before deduplication, so only three narrow columns are shuffled.
    """
    scaler = Scaler.load(payments.sparkSession, storage.join(output_dir, "scaler.json"))
    outputs_df = model.predict(
        with_log_amount(payments).withColumn("features", scaler.vector(CLIP_LIMIT))
    )
    scores_df = deduplicate_stream(
        to_binary_predictions(outputs_df, KEY).withColumnRenamed("predicted", "alert"),
        KEY,
        memory,
    )
    return start(
        scores_df.writeStream.format("parquet").option(
            "path", storage.join(output_dir, "scores")
        ),
        output_dir,
        interval,
    )


def read_payment_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores from all committed micro-batches."""
    return spark.read.schema(SCORES_SCHEMA).parquet(storage.join(output_dir, "scores"))
