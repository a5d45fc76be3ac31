"""Daily confusion matrix counts for live models, aggregated from the prediction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when
from pyspark.sql.streaming import StreamingQuery

from fitwright import storage
from fitwright.operators.metrics import confusion_counts, predicted_class
from fitwright.plans.census import KEY, income_label
from fitwright.plans.evaluation import has_valid_score, is_final_model
from fitwright.sources.keyed import MergeTable
from fitwright.streaming.queries import deduplicate_stream, start

MODEL_DAY_KEY = ["model_name", "scored_day"]
COUNT_COLUMNS = ["predictions", "unlabelled", "tp", "fp", "tn", "fn"]
COUNTS_SCHEMA = ", ".join(
    [
        "model_name string, scored_day date, score_sum double",
        *[f"{name} bigint" for name in COUNT_COLUMNS],
    ]
)


def start_model_monitor(
    predictions: DataFrame,
    records: DataFrame,
    output_dir: str,
    interval: str | None = None,
    memory: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates new predictions into ``counts`` by model and scoring day, including late data.

    Labels from the census ``records`` are stored on the first start; use :func:`add_labels` to add more. Each
    micro-batch reads only the label buckets for its own records. The table tracks merged batch IDs, so a batch
    replayed after a restart is not counted twice.
    """
    spark = predictions.sparkSession
    counts_table = _open_counts_table(spark, output_dir)
    add_labels(records, output_dir, "initial")
    valid_df = predictions.where(is_final_model() & has_valid_score()).withColumn(
        "scored_day", to_date("scored_at")
    )
    deduped_df = deduplicate_stream(
        valid_df.select("prediction_id", *MODEL_DAY_KEY, KEY, "score"),
        "prediction_id",
        memory,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has_merged(str(batch_id)):
            # The state store commits a batch's keys only once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            agg_df = storage.checkpoint(_aggregate_by_record(batch_df))
            counts_table.merge(
                str(batch_id),
                _count(agg_df, _open_labels_table(spark, output_dir).read(only=agg_df)),
            )

    return start(
        deduped_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def add_labels(records: DataFrame, output_dir: str, batch_id: str) -> None:
    """Merge the labels of new records, once per ``batch_id``. They apply only to predictions that arrive afterwards."""
    _open_labels_table(records.sparkSession, output_dir).merge(
        batch_id, records.select(KEY, income_label().alias("label"))
    )


def read_model_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return total and unlabelled prediction counts, confusion matrix counts and mean score per model and day."""
    mean = col("score_sum") / col("predictions")
    return (
        _open_counts_table(spark, output_dir)
        .read()
        .select(*MODEL_DAY_KEY, *COUNT_COLUMNS, mean.alias("mean_score"))
    )


def _open_counts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*MODEL_DAY_KEY).agg(
            *[F.sum(name).alias(name) for name in ["score_sum", *COUNT_COLUMNS]]
        )

    return MergeTable(
        spark,
        storage.join(output_dir, "counts"),
        COUNTS_SCHEMA,
        MODEL_DAY_KEY,
        sum_counts,
    )


def _open_labels_table(spark: SparkSession, output_dir: str) -> MergeTable:
    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(KEY).agg(F.max("label").alias("label"))

    return MergeTable(
        spark,
        storage.join(output_dir, "labels"),
        "record_id bigint, label int",
        [KEY],
        deduplicate,
    )


def _aggregate_by_record(batch_df: DataFrame) -> DataFrame:
    """Pre-aggregate repeated predictions for the same record before the label join."""
    return batch_df.groupBy(
        *MODEL_DAY_KEY, KEY, predicted_class(col("score")).alias("predicted")
    ).agg(count("*").alias("times"), F.sum("score").alias("score_sum"))


def _count(record_counts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    weight, label = col("times"), col("label")
    return (
        record_counts_df.join(labels_df, KEY, "left")
        .groupBy(*MODEL_DAY_KEY)
        .agg(
            F.sum("score_sum").alias("score_sum"),
            F.sum(weight).alias("predictions"),
            F.sum(when(label.isNull(), weight).otherwise(0)).alias("unlabelled"),
            *confusion_counts(
                col("predicted") == 1, weight * label, weight * (1 - label)
            ),
        )
    )
