"""Daily power totals per meter from a stream of raw readings.

Corrections can arrive arbitrarily late, so a watermark cannot finalize a day. The history is therefore kept in a
table rather than the state store: each micro-batch is appended to it, and totals are recomputed for the affected
days. A replayed batch only appends duplicates, which are dropped before aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fitwright import storage
from fitwright.functions.numeric import parse_decimal
from fitwright.operators.joins import get_latest_records
from fitwright.plans.power import METER_KEY, DECIMAL_PLACES, with_timestamps
from fitwright.session import run_concurrently
from fitwright.sources.keyed import MergeTable, append_clustered, filter_by_keys
from fitwright.sources.tables import ensure_parallelism
from fitwright.streaming.queries import start

KEY = [METER_KEY, "reading_day"]
HISTORY_SCHEMA = "meter_id bigint, reading_day date, second int, reading_id bigint, active_power double, bucket int"
TOTALS_SCHEMA = "meter_id bigint, reading_day date, readings bigint, missing bigint, active_power double, batch_no bigint"


def start_daily_totals(
    readings: DataFrame,
    output_dir: str,
    interval: str | None = None,
    days_per_period: int = 32,
) -> StreamingQuery:
    """Start a query that upserts daily ``totals`` and writes rows with an invalid date or time to ``quarantine``.

    The history is partitioned by period and clustered by meter and day. Each micro-batch reads only the buckets for
    its own meters and days, and writes only their totals. ``days_per_period`` must not change for an output folder.
    """
    spark = readings.sparkSession
    totals_table = _open_totals_table(spark, output_dir)
    history_path = storage.join(output_dir, "history")
    period = floor(unix_date("reading_day") / days_per_period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = storage.join(output_dir, "quarantine", f"batch_no={batch_id}")
        with storage.cached(
            _parse_readings(ensure_parallelism(batch_df, by="reading_id"))
        ) as parsed_df:
            invalid_df = parsed_df.where(col("raw").isNotNull()).select("raw.*")
            valid_df = (
                parsed_df.where(col("raw").isNull())
                .drop("raw")
                .withColumn("period", period)
            )
            (periods,), *_ = run_concurrently(
                spark,
                valid_df.agg(collect_set("period")).first,
                lambda: append_clustered(valid_df, history_path, KEY, ["period"]),
                lambda: invalid_df.write.parquet(quarantine_path, "overwrite"),
            )
            if periods:
                partition_paths = [
                    storage.join(history_path, f"period={period_id}")
                    for period_id in periods
                ]
                history_df = spark.read.schema(HISTORY_SCHEMA).parquet(*partition_paths)
                updates_df = _aggregate_daily_totals(
                    filter_by_keys(history_df, valid_df.select(*KEY))
                )
                totals_table.merge(
                    str(batch_id), updates_df.withColumn("batch_no", lit(batch_id))
                )

    return start(readings.writeStream.foreachBatch(process_batch), output_dir, interval)


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the count of ``readings``, count of ``missing`` values and total ``active_power`` per meter and day."""
    return _open_totals_table(spark, output_dir).read().drop("batch_no")


def _open_totals_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark,
        storage.join(output_dir, "totals"),
        TOTALS_SCHEMA,
        KEY,
        _get_latest_totals,
    )


def _parse_readings(batch_df: DataFrame) -> DataFrame:
    """Parse the columns needed for the totals. Only rows with an invalid timestamp keep their fields in ``raw``."""
    raw = when(col("status") != "ok", struct(*batch_df.columns, "status")).alias("raw")
    power = parse_decimal(col("active_power")).alias("active_power")
    return with_timestamps(batch_df).select(
        METER_KEY, col("day").alias("reading_day"), "second", "reading_id", power, raw
    )


def _aggregate_daily_totals(history_df: DataFrame) -> DataFrame:
    latest_df = get_latest_records(history_df, [*KEY, "second"], "reading_id")
    return latest_df.groupBy(*KEY).agg(
        count("*").alias("readings"),
        count_if(col("active_power").isNull()).alias("missing"),
        F.round(zeroifnull(F.sum("active_power")), DECIMAL_PLACES).alias(
            "active_power"
        ),
    )


def _get_latest_totals(days: DataFrame) -> DataFrame:
    return get_latest_records(days, KEY, "batch_no")
