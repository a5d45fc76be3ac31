"""Compute one-step-ahead forecasts per route from a stream of daily counts.

The forecasts use at most the latest ``MAX_LOOKBACK`` values, and a late count can only push older ones out of that
window. Each route's row therefore stores only those values, however long the stream runs. A micro-batch reads and
writes only the rows for the routes it contains.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    element_at,
    flatten,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fitwright import storage
from fitwright.functions.arrays import array_sum, truncate_array
from fitwright.operators.joins import get_latest_records
from fitwright.plans.traffic import DAY, PERIOD, ROUTE, TREND_WIDTH, VALUE, WINDOW_SIZE
from fitwright.sources.keyed import MergeTable
from fitwright.streaming.queries import start

MAX_LOOKBACK = PERIOD + TREND_WIDTH
FORECASTS_SCHEMA = (
    "route_id bigint, last_date date, naive double, moving_average double, seasonal_average double, "
    "recent array<struct<travel_date date, passengers int>>, batch_no bigint"
)


def start_traffic_forecasts(
    counts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into ``forecasts``. Late counts are inserted in date order and duplicates are dropped."""
    forecasts_table = _open_forecasts_table(counts.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(_collect_recent_counts(batch_df)) as updates_df:
            combined_df = (
                forecasts_table.read(only=updates_df)
                .select(*updates_df.columns)
                .unionByName(updates_df)
            )
            forecasts_table.merge(
                str(batch_id),
                _forecast_routes(combined_df).withColumn("batch_no", lit(batch_id)),
            )

    return start(
        counts.where(col(VALUE).isNotNull()).writeStream.foreachBatch(upsert_batch),
        output_dir,
        interval,
    )


def read_traffic_forecasts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each route's ``last_date`` and three forecasts of its next count, each null until there is enough history."""
    return _open_forecasts_table(spark, output_dir).read().drop("recent", "batch_no")


def _open_forecasts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    path = storage.join(output_dir, "forecasts")
    return MergeTable(
        spark,
        path,
        FORECASTS_SCHEMA,
        [ROUTE],
        lambda df: get_latest_records(df, [ROUTE], "batch_no"),
    )


def _collect_recent_counts(batch_df: DataFrame) -> DataFrame:
    """Return one row per route with up to ``MAX_LOOKBACK`` of its latest counts."""
    recency_rank = row_number().over(Window.partitionBy(ROUTE).orderBy(desc(DAY)))
    recent_df = (
        batch_df.distinct()
        .withColumn("age", recency_rank)
        .where(col("age") <= MAX_LOOKBACK)
    )
    return recent_df.groupBy(ROUTE).agg(
        collect_list(struct(DAY, VALUE)).alias("recent")
    )


def _forecast_routes(combined_df: DataFrame) -> DataFrame:
    merged_df = combined_df.groupBy(ROUTE).agg(
        sort_array(flatten(collect_list("recent"))).alias("both")
    )
    distinct_counts = F.filter(
        "both", lambda entry, i: ~entry.eqNullSafe(get("both", i - 1))
    )
    routes_df = merged_df.select(
        ROUTE, truncate_array(distinct_counts, MAX_LOOKBACK).alias("recent")
    )
    values = col(f"recent.{VALUE}")
    num_values = size("recent")
    yearly_change = array_sum(F.slice(values, PERIOD + 1, TREND_WIDTH)) - array_sum(
        F.slice(values, 1, num_values - PERIOD)
    )
    return routes_df.withColumns(
        {
            "last_date": element_at("recent", -1)[DAY],
            "naive": element_at(values, -1).cast("double"),
            "moving_average": when(
                num_values >= WINDOW_SIZE,
                array_sum(F.slice(values, -WINDOW_SIZE, WINDOW_SIZE)) / WINDOW_SIZE,
            ),
            "seasonal_average": when(
                num_values >= PERIOD,
                yearly_change / TREND_WIDTH + element_at(values, -PERIOD),
            ),
        }
    )
