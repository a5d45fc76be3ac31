"""Jobs for daily passenger counts per air route: training windows, forecasts and backtests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from fitwright.functions.draws import random_bits
from fitwright.models.forecaster import Forecaster
from fitwright.models.kinds import Model
from fitwright.models.linear import fit_huber, compute_moments
from fitwright.models.network import Architecture, Network
from fitwright.models.training import Training, fit_network
from fitwright.operators.forecasts import (
    SEASONAL_METHODS,
    unpivot_forecasts,
    add_seasonal_forecasts,
)
from fitwright.operators.metrics import compute_regression_metrics
from fitwright.operators.scaling import GroupScaler
from fitwright.operators.series import (
    Series,
    choose_chunk_rows,
    head_size,
    build_lookback_windows,
    build_seq2seq_windows,
    split_in_time,
    split_series,
)
from fitwright.plans.reports import filter_splits
from fitwright.sources.tables import JobOutput, read_table
from fitwright.storage import checkpoint

ROUTE = "route_id"
DAY = "travel_date"
VALUE = "passengers"
SCHEMA = "route_id bigint, travel_date date, passengers int"

# Training rows per route (later rows are for validation), and the lookback length for models and moving averages.
TRAIN_SIZE = 1000
WINDOW_SIZE = 30
# Seasonal period in days, and the number of year-over-year differences averaged in a seasonal forecast.
PERIOD, TREND_WIDTH = 365, 50
MONTHLY_TRAIN_FRACTION = 0.67

TRAINING = Training(epochs=8, learning_rate=0.005, decay=0.85)


def traffic_seasonal_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year difference and four one-step-ahead forecasts for each daily count."""
    forecasts = _compute_forecasts(spark, data_dir)
    return forecasts.select(
        ROUTE, DAY, col(VALUE).alias("actual"), "seasonal_diff", *SEASONAL_METHODS
    )


def traffic_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the four one-step-ahead forecast methods on each route's validation split."""
    forecasts = _compute_forecasts(spark, data_dir).where(col("position") >= TRAIN_SIZE)
    return compute_regression_metrics(
        unpivot_forecasts(forecasts, [ROUTE, VALUE], SEASONAL_METHODS),
        [ROUTE, "method"],
        VALUE,
        "forecast",
    )


def traffic_lookback_windows(
    spark: SparkSession, data_dir: str, width: int = WINDOW_SIZE
) -> DataFrame:
    """Pair each count with the preceding ``width`` counts. Windows never cross the train/validation boundary."""
    windows = build_lookback_windows(
        split_series(_read_daily_series(spark, data_dir), TRAIN_SIZE), VALUE, width
    )
    return windows.select(ROUTE, DAY, "split", "inputs", col(VALUE).alias("target"))


def traffic_seq2seq_windows(
    spark: SparkSession, data_dir: str, width: int = WINDOW_SIZE
) -> DataFrame:
    """Build non-overlapping windows per route and split, with the inputs shifted one step ahead as targets."""
    windows = build_seq2seq_windows(
        split_series(_read_daily_series(spark, data_dir), TRAIN_SIZE), VALUE, width
    )
    return windows.select(
        ROUTE,
        "split",
        col("window_no").cast("int"),
        col(DAY).alias("start_date"),
        "inputs",
        "targets",
    )


def traffic_huber_autoregression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = WINDOW_SIZE,
) -> DataFrame:
    """Fit a global Huber autoregression with per-route scaling and validate its one-step-ahead forecasts."""
    output = JobOutput(spark, "traffic_huber_autoregression", output_dir)
    daily_series = _read_daily_series(spark, data_dir)
    return _train_autoregressive_model(
        daily_series, width, output, lambda train_df: fit_huber(train_df, None, width)
    )


def traffic_dense_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = WINDOW_SIZE,
    training: Training = TRAINING,
) -> DataFrame:
    """Fit a small global dense network with per-route scaling and validate its one-step-ahead forecasts."""
    output = JobOutput(spark, "traffic_dense_forecast", output_dir)
    daily_series = _read_daily_series(spark, data_dir)
    initial_network = Network.initial(
        Architecture(width, (10, 10), 1, classifier=False)
    )
    return _train_autoregressive_model(
        daily_series,
        width,
        output,
        lambda train_df: fit_network(
            train_df, "example", initial_network, training
        ).best,
    )


def traffic_monthly_minmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale monthly totals by each route's training range (saved as ``ranges``), then invert the scaling."""
    output = JobOutput(spark, "traffic_monthly_minmax", output_dir)
    monthly_df, scaler = _scale_monthly_series(spark, data_dir, min_training_months=1)
    output.write("ranges", scaler.figures)
    restored = (
        F.round(scaler.restored(VALUE, col("scaled"))).cast("long").alias("restored")
    )
    return monthly_df.select(ROUTE, "month_start", "split", VALUE, "scaled", restored)


def traffic_monthly_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a lag-1 regression on scaled monthly totals and forecast unscaled passenger counts for the test split."""
    output = JobOutput(spark, "traffic_monthly_forecast", output_dir)
    monthly_df, scaler = _scale_monthly_series(spark, data_dir, min_training_months=2)
    windows = build_lookback_windows(
        Series.of(monthly_df, [ROUTE, "split"], "month_start"), "scaled", 1
    )
    examples = windows.withColumnsRenamed({"inputs": "features", "scaled": "label"})
    model = compute_moments(filter_splits(examples, "train"), 1).solve()
    Forecaster(model, scaler, VALUE, lookback=1).save(spark, output.path("forecaster"))
    predictions = model.predict(filter_splits(examples, "test"))
    forecast = scaler.restored(VALUE, col("output")[0]).alias("forecast")
    forecasts = output.write(
        "forecasts",
        predictions.select(ROUTE, "month_start", col(VALUE).alias("actual"), forecast),
    )
    output.report(test=compute_regression_metrics(forecasts, prediction="forecast"))
    return forecasts


def _clean_counts(traffic_df: DataFrame) -> DataFrame:
    return traffic_df.where(col(VALUE).isNotNull()).select(ROUTE, DAY, VALUE).distinct()


def _read_daily_series(spark: SparkSession, data_dir: str) -> Series:
    traffic_df = read_table(spark, data_dir, "route_traffic")
    return Series.of(
        _clean_counts(traffic_df), [ROUTE], DAY, choose_chunk_rows(traffic_df, DAY)
    )


def _compute_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_seasonal_forecasts(
        _read_daily_series(spark, data_dir), VALUE, PERIOD, WINDOW_SIZE, TREND_WIDTH
    ).rows


def _train_autoregressive_model(
    daily_series: Series,
    width: int,
    output: JobOutput,
    fit_model: Callable[[DataFrame], Model],
) -> DataFrame:
    """Fit a model on ``width`` lags of the standardized counts, save it as ``forecaster`` and validate it.

    The windows are ``width`` times the size of the series, so they are built lazily per split instead of materialized.
    """
    series_by_split = split_series(
        daily_series.with_rows(
            daily_series.rows.where(col("length") > TRAIN_SIZE + width)
        ),
        TRAIN_SIZE,
    )
    split_df = checkpoint(series_by_split.rows)
    scaler = GroupScaler.fit(filter_splits(split_df, "train"), [ROUTE], [VALUE])
    scaled_df = scaler.attach(split_df).withColumns(
        {"label": scaler.scaled(VALUE), "example": random_bits(ROUTE, DAY)}
    )
    windows = build_lookback_windows(
        series_by_split.with_rows(scaled_df), "label", width
    )
    examples = windows.withColumnRenamed("inputs", "features")
    model = fit_model(filter_splits(examples, "train"))
    Forecaster(model, scaler, VALUE, lookback=width).save(
        output.spark, output.path("forecaster")
    )
    predictions = model.predict(filter_splits(examples, "valid"))
    forecast = scaler.restored(VALUE, col("output")[0]).alias("forecast")
    forecasts = output.write(
        "forecasts",
        predictions.select(ROUTE, DAY, col(VALUE).alias("actual"), forecast),
    )
    output.report(valid=compute_regression_metrics(forecasts, prediction="forecast"))
    return forecasts


def _scale_monthly_series(
    spark: SparkSession, data_dir: str, min_training_months: int
) -> tuple[DataFrame, GroupScaler]:
    daily_df = _clean_counts(read_table(spark, data_dir, "route_traffic"))
    by_month = daily_df.groupBy(ROUTE, trunc(DAY, "month").alias("month_start"))
    monthly_df = Series.of(
        by_month.agg(F.sum(VALUE).alias(VALUE)), [ROUTE], "month_start"
    ).rows
    train_size = head_size(col("length"), MONTHLY_TRAIN_FRACTION)
    split_df = checkpoint(
        monthly_df.where(train_size >= min_training_months).withColumn(
            "split", split_in_time(train_size, rest="test")
        )
    )
    scaler = GroupScaler.fit(
        filter_splits(split_df, "train"), [ROUTE], [VALUE], method="minmax"
    )
    return scaler.attach(split_df).withColumn("scaled", scaler.scaled(VALUE)), scaler


JOBS = [
    traffic_seasonal_forecasts,
    traffic_backtest_errors,
    traffic_lookback_windows,
    traffic_seq2seq_windows,
    traffic_huber_autoregression,
    traffic_dense_forecast,
    traffic_monthly_minmax,
    traffic_monthly_forecast,
]
