"""Electricity meter jobs: turn raw one-minute readings into daily totals, weekly blocks and week-ahead forecasts."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    date_add,
    dayofweek,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fitwright.functions.numeric import parse_decimal, unmetered_watt_hours
from fitwright.models.forecaster import Forecaster
from fitwright.models.kinds import require_same_outputs
from fitwright.models.linear import compute_moments
from fitwright.operators.forecasts import (
    SIMPLE_METHODS,
    unpivot_forecasts,
    add_simple_forecasts,
    explode_horizons,
)
from fitwright.operators.joins import get_latest_records
from fitwright.operators.metrics import compute_horizon_rmse
from fitwright.operators.scaling import GroupScaler
from fitwright.operators.series import (
    Series,
    choose_chunk_rows,
    build_fixed_blocks,
    head_size,
    build_multi_horizon_windows,
    resample,
    seasonal_fill,
    split_in_time,
    trim_to_blocks,
)
from fitwright.plans.reports import filter_splits
from fitwright.sources.delimited import build_timestamp_ntz, parse_timestamps
from fitwright.sources.keyed import write_keyed_table
from fitwright.sources.tables import JobOutput, read_table, ensure_parallelism
from fitwright.storage import checkpoint

METER_KEY = "meter_id"
DATE_TIME_COLUMNS = ["reading_date", "reading_time"]
SUB_METERS = ["sub_metering_1", "sub_metering_2", "sub_metering_3"]
MEASURES = ["active_power", "reactive_power", "voltage", "intensity", *SUB_METERS]
UNMETERED = "sub_metering_4"
RAW_SCHEMA = (
    "reading_id bigint, meter_id bigint, reading_date string, reading_time string, "
    + ", ".join(f"{name} string" for name in MEASURES)
)

DAYS_PER_WEEK = 7
# Fraction of each meter's full weeks used for training.
TRAIN_FRACTION = Fraction(159, 205)
DECIMAL_PLACES = 6


def with_timestamps(raw_df: DataFrame) -> DataFrame:
    """Parse the date and time of raw readings, adding ``day``, ``second``, ``read_at`` and ``status``."""
    return parse_timestamps(raw_df, *DATE_TIME_COLUMNS)


def get_invalid_readings(raw_df: DataFrame) -> DataFrame:
    """Return the raw readings with an invalid date or time, along with their parse ``status``."""
    return (
        with_timestamps(raw_df)
        .where(col("status") != "ok")
        .select(*raw_df.columns, "status")
    )


def power_seasonal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values from the same time of day on earlier days, and add the unmetered consumption."""
    readings = _with_unmetered(
        _clean_readings(read_table(spark, data_dir, "power_readings"), MEASURES)
    )
    read_at = build_timestamp_ntz(col("day"), col("second")).alias("read_at")
    return readings.select(
        METER_KEY,
        read_at,
        *MEASURES,
        F.round(UNMETERED, DECIMAL_PLACES).alias(UNMETERED),
        "filled",
    )


def power_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and clean the raw readings, and write each meter's totals for every day in its date range.

    Rows with an invalid date or time go to ``quarantine``. Rerunning with the same directory overwrites both tables.
    """
    output = JobOutput(spark, "power_daily_totals", output_dir)
    raw_df = read_table(spark, data_dir, "power_readings")
    daily_df = _aggregate_daily(
        _with_unmetered(_clean_readings(raw_df, MEASURES)),
        [*MEASURES, UNMETERED],
        _choose_chunk_rows(raw_df),
    )
    return output.write_all(daily=daily_df, quarantine=get_invalid_readings(raw_df))[
        "daily"
    ]


def power_weekly_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per meter and full Sunday-to-Saturday week, with a chronological train/test split."""
    return build_fixed_blocks(
        _read_full_weeks(spark, data_dir), "active_power", DAYS_PER_WEEK
    ).select(
        METER_KEY,
        col("reading_day").alias("week_start"),
        col("block_no").cast("int").alias("week_no"),
        "split",
        col("values").alias("daily_power"),
    )


def power_multi_horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows over each meter's training days, with seven input days and the next seven as targets."""
    windows = _build_training_windows(_read_full_weeks(spark, data_dir), "active_power")
    return windows.select(
        METER_KEY, col("reading_day").alias("first_target_day"), "inputs", "targets"
    )


def power_walk_forward_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive and 30-day moving average baselines on each test week, and return the RMSE per horizon."""
    series = add_simple_forecasts(
        _read_full_weeks(spark, data_dir), "active_power", width=30
    )
    weekly_df = unpivot_forecasts(
        filter_splits(
            build_fixed_blocks(series, "active_power", DAYS_PER_WEEK), "test"
        ),
        [METER_KEY, "values"],
        SIMPLE_METHODS,
    )
    horizons_df = explode_horizons(
        weekly_df,
        [METER_KEY, "method"],
        col("values"),
        array_repeat("forecast", DAYS_PER_WEEK),
    )
    return compute_horizon_rmse(horizons_df, [METER_KEY, "method"]).withColumn(
        "rmse", F.round("rmse", DECIMAL_PLACES)
    )


def power_week_ahead_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to predict the next seven days from the last seven, and backtest each test week without refitting.

    Each meter is standardized using its own training days. All meters share one linear model, so those with a
    short history benefit from the pooled data. The model is saved as ``forecaster``.
    """
    output = JobOutput(spark, "power_week_ahead_forecast", output_dir)
    series = _read_full_weeks(spark, data_dir)
    series = series.with_rows(
        checkpoint(series.rows.where(col("training_days") >= 2 * DAYS_PER_WEEK))
    )
    forecaster = _fit_forecaster(series)
    forecaster.save(spark, output.path("forecaster"))
    windows = filter_splits(
        build_multi_horizon_windows(
            series, "active_power", DAYS_PER_WEEK, DAYS_PER_WEEK
        ),
        "test",
    )
    weekly_windows = windows.where(dayofweek("reading_day") == 1).withColumnRenamed(
        "reading_day", "week_start"
    )
    horizons_df = explode_horizons(
        forecaster.predict(weekly_windows),
        [METER_KEY, "week_start"],
        col("targets"),
        col("output"),
    )
    forecasts = output.write("forecasts", horizons_df)
    output.report(horizons=compute_horizon_rmse(forecasts))
    return forecasts


def train_power_forecaster(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the week-ahead forecaster on all full weeks of meters that have at least two, and save it.

    Fails unless the reloaded model reproduces the trained model's next-week forecast for every meter.
    """
    _train_forecaster(_read_daily_power(spark, data_dir), model_dir)


def issue_power_forecasts(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the week after each meter's last full week with a saved forecaster, and write ``forecasts``.

    Meters not seen in training are scaled using their own full weeks. ``actual`` is null for future days.
    """
    return _write_forecasts(
        _read_daily_power(spark, data_dir, stored=True), model_dir, output_dir
    )


def power_forecast_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the week-ahead forecaster, then publish each meter's next-week forecast from the saved model."""
    output = JobOutput(spark, "power_forecast_publish", output_dir)
    daily_series = _read_daily_power(spark, data_dir, stored=True)
    _train_forecaster(daily_series, output.path("forecaster"))
    return _write_forecasts(daily_series, output.path("forecaster"), output.folder)


def _fit_forecaster(series: Series) -> Forecaster:
    """Fit a least-squares model on the sliding windows within each meter's first ``training_days`` days."""
    scaler = GroupScaler.fit(
        series.rows.where(col("position") < col("training_days")),
        [METER_KEY],
        ["active_power"],
    )
    scaled_series = series.with_rows(
        scaler.attach(series.rows).withColumn("scaled", scaler.scaled("active_power"))
    )
    examples = _build_training_windows(scaled_series, "scaled").withColumnsRenamed(
        {"inputs": "features", "targets": "label"}
    )
    return Forecaster(
        compute_moments(examples, DAYS_PER_WEEK, outputs=DAYS_PER_WEEK).solve(
            ridge=1e-6
        ),
        scaler,
        "active_power",
        DAYS_PER_WEEK,
        DAYS_PER_WEEK,
    )


def _train_forecaster(daily_series: Series, model_dir: str) -> None:
    series = _trim_to_full_weeks(daily_series)
    train_df = series.rows.where(col("length") >= 2 * DAYS_PER_WEEK).withColumn(
        "training_days", col("length")
    )
    series = series.with_rows(checkpoint(train_df))
    if series.rows.isEmpty():
        raise ValueError(
            "There is no history to train on: no meter has two whole weeks."
        )
    forecaster = _fit_forecaster(series)
    windows = _get_last_week_inputs(series)
    forecaster.save(daily_series.rows.sparkSession, model_dir)
    reloaded = Forecaster.load(daily_series.rows.sparkSession, model_dir)
    require_same_outputs(
        forecaster.predict(windows), reloaded.predict(windows), [METER_KEY]
    )


def _write_forecasts(
    daily_series: Series, model_dir: str, output_dir: str | None
) -> DataFrame:
    output = JobOutput(
        daily_series.rows.sparkSession, "issue_power_forecasts", output_dir
    )
    series = _trim_to_full_weeks(daily_series)
    fallback_scaler = GroupScaler.fit(series.rows, [METER_KEY], ["active_power"])
    predictions = (
        Forecaster.load(output.spark, model_dir)
        .with_new_series(fallback_scaler)
        .predict(_get_last_week_inputs(series))
    )
    horizons_df = predictions.select(
        METER_KEY, "last_day", posexplode("output").alias("ahead", "forecast")
    )
    horizon = col("ahead") + 1
    forecasts = horizons_df.withColumns(
        {"horizon": horizon, "forecast_day": date_add("last_day", horizon)}
    )
    actuals = daily_series.rows.select(METER_KEY, "reading_day", "active_power").toDF(
        METER_KEY, "forecast_day", "actual"
    )
    joined_df = forecasts.join(actuals, [METER_KEY, "forecast_day"], "left")
    columns = [METER_KEY, "horizon", "forecast_day", "forecast", "actual"]
    return write_keyed_table(
        joined_df.select(*columns), output.claim("forecasts"), [METER_KEY, "horizon"]
    )


def _get_last_week_inputs(series: Series) -> DataFrame:
    """Return each meter's last full week as ``inputs``, along with its ``last_day``."""
    ordered_power = sort_array(collect_list(struct("position", "active_power")))[
        "active_power"
    ]
    last_week_df = series.rows.where(col("position") >= col("length") - DAYS_PER_WEEK)
    return last_week_df.groupBy(METER_KEY).agg(
        ordered_power.alias("inputs"), F.max("reading_day").alias("last_day")
    )


def _clean_readings(raw_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the latest reading per meter and timestamp, and fill missing values. Parse numbers before any shuffle."""
    numeric_cols = [parse_decimal(col(name)).alias(name) for name in measures]
    valid_df = with_timestamps(ensure_parallelism(raw_df)).where(col("status") == "ok")
    typed_df = valid_df.select(METER_KEY, "day", "second", "reading_id", *numeric_cols)
    return seasonal_fill(
        get_latest_records(typed_df, [METER_KEY, "day", "second"], "reading_id"),
        [METER_KEY],
        "second",
        "day",
        measures,
    )


def _with_unmetered(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        UNMETERED, unmetered_watt_hours(col("active_power"), [*map(col, SUB_METERS)])
    )


def _choose_chunk_rows(raw_df: DataFrame) -> int | None:
    """Choose a chunk size. One outlier date can extend a meter's date range by millennia, which requires chunking."""
    dates_df = (
        raw_df.select("reading_date")
        .distinct()
        .withColumn("reading_time", lit("00:00:00"))
    )
    return choose_chunk_rows(with_timestamps(dates_df), "day")


def _aggregate_daily(
    readings: DataFrame, measures: Sequence[str], chunk_rows: int | None
) -> DataFrame:
    aggregations = {"readings": count("*")} | {
        name: F.round(F.sum(name), DECIMAL_PLACES) for name in measures
    }
    renamed_df = readings.withColumnRenamed("day", "reading_day")
    return resample(
        renamed_df, [METER_KEY], "reading_day", aggregations, chunk_rows=chunk_rows
    )


def _read_daily_power(
    spark: SparkSession, data_dir: str, stored: bool = False
) -> Series:
    raw_df = read_table(spark, data_dir, "power_readings")
    chunk_rows = _choose_chunk_rows(raw_df)
    daily_df = _aggregate_daily(
        _clean_readings(raw_df, ["active_power"]), ["active_power"], chunk_rows
    )
    return Series.of(
        checkpoint(daily_df) if stored else daily_df,
        [METER_KEY],
        "reading_day",
        chunk_rows,
    )


def _trim_to_full_weeks(daily_series: Series) -> Series:
    return trim_to_blocks(
        daily_series, DAYS_PER_WEEK, phase=dayofweek("reading_day") - 1
    )


def _read_full_weeks(spark: SparkSession, data_dir: str) -> Series:
    """Read daily active power from each meter's first Sunday to its last Saturday, and add a ``split`` column."""
    series = _trim_to_full_weeks(_read_daily_power(spark, data_dir))
    df = series.rows.withColumn(
        "training_days",
        DAYS_PER_WEEK * head_size(col("length"), TRAIN_FRACTION / DAYS_PER_WEEK),
    )
    return series.with_rows(
        df.withColumn("split", split_in_time(col("training_days"), rest="test"))
    )


def _build_training_windows(series: Series, value_col: str) -> DataFrame:
    windows = build_multi_horizon_windows(
        series, value_col, DAYS_PER_WEEK, DAYS_PER_WEEK
    )
    return windows.where(col("position") + DAYS_PER_WEEK <= col("training_days"))


JOBS = [
    power_seasonal_fill,
    power_daily_totals,
    power_weekly_blocks,
    power_multi_horizon_windows,
    power_walk_forward_baselines,
    power_week_ahead_forecast,
    train_power_forecaster,
    issue_power_forecasts,
    power_forecast_publish,
]
