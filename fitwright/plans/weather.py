"""Weather station jobs: standardized time series, long multivariate windows and temperature forecasts.

A station's history is unbounded, so every job processes its series in chunks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, when

from fitwright.functions.matrices import map_vectors
from fitwright.functions.numeric import all_finite
from fitwright.models.forecaster import Forecaster
from fitwright.models.linear import compute_window_moments
from fitwright.operators.forecasts import unpivot_forecasts
from fitwright.operators.joins import get_latest_records
from fitwright.operators.metrics import compute_regression_metrics
from fitwright.operators.prepare import sentinel_to_null
from fitwright.operators.scaling import GroupScaler
from fitwright.operators.series import Series, head_size, split_in_time
from fitwright.operators.strided import WINDOW_STORAGE, build_strided_windows
from fitwright.plans.reports import filter_splits
from fitwright.sources.tables import JobOutput, read_table

STATION = "station_id"
TIME = "observed_at"
TARGET = "temperature"
COLUMNS = [
    "pressure",
    TARGET,
    "sat_vapor_pressure",
    "vapor_deficit",
    "spec_humidity",
    "air_density",
    "wind_speed",
]
SENSOR_FAILURE_VALUE = -9999.0
TRAIN_FRACTION = 0.715


def weather_standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each station's series chronologically and standardize it with training statistics, saved as ``scaling``."""
    output = JobOutput(spark, "weather_standardize", output_dir)
    series, scaler = _read_standardized_series(spark, data_dir)
    output.write("scaling", scaler.figures)
    return series.rows.select(STATION, TIME, "position", "split", *COLUMNS)


def weather_strided_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: int = 720,
    step: int = 6,
    delay: int = 72,
) -> DataFrame:
    """Write each strided lookback window with its delayed target, and return a summary of each stored window.

    Windows are serialized as ``steps`` x ``columns`` matrices of little-endian doubles in row-major order. The
    summary contains the first step, the last step and each column's sum weighted by step number.
    """
    output = JobOutput(spark, "weather_strided_windows", output_dir)
    series, _ = _read_standardized_series(spark, data_dir)
    windows = build_strided_windows(
        series,
        COLUMNS,
        lookback,
        step,
        delay,
        anchor_at=(TIME, 0),
        target=(TARGET, delay),
    )
    num_features = len(COLUMNS)
    summary_names = ["first_step", "last_step", "weighted_sums"]
    shape_columns = {
        "steps": lit(windows.size // num_features),
        "columns": lit(num_features),
    }
    serialized_df = windows.as_bytes(STATION, "anchor_at", "target").withColumns(
        shape_columns
    )
    stored_df = output.write("windows", serialized_df, **WINDOW_STORAGE)

    def summarize_windows(flat_windows: np.ndarray) -> np.ndarray:
        tensor = flat_windows.reshape(len(flat_windows), -1, num_features)
        return np.hstack(
            [tensor[:, 0], tensor[:, -1], np.arange(1.0, tensor.shape[1] + 1) @ tensor]
        )

    summary_df = stored_df.withColumn(
        "description", map_vectors(col("inputs"), summarize_windows)
    )
    summary_columns = [
        F.slice("description", i * num_features + 1, num_features).alias(name)
        for i, name in enumerate(summary_names)
    ]
    return summary_df.select(STATION, "anchor_at", *summary_columns, "target")


def weather_naive_baseline(
    spark: SparkSession,
    data_dir: str,
    lookback: int = 1440,
    step: int = 6,
    delay: int = 144,
) -> DataFrame:
    """Compute the MAE per station and split of a naive forecast that repeats a window's last sampled temperature.

    That sample is ``step + delay`` rows before the target, so a single lag avoids building the windows.
    """
    series, _ = _read_standardized_series(spark, data_dir, [TARGET])
    lag_offset = step + delay
    lagged_df = series.scan(
        lambda df, window: df.withColumn("naive", lag(TARGET, lag_offset).over(window)),
        before=lag_offset,
    )
    abs_error = when(
        col("position") >= lookback + delay, F.abs(col(TARGET) - col("naive"))
    )
    return lagged_df.groupBy(STATION, "split").agg(
        count(abs_error).alias("windows"), avg(abs_error).alias("mae")
    )


def weather_temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: int = 720,
    step: int = 6,
    delay: int = 72,
    ridge: float = 0.1,
) -> DataFrame:
    """Forecast the temperature twelve hours ahead from five days of history, and compare with the naive baseline.

    All stations share one ridge regression on the flattened window, which is fitted in a single pass and saved as
    ``forecaster``.
    """
    output = JobOutput(spark, "weather_temperature_forecast", output_dir)
    series, scaler = _read_standardized_series(spark, data_dir)
    source_columns = {
        "target_split": "split",
        "label": TARGET,
        "target_at": TIME,
        "actual": "degrees",
    }
    target_columns = {name: (source, delay) for name, source in source_columns.items()}
    windows = build_strided_windows(
        series,
        COLUMNS,
        lookback,
        step,
        delay,
        naive=("degrees", -step),
        **target_columns
    )
    is_training = col("target_split") == "train"
    model = compute_window_moments(windows.where(is_training)).solve(ridge)
    Forecaster(model, scaler, TARGET, lookback, step=step, delay=delay).save(
        spark, output.path("forecaster")
    )
    passthrough_columns = [STATION, "target_at", "actual", "naive"]
    predictions = windows.where(~is_training).map(
        [*passthrough_columns, *scaler.figure_names(TARGET)],
        "scaled double",
        lambda tensor: pa.array(model.apply(tensor.reshape(len(tensor), -1))[:, 0]),
    )
    forecast = scaler.restored(TARGET, col("scaled")).alias("forecast")
    forecasts = output.write(
        "forecasts", predictions.select(*passthrough_columns, forecast)
    )
    unpivoted_df = unpivot_forecasts(
        forecasts.withColumnRenamed("forecast", "model"), ["actual"], ["model", "naive"]
    )
    output.report(
        valid=compute_regression_metrics(
            unpivoted_df, ["method"], prediction="forecast"
        )
    )
    return forecasts


def _read_standardized_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = COLUMNS
) -> tuple[Series, GroupScaler]:
    """Return the valid, deduplicated readings as a series, along with the fitted scaler.

    The series has a ``split`` column, standardized ``columns`` and the unscaled temperature as ``degrees``.
    """
    readings = sentinel_to_null(
        read_table(spark, data_dir, "weather_readings"), COLUMNS, [SENSOR_FAILURE_VALUE]
    )
    valid_readings = readings.where(all_finite(COLUMNS)).select(
        STATION, TIME, "log_id", *columns
    )
    series = Series.of(
        get_latest_records(valid_readings, [STATION, TIME], "log_id").drop("log_id"),
        [STATION],
        TIME,
    )
    split_df = series.rows.withColumn(
        "split", split_in_time(head_size(col("length"), TRAIN_FRACTION))
    )
    scaler = GroupScaler.fit(filter_splits(split_df, "train"), [STATION], columns)
    scaled_columns = {name: scaler.scaled(name) for name in columns}
    return (
        series.with_rows(
            scaler.attach(split_df).withColumns(
                {"degrees": col(TARGET), **scaled_columns}
            )
        ),
        scaler,
    )


JOBS = [
    weather_standardize,
    weather_strided_windows,
    weather_naive_baseline,
    weather_temperature_forecast,
]
