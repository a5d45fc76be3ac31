"""Baseline forecasters and walk-forward backtests.

All forecast origins of all series are computed in a single pass, using window frames that end before the origin.
This avoids looping over time and prevents a value from leaking into its own forecast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import IntegralType

from fitwright.operators.series import Series

SIMPLE_METHODS = ("naive", "moving_average")
SEASONAL_METHODS = (*SIMPLE_METHODS, "seasonal_average", "seasonal_smooth")


def add_simple_forecasts(series: Series, value_col: str, width: int = 30) -> Series:
    """Add ``naive`` (the previous value) and ``moving_average`` (the mean of the previous ``width`` values).

    Each forecast is null until its full lookback window is available.
    """
    return series.with_rows(
        series.scan(
            lambda df, window: _add_baseline_columns(df, window, value_col, width),
            width,
        )
    )


def add_seasonal_forecasts(
    series: Series,
    value_col: str,
    period: int = 365,
    width: int = 30,
    trend_width: int = 50,
    smoothing: int = 5,
) -> Series:
    """Add the :func:`add_simple_forecasts` columns, ``seasonal_diff`` and two forecasts that invert the differencing.

    ``seasonal_diff`` is the change over one period, or 0 during the first period. Both forecasts add its mean over
    the previous ``trend_width`` rows to the previous period's level. ``seasonal_average`` uses the value one period
    ago as that level, and ``seasonal_smooth`` uses the mean of the ``smoothing`` rows before that value.
    """

    def add_forecasts(df: DataFrame, window: WindowSpec) -> DataFrame:
        upcast_value = col(value_col).cast(
            "long" if _is_integral(df, value_col) else "double"
        )
        levels_df = _add_baseline_columns(df, window, value_col, width).withColumns(
            {
                "_level": lag(value_col, period).over(window),
                "_smooth_level": _rolling_mean(
                    df, window, value_col, period + smoothing, period + 1
                ),
            }
        )
        diff_df = levels_df.withColumn(
            "seasonal_diff", zeroifnull(upcast_value - col("_level"))
        )
        trend = _rolling_mean(diff_df, window, "seasonal_diff", trend_width, 1)
        forecasts = {
            "seasonal_average": trend + col("_level"),
            "seasonal_smooth": trend + col("_smooth_level"),
        }
        return diff_df.withColumns(forecasts).drop("_level", "_smooth_level")

    return series.with_rows(
        series.scan(
            add_forecasts, before=max(width, period + max(trend_width, smoothing))
        )
    )


def unpivot_forecasts(
    df: DataFrame, id_cols: Sequence[str], methods: Sequence[str]
) -> DataFrame:
    """Unpivot the per-method columns into ``method`` and ``forecast`` rows, dropping null forecasts."""
    forecasts = array(
        *[
            struct(lit(name).alias("method"), col(name).alias("forecast"))
            for name in methods
        ]
    )
    return df.select(*id_cols, inline(forecasts)).where(col("forecast").isNotNull())


def explode_horizons(
    origins_df: DataFrame, id_cols: Sequence[str], actuals: Column, forecasts: Column
) -> DataFrame:
    """Explode the arrays of actual and forecast values into one row per origin and 1-based ``horizon``."""
    steps = zip_with(
        actuals, forecasts, lambda a, f: struct(a.alias("actual"), f.alias("forecast"))
    )
    exploded_df = origins_df.select(
        *id_cols, posexplode(steps).alias("_ahead", "_step")
    )
    return exploded_df.select(
        *id_cols, (col("_ahead") + 1).alias("horizon"), "_step.actual", "_step.forecast"
    )


def _add_baseline_columns(
    df: DataFrame, window: WindowSpec, value_col: str, width: int
) -> DataFrame:
    naive = lag(value_col).over(window).cast("double")
    return df.withColumns(
        {
            "naive": naive,
            "moving_average": _rolling_mean(df, window, value_col, width, 1),
        }
    )


def _rolling_mean(
    df: DataFrame, window: WindowSpec, value_col: str, max_lag: int, min_lag: int
) -> Column:
    """Return the mean over lags ``min_lag`` through ``max_lag``, or null if the window is incomplete.

    Spark recomputes the sum of a sliding frame for every row. For integers, the difference of two cumulative sums
    is exact and its cost is independent of the window size.
    """
    if _is_integral(df, value_col):
        cumsum_to_end = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -min_lag)
        )
        cumsum_before_start = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -max_lag - 1)
        )
        total = cumsum_to_end - coalesce(cumsum_before_start, lit(0))
    else:
        total = F.sum(value_col).over(window.rowsBetween(-max_lag, -min_lag))
    return when(col("position") >= max_lag, total / (max_lag - min_lag + 1))


def _is_integral(df: DataFrame, value_col: str) -> bool:
    return isinstance(df.schema[value_col].dataType, IntegralType)
