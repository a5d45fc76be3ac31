from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds

from fitwright.operators import series as operators
from fitwright.operators.forecasts import SEASONAL_METHODS, add_seasonal_forecasts
from fitwright.operators.series import Series
from fitwright.operators.strided import build_strided_windows
from tests.support import collect_sorted_rows

VALUES = {"long": [(7 * t * t) % 31 for t in range(41)], "short": [3, 1]}


@pytest.fixture(params=[None, 3], ids=["whole", "in_chunks"])
def series(request, table) -> Series:
    """Return two time series with date gaps. The chunk size is smaller than the window frames used in the tests."""
    rows = [
        (name, date(2020, 1, 1) + timedelta(2 * t), y)
        for name, ys in VALUES.items()
        for t, y in enumerate(ys)
    ]
    return Series.of(
        table(rows[::-1], "name string, day date, y int"),
        ["name"],
        "day",
        request.param,
    )


def test_lookback_windows(series):
    y = VALUES["long"]
    expected = [(t, y[t - 5 : t], y[t]) for t in range(5, 41)]
    assert (
        collect_sorted_rows(
            operators.build_lookback_windows(series, "y", 5), "position", "inputs", "y"
        )
        == expected
    )
    assert (
        operators.build_lookback_windows(series, "y", 5, drop_last=True).count()
        == len(expected) - 1
    )


def test_multi_horizon_windows(series):
    y = VALUES["long"]
    windows_df = operators.build_multi_horizon_windows(series, "y", 4, 5)
    assert collect_sorted_rows(windows_df, "position", "inputs", "targets") == [
        (t, y[t - 4 : t], y[t : t + 5]) for t in range(4, 37)
    ]


@pytest.mark.parametrize("width", [8, 7, 41])
def test_seq2seq_windows_drop_remainder(series, width):
    y = VALUES["long"]
    starts = range(0, 41 - width, width)
    expected = [
        (start // width, y[start : start + width], y[start + 1 : start + width + 1])
        for start in starts
    ]
    assert (
        collect_sorted_rows(
            operators.build_seq2seq_windows(series, "y", width),
            "window_no",
            "inputs",
            "targets",
        )
        == expected
    )


def test_blocks_start_at_phase_zero_and_are_complete(series):
    trimmed_series = operators.trim_to_blocks(
        series, 7, phase=(col("position") + 4) % 7
    )
    expected = [(block, VALUES["long"][3 + 7 * block :][:7]) for block in range(5)]
    assert (
        collect_sorted_rows(
            operators.build_fixed_blocks(trimmed_series, "y", 7), "block_no", "values"
        )
        == expected
    )


def test_strided_windows(series, both_sizes):
    y = VALUES["long"]
    windows = build_strided_windows(
        series, ["y", "position"], 12, 4, 2, target=("y", 2), last=("y", -4)
    )
    expected = [
        (t, y[t + 2], y[t - 4], [[y[i], i] for i in range(t - 12, t, 4)])
        for t in range(12, 39)
    ]
    assert (
        collect_sorted_rows(windows.as_arrays("position", "target", "last")) == expected
    )
    [(input_bytes,)] = collect_sorted_rows(
        windows.where(col("position") == 12).as_bytes("position"), "inputs"
    )
    assert np.frombuffer(input_bytes, "<f8").reshape(3, 2).tolist() == expected[0][-1]


@pytest.mark.parametrize("value_type", ["int", "double"])
def test_seasonal_forecasts_match_reference_formulas(series, value_type):
    y = VALUES["long"]
    diffs = [y[t] - y[t - 6] if t >= 6 else 0 for t in range(41)]
    typed_series = series.with_rows(
        series.rows.where("name = 'long'").withColumn("y", col("y").cast(value_type))
    )
    forecasts_df = add_seasonal_forecasts(
        typed_series, "y", period=6, width=3, trend_width=4, smoothing=2
    ).rows
    for t, seasonal_diff, *actual in collect_sorted_rows(
        forecasts_df, "position", "seasonal_diff", *SEASONAL_METHODS
    ):
        expected = [
            y[t - 1] if t >= 1 else None,
            np.mean(y[t - 3 : t]) if t >= 3 else None,
            np.mean(diffs[t - 4 : t]) + y[t - 6] if t >= 6 else None,
            np.mean(diffs[t - 4 : t]) + np.mean(y[t - 8 : t - 6]) if t >= 8 else None,
        ]
        assert seasonal_diff == diffs[t] and actual == pytest.approx(expected)


def test_single_long_series_is_spread_across_partitions(spark):
    readings_df = spark.range(40_000).select(
        timestamp_seconds("id").alias("at"), col("id").alias("y")
    )
    series = Series.of(readings_df, [], "at")
    windows_df = operators.build_lookback_windows(series, "y", 2).where(
        col("inputs")[0] == col("y") - 2
    )
    partition_sizes = [
        count for _, count in windows_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 39_998 and max(partition_sizes) < 10_000


def test_seasonal_fill_forward_fills_across_periods_without_lookahead(table):
    df = table(enumerate([None, 2.0, 3.0, None, None, None]), "t int, y double")
    filled_df = operators.seasonal_fill(df, [], col("t") % 2, "t", ["y"])
    assert [row[1:] for row in collect_sorted_rows(filled_df)] == [
        (None, 0),
        (2, 0),
        (3, 0),
        (2, 1),
        (3, 1),
        (2, 1),
    ]


def test_resample_fills_empty_buckets_with_zero(table):
    hours = [datetime(2021, 1, 1, hour) for hour in range(4)]
    df = table(
        [
            (1, hours[0], 1.0),
            (1, hours[0], 4.0),
            (1, hours[2], 2.0),
            (1, hours[3], None),
        ],
        "id int, at timestamp_ntz, y double",
    )
    totals_df = operators.resample(df, ["id"], "at", {"y": F.sum("y")}, step="1 hour")
    assert collect_sorted_rows(totals_df, "at", "y") == list(
        zip(hours, [5.0, 0.0, 2.0, 0.0])
    )
    assert collect_sorted_rows(
        operators.resample(df, ["id"], "at", {"y": F.sum("y")}, "1 hour", chunk_rows=1)
    ) == collect_sorted_rows(totals_df)
