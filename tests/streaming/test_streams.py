import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from fitwright.models.linear import LinearModel
from fitwright.plans import evaluation, power, traffic
from fitwright.streaming.monitor import read_model_counts, start_model_monitor
from fitwright.streaming.payments import (
    fit_scaler_if_absent,
    read_payment_scores,
    start_payment_scoring,
)
from fitwright.streaming.power import read_daily_totals, start_daily_totals
from fitwright.streaming.queries import read_parquet_stream
from fitwright.streaming.traffic import read_traffic_forecasts, start_traffic_forecasts
from tests.support import collect_sorted_rows


def test_daily_totals_apply_late_and_out_of_order_corrections(spark, deliveries):
    def make_reading(reading_id: int, day: str, time: str, value: str) -> tuple:
        return (reading_id, 7, day, time, value, *["0"] * 6)

    job = deliveries(power.RAW_SCHEMA, start_daily_totals)
    job.deliver(make_reading(0, "31/2/2021", "00:00:00", "1"))
    job.deliver(
        make_reading(9, "1/1/2021", "00:00:00", "5"),
        make_reading(2, "1/1/2021", "00:01:00", "1"),
    )
    job.deliver(
        make_reading(3, "1/1/2023", "00:00:00", "2"),
        make_reading(3, "1/1/2023", "00:00:00", "2"),
    )
    job.deliver(
        make_reading(1, "1/1/2021", "00:00:00", "100"),
        make_reading(8, "1/1/2021", "00:01:00", "?"),
        make_reading(4, "1/1/2021", "?", "1"),
    )
    job.crash_before_the_last_commit()
    expected = [(7, date(2021, 1, 1), 2, 1, 5.0), (7, date(2023, 1, 1), 1, 0, 2.0)]
    assert collect_sorted_rows(read_daily_totals(spark, job.output)) == expected
    quarantine = spark.read.parquet(f"{job.output}/quarantine")
    assert collect_sorted_rows(quarantine, "reading_id", "status") == [
        (0, "bad_date"),
        (4, "bad_time"),
    ]


@pytest.mark.parametrize("memory", [None, "1 day"])
def test_payments_are_scored_exactly_once_without_refitting_scaler(
    spark, table, deliveries, memory
):
    schema = "payment_id long, v1 double, amount double, is_fraud int"
    model = LinearModel([[1.0]], [0.0], "logistic")
    job = deliveries(
        schema,
        lambda stream_df, output_dir: start_payment_scoring(
            stream_df, model, output_dir, memory=memory
        ),
    )
    fit_scaler_if_absent(
        table(
            [
                (1, 0.0, 1.0, 0),
                (2, 4.0, 1.0, 1),
                (2, 4.0, 1.0, 1),
                (3, 99.0, 1.0, None),
            ],
            schema,
        ),
        ["v1"],
        job.output,
    )
    job.deliver((10, 4.0, 1.0, None), (11, math.nan, 1.0, 0))
    fit_scaler_if_absent(table([(1, 1000.0, 1.0, 0)], schema), ["v1"], job.output)
    job.deliver((10, 4.0, 1.0, None), (12, -500.0, 1.0, 0), (12, -500.0, 1.0, 0))
    job.crash_before_the_last_commit()
    expected = [
        (10, pytest.approx(1 / (1 + math.exp(-1))), 1),
        (11, 0.5, 0),
        (12, pytest.approx(1 / (1 + math.exp(5))), 0),
    ]
    assert collect_sorted_rows(read_payment_scores(spark, job.output)) == expected


@pytest.mark.parametrize("memory", [None, "1 day"])
def test_monitor_counts_predictions_exactly_once_by_event_date(
    spark, table, deliveries, memory
):
    def make_prediction(
        prediction_id: int, record_id: int, score: float, day: int, epoch_no: int = 0
    ) -> tuple:
        return (
            prediction_id,
            "m",
            epoch_no,
            record_id,
            score,
            None,
            datetime(2024, 1, day, 23, 59),
        )

    records = table(
        [(1, " 50000+."), (2, " - 50000.")], "record_id long, income_level string"
    )
    job = deliveries(
        evaluation.PREDICTION_LOG_SCHEMA,
        lambda stream_df, output_dir: start_model_monitor(
            stream_df, records, output_dir, memory=memory
        ),
    )
    job.deliver(
        make_prediction(1, 1, 1.0, day=9),
        make_prediction(2, 1, -1.0, day=9),
        make_prediction(3, 1, 1.0, day=9, epoch_no=1),
    )
    job.deliver(
        make_prediction(1, 1, 1.0, day=9),
        make_prediction(4, 1, 0.5, day=9),
        make_prediction(5, 77, 0.25, day=1),
    )
    job.crash_before_the_last_commit()
    job.deliver(make_prediction(5, 77, 0.25, day=1), make_prediction(6, 2, 0.75, day=1))
    expected = [
        ("m", date(2024, 1, 1), 2, 1, 0, 1, 0, 0, 0.5),
        ("m", date(2024, 1, 9), 2, 0, 1, 0, 0, 1, 0.75),
    ]
    assert collect_sorted_rows(read_model_counts(spark, job.output)) == expected


def test_forecasts_order_late_counts_by_event_date(spark, deliveries):
    series_lengths = {1: 500, 2: 380, 3: 365, 4: 30, 5: 29}
    y = [(t * t) % 97 for t in range(500)]
    rows = [
        (route, date(2016, 1, 1) + timedelta(2 * t), y[t])
        for route, n in series_lengths.items()
        for t in range(n)
    ]
    job = deliveries(traffic.SCHEMA, start_traffic_forecasts)
    job.deliver(
        *[row for i, row in enumerate(rows) if i % 10], (6, date(2016, 1, 1), None)
    )
    job.deliver(*rows[::5])
    job.crash_before_the_last_commit()
    forecasts = collect_sorted_rows(read_traffic_forecasts(spark, job.output))
    for (_, last_date, *actual), n in zip(
        forecasts, series_lengths.values(), strict=True
    ):
        trend = sum(y[t] - y[t - 365] for t in range(max(365, n - 50), n)) / 50
        expected = [
            y[n - 1],
            np.mean(y[n - 30 : n]) if n >= 30 else None,
            trend + y[n - 365] if n >= 365 else None,
        ]
        assert last_date == date(2016, 1, 1) + timedelta(
            2 * n - 2
        ) and actual == pytest.approx(expected)


def test_running_query_picks_up_new_files(spark, table, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    table([(1, date(2016, 1, 1), 5)], traffic.SCHEMA).write.parquet(input_dir)
    query = start_traffic_forecasts(
        read_parquet_stream(spark, input_dir, traffic.SCHEMA),
        output_dir,
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(
            read_traffic_forecasts(spark, output_dir), "naive"
        ) == [(5.0,)]
        table([(1, date(2016, 1, 2), 8)], traffic.SCHEMA).write.parquet(
            input_dir, mode="append"
        )
        # Wait twice: the first call may return based on a file listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(
            read_traffic_forecasts(spark, output_dir), "naive"
        ) == [(8.0,)]
    finally:
        query.stop()
