from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from fitwright.models.forecaster import Forecaster
from fitwright.models.kinds import ReloadMismatchError, require_same_outputs
from fitwright.models.linear import LinearModel
from fitwright.operators.scaling import GroupScaler
from fitwright.plans import power, power_sql, traffic, traffic_sql, weather, weather_sql
from tests.support import (
    derive_data_dir,
    load,
    read_report,
    collect_sorted_rows,
    run_sql,
)


def rmse(errors: pd.Series) -> float:
    return (errors**2).mean() ** 0.5


def test_rerun_overwrites_daily_totals_and_quarantine_keeps_raw_columns(
    spark, data_dir, tiny_dir, tmp_path
):
    power.power_daily_totals(spark, tiny_dir, str(tmp_path))
    totals = power.power_daily_totals(spark, data_dir, str(tmp_path))
    expected_count = len(run_sql(data_dir, power_sql.DAILY_TOTALS_SQL))
    assert len(pd.read_parquet(tmp_path / "daily")) == totals.count() == expected_count
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert set(quarantine.status) == {"bad_date", "bad_time"} and {
        "reading_date",
        "voltage",
    } <= set(quarantine)


def test_week_ahead_forecasts_cover_test_weeks_and_beat_naive_baseline(
    spark, data_dir, tmp_path
):
    forecasts = power.power_week_ahead_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    weeks = (
        run_sql(data_dir, power_sql.WEEKLY_BLOCKS_SQL)
        .to_pandas()
        .set_index(["meter_id", "week_start"])
    )
    has_enough_history = (weeks.split == "train").groupby("meter_id").transform(
        "sum"
    ) >= 2
    actuals = (
        forecasts.sort_values("horizon")
        .groupby(["meter_id", "week_start"])
        .actual.agg(list)
    )
    assert (
        actuals.to_dict()
        == weeks.daily_power[has_enough_history & (weeks.split == "test")]
        .map(list)
        .to_dict()
    )
    naive_forecasts = [
        weeks.daily_power[meter_id, week_start - timedelta(7)][-1]
        for meter_id, week_start in zip(forecasts.meter_id, forecasts.week_start)
    ]
    model_rmse, naive_rmse = (
        (predicted - forecasts.actual).groupby(forecasts.meter_id).agg(rmse)
        for predicted in (forecasts.forecast, naive_forecasts)
    )
    assert model_rmse.median() < 0.7 * naive_rmse.median()
    reported_rmse = {
        row["horizon"]: row["rmse"] for row in read_report(tmp_path)["horizons"]
    }
    assert len(reported_rmse) == 8 and reported_rmse[0] == pytest.approx(
        rmse(forecasts.forecast - forecasts.actual)
    )


def test_publishes_next_week_forecast_for_every_meter_with_complete_week(
    spark, data_dir
):
    forecasts = power.power_forecast_publish(spark, data_dir).toPandas()
    latest_weeks = (
        run_sql(data_dir, power_sql.WEEKLY_BLOCKS_SQL)
        .to_pandas()
        .sort_values("week_no")
        .groupby("meter_id")
        .last()
    )
    week_ends = latest_weeks.week_start + timedelta(6)
    expected = [
        (meter_id, horizon, week_end + timedelta(horizon))
        for meter_id, week_end in week_ends.items()
        for horizon in range(1, 8)
    ]
    assert (
        sorted(zip(forecasts.meter_id, forecasts.horizon, forecasts.forecast_day))
        == expected
    )
    totals = (
        run_sql(data_dir, power_sql.DAILY_TOTALS_SQL)
        .to_pandas()
        .set_index(["meter_id", "reading_day"])
    )
    forecast_keys = list(zip(forecasts.meter_id, forecasts.forecast_day))
    np.testing.assert_allclose(
        forecasts.actual, totals.active_power.reindex(forecast_keys), atol=1.1e-6
    )
    naive_forecasts = [
        latest_weeks.daily_power[meter_id][-1] for meter_id in forecasts.meter_id
    ]
    model_mae, naive_mae = (
        (predicted - forecasts.actual).abs().mean()
        for predicted in (forecasts.forecast, naive_forecasts)
    )
    assert np.isfinite(forecasts.forecast).all() and model_mae <= 0.45 * naive_mae


def test_saved_forecaster_handles_new_meter_with_insufficient_training_history(
    spark, tiny_dir, tmp_path
):
    def create_new_meter_dir(name: str, future_power: int) -> str:
        readings_sql = f"""SELECT one.* REPLACE (i AS reading_id, -1::BIGINT AS meter_id, '12:00:00' AS reading_time,
                                             strftime(DATE '2021-01-03' + i::INT, '%d/%m/%Y') AS reading_date,
                                             if(i < 7, 1000 + i, {future_power})::VARCHAR AS active_power)
                       FROM (FROM power_readings LIMIT 1) one, range(9) days(i)"""
        return derive_data_dir(tiny_dir, tmp_path / name, power_readings=readings_sql)

    low_dir = create_new_meter_dir("low", 1)
    high_dir = create_new_meter_dir("high", 9999)
    model_dir = str(tmp_path / "model")
    with pytest.raises(ValueError, match="no history to train on"):
        power.train_power_forecaster(spark, low_dir, model_dir)
    power.train_power_forecaster(spark, tiny_dir, model_dir)
    low_rows, high_rows = (
        collect_sorted_rows(power.issue_power_forecasts(spark, input_dir, model_dir))
        for input_dir in (low_dir, high_dir)
    )
    assert [row[:4] for row in low_rows] == [row[:4] for row in high_rows] and all(
        995 < row[3] < 1011 for row in low_rows
    )
    assert [row[4] for row in low_rows] == [1, 1, *[None] * 5]


def test_reloaded_forecaster_scales_each_window_column(spark, table, tmp_path):
    scaler = GroupScaler.fit(
        table([(1, 0, 10), (1, 4, 30)], "series int, a int, b int"),
        ["series"],
        ["a", "b"],
    )
    Forecaster(
        LinearModel([[1, 2, 3, 4]], [0.5]), scaler, "b", lookback=12, step=6
    ).save(spark, str(tmp_path))
    reloaded = Forecaster.load(spark, str(tmp_path))
    windows = table([(1, [4, 20, 0, 30])], "series int, inputs array<int>")
    assert reloaded.step == 6 and collect_sorted_rows(
        reloaded.predict(windows), "output"
    ) == [([20 + 10 * (1 - 3 + 4 + 0.5)],)]
    perturbed_df = table([(1, [45.001])], "series int, output array<double>")
    with pytest.raises(ReloadMismatchError):
        require_same_outputs(perturbed_df, reloaded.predict(windows), ["series"])


def test_temperature_forecasts_cover_validation_rows_and_beat_naive_baseline(
    spark, data_dir
):
    forecasts = weather.weather_temperature_forecast(spark, data_dir).toPandas()
    series = run_sql(data_dir, weather_sql.STANDARDIZED_SERIES_SQL).to_pandas()
    targets = series[(series.split == "valid") & (series.position >= 792)]
    expected = sorted(zip(targets.station_id, targets.observed_at))
    assert sorted(zip(forecasts.station_id, forecasts.target_at)) == expected
    readings = load(data_dir, "weather_readings")
    assert set(zip(forecasts.target_at, forecasts.actual)) <= set(
        zip(readings.observed_at, readings.temperature)
    )
    for _, station in forecasts.sort_values("target_at").groupby("station_id"):
        assert station.naive.tolist()[78:] == station.actual.tolist()[:-78]
    mae = forecasts[["forecast", "naive"]].sub(forecasts.actual, axis=0).abs().mean()
    assert mae.forecast < 0.6 * mae.naive


def test_future_temperatures_do_not_leak_into_forecasts(spark, tiny_dir, tmp_path):
    modified_sql = """SELECT * REPLACE (temperature + 30 * (observed_at > max(observed_at) OVER () - INTERVAL 10 HOUR)::INT
                                  AS temperature) FROM weather_readings"""
    before, after = (
        weather.weather_temperature_forecast(spark, input_dir)
        .toPandas()
        .sort_values(["station_id", "target_at"])
        for input_dir in (
            tiny_dir,
            derive_data_dir(tiny_dir, tmp_path, weather_readings=modified_sql),
        )
    )
    assert before.actual.tolist() != after.actual.tolist()
    np.testing.assert_allclose(before.forecast, after.forecast, atol=1e-6)


@pytest.mark.parametrize(
    "job", [traffic.traffic_huber_autoregression, traffic.traffic_dense_forecast]
)
def test_traffic_forecasters_beat_naive_baseline(spark, data_dir, job):
    forecasts = job(spark, data_dir).toPandas()
    baselines = (
        run_sql(data_dir, traffic_sql.SEASONAL_FORECASTS_SQL)
        .to_pandas()
        .sort_values("travel_date")
    )
    expected = baselines[baselines.groupby("route_id").cumcount() >= 1030]
    joined = forecasts.merge(expected, on=["route_id", "travel_date", "actual"])
    assert len(joined) == len(forecasts) == len(expected)
    assert (joined.forecast - joined.actual).abs().mean() < 0.7 * (
        joined.naive - joined.actual
    ).abs().mean()


def test_monthly_forecaster_beats_training_mean_baseline(spark, data_dir):
    forecasts = traffic.traffic_monthly_forecast(spark, data_dir).toPandas()
    months = run_sql(data_dir, traffic_sql.SCALED_MONTHS_SQL).to_pandas()
    train = months[months.split == "train"].groupby("route_id").passengers
    test = months[(months.split == "test") & (months.route_id.map(train.size()) >= 2)]
    assert len(forecasts) == len(test) - test.route_id.nunique()
    assert rmse(forecasts.forecast - forecasts.actual) < 0.8 * rmse(
        forecasts.route_id.map(train.mean()) - forecasts.actual
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (power.power_week_ahead_forecast, "power_readings"),
        (weather.weather_temperature_forecast, "weather_readings"),
        (traffic.traffic_huber_autoregression, "route_traffic"),
        (traffic.traffic_monthly_forecast, "route_traffic"),
    ],
)
def test_returns_no_forecasts_when_all_series_are_too_short(
    spark, tiny_dir, tmp_path, job, name
):
    assert (
        job(
            spark,
            derive_data_dir(tiny_dir, tmp_path, **{name: f"FROM {name} LIMIT 20"}),
        ).count()
        == 0
    )


def test_dense_traffic_forecast_does_not_checkpoint_windows(
    spark, tiny_dir, monkeypatch
):
    checkpointed_dtypes = []
    original_checkpoint = traffic.checkpoint
    monkeypatch.setattr(
        traffic,
        "checkpoint",
        lambda df: checkpointed_dtypes.extend(df.dtypes) or original_checkpoint(df),
    )
    assert (
        traffic.traffic_dense_forecast(
            spark, tiny_dir, training=traffic.Training(epochs=1)
        ).count()
        > 0
    )
    assert checkpointed_dtypes and not any(
        dtype.startswith("array") for _, dtype in checkpointed_dtypes
    )
