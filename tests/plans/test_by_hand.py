"""End-to-end job tests against hand-computed results on small synthetic inputs, plus checks of the output tables."""

import math

import numpy as np
import pandas as pd
import pytest

from fitwright.plans import (
    census,
    evaluation,
    example_lines,
    power,
    reviews,
    traffic,
    weather,
)
from tests.support import derive_data_dir, load, collect_sorted_rows


@pytest.fixture
def four_predictions(tiny_dir, tmp_path) -> str:
    """Create a data directory with predictions for two divorced and two engaged records.

    Their class 0 logits are 3, 1, 1 and 0, so every other class ranks them in reverse order.
    """
    records_sql = """SELECT one.* REPLACE (i AS record_id, if(i < 2, ' divorced', 'engaged ') AS marital_stat)
                 FROM (FROM census_records LIMIT 1) one, range(4) records(i)"""
    log_sql = """SELECT id::BIGINT AS prediction_id, 'm' AS model_name, 0 AS epoch_no, record::BIGINT AS record_id,
                    NULL::DOUBLE AS score, [logit, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS logits,
                    TIMESTAMP '2024-01-01' AS scored_at
             FROM (VALUES (1, 0, -9), (2, 0, 3), (3, 1, 1), (4, 2, 1), (4, 2, 1), (5, 3, 0), (6, 77, 5))
                  AS logged(id, record, logit)"""
    return derive_data_dir(
        tiny_dir, tmp_path, census_records=records_sql, prediction_log=log_sql
    )


def test_auc_per_class(spark, four_predictions):
    auc_rows = collect_sorted_rows(
        evaluation.multiclass_auc(spark, four_predictions),
        "class_no",
        "positives",
        "auc",
        "mean_auc",
    )
    assert auc_rows == [
        (0, 2, 0.875, 0.875),
        (1, 2, 0.875, 0.875),
        *[(class_no, 0, None, 0.875) for class_no in range(2, 7)],
    ]


def test_roc_curve_per_class(spark, four_predictions):
    curve = evaluation.multiclass_roc_curve(spark, four_predictions).where(
        "class_no = 0"
    )
    probabilities = [
        pytest.approx(math.exp(logit) / (math.exp(logit) + 6)) for logit in range(4)
    ]
    expected = [
        (probabilities[0], 1.0, 1.0, 0.5),
        (probabilities[1], 1.0, 0.5, 2 / 3),
        (probabilities[3], 0.5, 0.0, 1.0),
    ]
    assert (
        collect_sorted_rows(curve, "threshold", "tpr", "fpr", "precision") == expected
    )


def test_power_baseline_errors_on_linear_trend(spark, tiny_dir, tmp_path):
    """Four of six weeks are training data. Both test weeks have a previous day; only the last has 30 days of history."""
    readings_sql = """SELECT one.* REPLACE (i AS reading_id,
                                        strftime(DATE '2021-01-03' + i::INT, '%d/%m/%Y') AS reading_date,
                                        '12:00:00' AS reading_time, i::VARCHAR AS active_power)
                  FROM (FROM power_readings LIMIT 1) one, range(42) days(i)"""
    errors = power.power_walk_forward_baselines(
        spark, derive_data_dir(tiny_dir, tmp_path, power_readings=readings_sql)
    )
    expected = [
        ("moving_average", 0, 7, round(math.sqrt(18.5**2 + 4), 6)),
        *[("moving_average", day, 1, 14.5 + day) for day in range(1, 8)],
        ("naive", 0, 14, round(math.sqrt(20), 6)),
        *[("naive", day, 2, day) for day in range(1, 8)],
    ]
    assert (
        collect_sorted_rows(errors, "method", "horizon", "points", "rmse") == expected
    )


def test_weather_naive_baseline_error_on_linear_trend(spark, tiny_dir, tmp_path):
    """2145 of 3000 rows are training data. The first target is row 1584, and the forecast horizon is 150 rows."""
    measures_sql = ", ".join(f"i::DOUBLE AS {name}" for name in weather.COLUMNS)
    readings_sql = f"""SELECT i AS log_id, 1::BIGINT AS station_id, make_timestamp(i * 600000000) AS observed_at, {measures_sql}
                   FROM range(3000) readings(i)"""
    errors = weather.weather_naive_baseline(
        spark, derive_data_dir(tiny_dir, tmp_path, weather_readings=readings_sql)
    )
    expected_error = pytest.approx(150 / math.sqrt((2145**2 - 1) / 12))
    assert collect_sorted_rows(errors) == [
        (1, "train", 561, expected_error),
        (1, "valid", 855, expected_error),
    ]


def test_flat_vectors_are_consistent_with_mean_and_max_pooling(
    spark, tiny_dir, tmp_path
):
    reviews.pooled_review_vectors(spark, tiny_dir, str(tmp_path))
    stored = pd.read_parquet(tmp_path / "vectors")
    token_vectors = np.stack(stored.flat_vector).reshape(len(stored), 20, 100)
    np.testing.assert_allclose(
        token_vectors.mean(axis=1), np.stack(stored.mean_vector), atol=1e-6
    )
    np.testing.assert_array_equal(
        token_vectors.max(axis=1), np.stack(stored.max_vector)
    )


def test_inverse_weather_scaling_restores_temperatures(spark, tiny_dir, tmp_path):
    scaled = weather.weather_standardize(spark, tiny_dir, str(tmp_path)).toPandas()
    joined = scaled.merge(pd.read_parquet(tmp_path / "scaling"))
    readings = load(tiny_dir, "weather_readings")
    temperatures = (
        joined.temperature * joined.temperature_scale + joined.temperature_center
    )
    restored = set(zip(joined.observed_at, temperatures.round(6)))
    assert len(joined) == len(scaled) and restored <= set(
        zip(readings.observed_at, readings.temperature.round(6))
    )


def test_traffic_minmax_ranges_are_fitted_on_training_months(spark, tiny_dir, tmp_path):
    months = traffic.traffic_monthly_minmax(spark, tiny_dir, str(tmp_path)).toPandas()
    train = months[months.split == "train"].groupby("route_id").passengers
    ranges = pd.read_parquet(tmp_path / "ranges").set_index("route_id").sort_index()
    np.testing.assert_array_equal(
        ranges, np.transpose([train.min(), (train.max() - train.min()).replace(0, 1)])
    )


def test_capped_index_lists_most_frequent_values(spark, tiny_dir, tmp_path):
    census.census_capped_frequency_index(spark, tiny_dir, str(tmp_path))
    counts = (
        load(tiny_dir, "census_records")
        .query("source_file == 'train'")
        .education.value_counts()
    )
    index = (
        pd.read_parquet(tmp_path / "index")
        .query("column_name == 'education'")
        .sort_values("code")
    )
    assert (
        index.category.tolist()
        == sorted(counts.index, key=lambda value: (-counts[value], value))[:4]
    )


def test_examples_are_partitioned_by_file_name(spark, tiny_dir, tmp_path):
    parsed = example_lines.labelled_vector_ingest(
        spark, tiny_dir, str(tmp_path)
    ).toPandas()
    for file_name, lines in parsed[parsed.valid].groupby("file_name"):
        stored = pd.read_parquet(tmp_path / "examples" / f"file_name={file_name}")
        assert sorted(stored.line_id) == sorted(lines.line_id)
        assert set(stored.features.map(len)) == {
            500 if file_name.startswith("engine") else 784
        }


def test_weather_windows_are_stored_in_full_and_compress_well(
    spark, data_dir, tmp_path
):
    num_windows = weather.weather_strided_windows(
        spark, data_dir, str(tmp_path)
    ).count()
    lengths = (
        spark.read.parquet(str(tmp_path / "windows"))
        .selectExpr("length(inputs)")
        .distinct()
        .collect()
    )
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "windows").glob("*.parquet")
    )
    assert (
        lengths == [(120 * 7 * 8,)] and stored_bytes < 0.03 * num_windows * 120 * 7 * 8
    )
