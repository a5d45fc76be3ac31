"""Compare every job that can be expressed in SQL against its reference query."""

import pytest

from fitwright.plans import (
    census,
    census_sql,
    evaluation,
    evaluation_sql,
    example_lines,
    example_lines_sql,
    garments,
    garments_sql,
    power,
    power_sql,
    reviews,
    reviews_sql,
    scoring,
    scoring_sql,
    traffic,
    traffic_sql,
    weather,
    weather_sql,
)
from fitwright.storage import checkpoint
from tests.support import assert_matches_sql, derive_data_dir, get_physical_plan

REFERENCE_SQL = {
    census.census_role_schema: census_sql.COLUMN_PROFILE_SQL,
    census.census_category_vocab: census_sql.CATEGORY_VOCABULARY_SQL,
    census.census_onehot_features: census_sql.ONE_HOT_FEATURES_SQL,
    census.census_capped_frequency_index: census_sql.CAPPED_FREQUENCY_INDEX_SQL,
    census.census_standard_features: census_sql.STANDARD_FEATURES_SQL,
    census.source_feature_names: census_sql.SOURCE_FEATURES_SQL,
    evaluation.binary_threshold_metrics: evaluation_sql.THRESHOLD_METRICS_SQL,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE_SQL,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD_SQL,
    evaluation.early_stopping_epochs: evaluation_sql.STOPPING_EPOCHS_SQL,
    evaluation.softmax_predictions: evaluation_sql.SOFTMAX_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.multiclass_auc: evaluation_sql.CLASS_AREAS_SQL,
    evaluation.multiclass_roc_curve: evaluation_sql.CLASS_CURVES_SQL,
    evaluation.weighted_log_loss: evaluation_sql.LOG_LOSS_SQL,
    example_lines.labelled_vector_ingest: example_lines_sql.LABELLED_VECTORS_SQL,
    garments.garment_tensor_prep: garments_sql.IMAGE_TENSORS_SQL,
    power.power_seasonal_fill: power_sql.REPAIRED_READINGS_SQL,
    power.power_daily_totals: power_sql.DAILY_TOTALS_SQL,
    power.power_weekly_blocks: power_sql.WEEKLY_BLOCKS_SQL,
    power.power_multi_horizon_windows: power_sql.WEEK_TO_WEEK_WINDOWS_SQL,
    power.power_walk_forward_baselines: power_sql.BASELINE_ERRORS_SQL,
    reviews.word_frequency_vocab: reviews_sql.WORD_VOCABULARY_SQL,
    reviews.padded_sequences: reviews_sql.PADDED_SEQUENCES_SQL,
    reviews.embedding_matrix: reviews_sql.EMBEDDING_MATRIX_SQL,
    reviews.pooled_review_vectors: reviews_sql.POOLED_VECTORS_SQL,
    scoring.scoring_feature_table: scoring_sql.FEATURE_TABLE_SQL,
    scoring.score_table_publish: scoring_sql.SCORE_TABLE_SQL,
    scoring.decision_rules: scoring_sql.DECISIONS_SQL,
    scoring.score_store_upsert: scoring_sql.CURRENT_SCORES_SQL,
    traffic.traffic_seasonal_forecasts: traffic_sql.SEASONAL_FORECASTS_SQL,
    traffic.traffic_backtest_errors: traffic_sql.BACKTEST_ERRORS_SQL,
    traffic.traffic_lookback_windows: traffic_sql.LOOKBACK_WINDOWS_SQL,
    traffic.traffic_seq2seq_windows: traffic_sql.SHIFTED_SEQUENCES_SQL,
    traffic.traffic_monthly_minmax: traffic_sql.SCALED_MONTHS_SQL,
    weather.weather_standardize: weather_sql.STANDARDIZED_SERIES_SQL,
    weather.weather_strided_windows: weather_sql.WINDOW_SUMMARIES_SQL,
    weather.weather_naive_baseline: weather_sql.NAIVE_ERRORS_SQL,
}

# Jobs that use a different query plan when a table is too large to fit in one partition or to broadcast.
SIZE_DEPENDENT_JOBS = [
    evaluation.model_leaderboard,
    evaluation.roc_curve,
    reviews.pooled_review_vectors,
    scoring.score_table_publish,
    weather.weather_strided_windows,
]


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every written or checkpointed DataFrame, since the result's plan omits these."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method):
        return lambda df: (plans.append(get_physical_plan(df)), method(df))[1]

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


def test_single_partition_plan_is_captured_before_checkpoint(spark, stored_plans):
    result = checkpoint(spark.range(5).selectExpr("row_number() OVER (ORDER BY id)"))
    assert "SinglePartition" in stored_plans[
        0
    ] and "SinglePartition" not in get_physical_plan(result)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_with_scalable_plan(
    spark, data_dir, job, stored_plans
):
    result = job(spark, data_dir)
    plan = "\n".join([*stored_plans, get_physical_plan(result)])
    assert not [
        node
        for node in ("SinglePartition", "Cartesian", "NestedLoop", "BatchEvalPython")
        if node in plan
    ]
    assert_matches_sql(result, data_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_large_table_plan_matches_reference_sql(spark, tiny_dir, as_if_large, job):
    assert_matches_sql(job(spark, tiny_dir), tiny_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job", [traffic.traffic_seasonal_forecasts, traffic.traffic_seq2seq_windows]
)
def test_route_with_long_date_range_is_split_into_chunks(
    spark, tiny_dir, tmp_path, job
):
    long_route_sql = "SELECT -1, DATE '1700-01-01' + 10 * i::INT, (i * i % 500)::INT FROM range(10000) days(i)"
    data_dir = derive_data_dir(
        tiny_dir,
        tmp_path,
        route_traffic=f"FROM route_traffic UNION ALL {long_route_sql}",
    )
    result = job(spark, data_dir)
    assert "_chunk" in get_physical_plan(result)
    assert_matches_sql(result, data_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job", [power.power_daily_totals, power.power_walk_forward_baselines]
)
def test_outlier_date_does_not_skew_meter_into_one_task(spark, tiny_dir, tmp_path, job):
    outlier_sql = "SELECT * REPLACE (-1 AS reading_id, '1/1/2200' AS reading_date, '00:00:00' AS reading_time)"
    readings_sql = (
        f"FROM power_readings UNION ALL ({outlier_sql} FROM power_readings LIMIT 1)"
    )
    data_dir = derive_data_dir(tiny_dir, tmp_path, power_readings=readings_sql)
    result = job(spark, data_dir)
    assert "_chunk" in get_physical_plan(result) or len(result.inputFiles()) == 8
    assert_matches_sql(result, data_dir, REFERENCE_SQL[job])
