from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from fitwright.models.bundle import ModelBundle
from fitwright.models.linear import LinearModel
from fitwright.operators.roles import FeatureSpec
from fitwright.operators.tabular import TabularEncoder
from fitwright.plans import census, evaluation, evaluation_sql, scoring, scoring_sql
from fitwright.sources.keyed import MergeTable
from tests.support import (
    assert_matches_sql,
    derive_data_dir,
    load,
    pairwise_roc_auc,
    collect_sorted_rows,
    run_sql,
)


def test_decisions_use_saved_model_without_retraining_on_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    published = scoring.train_to_decisions(spark, data_dir, str(tmp_path))
    decisions = published.toPandas().merge(load(data_dir, "census_records"))
    test = decisions[decisions.source_file == "test"]
    assert pairwise_roc_auc(test.income_level != census.LOW_INCOME, test.score) >= 0.76
    scores = decisions.groupby("snapshot_date").score
    percentiles = np.maximum(
        1,
        np.ceil(
            100
            * (scores.rank(method="min", ascending=False) - 1)
            / (scores.transform("size") - 1)
        ),
    )
    assert (decisions.percentile == percentiles).all() and (
        decisions.decision == (percentiles <= 20)
    ).all()
    assert len(ModelBundle.load(spark, str(tmp_path / "bundle")).features) == 10
    monkeypatch.setattr(
        scoring, "train_income_model", lambda *_: pytest.fail("trained again")
    )
    assert collect_sorted_rows(
        scoring.train_to_decisions(spark, data_dir, str(tmp_path))
    ) == collect_sorted_rows(published)


def test_scoring_ignores_column_name_case_and_requires_all_features(
    spark, tiny_dir, tmp_path
):
    model = LinearModel([[0.05]], [-2.0], "logistic")
    encoder = TabularEncoder(FeatureSpec({"age": "numeric"}))
    bundle_dir = str(tmp_path / "bundle")
    population_sql = "FROM score_population"
    ModelBundle(
        "by_age", model, encoder, scoring.PERSON_SNAPSHOT_KEY, "logistic_regression"
    ).save(spark, bundle_dir)
    mixed_case_sql = (
        'SELECT * RENAME (age AS "AGE", person_id AS "Person_Id") FROM census_records'
    )
    mixed_case_dir = derive_data_dir(
        tiny_dir,
        tmp_path / "shouted",
        census_records=mixed_case_sql,
        score_population=population_sql,
    )
    expected = collect_sorted_rows(
        scoring.population_scoring(spark, tiny_dir, bundle_dir)
    )
    assert (
        expected
        and collect_sorted_rows(
            scoring.population_scoring(spark, mixed_case_dir, bundle_dir)
        )
        == expected
    )
    missing_age_sql = "SELECT * EXCLUDE (age) FROM census_records"
    missing_age_dir = derive_data_dir(
        tiny_dir,
        tmp_path / "narrow",
        census_records=missing_age_sql,
        score_population=population_sql,
    )
    with pytest.raises(ValueError, match="lacks these columns: age"):
        scoring.population_scoring(spark, missing_age_dir, bundle_dir)


def test_duplicate_keys_are_reported_with_counts(spark, data_dir, tmp_path):
    scoring.scoring_feature_table(spark, data_dir, str(tmp_path))
    duplicate_keys_sql = """SELECT person_id, snapshot_date, count(*) AS records
                   FROM census_records SEMI JOIN score_population USING (person_id, snapshot_date)
                   GROUP BY ALL HAVING records > 1"""
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "refused")), data_dir, duplicate_keys_sql
    )


def test_rerun_overwrites_only_selected_model_and_snapshot(spark, tiny_dir, tmp_path):
    column_options = {"entity_column": "member", "account_column": "policy"}
    initial = scoring.score_table_publish(
        spark, tiny_dir, str(tmp_path), **column_options
    ).toPandas()
    scope = {
        "model_name": initial.model_name[0],
        "snapshot_date": initial.snapshot_date[0],
    }
    scoring.score_table_publish(
        spark, tiny_dir, str(tmp_path), datetime(2024, 2, 1), **column_options, **scope
    )
    stored = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    in_scope = (stored.model_name == scope["model_name"]) & (
        stored.snapshot_date == scope["snapshot_date"]
    )
    assert len(stored) == len(initial) and {"member", "policy"} <= set(stored)
    assert in_scope.any() and in_scope.equals(
        stored.processed_at == "2024-02-01 00:00:00"
    )


def test_feature_table_drops_snapshots_removed_from_population(
    spark, tiny_dir, tmp_path
):
    before = collect_sorted_rows(
        scoring.scoring_feature_table(spark, tiny_dir, str(tmp_path / "out"))
    )
    population_sql = f"FROM score_population WHERE snapshot_date = '{before[0][1]}'"
    one_snapshot_dir = derive_data_dir(
        tiny_dir,
        tmp_path / "fewer",
        score_population=population_sql,
        census_records="FROM census_records",
    )
    after = collect_sorted_rows(
        scoring.scoring_feature_table(spark, one_snapshot_dir, str(tmp_path / "out"))
    )
    assert after == [row for row in before if row[1] == before[0][1]] != before


def test_rerun_without_valid_scores_deletes_rows_for_that_model(
    spark, tiny_dir, tmp_path
):
    initial = scoring.score_table_publish(
        spark, tiny_dir, str(tmp_path / "out"), score_cutoff=0.3
    ).toPandas()
    assert (initial.decision == (initial.score >= 0.3)).all()
    table_queries = {
        name: f"FROM {name}" for name in ("census_records", "score_population")
    }
    table_queries["prediction_log"] = (
        "SELECT * REPLACE (-1e0 AS score) FROM prediction_log"
    )
    invalid_scores_dir = derive_data_dir(tiny_dir, tmp_path, **table_queries)
    assert scoring.score_table_publish(
        spark,
        invalid_scores_dir,
        str(tmp_path / "out"),
        model_name=initial.model_name[0],
    ).isEmpty()
    stored = spark.read.parquet(str(tmp_path / "out" / "scores")).toPandas()
    assert sorted(stored.model_name) == sorted(
        initial.model_name[initial.model_name != initial.model_name[0]]
    )


def test_saved_models_publish_with_per_model_cutoffs(spark, data_dir, tmp_path):
    published = scoring.income_models_publish(spark, data_dir, str(tmp_path))
    expected_keys_sql = """SELECT snapshot_date, person_id, min(account_id) AS account_id, max(record_id) AS record_id
               FROM census_records JOIN score_population USING (person_id, snapshot_date) GROUP BY ALL"""
    assert_matches_sql(
        published.where("model_name = 'INCOME_ONEHOT'").select(published.columns[:4]),
        data_dir,
        expected_keys_sql,
    )
    rules = {
        "INCOME_BOOSTED": "percentile <= 10",
        "INCOME_WEIGHTED": "score >= 0.3",
        "INCOME_ONEHOT": "score > 0.5",
    }
    scores_by_model = dict(
        list(
            published.toPandas()
            .merge(load(data_dir, "census_records"))
            .groupby("model_name")
        )
    )
    for name, rule in rules.items():
        test = scores_by_model[name][scores_by_model[name].source_file == "test"]
        assert (
            scores_by_model[name].decision == scores_by_model[name].eval(rule)
        ).all()
        assert (
            pairwise_roc_auc(test.income_level != census.LOW_INCOME, test.score) >= 0.7
        )

    snapshot = test.snapshot_date.iloc[0]
    unlabelled_sql = "SELECT * EXCLUDE (income_level) FROM census_records"
    even_ids_sql = "FROM score_population WHERE person_id % 2 = 0"
    rerun_dir = derive_data_dir(
        data_dir,
        tmp_path / "later",
        census_records=unlabelled_sql,
        score_population=even_ids_sql,
    )
    scope = {"model_name": "INCOME_WEIGHTED", "snapshot_date": snapshot}
    scoring.publish_model_scores(
        spark, rerun_dir, str(tmp_path / "models"), str(tmp_path), **scope
    )
    expected_df = published.where(
        f"model_name != 'INCOME_WEIGHTED' OR snapshot_date != '{snapshot}' OR person_id % 2 = 0"
    )
    columns = "model_name", "record_id", "score"
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "scores")), *columns
    ) == collect_sorted_rows(expected_df, *columns)


def test_upsert_resumes_from_first_uncommitted_day_and_merges_late_rows(
    spark, tiny_dir, tmp_path, monkeypatch
):
    initial_log_sql = "FROM prediction_log WHERE scored_at < '2024-01-04'"
    data_dir = derive_data_dir(
        tiny_dir, tmp_path / "first", prediction_log=initial_log_sql
    )
    original_merge = MergeTable.merge

    def fail_on_third_day(store: MergeTable, batch_id: str, *args) -> None:
        if batch_id.startswith("2024-01-03"):
            raise InterruptedError
        original_merge(store, batch_id, *args)

    def count_commits() -> int:
        return len(list(tmp_path.glob("out/store/commits/*.json")))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "merge", fail_on_third_day)
        scoring.score_store_upsert(spark, data_dir, str(tmp_path / "out"))
    assert count_commits() == 2
    scoring.score_store_upsert(spark, data_dir, str(tmp_path / "out"))
    assert count_commits() == 3
    late_log_sql = f"{initial_log_sql} UNION ALL SELECT 999999, 'late', 0, 1, 0.5, NULL, TIMESTAMP '2024-01-01 12:00:00'"
    data_dir = derive_data_dir(
        tiny_dir, tmp_path / "second", prediction_log=late_log_sql
    )
    assert_matches_sql(
        scoring.score_store_upsert(spark, data_dir, str(tmp_path / "out")),
        data_dir,
        scoring_sql.CURRENT_SCORES_SQL,
    )
    assert count_commits() == 4


def test_approx_cutoffs_are_within_rank_error_tolerance(spark, data_dir):
    predictions = load(data_dir, "prediction_log").drop_duplicates("prediction_id")
    predictions = predictions[
        (predictions.epoch_no == 0) & predictions.score.between(0, 1)
    ]
    cutoffs = (
        scoring.approx_score_cutoffs(spark, data_dir)
        .toPandas()
        .sort_values("percentile")
    )
    assert set(cutoffs.model_name) == set(predictions.model_name)
    for name, model_cutoffs in cutoffs.groupby("model_name"):
        scores = predictions.score[predictions.model_name == name].values[:, None]
        target_ranks = len(scores) * np.arange(1, 100) / 100
        tolerance = 0.001 * len(scores) + 1
        assert model_cutoffs.cutoff.is_monotonic_decreasing and set(
            model_cutoffs.scores
        ) == {len(scores)}
        assert (
            (scores > model_cutoffs.cutoff.values).sum(axis=0)
            <= target_ranks + tolerance
        ).all()
        assert (
            (scores >= model_cutoffs.cutoff.values).sum(axis=0)
            >= target_ranks - tolerance
        ).all()


def test_approx_auc_error_is_bounded_by_pairs_within_one_threshold_step(
    spark, data_dir
):
    estimates = (
        evaluation.approx_roc_area(spark, data_dir)
        .toPandas()
        .set_index(evaluation.RUN_KEYS)
    )
    curves = (
        run_sql(data_dir, evaluation_sql.ROC_CURVE_SQL)
        .to_pandas()
        .sort_values("threshold", ascending=False)
    )
    assert len(estimates) == curves.groupby(evaluation.RUN_KEYS).ngroups
    for run_key, curve in curves.groupby(evaluation.RUN_KEYS):
        pair_counts = np.outer(
            np.diff(curve.tp, prepend=0), np.diff(curve.fp, prepend=0)
        )
        score_diffs = np.subtract.outer(curve.threshold.values, curve.threshold.values)
        estimate = estimates.loc[run_key]
        assert (estimate.positives, estimate.negatives) == (
            curve.tp.max(),
            curve.fp.max(),
        )
        if pair_counts.sum() == 0:
            assert pd.isna(estimate.auc)
            continue
        max_error = (
            1e-6
            + np.average(
                (score_diffs != 0) & (np.abs(score_diffs) <= 1 / 199),
                weights=pair_counts,
            )
            / 2
        )
        assert (
            abs(
                estimate.auc
                - np.average(np.sign(score_diffs) + 1, weights=pair_counts) / 2
            )
            <= max_error
        )
