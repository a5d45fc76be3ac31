from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from fitwright.operators import scoring
from tests.support import collect_sorted_rows, evaluate_expression


def test_prior_correction(table):
    scores_df = table([(0.0,), (0.8,), (1.0,)], "score double")
    assert evaluate_expression(
        scores_df, scoring.apply_prior_correction(col("score"), 0.5, 0.1)
    ) == [0.0, 0.307692, 1.0]
    with pytest.raises(ValueError, match="strictly between"):
        scoring.apply_prior_correction(col("score"), train_rate=0.0)


def test_rank_percentiles_and_quantile_bins_differ_on_small_groups(table, both_sizes):
    scores_df = table(
        [("a", 0.9), ("a", 0.8), ("a", 0.8), ("a", 0.1), ("alone", 0.3)],
        "group string, score double",
    )
    by_rank = collect_sorted_rows(
        scoring.add_rank_percentile(scores_df, ["group"]), "group", "percentile"
    )
    by_quantile = collect_sorted_rows(
        scoring.add_quantile_bins(scores_df, ["group"]), "group", "percentile"
    )
    assert [percentile for _, percentile in by_rank] == [25, 50, 50, 100, 100]
    assert [percentile for _, percentile in by_quantile] == [1, 34, 34, 100, 1]


def test_percentiles_have_no_floating_point_error(spark):
    ranked_df = scoring.add_rank_percentile(
        spark.range(1, 101).withColumn("score", -col("id"))
    )
    assert collect_sorted_rows(ranked_df, "id", "percentile") == [
        (rank, rank) for rank in range(1, 101)
    ]


def test_score_cutoff_takes_precedence_over_percentile_cutoff(table):
    df = table([(0.5, 21)], "score double, percentile int")
    rules = [
        scoring.apply_decision_rule(),
        scoring.apply_decision_rule(0.5, 20),
        scoring.apply_decision_rule(None, 20),
        scoring.apply_decision_rule(None, 21),
    ]
    assert evaluate_expression(df, array(*rules)) == [[0, 1, 0, 1]]


def test_score_table_fills_missing_account_column_with_null(table):
    snapshot_date = date(2024, 1, 31)
    scores_df = table(
        [("m", 7, snapshot_date, 0.4)],
        "model_name string, member int, snapshot_date date, score double",
    )
    output_df = scoring.build_score_table(
        scores_df, datetime(2024, 2, 1, 6), "member", "policy"
    )
    assert output_df.columns[1:3] == ["member", "policy"]
    assert collect_sorted_rows(output_df) == [
        (snapshot_date, 7, None, "m", 0.4, 1, 1, "2024-02-01 06:00:00")
    ]
