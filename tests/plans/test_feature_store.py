from fitwright.plans import feature_store, scoring, scoring_sql
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def test_bucketed_features_match_shuffle_join_and_are_read_without_shuffle(
    spark, data_dir, tmp_path
):
    features_df = feature_store.bucketed_feature_join(
        spark, data_dir, str(tmp_path), buckets=5
    )
    assert_matches_sql(features_df, data_dir, scoring_sql.FEATURE_TABLE_SQL)
    other_features_df = feature_store.fetch_stored_features(
        spark, str(tmp_path / "store"), ["sex", "race"]
    )
    assert collect_sorted_rows(other_features_df) == collect_sorted_rows(
        scoring.scoring_feature_table(spark, data_dir, features=["sex", "race"])
    )
    assert "Exchange" not in get_physical_plan(
        other_features_df
    ) and "education" not in get_physical_plan(other_features_df)
