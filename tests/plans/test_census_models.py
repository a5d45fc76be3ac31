import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fitwright.models.bundle import ModelBundle
from fitwright.models.sparse import IndicatorEncoder, SparseLogistic
from fitwright.models.trees import BoostingSettings
from fitwright.plans import census, income
from tests.support import (
    accuracy,
    assert_binary_scores,
    derive_data_dir,
    load,
    read_report,
    pairwise_roc_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def records(data_dir) -> pd.DataFrame:
    df = load(data_dir, "census_records").set_index("record_id")
    return df.assign(label=(df.income_level != census.LOW_INCOME).astype(int))


def assert_bundle_reproduces_scores(
    spark, data_dir: str, output_dir, scored: pd.DataFrame
) -> None:
    bundle = ModelBundle.load(spark, str(output_dir / "bundle"))
    raw_df = census.read_census(spark, data_dir)
    scores = dict(
        collect_sorted_rows(bundle.score(raw_df.select(census.KEY, *bundle.features)))
    )
    assert scores == pytest.approx(scored.score.to_dict(), abs=1e-6)


def test_bernoulli_split_is_independent_of_label(spark, data_dir, records):
    split = (
        census.bernoulli_split(spark, data_dir).toPandas().set_index("record_id").split
    )
    for _, group in (split == "train").groupby(records.label):
        assert abs(group.mean() - 0.85) < 5 * math.sqrt(0.1275 / len(group))


def test_rejected_records_are_quarantined_with_source_columns(
    spark, tiny_dir, tmp_path
):
    result = census.census_standard_features(spark, tiny_dir, str(tmp_path)).toPandas()
    rejected = pd.read_parquet(tmp_path / "rejected")
    features = pd.read_parquet(tmp_path / "features")
    assert set(rejected.record_id) == set(result.record_id[result.unseen > 0]) != set()
    assert (
        set(features.record_id) == set(result.record_id[result.unseen == 0])
        and "education" in rejected
    )


def test_missing_column_error_includes_column_name(spark, tiny_dir, tmp_path):
    missing_column_dir = derive_data_dir(
        tiny_dir,
        tmp_path,
        census_records="SELECT * EXCLUDE (education) FROM census_records",
    )
    with pytest.raises(ValueError, match="lacks these columns: education"):
        income.income_boosted_classifier(spark, missing_column_dir)


def test_boosted_income_model(spark, data_dir, records, tmp_path):
    scored = (
        income.income_boosted_classifier(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("record_id")
    )
    assert_binary_scores(scored)
    assert scored.label.sort_index().tolist() == records.label.sort_index().tolist()
    test = scored[scored.split == "test"]
    valid = scored[scored.split == "valid"]
    assert set(test.index) == set(records.index[records.source_file != "train"])
    assert pairwise_roc_auc(test.label, test.score) >= 0.78
    assert read_report(tmp_path)["valid"]["auc"] == pytest.approx(
        pairwise_roc_auc(valid.label, valid.score)
    )
    assert_bundle_reproduces_scores(spark, data_dir, tmp_path, scored)


def test_boosted_model_is_independent_of_test_rows_and_row_order(
    spark, tiny_dir, tmp_path
):
    modified_sql = """SELECT * REPLACE (if(source_file = 'test', ' A new value', education) AS education,
                                   if(source_file = 'test', NULL, income_level) AS income_level)
                 FROM census_records ORDER BY record_id DESC"""
    original_rows, modified_rows = (
        collect_sorted_rows(
            income.income_boosted_classifier(
                spark, input_dir, boosting=BoostingSettings(trees=3)
            ).where("split != 'test'")
        )
        for input_dir in (
            tiny_dir,
            derive_data_dir(tiny_dir, tmp_path, census_records=modified_sql),
        )
    )
    assert original_rows == modified_rows


def test_weighted_income_network_restores_best_epoch(
    spark, data_dir, records, tmp_path
):
    scored = (
        income.income_weighted_network(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("record_id")
    )
    weights = records.instance_weight
    expected_weights = weights.where(np.isfinite(weights) & (weights > 0), 0)
    assert scored.weight.to_dict() == expected_weights.to_dict()
    test = scored[scored.split == "test"]
    valid = scored[scored.split == "valid"]
    assert pairwise_roc_auc(test.label, test.score) >= 0.75
    loss = np.average(
        -np.log(np.where(valid.label, valid.score, 1 - valid.score)),
        weights=valid.weight,
    )
    assert loss == pytest.approx(
        min(epoch["valid_loss"] for epoch in read_report(tmp_path)["epochs"]), abs=1e-5
    )
    assert_bundle_reproduces_scores(spark, data_dir, tmp_path, scored)


def test_one_hot_income_network(spark, data_dir, records):
    scored = income.income_onehot_network(spark, data_dir).toPandas()
    assert_binary_scores(scored)
    valid = scored[scored.split == "valid"]
    assert (
        len(valid) == round(len(records) / 5)
        and (valid.label.values == records.label[valid.record_id]).all()
    )
    assert pairwise_roc_auc(valid.label, valid.score) >= 0.72


def test_weighted_logistic_fit_converges(spark, data_dir, records):
    terms = income.weighted_logistic_fit(spark, data_dir).toPandas().set_index("term")
    train = records[
        (records.source_file == "train")
        & np.isfinite(records.instance_weight)
        & (records.instance_weight > 0)
    ]
    numeric_features = train[census.NUMERIC_COLUMNS].fillna(0)
    design_matrix = (
        (numeric_features - numeric_features.mean()) / numeric_features.std(ddof=0)
    ).assign(intercept=1.0)
    normalized_weights = train.instance_weight / train.instance_weight.sum()
    scores = 1 / (1 + np.exp(-design_matrix @ terms.coefficient))
    gradient = design_matrix.T @ (normalized_weights * (scores - train.label))
    hessian = design_matrix.T @ design_matrix.mul(
        normalized_weights * scores * (1 - scores), axis=0
    )
    assert gradient @ np.linalg.solve(hessian, gradient) < 1e-6
    assert terms.mean_loss.tolist() == pytest.approx(
        [normalized_weights @ -np.log(np.where(train.label, scores, 1 - scores))] * 8
    )
    assert set(terms.records) == {len(train)}


def test_crossed_logistic_model_converges_and_scores_raw_records(
    spark, data_dir, records, tmp_path
):
    scored = (
        income.income_crossed_logistic(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("record_id")
    )
    assert_binary_scores(scored)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    model_dir = str(tmp_path / "model")
    assert (
        len(scored) == len(records) and pairwise_roc_auc(test.label, test.score) >= 0.75
    )
    encoder = IndicatorEncoder.load(spark, model_dir)
    model = SparseLogistic.load(spark, model_dir)
    residuals = train.weight * (train.label - train.score) / train.weight.sum()
    values = records.loc[train.index].astype("string").fillna("NA")
    expected_coefficients = [
        residuals.groupby([values[name] for name in term]).sum() / 0.003
        for term in encoder.terms
    ]
    indicator_coefficients = model.coefficients[: -len(census.NUMERIC_COLUMNS)]
    np.testing.assert_allclose(
        np.sort(indicator_coefficients),
        np.sort(np.hstack(expected_coefficients)),
        atol=0.01,
    )
    rescored_df = model.predict(
        encoder.transform(census.read_census(spark, data_dir))
    ).selectExpr("record_id", "output[1]")
    assert dict(collect_sorted_rows(rescored_df)) == pytest.approx(
        scored.score.to_dict()
    )


def test_known_informative_features_rank_in_top_ten(spark, data_dir):
    top_features = (
        income.top_feature_importance(spark, data_dir).toPandas().sort_values("rank")
    )
    assert (
        top_features["rank"].tolist() == list(range(1, 11))
        and top_features.importance.is_monotonic_decreasing
    )
    assert {"education", "weeks_worked_in_year"} <= set(
        top_features.feature
    ) and top_features.importance.sum() <= 1 + 1e-9


def test_bundle_round_trip_preserves_scores(spark, data_dir, records):
    scored = income.model_bundle_round_trip(spark, data_dir).toPandas()
    assert len(scored) == (
        records.source_file == "test"
    ).sum() and scored.score_before.equals(scored.score_after)
    assert set(zip(scored.model_name, scored.version)) == {("INCOME_PROPENSITY", "1.0")}
    assert pairwise_roc_auc(records.label[scored.record_id], scored.score_after) >= 0.75
