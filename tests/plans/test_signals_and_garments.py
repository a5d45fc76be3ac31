import math

import numpy as np
import pandas as pd
import pytest

from fitwright.plans import engines, garments
from fitwright.plans.example_lines_sql import LABELLED_VECTORS_SQL
from tests.support import (
    accuracy,
    assert_binary_scores,
    assert_class_probabilities,
    get_physical_plan,
    pairwise_roc_auc,
    run_sql,
)


@pytest.fixture(scope="module")
def lines(data_dir) -> pd.DataFrame:
    return (
        run_sql(data_dir, LABELLED_VECTORS_SQL)
        .drop(["features"])
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )


def get_valid_line_ids(lines: pd.DataFrame, file_name: str) -> list[int]:
    return lines.index[lines.valid & (lines.file_name == file_name)].tolist()


def test_boosted_classifier_detects_faults_and_quarantines_invalid_lines(
    spark, data_dir, lines, tmp_path
):
    scored = (
        engines.engine_fault_boosted_classifier(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("line_id")
    )
    assert scored.line_id.tolist() == get_valid_line_ids(lines, "engine_test.tsv")
    assert scored.label.tolist() == (lines.label[scored.line_id] == -1).tolist()
    assert_binary_scores(scored)
    assert pairwise_roc_auc(scored.label, scored.score) >= 0.93
    invalid_ids = lines.index[~lines.valid & lines.file_name.str.startswith("engine")]
    assert (
        sorted(pd.read_parquet(tmp_path / "quarantine").line_id) == invalid_ids.tolist()
    )


def test_best_checkpoint_scores_match_reported_loss(spark, data_dir, lines):
    scored = (
        engines.engine_fault_best_checkpoint(spark, data_dir)
        .toPandas()
        .sort_values("line_id")
    )
    validation = scored[scored.split == "valid"]
    test = scored[scored.split == "test"]
    train_ids = get_valid_line_ids(lines, "engine_train.tsv")
    assert validation.line_id.tolist() == train_ids[4 * len(train_ids) // 5 :]
    loss = -np.log(
        np.where(validation.label, validation.score, 1 - validation.score)
    ).mean()
    np.testing.assert_allclose(scored.best_loss, loss, atol=1e-5)
    assert pairwise_roc_auc(test.label, test.score) >= 0.8


def test_stored_tensors_have_channel_axis(spark, tiny_dir, tmp_path):
    garments.garment_tensor_prep(spark, tiny_dir, str(tmp_path))
    assert np.shape(
        spark.read.parquet(str(tmp_path / "tensors" / "split=valid")).first().image
    ) == (28, 28, 1)


def test_softmax_regression(spark, data_dir, lines):
    predictions = garments.garment_softmax_classifier(spark, data_dir).toPandas()
    assert_class_probabilities(predictions, 10)
    assert (
        sorted(predictions.line_id) == get_valid_line_ids(lines, "garment_test.csv")
        and accuracy(predictions) >= 0.78
    )


def test_dense_classifier_validates_on_first_rows_of_training_file(
    spark, data_dir, lines
):
    predictions = garments.garment_dense_classifier(spark, data_dir).toPandas()
    train_ids = get_valid_line_ids(lines, "garment_train.csv")
    assert (
        sorted(predictions.line_id[predictions.split == "valid"])
        == train_ids[: len(train_ids) // 12]
    )
    assert (
        predictions.confidence.between(0.1, 1).all()
        and accuracy(predictions[predictions.split == "test"]) >= 0.78
    )


def test_binary_boosting_separates_classes(spark, data_dir):
    scored = garments.garment_two_class_boosting(spark, data_dir).toPandas()
    test = scored[scored.split == "test"]
    assert (
        set(scored.label) == {0, 1}
        and len(test) == math.ceil(len(scored) / 5)
        and accuracy(test) >= 0.7
    )


def test_model_family_with_best_cv_accuracy_is_selected_and_evaluated(spark, data_dir):
    results = garments.garment_family_search(spark, data_dir).toPandas()
    assert results.index[results.chosen].tolist() == [results.cv_accuracy.idxmax()]
    assert (
        results.chosen.equals(results.test_accuracy.notna())
        and results.test_accuracy.max() >= 0.78
    )


def test_training_resumes_from_saved_weights(spark, data_dir, lines):
    predictions = garments.garment_resume_training(spark, data_dir).toPandas()
    probabilities = predictions.pivot(
        index="line_id", columns="stage", values="label_probability"
    )
    np.testing.assert_allclose(probabilities.saved, probabilities.reloaded, atol=1e-12)
    losses = -np.log(
        probabilities.loc[get_valid_line_ids(lines, "garment_train.csv")]
    ).mean()
    assert losses.resumed < losses.saved
    test = predictions[
        predictions.line_id.isin(get_valid_line_ids(lines, "garment_test.csv"))
    ]
    assert all(
        accuracy(test[test.stage == stage]) >= 0.75 for stage in ("resumed", "new_head")
    )


def test_lines_are_sorted_by_split_before_tensor_conversion(
    spark, tiny_dir, monkeypatch
):
    written = {}
    monkeypatch.setattr(
        garments.JobOutput,
        "write",
        lambda _, name, df, **options: written.update({name: df}),
    )
    garments.garment_tensor_prep(spark, tiny_dir)
    post_sort_plan, pre_sort_plan = get_physical_plan(written["tensors"]).split(
        "Sort [split"
    )
    assert "AS image" in post_sort_plan and "lambdafunction" not in pre_sort_plan
