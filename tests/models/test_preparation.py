import math

import numpy as np
import pytest

from fitwright.models.linear import LinearModel, fit_least_squares, fit_logistic
from fitwright.models.preparation import (
    FittedPipelines,
    RandomFourierFeatures,
    KeepCorrelated,
    MedianFill,
    PreparedModel,
    PrincipalAxes,
    QuadraticFeatures,
    Rescale,
    Winsorize,
    fit_preparations,
)
from tests.support import collect_model_outputs, collect_sorted_rows

STANDARD_STEPS = (MedianFill(), Rescale())


def fit_linear_model(df, key, width) -> LinearModel:
    return fit_least_squares(df, width)


def prepared(df, width: int, *steps) -> list:
    return [
        features
        for _, features in collect_sorted_rows(
            FittedPipelines(df, width).of(steps).transform(df), "id", "features"
        )
    ]


def test_each_step_is_fitted_on_previous_step_output(table):
    vectors = [
        [1.0, None],
        [3.0, math.nan],
        [math.inf, None],
        [11.0, None],
        [5.0, None],
    ]
    df = table(enumerate(vectors), "id int, features array<double>")
    pipelines = {
        "squares": (MedianFill(), Rescale("minmax"), QuadraticFeatures()),
        "standard": STANDARD_STEPS,
        "none": (),
    }
    fitted = fit_preparations(df, 2, pipelines)
    quadratic_features = [
        features for _, features in collect_sorted_rows(fitted["squares"].transform(df))
    ]
    np.testing.assert_allclose(
        quadratic_features, [[x, 0, x * x, 0, 0] for x in (0, 0.2, 0.3, 1, 0.4)]
    )
    np.testing.assert_allclose(
        fitted["standard"].steps[1].figures, [[4.8, np.std([1, 3, 4, 11, 5])], [0, 1]]
    )
    assert fitted["standard"].steps[0] is fitted["squares"].steps[0] and fitted[
        "none"
    ].widths == [2]


def test_reloaded_model_applies_same_preprocessing(spark, examples, random, tmp_path):
    df = examples(random.normal(3, 2, size=(20, 2)), np.zeros(20))
    [pipeline] = fit_preparations(
        df,
        2,
        {"all": (Rescale(), QuadraticFeatures(), RandomFourierFeatures(0.5, count=6))},
    ).values()
    model = PreparedModel(pipeline, LinearModel([[1.0, 2, 3, 4, 5, 6]], [0.0]))
    model.save(spark, str(tmp_path))
    assert pipeline.widths == [2, 2, 5, 6]
    np.testing.assert_array_equal(
        collect_model_outputs(PreparedModel.load(spark, str(tmp_path)), df),
        collect_model_outputs(model, df),
    )


def test_winsorize_clips_outliers_to_exact_quantiles(table):
    values = [-1e9, *map(float, range(2, 10)), 1e9, None, math.nan, math.inf]
    df = table(
        [(key, [value, None]) for key, value in enumerate(values)],
        "id int, features array<double>",
    )
    assert prepared(df, 2, Winsorize(5)) == [
        [clipped, None] for clipped in (2, 2, 3, 4, 5, 6, 7, 8, 8, 8, None, None, None)
    ]
    with pytest.raises(ValueError, match="three parts"):
        Winsorize(2)


@pytest.mark.parametrize("count", [2, 99])
def test_pca_projection_matches_svd(examples, random, count):
    features = random.normal(1, 1, size=(80, 12)) @ random.normal(size=(12, 12))
    components = np.linalg.svd(features - features.mean(axis=0))[2][:count]
    expected = (features - features.mean(axis=0)) @ np.transpose(
        [component * np.sign(max(component, key=abs)) for component in components]
    )
    actual = prepared(examples(features, np.zeros(80)), 12, PrincipalAxes(count))
    np.testing.assert_allclose(actual, expected, atol=1e-8)
    assert PrincipalAxes(count).width_after(12) == len(components)


def test_selects_most_correlated_features_regardless_of_sign_and_scale(
    examples, random
):
    features = random.normal(size=(200, 5)) * [0, 100, 0.01, 1, 1] + 0.1
    labels = 0.002 * features[:, 1] - 200 * features[:, 2] + 3 * features[:, 4]
    assert (
        prepared(examples(features, labels), 5, KeepCorrelated(2))
        == features[:, [2, 4]].tolist()
    )


def test_winsorize_pca_and_feature_selection_round_trip(
    spark, examples, random, tmp_path
):
    df = examples(random.normal(size=(30, 4)), random.normal(size=30))
    pipeline = FittedPipelines(df, 4).of(
        [Winsorize(10), PrincipalAxes(3), KeepCorrelated(2)]
    )
    model = PreparedModel(pipeline, LinearModel([[1.0, 2.0]], [0.0]))
    model.save(spark, str(tmp_path))
    assert PreparedModel.load(spark, str(tmp_path)) == model and pipeline.widths == [
        4,
        4,
        3,
        2,
    ]
