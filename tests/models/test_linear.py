import numpy as np
import pytest

from fitwright.models import linear, shards
from fitwright.models.estimators import NotConvergedError
from tests.support import collect_model_outputs


def test_least_squares_fits_multiple_outputs_and_ignores_constant_feature(
    examples, random
):
    features = np.column_stack([random.normal(size=(80, 2)), np.full(80, 0.1)])
    coefficients = np.array([[2.0, -1.0, 0.0], [0.5, 3.0, 0.0]])
    moments = linear.compute_moments(
        examples(features, features @ coefficients.T + [4, -4]), 3, outputs=2
    )
    model = moments.solve()
    np.testing.assert_allclose(model.coefficients, coefficients, atol=1e-9)
    assert (
        model.intercepts == pytest.approx([4, -4])
        and moments.r_squared() == pytest.approx(1)
        and moments.count == 80
    )


def test_merged_factors_handle_nearly_collinear_features(examples, random, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 2)
    shared_component, weak_signal = random.normal(size=(2, 200))
    features = np.column_stack(
        [
            1e6 * shared_component,
            shared_component + 1e-8 * weak_signal,
            np.zeros(200),
            np.full(200, 3.0),
        ]
    )
    model = linear.fit_least_squares(
        examples(features, weak_signal + 2).repartition(5), 4
    )
    np.testing.assert_allclose(model.apply(features)[:, 0], weak_signal + 2, atol=1e-5)


@pytest.mark.parametrize("fit", [linear.fit_huber, linear.fit_logistic])
def test_fit_raises_when_not_converged_within_max_passes(examples, random, fit):
    features = random.normal(size=(40, 1))
    with pytest.raises(NotConvergedError, match="in 1 passes"):
        fit(examples(features, (features[:, 0] > 0) * 1), "id", 1, max_passes=1)


def test_r_squared_is_none_for_constant_label(examples, random):
    assert (
        linear.compute_moments(
            examples(random.normal(size=(30, 1)), np.full(30, 0.7)), 1
        ).r_squared()
        is None
    )


@pytest.mark.parametrize("width", [3, 200])
def test_predictions_match_numpy_for_narrow_and_wide_models(examples, random, width):
    features = random.normal(size=(9, width))
    coefficients = random.normal(size=(2, width))
    outputs = collect_model_outputs(
        linear.LinearModel(coefficients.tolist(), [1.0, 2.0]),
        examples(features, np.zeros(9)),
    )
    np.testing.assert_allclose(outputs, features @ coefficients.T + [1, 2])


def test_huber_regression_is_robust_to_outliers(examples, random):
    features = random.normal(size=(400, 1))
    labels = 2 * features[:, 0] + np.where(np.arange(400) < 8, 1000, 0)
    model = linear.fit_huber(examples(features, labels), "id", 1)
    assert (
        model.coefficients[0][0] == pytest.approx(2, abs=0.03)
        and abs(model.intercepts[0]) < 0.03
    )


def test_logistic_regression_converges_to_weighted_optimum(examples, random):
    features = random.normal(size=(300, 2))
    weights = random.uniform(0, 5, 300)
    labels = (features[:, 0] + random.logistic(size=300) > 0.5).astype(np.int32)
    df = examples(features, labels, weight=weights)
    errors = (
        weights
        * (collect_model_outputs(linear.fit_logistic(df, "id", 2), df)[:, 1] - labels)
        / weights.sum()
    )
    np.testing.assert_allclose([errors.sum(), *(errors @ features)], 0, atol=2e-4)


@pytest.mark.parametrize("threshold", [0.0, 100.0], ids=["separable", "one_class"])
def test_logistic_regression_stays_finite_without_an_optimum(
    examples, random, threshold
):
    features = random.normal(size=(40, 1))
    labels = (features[:, 0] > threshold).astype(np.int32)
    model = linear.fit_logistic(examples(features, labels), "id", 1)
    margins = model.apply(features)[:, 0]
    assert (
        np.isfinite(margins).all()
        and np.logaddexp(0, np.where(labels, -margins, margins)).mean() < 1e-5
    )


@pytest.mark.parametrize("threshold", [0.0, 100.0], ids=["two_of_four", "one_of_four"])
def test_softmax_regression_outputs_probabilities_for_absent_classes(
    examples, random, threshold
):
    features = random.normal(size=(100, 2))
    labels = (features[:, 0] > threshold).astype(np.int32)
    df = examples(features, labels)
    outputs = collect_model_outputs(linear.fit_softmax(df, "id", 4), df)
    assert outputs.shape == (100, 4) and np.allclose(outputs.sum(axis=1), 1)
    assert (outputs.argmax(axis=1) == labels).mean() > 0.9
