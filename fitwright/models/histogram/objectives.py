"""Loss functions for gradient boosting. Margins (raw scores) have one row per example and one column per tree in a round."""

import math
from dataclasses import dataclass

import numpy as np

from fitwright.operators.metrics import EPSILON


@dataclass(frozen=True)
class SquaredError:
    """Squared error for regression, initialized to the mean label."""

    def start(self, mean_label: float) -> list[float]:
        """Return the initial margins, before any tree is added."""
        return [mean_label]

    def outputs(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to predictions: regression estimates or class probabilities, depending on the objective."""
        return margins

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the loss for each row."""
        return np.square(outputs[:, 0] - labels)

    def slopes(
        self, outputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the residual (negative gradient) and the Hessian for each margin."""
        return labels[:, None] - outputs, np.ones_like(outputs)


@dataclass(frozen=True)
class LogLoss:
    """Binary log loss. The single margin is the log-odds of class 1, initialized from its rate in the training rows."""

    def start(self, mean_label: float) -> list[float]:
        positive_rate = min(max(mean_label, EPSILON), 1 - EPSILON)
        return [math.log(positive_rate / (1 - positive_rate))]

    def outputs(self, margins: np.ndarray) -> np.ndarray:
        probabilities = np.exp(-np.logaddexp(0, -margins))
        return np.hstack([1 - probabilities, probabilities])

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _compute_cross_entropy(outputs, labels)

    def slopes(
        self, outputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return labels[:, None] - outputs[:, 1:], outputs.prod(axis=1, keepdims=True)


@dataclass(frozen=True)
class SoftmaxLoss:
    """Multiclass cross-entropy with one margin per class, initialized to 0.

    The Hessian is approximated by twice its diagonal. This is an upper bound, so all classes can be updated at once.
    """

    classes: int

    def start(self, mean_label: float) -> list[float]:
        return [0.0] * self.classes

    def outputs(self, margins: np.ndarray) -> np.ndarray:
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return exp_margins / exp_margins.sum(axis=1, keepdims=True)

    def losses(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _compute_cross_entropy(outputs, labels)

    def slopes(
        self, outputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (labels[:, None] == np.arange(self.classes)) - outputs, 2 * outputs * (
            1 - outputs
        )


Objective = SquaredError | LogLoss | SoftmaxLoss

OBJECTIVES = {cls.__name__: cls for cls in (SquaredError, LogLoss, SoftmaxLoss)}


def _compute_cross_entropy(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return -np.log(
        np.clip(
            outputs[np.arange(len(labels)), labels.astype(np.intp)],
            EPSILON,
            1 - EPSILON,
        )
    )
