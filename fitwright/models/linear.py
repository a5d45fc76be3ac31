"""Linear models. Least squares, Huber and logistic regression are solved from per-task partial aggregates.

The aggregates are quadratic in the feature count, independent of the row count, and take only a few passes. Moments
and Huber regression yield an all-zero model on empty input, so a job whose series are all too short produces empty
output instead of failing. Iterative solvers raise an error if they do not converge within the pass limit.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when, zip_with

from fitwright import storage
from fitwright.functions.arrays import array_sum, softmax
from fitwright.functions.columns import constant
from fitwright.functions.matrices import map_vectors
from fitwright.functions.numeric import sigmoid
from fitwright.models.estimators import (
    TOLERANCE,
    NotConvergedError,
    fit_logistic_to_convergence,
    finite_intercepts,
    vector_shards,
)
from fitwright.models.shards import (
    NoTrainingRowsError,
    as_arrays,
    packed_in_place,
    packed_shards,
    tree_sum,
    with_default_weight,
)
from fitwright.operators.strided import StridedWindows

# Inline up to this many coefficients as literals in the query plan; larger models justify a NumPy matrix product.
MAX_INLINE_COEFFICIENTS = 128


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one row of coefficients and one intercept per output.

    The ``logistic`` link converts a single output into the probabilities of classes 0 and 1.
    """

    coefficients: list[list[float]]
    intercepts: list[float]
    link: Literal["identity", "logistic", "softmax"] = "identity"

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Compute the linear outputs for a feature matrix. Each row's result is independent of its position."""
        return (
            np.einsum("ij,kj->ik", features, np.array(self.coefficients))
            + self.intercepts
        )

    def margins(self, features: Column) -> Column:
        """Return an array column of the linear outputs before the link function is applied."""
        if np.size(self.coefficients) > MAX_INLINE_COEFFICIENTS:
            return map_vectors(features, self.apply)
        products = [
            zip_with(features, constant(row, "array<double>"), lambda x, w: x * w)
            for row in self.coefficients
        ]
        return array(
            *[
                array_sum(terms) + intercept
                for terms, intercept in zip(products, self.intercepts)
            ]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add an ``output`` column by applying the link function to the margins of ``features``."""
        margins_df = rows.withColumn("output", self.margins(col("features")))
        if self.link == "logistic":
            margin = col("output")[0]
            return margins_df.withColumn(
                "output", array(sigmoid(-margin), sigmoid(margin))
            )
        return (
            margins_df.withColumn("output", softmax(col("output")))
            if self.link == "softmax"
            else margins_df
        )

    def as_layer(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight matrix and biases of an equivalent network output layer."""
        matrix = np.array(self.coefficients).T
        biases = np.array(self.intercepts)
        if self.link == "logistic":
            return np.hstack([np.zeros_like(matrix), matrix]), np.append(0.0, biases)
        return matrix, biases

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``linear.json``."""
        storage.write_json(spark, storage.join(folder, "linear.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(**storage.read_json(spark, storage.join(folder, "linear.json")))


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of ``[1, features, labels]`` over a set of rows.

    These sufficient statistics for least squares are additive, and their size is independent of the row count.
    """

    products: np.ndarray
    width: int

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products, self.width)

    @property
    def count(self) -> int:
        """The number of rows aggregated."""
        return round(self.products[0, 0])

    def solve(self, ridge: float = 0.0) -> LinearModel:
        """Minimize the mean squared error plus ``ridge`` times the squared L2 norm of the coefficients.

        Returns the minimum-norm solution if there are several, so a constant feature gets coefficient 0.
        """
        means, covariance = self.centered()
        feature_idx = slice(self.width)
        label_idx = slice(self.width, None)
        regularized_cov = covariance[feature_idx, feature_idx] + ridge * np.eye(
            self.width
        )
        coefficients = (
            np.linalg.pinv(regularized_cov, rcond=1e-12, hermitian=True)
            @ covariance[feature_idx, label_idx]
        )
        return LinearModel(
            coefficients.T.tolist(),
            (means[label_idx] - means[feature_idx] @ coefficients).tolist(),
        )

    def r_squared(self) -> float | None:
        """Return the R-squared of the least squares fit for the first label, or None if that label has no variance."""
        means, covariance = self.centered()
        explained_variance = np.dot(
            self.solve().coefficients[0], covariance[: self.width, self.width]
        )
        variance = covariance[self.width, self.width]
        return (
            float(explained_variance / variance)
            if variance > 1e-14 * means[self.width] ** 2
            else None
        )

    def centered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean vector and covariance matrix, with features ordered before labels."""
        raw_moments = self.products / (self.products[0, 0] or 1.0)
        return raw_moments[0, 1:], raw_moments[1:, 1:] - np.outer(
            raw_moments[0, 1:], raw_moments[0, 1:]
        )


def compute_moments_by_fold(
    rows: DataFrame, width: int, num_folds: int, outputs: int = 1
) -> list[Moments]:
    """Compute the moments of each zero-based ``fold`` in a single pass, without shuffling the rows.

    ``label`` is a scalar or an array of length ``outputs``. Features should be scaled, because uncentered sums lose
    precision when the variance is small.
    """

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for arrays in map(as_arrays, batches):
            design = _build_design_matrix(arrays)
            fold_matrices = (
                [design[arrays["fold"] == fold] for fold in range(num_folds)]
                if num_folds > 1
                else [design]
            )
            yield np.stack([matrix.T @ matrix for matrix in fold_matrices])

    size = 1 + width + outputs
    gram_matrices = _sum_or_zeros(
        rows.select("features", "label", "fold"),
        compute_gram_matrices,
        (num_folds, size, size),
    )
    return [Moments(gram_matrix, width) for gram_matrix in gram_matrices]


def compute_moments(rows: DataFrame, width: int, outputs: int = 1) -> Moments:
    """Compute the moments over all rows."""
    return compute_moments_by_fold(rows.withColumn("fold", lit(0)), width, 1, outputs)[
        0
    ]


def compute_window_moments(windows: StridedWindows) -> Moments:
    """Compute the moments of flattened windows and their anchor rows' ``label``. Windows stay local to each task."""
    df, unroll = windows.unrolled("label")

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for anchors, tensor in unroll(batches):
            design = _build_design_matrix(
                as_arrays(anchors) | {"features": tensor.reshape(len(tensor), -1)}
            )
            yield design.T @ design

    return Moments(
        _sum_or_zeros(df, compute_gram_matrices, (windows.size + 2,) * 2), windows.size
    )


def fit_out_of_fold_models(
    rows: DataFrame, width: int, num_folds: int
) -> dict[int, LinearModel]:
    """Fit one least squares model per fold on all other folds, using a single pass over the data."""
    fold_moments = compute_moments_by_fold(rows, width, num_folds)
    train_moments = {
        fold: fold_moments[:fold] + fold_moments[fold + 1 :]
        for fold in range(num_folds)
    }
    return {
        fold: sum(moments[1:], moments[0]).solve()
        for fold, moments in train_moments.items()
    }


def predict_by_fold(rows: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Add an ``output`` column using the regression model for each row's ``fold``."""
    predictions = [
        when(col("fold") == fold, model.margins(col("features")))
        for fold, model in models.items()
    ]
    return rows.withColumn("output", coalesce(*predictions))


def fit_least_squares(rows: DataFrame, width: int) -> LinearModel:
    """Fit least squares in one pass for poorly scaled or nearly collinear features, such as polynomial terms.

    Tasks merge triangular QR factors (TSQR; Demmel et al., 2012), which retain twice as many significant digits as
    :class:`Moments`.
    """
    size = width + 2

    def merge_r_factors(*blocks: np.ndarray) -> np.ndarray:
        return np.linalg.qr(
            np.vstack([block.reshape(-1, size) for block in blocks]), mode="r"
        )

    def compute_r_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            merge_r_factors(
                _build_design_matrix(as_arrays(batch)), np.zeros((size, size))
            )
            for batch in batches
        )

    r_factor = _reshape_to_square(
        tree_sum(
            rows.select("features", "label"), compute_r_factors, add=merge_r_factors
        )
    )
    norms = np.linalg.norm(r_factor[:, :-1], axis=0)
    norms[norms == 0] = 1.0
    params = (
        np.linalg.lstsq(r_factor[:, :-1] / norms, r_factor[:, -1], rcond=1e-12)[0]
        / norms
    )
    return LinearModel([params[1:].tolist()], params[:1].tolist())


def fit_huber(
    rows: DataFrame,
    key: str | None,
    width: int,
    delta: float = 1.0,
    max_passes: int = 200,
    tolerance: float = 1e-3,
) -> LinearModel:
    """Fit Huber regression with a fixed ``delta`` using iteratively reweighted least squares (IRLS).

    IRLS converges in a few passes, whereas a gradient method needs dozens. Rows are sharded by their unique ``key``,
    so the result is bitwise identical for any input partitioning. Without a key, the existing partitioning is kept.
    """
    params = np.zeros(width + 1)
    columns = ["features", "label"]
    shard_context = (
        packed_shards(rows.select(key, *columns), key)
        if key
        else packed_in_place(rows.select(*columns))
    )
    with suppress(NoTrainingRowsError), shard_context as shards:
        for _ in range(max_passes):
            model = Moments(
                _reshape_to_square(
                    shards.total(partial(_compute_huber_gram_matrix, params, delta))
                ),
                width,
            ).solve()
            previous_params, params = params, np.array(
                model.intercepts + model.coefficients[0]
            )
            if np.abs(params - previous_params).max() < tolerance:
                break
        else:
            raise NotConvergedError(max_passes)
    return LinearModel([params[1:].tolist()], params[:1].tolist())


def fit_logistic(
    rows: DataFrame,
    key: str,
    width: int,
    penalty: float = 0.0,
    max_passes: int = 100,
    tolerance: float = 1e-7,
) -> LinearModel:
    """Fit binary logistic regression using Newton's method, with an optional ``weight`` column and L2 ``penalty``.

    A step that increases the loss is halved. Fitting stops when the next step's predicted improvement is below
    ``tolerance``, so the coefficients stay finite even if a feature perfectly separates the labels.
    """
    l2_penalties = np.append(0.0, np.full(width, penalty))
    params = np.zeros(width + 1)
    step = np.zeros(width + 1)
    best_loss = np.inf
    train_df = with_default_weight(rows).select(key, "features", "label", "weight")
    with packed_shards(train_df, key, in_pieces=True) as shards:
        for _ in range(max_passes):
            candidate = params - step
            sums = shards.total(partial(_compute_logistic_sums, candidate))
            (mean_loss,), gradient, hessian = np.split(
                sums[1:] / sums[0], [1, width + 2]
            )
            loss, gradient = (
                mean_loss + l2_penalties @ candidate**2 / 2,
                gradient + l2_penalties * candidate,
            )
            if loss > best_loss:
                step = step / 2
                continue
            params, best_loss = candidate, loss
            step = (
                np.linalg.pinv(
                    _reshape_to_square(hessian) + np.diag(l2_penalties),
                    rcond=1e-14,
                    hermitian=True,
                )
                @ gradient
            )
            if gradient @ step < tolerance:
                break
        else:
            raise NotConvergedError(max_passes)
    return LinearModel([params[1:].tolist()], params[:1].tolist(), "logistic")


def fit_softmax(
    rows: DataFrame,
    key: str,
    num_classes: int,
    penalty: float = 0.0,
    tolerance: float = TOLERANCE,
) -> LinearModel:
    """Fit softmax regression using L-BFGS, with an optional ``weight`` column.

    The L2 ``penalty`` applies to the coefficients of the standardized features.
    """
    with vector_shards(with_default_weight(rows), key, num_classes) as train:
        model = fit_logistic_to_convergence(
            train, tolerance, family="multinomial", regParam=penalty, weightCol="weight"
        )
    return LinearModel(
        model.coefficientMatrix.toArray().tolist(), finite_intercepts(model), "softmax"
    )


def _sum_or_zeros(
    rows: DataFrame, terms: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    try:
        return tree_sum(rows, terms).reshape(shape)
    except NoTrainingRowsError:
        return np.zeros(shape)


def _compute_huber_gram_matrix(
    terms: np.ndarray, delta: float, arrays: dict[str, np.ndarray]
) -> np.ndarray:
    design = _build_design_matrix(arrays)
    abs_residuals = np.abs(design[:, :-1] @ terms - design[:, -1])
    return design.T @ (design * (delta / np.maximum(abs_residuals, delta))[:, None])


def _compute_logistic_sums(
    terms: np.ndarray, arrays: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a flat array of the total weight followed by the weighted sums of the loss, gradient and Hessian."""
    inputs = _build_design_matrix(arrays)[:, :-1]
    labels = arrays["label"]
    weights = arrays["weight"]
    margins = inputs @ terms
    probs = np.exp(-np.logaddexp(0, -margins))
    loss = weights @ np.logaddexp(0, np.where(labels == 1, -margins, margins))
    hessian = inputs.T @ (inputs * (weights * probs * (1 - probs))[:, None])
    return np.concatenate(
        [[weights.sum(), loss], (weights * (probs - labels)) @ inputs, hessian.ravel()]
    )


def _build_design_matrix(arrays: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(arrays["label"])), arrays["features"], arrays["label"]]
    )


def _reshape_to_square(values: np.ndarray) -> np.ndarray:
    return values.reshape(round(len(values) ** 0.5), -1)
