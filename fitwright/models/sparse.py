"""Logistic regression on millions of sparse indicator features.

The cost of a pass is proportional to the number of stored entries, and each shard sends results only for the features
it uses. Newton's method is quadratic in the number of features, so the solver is L-BFGS (Liu and Nocedal, 1989). Each
step is preconditioned with the exact Hessian diagonal, so rare and frequent features converge at the same rate.
"""

import io
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, to_json

from fitwright import storage
from fitwright.functions.columns import named
from fitwright.functions.numeric import finite, sigmoid
from fitwright.models.estimators import NotConvergedError
from fitwright.models.shards import (
    Arrays,
    NoTrainingRowsError,
    Shards,
    as_arrays,
    packed_shards,
    with_default_weight,
)
from fitwright.operators.categories import CategoryIndex, category_vocab, sparse_one_hot
from fitwright.operators.prepare import MISSING_TEXT, match_column_case
from fitwright.operators.scaling import Scaler
from fitwright.session import run_concurrently

# The width is capped because the coefficients are broadcast and L-BFGS stores 2 * MEMORY vectors of the same length.
MAX_WIDTH, MEMORY = 2**24, 10
# Backtracking line search: the Armijo sufficient-decrease constant, and the factor by which a rejected step shrinks.
SUFFICIENT_GAIN, SHORTENING = 1e-4, 4
MIN_CURVATURE = 1e-12


@dataclass(frozen=True)
class IndicatorEncoder:
    """Encodes mixed-type rows as sparse vectors: one-hot encoded terms followed by standardized numeric columns.

    A term is a categorical column or a feature cross of several, with one indicator per value seen in training. Null
    categories become ``NA``, unseen categories set no indicator, and missing numeric values are imputed with the mean.
    """

    terms: Sequence[Sequence[str]]
    index: CategoryIndex
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        terms: Sequence[Sequence[str]],
        numeric_cols: Sequence[str] = (),
    ) -> "IndicatorEncoder":
        """Fit the vocabulary of each term and the mean and standard deviation of each numeric column."""
        fit_vocab = partial(
            category_vocab,
            _with_terms(train_df, terms),
            [_format_term_name(term) for term in terms],
        )
        return cls(
            terms,
            *run_concurrently(
                train_df.sparkSession,
                fit_vocab,
                partial(Scaler.fit, train_df, numeric_cols),
            ),
        )

    @property
    def width(self) -> int:
        """The total number of features."""
        return sum(self.index.sizes) + len(self.scaler.center)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with ``slots`` (indices) and ``entries`` (values), ignoring column order and case."""
        numeric_cols = list(self.scaler.center)
        input_cols = [
            *dict.fromkeys(name for term in self.terms for name in term),
            *numeric_cols,
        ]
        scaled_cols = {name: finite(self.scaler.scaled(name)) for name in numeric_cols}
        prepared_df = _with_terms(
            match_column_case(df, input_cols), self.terms
        ).withColumns(scaled_cols)
        return sparse_one_hot(prepared_df, self.index, numeric_cols).drop(
            "width", *input_cols, *self.index.columns
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the category index under a unique name, then the ``indicators.json`` manifest that references it."""
        manifest = {
            "terms": self.terms,
            "values": storage.unique_name("values"),
            "scaler": asdict(self.scaler),
        }
        self.index.save(storage.join(folder, manifest["values"]))
        storage.write_json(spark, storage.join(folder, "indicators.json"), manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IndicatorEncoder":
        """Load an encoder written by :meth:`save`."""
        manifest = storage.read_json(spark, storage.join(folder, "indicators.json"))
        term_names = [_format_term_name(term) for term in manifest["terms"]]
        index = CategoryIndex.load(
            spark, storage.join(folder, manifest["values"]), term_names
        )
        return cls(manifest["terms"], index, Scaler(**manifest["scaler"]))


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic model whose log-odds are the intercept plus the dot product of the sparse features and coefficients."""

    coefficients: np.ndarray
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``output``, the probabilities of classes 0 and 1, computed from ``slots`` and ``entries``."""
        broadcast_coefficients = df.sparkSession.sparkContext.broadcast(
            self.coefficients
        )

        @arrow_udf("double")
        def sparse_dot(indices: pa.Array, values: pa.Array) -> pa.Array:
            products = (
                broadcast_coefficients.value[indices.flatten().to_numpy()]
                * values.flatten().to_numpy()
            )
            return pa.array(
                np.bincount(_get_parent_row_indices(indices), products, len(indices)),
                pa.float64(),
            )

        margin = col("output")
        margins_df = df.withColumn(
            "output", sparse_dot("slots", "entries") + self.intercept
        )
        return margins_df.withColumn("output", array(sigmoid(-margin), sigmoid(margin)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the intercept and coefficients to ``sparse_logistic.npy``."""
        buffer = io.BytesIO()
        np.save(buffer, np.append(self.intercept, self.coefficients))
        storage.write_bytes(
            spark, storage.join(folder, "sparse_logistic.npy"), buffer.getvalue()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SparseLogistic":
        """Load a model written by :meth:`save`."""
        params = np.load(
            io.BytesIO(
                storage.read_bytes(spark, storage.join(folder, "sparse_logistic.npy"))
            )
        )
        return cls(params[1:], float(params[0]))


class _ObjectiveState(NamedTuple):
    terms: np.ndarray
    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def fit_sparse_logistic(
    df: DataFrame,
    key: str,
    width: int,
    penalty: float = 1e-3,
    max_passes: int = 500,
    tolerance: float = 1e-7,
) -> SparseLogistic:
    """Fit binary logistic regression on ``slots`` (indices below ``width``), ``entries`` and an optional ``weight``.

    The objective matches :func:`~fitwright.models.linear.fit_logistic`: the weighted mean log loss plus ``penalty / 2``
    times the squared L2 norm of the coefficients. Training converges when the squared gradient, divided elementwise by
    the Hessian diagonal, sums to less than ``tolerance``. Raises :class:`NotConvergedError` if that does not happen
    within ``max_passes``.
    """
    if width > MAX_WIDTH:
        raise ValueError(
            f"A sparse fit can have at most {MAX_WIDTH} slots; index only the frequent values."
        )
    train_df = with_default_weight(df).select(
        key, "slots", col("entries").alias("features"), "label", "weight"
    )
    with packed_shards(train_df, key, _build_sparse_block, in_pieces=True) as shards:
        params = _minimize(
            partial(_evaluate_objective, shards, penalty),
            np.zeros(width + 1),
            max_passes,
            tolerance,
        )
    return SparseLogistic(params[1:], float(params[0]))


def _minimize(
    objective: Callable[[np.ndarray], _ObjectiveState],
    initial_params: np.ndarray,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    state = objective(initial_params)
    history = deque(maxlen=MEMORY)
    step = _compute_lbfgs_direction(state, history)
    for _ in range(max_passes):
        if state.slope @ (state.slope / state.curvature) < tolerance:
            return state.terms
        candidate = objective(state.terms - step)
        if candidate.loss <= state.loss - SUFFICIENT_GAIN * (state.slope @ step):
            if (grad_delta := state.slope - candidate.slope) @ step > 0:
                history.append((step, grad_delta))
            state = candidate
            step = _compute_lbfgs_direction(candidate, history)
        else:
            step = step / SHORTENING
    raise NotConvergedError(max_passes)


def _compute_lbfgs_direction(
    state: _ObjectiveState, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion.

    The approximation is built from the Hessian diagonal and the recent ``(step, gradient delta)`` pairs in ``history``.
    """
    residual, alphas, scale = state.slope, [], 1.0
    for step, grad_delta in reversed(history):
        alphas.append(step @ residual / (step @ grad_delta))
        residual = residual - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        scale = step @ grad_delta / (grad_delta @ (grad_delta / state.curvature))
    direction = scale * residual / state.curvature
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _evaluate_objective(
    shards: Shards, penalty: float, terms: np.ndarray
) -> _ObjectiveState:
    sums = shards.summing(2 * len(terms) + 2).total_given(terms, _compute_block_sums)
    if not sums[0]:
        raise NoTrainingRowsError
    (loss,), gradient, hessian_diag = np.split(sums[1:] / sums[0], [1, len(terms) + 1])
    l2_penalties = np.append(0.0, np.full(len(terms) - 1, penalty))
    penalized_loss = loss + l2_penalties @ terms**2 / 2
    return _ObjectiveState(
        terms,
        penalized_loss,
        gradient + l2_penalties * terms,
        np.maximum(hessian_diag + l2_penalties, MIN_CURVATURE),
    )


def _build_sparse_block(shard: pa.RecordBatch) -> list[tuple[int, Arrays]]:
    """Convert the rows to coordinate (COO) format: row index, parameter index and value. Parameter 0 is the intercept."""
    row_indices = np.arange(len(shard), dtype=np.int32)
    coo_arrays = {
        "rows": np.append(row_indices, _get_parent_row_indices(shard["slots"])),
        "terms": np.append(
            np.zeros_like(row_indices), shard["slots"].flatten().to_numpy() + 1
        ),
        "entries": np.append(
            np.ones(len(row_indices)), shard["features"].flatten().to_numpy()
        ),
    }
    return [(0, as_arrays(shard.select(["label", "weight"])) | coo_arrays)]


def _compute_block_sums(terms: np.ndarray, arrays: Arrays) -> np.ndarray:
    """Return the total weight followed by the weighted sums of the loss, gradient and Hessian diagonal."""
    row_indices, param_indices, values, labels, weights = (
        arrays[name] for name in ("rows", "terms", "entries", "label", "weight")
    )
    margins = np.bincount(row_indices, terms[param_indices] * values)
    probs = np.exp(-np.logaddexp(0, -margins))
    loss = weights @ np.logaddexp(0, np.where(labels == 1, -margins, margins))
    gradient = np.bincount(
        param_indices, (weights * (probs - labels))[row_indices] * values, len(terms)
    )
    hessian_diag = np.bincount(
        param_indices,
        (weights * probs * (1 - probs))[row_indices] * values**2,
        len(terms),
    )
    return np.concatenate([[weights.sum(), loss], gradient, hessian_diag])


def _get_parent_row_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array), dtype=np.int32),
        list_array.value_lengths().to_numpy(),
    )


def _format_term_name(term: Sequence[str]) -> str:
    return f"[{', '.join(term)}]"


def _with_terms(df: DataFrame, terms: Sequence[Sequence[str]]) -> DataFrame:
    """Add a column for each term, encoded as a JSON array so that delimiters inside values cannot cause collisions."""
    string_cols = {
        name: coalesce(named(name).cast("string"), lit(MISSING_TEXT))
        for term in terms
        for name in term
    }
    return df.withColumns(
        {
            _format_term_name(term): to_json(array(*map(string_cols.get, term)))
            for term in terms
        }
    )
