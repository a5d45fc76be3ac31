"""Feature preprocessing pipelines that a hyperparameter search can refit on each training split."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

from fitwright import storage
from fitwright.functions.columns import constant
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.numeric import finite, is_finite
from fitwright.functions.signals import rbf_features
from fitwright.models.kinds import MODEL_KINDS, Model, get_model_kind
from fitwright.models.linear import LinearModel, compute_moments
from fitwright.operators.quantiles import compute_medians, compute_quantiles
from fitwright.operators.scaling import ScalingMethod, Scaler

# A variance below this fraction of the mean square is treated as floating-point error.
NOISE_TOLERANCE = 1e-12


class Step(ABC):
    """A transformation of the ``features`` vector. Fields hold its settings and, once fitted, its learned state."""

    def fit(self, train: DataFrame, width: int) -> "Step":
        """Return this step fitted on feature vectors of length ``width``."""
        return self

    def width_after(self, width: int) -> int:
        """Return the number of output features given ``width`` input features."""
        return width

    @abstractmethod
    def apply(self, width: int) -> Column:
        """Return the column expression for the transformed ``features``."""


@dataclass(frozen=True)
class MedianFill(Step):
    """Impute null and non-finite values with the feature's exact median, or 0 if it has no finite values."""

    fills: Sequence[float] = ()

    def fit(self, train: DataFrame, width: int) -> "MedianFill":
        return MedianFill([median or 0.0 for median in compute_medians(train, width)])

    def apply(self, width: int) -> Column:
        fill_values = constant(self.fills, "array<double>")
        return zip_with(
            "features",
            fill_values,
            lambda value, fill_value: coalesce(finite(value), fill_value),
        )


@dataclass(frozen=True)
class Rescale(Step):
    """Standardize each feature or min-max scale it to [0, 1]."""

    method: ScalingMethod = "standard"
    figures: Sequence[Sequence[float]] = ()

    def fit(self, train: DataFrame, width: int) -> "Rescale":
        names = [f"x{i}" for i in range(width)]
        scaler = Scaler.fit_vector(
            train, col("features").cast("array<double>"), names, self.method
        )
        return replace(
            self, figures=[[scaler.center[name], scaler.scale[name]] for name in names]
        )

    def apply(self, width: int) -> Column:
        scaling_params = constant(self.figures, "array<array<double>>")
        return zip_with(
            "features",
            scaling_params,
            lambda value, params: (value - params[0]) / params[1],
        )


@dataclass(frozen=True)
class QuadraticFeatures(Step):
    """Append the squares and pairwise products of the features."""

    def width_after(self, width: int) -> int:
        return width * (width + 3) // 2

    def apply(self, width: int) -> Column:
        pairs = combinations_with_replacement(range(width), 2)
        return expr(
            f"concat(features, array({', '.join(f'features[{i}] * features[{j}]' for i, j in pairs)}))"
        )


@dataclass(frozen=True)
class RandomFourierFeatures(Step):
    """Replace the features with ``count`` random Fourier features that approximate a Gaussian (RBF) kernel."""

    gamma: float
    count: int = 100
    seed: int = DEFAULT_SEED

    def width_after(self, width: int) -> int:
        return self.count

    def apply(self, width: int) -> Column:
        return rbf_features(col("features"), width, self.gamma, self.count, self.seed)


@dataclass(frozen=True)
class Winsorize(Step):
    """Clip each feature to its exact ``1 / parts`` and ``1 - 1 / parts`` quantiles.

    Null and non-finite values become null.
    """

    parts: int = 100
    bounds: Sequence[Sequence[float]] = ()

    def __post_init__(self) -> None:
        if self.parts < 3:
            raise ValueError("Winsorizing needs three parts or more.")

    def fit(self, train: DataFrame, width: int) -> "Winsorize":
        quantiles = [
            cutoffs or [0.0]
            for cutoffs in compute_quantiles(
                train, width, self.parts, cuts=(1, self.parts - 1)
            )
        ]
        return replace(
            self, bounds=[[cutoffs[0], cutoffs[-1]] for cutoffs in quantiles]
        )

    def apply(self, width: int) -> Column:
        def clip(value: Column, bounds: Column) -> Column:
            return when(is_finite(value), least(greatest(value, bounds[0]), bounds[1]))

        return zip_with("features", constant(self.bounds, "array<array<double>>"), clip)


@dataclass(frozen=True)
class PrincipalAxes(Step):
    """Center the features and project them onto the top ``count`` principal components (PCA), or all if fewer exist.

    Features must be finite and scaled.
    """

    count: int
    axes: Sequence[Sequence[float]] = ()
    offsets: Sequence[float] = ()

    def fit(self, train: DataFrame, width: int) -> "PrincipalAxes":
        means, covariance = compute_moments(
            train.withColumn("label", lit(0.0)), width
        ).centered()
        components = np.linalg.eigh(covariance[:width, :width])[1].T[::-1][: self.count]
        # Eigenvector signs are arbitrary. Make the largest-magnitude entry positive so that refits are consistent.
        components = components * np.sign(
            np.take_along_axis(
                components, np.abs(components).argmax(axis=1)[:, None], axis=1
            )
        )
        return replace(
            self,
            axes=components.tolist(),
            offsets=(-components @ means[:width]).tolist(),
        )

    def width_after(self, width: int) -> int:
        return min(self.count, width)

    def apply(self, width: int) -> Column:
        return LinearModel(self.axes, self.offsets).margins(col("features"))


@dataclass(frozen=True)
class KeepCorrelated(Step):
    """Select the ``count`` features with the highest absolute correlation with ``label``, preserving their order.

    Features must be finite and scaled, and the label numeric or binary. Constant features count as uncorrelated, and
    ties are broken by the lower feature index.
    """

    count: int
    places: Sequence[int] = ()

    def fit(self, train: DataFrame, width: int) -> "KeepCorrelated":
        means, covariance = compute_moments(train, width).centered()
        variances = np.diag(covariance)[:width]
        has_variance = variances > NOISE_TOLERANCE * (variances + means[:width] ** 2)
        explained_variance = np.divide(
            covariance[width, :width] ** 2,
            variances,
            out=np.zeros(width),
            where=has_variance,
        )
        return replace(
            self,
            places=sorted(
                np.argsort(-explained_variance, kind="stable")[: self.count].tolist()
            ),
        )

    def width_after(self, width: int) -> int:
        return min(self.count, width)

    def apply(self, width: int) -> Column:
        return array(*[col("features")[i] for i in self.places])


STEP_KINDS = {
    "median_fill": MedianFill,
    "rescale": Rescale,
    "quadratic": QuadraticFeatures,
    "fourier": RandomFourierFeatures,
    "winsorize": Winsorize,
    "principal_axes": PrincipalAxes,
    "keep_correlated": KeepCorrelated,
}


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessing pipeline for feature vectors of length ``inputs``."""

    inputs: int
    steps: tuple[Step, ...] = ()

    @property
    def widths(self) -> list[int]:
        """The number of features before each step and after the last one."""
        return list(
            accumulate(
                self.steps,
                lambda width, step: step.width_after(width),
                initial=self.inputs,
            )
        )

    def then(self, step: Step, train: DataFrame) -> "Preparation":
        """Fit ``step`` on the transformed ``train`` data and return a new pipeline with it appended."""
        return replace(
            self, steps=(*self.steps, step.fit(self.transform(train), self.widths[-1]))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply each step in order, overwriting the ``features`` column."""
        for step, width in zip(self.steps, self.widths):
            df = df.withColumn("features", step.apply(width))
        return df


@dataclass(frozen=True)
class PreparedModel:
    """A model bundled with the preprocessing pipeline it was trained with, so it can score raw features."""

    preparation: Preparation
    model: Model

    def predict(self, df: DataFrame) -> DataFrame:
        """Preprocess ``features`` and add the model's ``output`` column."""
        return self.model.predict(self.preparation.transform(df))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, then write the pipeline to ``preparation.json``."""
        self.model.save(spark, folder)
        steps = [
            [get_model_kind(step, STEP_KINDS), asdict(step)]
            for step in self.preparation.steps
        ]
        metadata = {
            "inputs": self.preparation.inputs,
            "steps": steps,
            "model": get_model_kind(self.model),
        }
        storage.write_json(spark, storage.join(folder, "preparation.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PreparedModel":
        """Load a model and pipeline written by :meth:`save`."""
        metadata = storage.read_json(spark, storage.join(folder, "preparation.json"))
        steps = tuple(STEP_KINDS[kind](**fields) for kind, fields in metadata["steps"])
        return cls(
            Preparation(metadata["inputs"], steps),
            MODEL_KINDS[metadata["model"]].load(spark, folder),
        )


class FittedPipelines:
    """A cache of pipelines fitted on the same training data. Shared pipeline prefixes are fitted only once."""

    def __init__(self, train: DataFrame, width: int) -> None:
        self.train = train
        self._known = {(): Preparation(width)}

    def of(self, steps: Sequence[Step]) -> Preparation:
        """Return the fitted pipeline for ``steps``, fitting any steps that are not already cached."""
        steps = tuple(steps)
        if steps not in self._known:
            self._known[steps] = self.of(steps[:-1]).then(steps[-1], self.train)
        return self._known[steps]

    def of_all(
        self, pipelines: Mapping[Hashable, Sequence[Step]]
    ) -> dict[Hashable, Preparation]:
        """Return the fitted pipeline for each named sequence of steps."""
        return {name: self.of(steps) for name, steps in pipelines.items()}


def fit_preparations(
    train: DataFrame, width: int, pipelines: Mapping[str, Sequence[Step]]
) -> dict[str, Preparation]:
    """Fit multiple pipelines on the same training data using :class:`FittedPipelines`."""
    return FittedPipelines(train, width).of_all(pipelines)
