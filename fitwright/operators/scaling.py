"""Feature scalers that are fitted on training data and applied unchanged to other data."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    posexplode_outer,
    stddev_pop,
    when,
    zip_with,
)

from fitwright import storage
from fitwright.functions.arrays import assemble_array
from fitwright.functions.columns import constant, named
from fitwright.functions.numeric import finite, is_finite
from fitwright.operators.joins import lookup_join

ScalingMethod = Literal["standard", "minmax"]


@dataclass(frozen=True)
class Scaler:
    """Scale each column as ``(x - center) / scale``, with the fitted statistics as literals in the query plan."""

    center: dict[str, float]
    scale: dict[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        method: ScalingMethod = "standard",
    ) -> "Scaler":
        """Fit all columns in one pass over their finite values. Columns with no finite values are left unscaled."""
        return cls.fit_vector(train_df, assemble_array(columns), columns, method)

    @classmethod
    def fit_vector(
        cls,
        train_df: DataFrame,
        vector: Column,
        columns: Sequence[str],
        method: ScalingMethod = "standard",
    ) -> "Scaler":
        """Like :meth:`fit`, for features already assembled into an array of doubles in ``columns`` order."""
        values_df = train_df.select(posexplode_outer(vector).alias("place", "value"))
        by_column = values_df.where(
            is_finite(col("value")) & (col("place") < len(columns))
        ).groupBy("place")
        center = dict.fromkeys(columns, 0.0)
        scale = dict.fromkeys(columns, 1.0)
        for index, *stats in by_column.agg(
            *_get_scaling_stats(col("value"), method)
        ).collect():
            center[columns[index]], scale[columns[index]] = stats
        return cls(center, scale)

    def scaled(self, name: str) -> Column:
        """Return the scaled value of column ``name``."""
        return (named(name) - self.center[name]) / self.scale[name]

    def restored(self, name: str, scaled: Column) -> Column:
        """Inverse-transform a scaled value, such as a forecast, to the original units of column ``name``."""
        return scaled * self.scale[name] + self.center[name]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled value."""
        return df.withColumns({name: self.scaled(name) for name in self.center})

    def vector(self, limit: float | None = None) -> Column:
        """Return the scaled columns as an array, clipped to ``-limit..limit``. Missing values become 0, the center."""
        stats = constant(
            [[self.center[name], self.scale[name]] for name in self.center],
            "array<array<double>>",
        )
        bound = lit(float("inf") if limit is None else float(limit))

        def scale_and_clip(value: Column, column_stats: Column) -> Column:
            clipped = greatest(
                -bound, least(bound, (value - column_stats[0]) / column_stats[1])
            )
            return when(is_finite(value), clipped).otherwise(0.0)

        return zip_with(assemble_array(list(self.center)), stats, scale_and_clip)

    def only(self, columns: Sequence[str]) -> "Scaler":
        """Return a scaler for a subset of the columns, in the given order."""
        return Scaler(
            {name: self.center[name] for name in columns},
            {name: self.scale[name] for name in columns},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics to a JSON file."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by :meth:`save`."""
        return cls(**storage.read_json(spark, path))


@dataclass(frozen=True)
class GroupScaler:
    """Scale each group, such as a series, separately. Statistics stay in a DataFrame, as there may be many groups."""

    by: Sequence[str]
    columns: Sequence[str]
    figures: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        by: Sequence[str],
        columns: Sequence[str],
        method: ScalingMethod = "standard",
    ) -> "GroupScaler":
        """Fit ``<column>_center`` and ``<column>_scale`` for every group in a single aggregation."""
        agg_exprs = []
        for name in columns:
            stats = _get_scaling_stats(finite(named(name).cast("double")), method)
            agg_exprs += [
                stat.alias(alias) for stat, alias in zip(stats, cls.figure_names(name))
            ]
        return cls(
            by, columns, storage.checkpoint(train_df.groupBy(*by).agg(*agg_exprs))
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the statistics needed by :meth:`scaled` and :meth:`restored`. Groups not seen in fitting are dropped."""
        return lookup_join(df, self.figures, self.by, "inner")

    def scaled(self, name: str, value: Column | None = None) -> Column:
        """Scale column ``name``, or another ``value`` in the same units."""
        center, scale = map(named, self.figure_names(name))
        return ((named(name) if value is None else value) - center) / scale

    def restored(self, name: str, scaled: Column) -> Column:
        """Inverse-transform a scaled value, such as a forecast, to the original units of column ``name``."""
        center, scale = map(named, self.figure_names(name))
        return scaled * scale + center

    @staticmethod
    def figure_names(name: str) -> list[str]:
        """Return the names of the center and scale columns for column ``name``."""
        return [f"{name}_center", f"{name}_scale"]


def _get_scaling_stats(value: Column, method: ScalingMethod) -> tuple[Column, Column]:
    """Return the mean and population standard deviation, or the minimum and range. Constant columns get scale 1."""
    low, high = F.min(value), F.max(value)
    center, scale = {
        "standard": (avg(value), stddev_pop(value)),
        "minmax": (low, high - low),
    }[method]
    return when(low < high, center).otherwise(low), when(
        (low < high) & (scale > 0), scale
    ).otherwise(1.0)
