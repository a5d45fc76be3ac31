"""Encode mixed-type columns as one feature vector per row: impute, encode, scale and assemble by column role."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    concat,
    expr,
    isnull,
    lit,
    zip_with,
)

from fitwright import storage
from fitwright.functions.arrays import assemble_array
from fitwright.functions.columns import constant, named, quoted
from fitwright.operators.categories import (
    CategoryIndex,
    category_vocab,
    frequency_index,
)
from fitwright.operators.prepare import MISSING_TEXT, match_column_case
from fitwright.operators.roles import FeatureSpec
from fitwright.operators.scaling import Scaler
from fitwright.session import run_concurrently

# Controls which categorical values are imputed as ``NA``. Any remaining null is treated as an unseen value.
MissingValuePolicy = Literal["null", "null_or_empty", "none"]
TEXT_FILL_TEMPLATES = {
    "null": f"coalesce(string({{column}}), '{MISSING_TEXT}')",
    "null_or_empty": f"coalesce(nullif(string({{column}}), ''), '{MISSING_TEXT}')",
    "none": "string({column})",
}
NUMERIC_FILL_TEMPLATE = (
    "if(abs(double({column})) < double('infinity'), double({column}), 0)"
)


@dataclass(frozen=True)
class TabularEncoder:
    """Feature preprocessing that is fitted on training data and applied unchanged to other data.

    The output vector has one entry per feature, in spec order. Categorical values are encoded as category codes;
    unseen values share one extra code at the end. Trees use the codes directly, and networks one-hot encode them
    inside their tasks, so the expanded vectors are never shuffled or stored. Each numeric column in
    ``logarithms`` gets an additional asinh-transformed feature, ``log_<name>``, to reduce skew. Missing numeric
    values are imputed with 0 or, if ``zero_fill`` is false, with the scaler's center.
    """

    spec: FeatureSpec
    categories: CategoryIndex | None = None
    scaler: Scaler | None = None
    missing: MissingValuePolicy = "null"
    logarithms: Sequence[str] = ()
    zero_fill: bool = True

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        standardize: bool = False,
        missing: MissingValuePolicy = "null",
        max_values: int | None = None,
        logarithms: Sequence[str] = (),
    ) -> "TabularEncoder":
        """Fit all vocabularies in one pass over ``train_df``, and all means and standard deviations in another.

        Codes are assigned in sorted value order. With ``max_values``, they are assigned by frequency, and values
        beyond the cap are treated as unseen.
        """
        build_index = (
            category_vocab
            if max_values is None
            else partial(frequency_index, max_values=max_values)
        )
        spec = FeatureSpec(
            {
                **spec.only(spec.features).roles,
                **{f"log_{name}": "numeric" for name in logarithms},
            }
        )
        unfitted_encoder = cls(spec, missing=missing, logarithms=tuple(logarithms))
        imputed_df = unfitted_encoder._impute(train_df)
        categories, scaler = run_concurrently(
            train_df.sparkSession,
            lambda: (
                build_index(imputed_df, spec.categorical) if spec.categorical else None
            ),
            lambda: (
                Scaler.fit(imputed_df, spec.numeric)
                if standardize and spec.numeric
                else None
            ),
        )
        return replace(unfitted_encoder, categories=categories, scaler=scaler)

    @property
    def sources(self) -> list[str]:
        """The source columns that the features are derived from."""
        log_sources = {f"log_{name}": name for name in self.logarithms}
        return list(
            dict.fromkeys(log_sources.get(name, name) for name in self.spec.features)
        )

    @property
    def code_counts(self) -> tuple[int, ...]:
        """The number of category codes per feature, including the unseen code; 0 for numeric features."""
        vocab_sizes = (
            dict(zip(self.spec.categorical, self.categories.sizes))
            if self.categories
            else {}
        )
        return tuple(
            vocab_sizes[name] + 1 if name in vocab_sizes else 0
            for name in self.spec.features
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with a ``features`` vector and an ``unseen`` count.

        Input columns may be in any order and are matched case-insensitively.
        """
        imputed_df = self._impute(df)
        numeric_values = (
            self.scaler.vector() if self.scaler else assemble_array(self.spec.numeric)
        )
        if self.categories is None:
            return imputed_df.withColumns(
                {"features": numeric_values, "unseen": lit(0)}
            ).drop(*self.spec.features)
        vocab_sizes = constant(self.categories.sizes, "array<double>")
        codes = zip_with("_codes", vocab_sizes, lambda code, size: coalesce(code, size))
        encoded_df = self.categories.encode(imputed_df, "_codes").withColumn(
            "_values", concat(numeric_values, codes)
        )
        value_order = [*self.spec.numeric, *self.spec.categorical]
        features = array(
            *[
                expr(f"_values[{value_order.index(name)}]")
                for name in self.spec.features
            ]
        )
        result_df = encoded_df.withColumns(
            {"features": features, "unseen": F.size(F.filter("_codes", isnull))}
        )
        return result_df.drop("_codes", "_values", *self.spec.features)

    def only(self, features: Sequence[str]) -> "TabularEncoder":
        """Return a copy of this fitted encoder restricted to the given features."""
        spec = self.spec.only(features)
        categories = (
            self.categories.only(spec.categorical) if spec.categorical else None
        )
        scaler = (
            self.scaler.only(spec.numeric) if self.scaler and spec.numeric else None
        )
        logarithms = tuple(
            name for name in self.logarithms if f"log_{name}" in features
        )
        return TabularEncoder(
            spec, categories, scaler, self.missing, logarithms, self.zero_fill
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabularies to a unique path, then write the settings that reference them."""
        vocab_name = storage.unique_name("vocabularies")
        if self.categories:
            self.categories.save(storage.join(path, vocab_name))
        settings = {
            "roles": self.spec.roles,
            "vocabularies": vocab_name,
            "scaler": self.scaler and asdict(self.scaler),
            "missing": self.missing,
            "logarithms": self.logarithms,
            "zero_fill": self.zero_fill,
        }
        storage.write_json(spark, storage.join(path, "encoder.json"), settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularEncoder":
        """Load an encoder written by :meth:`save`."""
        settings = storage.read_json(spark, storage.join(path, "encoder.json"))
        spec = FeatureSpec(settings["roles"])
        vocab_path = storage.join(path, settings["vocabularies"])
        categories = (
            CategoryIndex.load(spark, vocab_path, spec.categorical)
            if spec.categorical
            else None
        )
        scaler = settings["scaler"] and Scaler(**settings["scaler"])
        options = (
            settings["missing"],
            tuple(settings.get("logarithms", ())),
            settings.get("zero_fill", True),
        )
        return cls(spec, categories, scaler, *options)

    def _impute(self, df: DataFrame) -> DataFrame:
        templates = dict.fromkeys(
            self.spec.numeric if self.zero_fill else (), NUMERIC_FILL_TEMPLATE
        )
        templates |= dict.fromkeys(
            self.spec.categorical, TEXT_FILL_TEMPLATES[self.missing]
        )
        fill_exprs = {
            name: expr(template.format(column=quoted(name)))
            for name, template in templates.items()
        }
        log_exprs = {f"log_{name}": asinh(named(name)) for name in self.logarithms}
        return (
            match_column_case(df, self.sources)
            .withColumns(log_exprs)
            .withColumns(fill_exprs)
        )
