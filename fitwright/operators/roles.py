"""Column roles for modelling. A column's role, not its data type, determines how it is encoded."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    nanvl,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructType,
)

from fitwright.functions.columns import constant, named

CATEGORICAL_ROLES = ("int_categorical", "str_categorical")
ROLES = ("key", "excluded", "label", "weight", "numeric", *CATEGORICAL_ROLES)


@dataclass(frozen=True)
class FeatureSpec:
    """Column names and their roles, in schema order."""

    roles: Mapping[str, str]

    def __post_init__(self) -> None:
        unknown_roles = {
            name: role for name, role in self.roles.items() if role not in ROLES
        }
        if unknown_roles:
            raise ValueError(
                f"Unknown roles {unknown_roles}; a role is one of {', '.join(ROLES)}."
            )

    def having(self, *roles: str) -> list[str]:
        """Return the columns that have any of the given roles."""
        return [name for name, role in self.roles.items() if role in roles]

    @property
    def numeric(self) -> list[str]:
        """The numeric feature columns."""
        return self.having("numeric")

    @property
    def categorical(self) -> list[str]:
        """The categorical feature columns, both integer-coded and string."""
        return self.having(*CATEGORICAL_ROLES)

    @property
    def features(self) -> list[str]:
        """All feature columns available as model input."""
        return self.having("numeric", *CATEGORICAL_ROLES)

    def only(self, names: Iterable[str]) -> "FeatureSpec":
        """Return a spec with only the given columns, in the given order."""
        return FeatureSpec({name: self.roles[name] for name in names})

    def without(self, *names: str) -> "FeatureSpec":
        """Return a spec without the given columns."""
        return self.only(name for name in self.roles if name not in names)


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all missing columns if any required column is not available."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"The table lacks these columns: {', '.join(missing)}.")


def infer_spec(
    schema: StructType,
    key: str | None = None,
    label: str | None = None,
    weight: str | None = None,
    numeric: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> FeatureSpec:
    """Assign a role to every column in the schema.

    If ``numeric`` is omitted, features with a numeric type are numeric and the rest are categorical. Otherwise,
    every feature not listed in it is categorical. Declared columns must exist; excluded ones need not.
    """
    declared_roles = dict.fromkeys(numeric or (), "numeric")
    declared_roles |= {
        name: role
        for name, role in [(key, "key"), (label, "label"), (weight, "weight")]
        if name
    }
    require_columns(schema.names, declared_roles)
    declared_roles |= dict.fromkeys(exclude, "excluded")

    def infer_role(data_type) -> str:
        if numeric is None and isinstance(data_type, NumericType):
            return "numeric"
        return (
            "int_categorical"
            if isinstance(data_type, IntegralType)
            else "str_categorical"
        )

    return FeatureSpec(
        {
            field.name: declared_roles.get(field.name) or infer_role(field.dataType)
            for field in schema
        }
    )


def profile_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return one row per column with its role, missing (null or NaN) count and exact distinct non-missing count.

    All columns share one scan and one aggregation, in which each task pre-aggregates duplicate values map-side.
    """
    require_columns(df.columns, spec.roles)
    float_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    string_exprs = [
        (
            nanvl(named(name) + 0.0, lit(None)) if name in float_cols else named(name)
        ).cast("string")
        for name in spec.roles
    ]
    counts_df = (
        df.select(posexplode(array(*string_exprs)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    stats_df = counts_df.groupBy("place").agg(
        F.sum(when(col("value").isNull(), col("count"))).alias("missing"),
        count("value").alias("cardinality"),
    )
    indices_df = df.sparkSession.range(len(string_exprs), numPartitions=1).select(
        col("id").cast("int").alias("place")
    )
    return indices_df.join(stats_df, "place", "left").select(
        get(constant(list(spec.roles), "array<string>"), "place").alias("column_name"),
        (col("place") + 1).alias("column_no"),
        get(constant(list(spec.roles.values()), "array<string>"), "place").alias(
            "role"
        ),
        zeroifnull("missing").alias("missing"),
        zeroifnull("cardinality").alias("cardinality"),
    )
