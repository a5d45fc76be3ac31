"""Stateless column cleaning. Each step is a projection or filter that Spark pipelines with the scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, lit, nullif, when

from fitwright.functions.columns import named, quoted
from fitwright.operators.roles import FeatureSpec, require_columns

MISSING_TEXT = "NA"


def drop_columns(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*exclude)


def upper_case_names(df: DataFrame) -> DataFrame:
    """Upper-case all column names."""
    return df.toDF(*[name.upper() for name in df.columns])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names were given for {len(df.columns)} fields.")
    return df.toDF(*names)


def match_column_case(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns to match the case of ``names``. Raises ``ValueError`` if any is missing."""
    canonical_names = {name.lower(): name for name in names}
    new_names = [canonical_names.get(name.lower(), name) for name in df.columns]
    require_columns(new_names, names)
    return df.toDF(*new_names)


def select_features(df: DataFrame, *selectors: str | int | slice) -> DataFrame:
    """Select columns by name, position or slice. A column matched by several selectors is included once."""
    names = []
    for selector in selectors:
        selected = selector if isinstance(selector, str) else df.columns[selector]
        names += selected if isinstance(selector, slice) else [selected]
    require_columns(df.columns, names)
    return df.select(*[named(name) for name in dict.fromkeys(names)])


def cast_by_role(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Cast categorical columns to string, and numeric and weight columns to double."""
    dtypes = dict.fromkeys(spec.categorical, "string") | dict.fromkeys(
        spec.having("numeric", "weight"), "double"
    )
    require_columns(df.columns, dtypes)
    return df.withColumns(
        {
            name: expr(f"CAST({quoted(name)} AS {dtype})")
            for name, dtype in dtypes.items()
        }
    )


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[str | float]
) -> DataFrame:
    """Replace missing-value sentinels, such as ``?`` or -9999, with null."""
    return df.withColumns(
        {name: when(~named(name).isin(*sentinels), named(name)) for name in columns}
    )


def fill_constant(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    string_fill: str = MISSING_TEXT,
    numeric_fill: float = 0,
) -> DataFrame:
    """Fill null strings with ``string_fill``, and null or NaN numbers with ``numeric_fill``."""
    subset = None if columns is None else [quoted(name) for name in columns]
    return df.fillna(string_fill, subset).fillna(numeric_fill, subset)


def filter_population(
    df: DataFrame, keys: Sequence[str], label: str | None = None, classes: Sequence = ()
) -> DataFrame:
    """Keep rows that have no missing keys and, if ``label`` is given, whose label is in ``classes``."""
    valid_df = df.dropna(subset=list(keys))
    return valid_df.where(named(label).isin(*classes)) if label else valid_df


def binary_label(value: Column, negative_class: str | int) -> Column:
    """Encode an exact match of ``negative_class`` as 0 and any other value, including null, as 1."""
    return (~value.eqNullSafe(negative_class)).cast("int")


def class_label(value: Column, classes: Sequence[str]) -> Column:
    """Encode a value as its 0-based index in ``classes``, or null if it is not listed."""
    return nullif(array_position(lit(list(classes)), value) - 1, lit(-1)).cast("int")
