"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from fitwright.functions.columns import named


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def nest_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` alongside it, so names cannot collide."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unnest_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace input columns of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    columns = {
        name: col("row").getField(name) for name in passthrough_names
    } | result_columns
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def tie_breaker(rows: DataFrame, *excluded: str) -> Column:
    """Hash all columns except ``excluded``, to deterministically order rows that tie on the excluded columns."""
    other_columns = [named(name) for name in rows.columns if name not in excluded]
    return xxhash64(to_json(struct(*other_columns)))
