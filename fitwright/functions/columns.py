"""Helpers for quoting column names, embedding small literals in a plan and evaluating expensive columns only once."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, inline, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots, quotes or spaces."""
    return expr(quoted(name))


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a nested list or dict. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    return df.withColumn("_fields", struct).select("*", "_fields.*").drop("_fields")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles the cost of
    parsing. It cannot push the filter below a generator, so the columns are produced by a single-row generator.
    """
    return df.select(
        "*",
        inline(
            array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
