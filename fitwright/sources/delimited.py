"""Delimited text sources: CSV files, time series exports, and labelled vector lines."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    make_dt_interval,
    nullif,
    split,
    struct,
    substring,
    substring_index,
    try_to_date,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fitwright.functions.columns import with_pushdown_barrier, named
from fitwright.functions.numeric import PLAIN_DECIMAL, finite, parse_decimal
from fitwright.operators.prepare import (
    fill_constant,
    rename_by_position,
    select_features,
)
from fitwright.operators.roles import FeatureSpec

# RFC 4180 quoting, with no trimming. Shared by readers and writers.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each output file small enough for a single task.
MAX_ROWS_PER_FILE = 250_000

# Day and month have one or two digits; the time of day is always HH:mm:ss.
DATE_FORMAT = "d/M/yyyy"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    names: Sequence[str] | None = None,
    columns: Sequence[str | int | slice] = (slice(None),),
    trim_leading: bool = False,
    multiline: bool = False,
    string_cols: Collection[str] = (),
) -> DataFrame:
    """Read CSV files with schema inference, converting empty strings and non-finite numbers to null.

    ``names`` renames the columns by position and must cover every field. ``columns`` then selects by name,
    position or slice. Columns in ``string_cols`` are read as strings even if they contain only digits, such as ``007``.
    Set ``multiline`` only if quoted fields contain line breaks, because it makes files non-splittable.
    """
    read_csv = partial(
        spark.read.csv, path, sep=sep, header=header, multiLine=multiline, **CSV_DIALECT
    )
    inferred = read_csv(inferSchema=True).schema
    string_fields = {
        field.name
        for field, name in zip(inferred, names or inferred.names)
        if name in string_cols
    }
    df = read_csv(
        StructType(
            [
                StructField(f.name, StringType()) if f.name in string_fields else f
                for f in inferred
            ]
        )
    )
    df = select_features(
        df if names is None else rename_by_position(df, names), *columns
    )
    cleaned = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            cleaned[field.name] = nullif(
                ltrim(named(field.name)) if trim_leading else named(field.name), lit("")
            )
        elif isinstance(field.dataType, DoubleType):
            cleaned[field.name] = finite(named(field.name))
    return df.withColumns(cleaned)


def read_with_defaults(
    spark: SparkSession,
    path: str,
    spec: FeatureSpec,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files in one pass, deriving the schema and default values from the column roles.

    Numeric and weight columns are doubles that default to 0. The key is a long. All other columns are
    untrimmed strings that default to ``NA``.
    """
    role_types = {"key": LongType(), "numeric": DoubleType(), "weight": DoubleType()}
    schema = StructType(
        [
            StructField(name, role_types.get(role, StringType()))
            for name, role in spec.roles.items()
        ]
    )
    df = spark.read.csv(
        path, schema, sep=sep, mode="FAILFAST", multiLine=multiline, **CSV_DIALECT
    )
    return fill_constant(
        df, [name for name, role in spec.roles.items() if role != "key"]
    )


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    partition_by: Sequence[str] = (),
    mode: str = "error",
) -> None:
    """Write CSV files, preserving whitespace. Null and non-finite values are written as empty fields."""
    doubles = {
        field.name: finite(named(field.name))
        for field in df.schema
        if isinstance(field.dataType, DoubleType)
    }
    writer = (
        df.withColumns(doubles)
        .write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .partitionBy(*partition_by)
    )
    writer.csv(path, mode=mode, sep=sep, header=header, **CSV_DIALECT)


def read_timeseries(
    spark: SparkSession,
    path: str,
    schema: str,
    date_col: str,
    time_col: str,
    measure_cols: Sequence[str],
    sep: str = ";",
    multiline: bool = False,
) -> DataFrame:
    """Read time series CSV files with a header. ``schema`` must declare the date, time and measures as strings.

    Measures are parsed as numbers; values that are not plain decimals become null. The columns from
    :func:`parse_timestamps` are added, and rows with an invalid timestamp keep their original fields in ``raw``.
    """
    df = spark.read.csv(
        path,
        schema,
        sep=sep,
        header=True,
        mode="FAILFAST",
        multiLine=multiline,
        **CSV_DIALECT,
    )
    raw = when(col("status") != "ok", struct(*df.columns))
    parsed_measures = {name: parse_decimal(col(name)) for name in measure_cols}
    return parse_timestamps(df, date_col, time_col).withColumns(
        {"raw": raw, **parsed_measures}
    )


def parse_timestamps(df: DataFrame, date_col: str, time_col: str) -> DataFrame:
    """Add ``day``, ``second`` of the day, the timestamp ``read_at``, and ``status`` (bad_date, bad_time or ok)."""
    hours, minutes, seconds = (
        substring(time_col, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    parsed_df = with_pushdown_barrier(
        df,
        day=when(col(date_col).rlike(DATE_PATTERN), try_to_date(date_col, DATE_FORMAT)),
        second=when(
            col(time_col).rlike(TIME_PATTERN), hours * 3600 + minutes * 60 + seconds
        ),
    )
    day, second = col("day"), col("second")
    status = (
        when(day.isNull(), "bad_date").when(second.isNull(), "bad_time").otherwise("ok")
    )
    return parsed_df.withColumns(
        {"read_at": build_timestamp_ntz(day, second), "status": status}
    )


def build_timestamp_ntz(day: Column, second: Column) -> Column:
    """Combine a date and the seconds since midnight into a timestamp without time zone."""
    return day.cast("timestamp_ntz") + make_dt_interval(lit(0), lit(0), lit(0), second)


@dataclass(frozen=True)
class VectorLineFormat:
    """Format of a line with a label followed by ``width`` values, each validated by a regular expression."""

    separator: str
    width: int
    label_pattern: str
    value_pattern: str = PLAIN_DECIMAL
    value_type: str = "double"

    def matches(self, line: Column) -> Column:
        """Check whether the entire line matches this format. The regex never backtracks into an earlier field."""
        separator = re.escape(self.separator)
        value_regex = rf"(?>{separator}(?:{self.value_pattern})(?={separator}|\z))"
        return line.rlike(
            rf"\A(?:{self.label_pattern}){value_regex}{{{self.width}}}+\z"
        )

    def label(self, line: Column) -> Column:
        """Parse the first field of a matching line as an integer label."""
        return substring_index(line, self.separator, 1).try_cast("int")

    def values(self, line: Column) -> Column:
        """Parse the remaining fields of a matching line as an array of ``value_type``."""
        fields = F.slice(split(line, re.escape(self.separator)), 2, self.width)
        return fields.try_cast(f"array<{self.value_type}>")


def parse_labelled_vectors(
    df: DataFrame, formats: Sequence[tuple[Column, VectorLineFormat]], text_col: str
) -> DataFrame:
    """Add ``valid``, ``label`` and ``features``, applying each format to the lines that satisfy its condition.

    Lines that match no format are kept with a null label and features, so the caller can quarantine them.
    """
    line = col(text_col)
    format_index = coalesce(
        *[
            when(condition & fmt.matches(line), i)
            for i, (condition, fmt) in enumerate(formats)
        ]
    )

    def parse_by_format(parser) -> Column:
        return coalesce(
            *[
                when(col("_form") == i, parser(fmt, line))
                for i, (_, fmt) in enumerate(formats)
            ]
        )

    parsed_cols = {
        "valid": col("_form").isNotNull(),
        "label": parse_by_format(VectorLineFormat.label),
        "features": parse_by_format(VectorLineFormat.values),
    }
    return df.withColumn("_form", format_index).withColumns(parsed_cols).drop("_form")


def read_labelled_vectors(
    spark: SparkSession, path: str, line_format: VectorLineFormat
) -> DataFrame:
    """Read text files in a single format and parse each ``line_text`` with :func:`parse_labelled_vectors`."""
    return parse_labelled_vectors(
        spark.read.text(path).toDF("line_text"), [(lit(True), line_format)], "line_text"
    )
