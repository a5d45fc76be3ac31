"""Exact row numbers, ranks and running totals over groups of any size.

A window over a whole group runs in a single task. These operators split the sort order into ranges of similar
size, compute within each range, and add the totals of the preceding ranges as offsets. The offsets form a small
table, and the result does not depend on the range boundaries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from fitwright.operators.joins import lookup_join
from fitwright.session import get_shuffle_partitions
from fitwright.storage import checkpoint

RANGES_PER_TASK = 4


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    position: str = "position",
    size: str = "size",
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the group's ``size``.

    ``order_by`` may use any types and sort directions, but must uniquely order the rows within a group.
    """
    sorted_df = rows.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    checkpointed_df = checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    ranges = _RangeBuckets(
        checkpointed_df, by, single=_is_single_partition(checkpointed_df)
    )
    numbered_df = ranges.add_offsets(
        checkpointed_df, {"rows": count("*")}, _first=F.min("_row")
    )
    row_index = col("_rows_before") + col("_row") - col("_first")
    return _finalize_columns(
        numbered_df, rows, {position: row_index, size: col("_rows_total")}
    )


def add_random_row_numbers(
    rows: DataFrame,
    random_bits: Column,
    by: Sequence[str] = (),
    position: str = "position",
    size: str = "size",
) -> DataFrame:
    """Like :func:`add_row_numbers`, but order by uniform random 64-bit values, so the ranges need no sampling."""
    range_bits = (
        RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    ranges = _RangeBuckets(
        rows.withColumn("_range", shiftright(random_bits, 64 - range_bits)), by
    )
    local_df = ranges.rows.withColumn(
        "_row",
        row_number().over(Window.partitionBy(*by, "_range").orderBy(random_bits)),
    )
    numbered_df = ranges.add_offsets(local_df, {"rows": count("*")})
    return _finalize_columns(
        numbered_df,
        rows,
        {position: col("_rows_before") + col("_row") - 1, size: col("_rows_total")},
    )


def rank_descending(
    rows: DataFrame,
    score: str,
    by: Sequence[str] = (),
    rank: str = "rank",
    size: str = "size",
) -> DataFrame:
    """Add ``rank`` (1 plus the number of higher scores in the group) and ``size`` (the group's number of scores).

    Rows with a null or NaN score are kept, with null in both columns. A very frequent score gets its own range.
    All of its rows have the same rank, so they can be salted across any number of tasks.
    """
    ranges, is_tied = _bucket_by_descending_score(rows, score, by)
    salted_df = ranges.rows.withColumn(
        "_spread", when(is_tied, spark_partition_id()).otherwise(0)
    )
    window = Window.partitionBy(*by, "_range", "_spread").orderBy(desc(score))
    ranked_df = ranges.add_offsets(
        salted_df.withColumn("_rank", F.rank().over(window)), {"rows": count("*")}
    )
    output_cols = {rank: col("_rows_before") + col("_rank"), size: col("_rows_total")}
    return _finalize_columns(
        ranked_df,
        rows,
        {
            name: when(col("_range").isNotNull(), expr)
            for name, expr in output_cols.items()
        },
    )


def running_totals(
    rows: DataFrame, score: str, amounts: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<amount>``, the cumulative sum in descending score order, and ``total_<amount>``.

    The input must have one row per group and score, as produced by aggregating on those columns.
    """
    ranges, _ = _bucket_by_descending_score(rows, score, by)
    window = (
        Window.partitionBy(*by, "_range")
        .orderBy(desc(score))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(name) for name in amounts}
    local_df = ranges.rows.withColumns(
        {f"_{name}_so_far": expr.over(window) for name, expr in sums.items()}
    )
    running_cols = {
        f"running_{name}": col(f"_{name}_before") + col(f"_{name}_so_far")
        for name in amounts
    }
    total_cols = {f"total_{name}": col(f"_{name}_total") for name in amounts}
    return _finalize_columns(
        ranges.add_offsets(local_df, sums), rows, running_cols | total_cols
    )


@dataclass(frozen=True)
class _RangeBuckets:
    """Rows with a ``_range`` ID that increases with the sort order. ``single`` is true if there is only one range."""

    rows: DataFrame
    by: Sequence[str]
    single: bool = False

    def add_offsets(
        self, local_df: DataFrame, sums: dict[str, Column], **range_aggs: Column
    ) -> DataFrame:
        """Add each sum over the preceding ranges as ``_<name>_before``, and over the group as ``_<name>_total``.

        ``range_aggs`` are additional aggregates computed over the row's own range.
        """
        keys = [*self.by, "_range"]
        if self.single:
            agg_exprs = {
                f"_{name}_total": expr for name, expr in sums.items()
            } | range_aggs
            window_cols = {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in agg_exprs.items()
            }
            return local_df.withColumns(
                window_cols | {f"_{name}_before": lit(0).cast("long") for name in sums}
            )
        per_range_df = self.rows.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in (sums | range_aggs).items()]
        )
        group_window = Window.partitionBy(*self.by).orderBy("_range")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offset_cols = {
            f"_{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in sums
        }
        total_cols = {f"_{name}_total": F.sum(name).over(full_window) for name in sums}
        offsets_df = (
            per_range_df.where(col("_range").isNotNull())
            .withColumns(offset_cols | total_cols)
            .drop(*sums)
        )
        return lookup_join(local_df, offsets_df, keys)


def _bucket_by_descending_score(
    rows: DataFrame, score: str, by: Sequence[str]
) -> tuple[_RangeBuckets, Column]:
    """Bucket rows into descending score ranges. Also return a flag for rows whose range holds a single score.

    The boundaries are approximate quantiles, so they include any score frequent enough to overload a task.
    """
    checkpointed_df = checkpoint(rows)
    value = col("_value")
    values_df = checkpointed_df.withColumn(
        "_value", nanvl(col(score).cast("double") + 0.0, lit(None))
    )
    if _is_single_partition(checkpointed_df):
        range_id = when(value.isNotNull(), spark_partition_id())
        return _RangeBuckets(
            values_df.withColumn("_range", range_id), by, single=True
        ), lit(False)
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    boundaries = {
        0.0,
        *values_df.approxQuantile(
            "_value",
            [step / num_ranges for step in range(1, num_ranges)],
            0.25 / num_ranges,
        ),
    }
    splits = sorted(
        {-math.inf, math.inf}
        | boundaries
        | {math.nextafter(boundary, math.inf) for boundary in boundaries}
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket"
    ).transform(values_df)
    ranges = _RangeBuckets(
        bucketed_df.withColumn("_range", -col("_bucket").cast("int")), by
    )
    return ranges, value.isNull() | value.isin(sorted(boundaries))


def _is_single_partition(checkpointed_df: DataFrame) -> bool:
    """Check whether adaptive query execution coalesced the checkpointed rows into at most one partition."""
    return checkpointed_df.rdd.getNumPartitions() <= 1


def _finalize_columns(
    result_df: DataFrame, original_df: DataFrame, output_cols: dict[str, Column]
) -> DataFrame:
    temp_cols = set(result_df.columns) - set(original_df.columns) - set(output_cols)
    return result_df.withColumns(output_cols).drop(*temp_cols)
