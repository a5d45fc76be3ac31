"""Imputation, resampling, splits and training windows for multiple time series in long format.

Offsets count rows, not time, so irregular input should go through :func:`resample` first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType

from fitwright.functions.numeric import floor_div
from fitwright.operators.ranking import add_row_numbers
from fitwright.operators.splits import Share, to_exact_fraction
from fitwright.session import get_shuffle_partitions

CHUNK_ROWS = 4096
# A series of distinct dates spanning at most this many days fits in a single window partition.
MAX_UNCHUNKED_DAYS = 50_000


@dataclass(frozen=True)
class Series:
    """Time series rows with their 0-based ``position`` in the series and the series ``length``.

    With ``chunk_rows``, no task has to hold a whole series: :meth:`scan` splits it into chunks that overlap by
    the neighbouring rows their window frames need. Without it, each series is a single window partition.
    """

    rows: DataFrame
    by: Sequence[str]
    order: str
    chunk_rows: int | None = None

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: str, chunk_rows: int | None = None
    ) -> "Series":
        """Create a series by numbering the rows, which must be unique on ``by`` and ``order``.

        Date-ordered series are bounded in size (a century is 36,525 rows), so by default they share one shuffle
        and sort with all later steps. Other order types are unbounded, so they are numbered and scanned in chunks.
        """
        if chunk_rows is None and isinstance(df.schema[order].dataType, DateType):
            window = Window.partitionBy(*by).orderBy(order)
            position = (row_number().over(window) - 1).cast("long")
            length = count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            return cls(
                df.withColumns({"position": position, "length": length}), by, order
            )
        return cls(
            add_row_numbers(df, [order], by, size="length"),
            by,
            order,
            chunk_rows or CHUNK_ROWS,
        )

    def with_rows(self, df: DataFrame) -> "Series":
        """Return a copy backed by ``df``, for use after a transformation that adds columns or drops whole series."""
        return replace(self, rows=df)

    def scan(
        self,
        step: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``step`` with a window over each series. Frames may extend ``before`` rows back and ``after`` ahead."""
        df, partition_keys, is_primary = self.chunks(before, after)
        return (
            step(df, Window.partitionBy(*partition_keys).orderBy(self.order))
            .where(is_primary)
            .drop("_task", "_chunk")
        )

    def chunks(self, before: int, after: int) -> tuple[DataFrame, list[str], Column]:
        """Return the overlapping chunks, their partition keys, and a predicate that excludes the overlap copies."""
        if self.chunk_rows is None:
            return self.rows, list(self.by), lit(True)
        position = col("position")
        size = self.chunk_rows
        first = floor_div(greatest(position - after, lit(0)), size)
        last = floor_div(position + before, size)
        chunked_df = self.rows.withColumn("_chunk", explode(sequence(first, last)))
        # Assign chunks round-robin to a fixed number of partitions. Window frames multiply the row size, which
        # adaptive query execution (AQE) could not account for if it were allowed to coalesce the partitions.
        num_partitions = get_shuffle_partitions(chunked_df.sparkSession)
        partition_id = pmod(
            F.hash(lit(0), *self.by) + col("_chunk"), num_partitions
        ).cast("int")
        partitioned_df = chunked_df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        return (
            partitioned_df,
            ["_task", *self.by, "_chunk"],
            col("_chunk") == floor_div(position, size),
        )


def choose_chunk_rows(df: DataFrame, date_column: str) -> int | None:
    """Return ``chunk_rows`` for daily series, or ``None`` if the date range is short enough to skip chunking."""
    span_days = df.agg(datediff(F.max(date_column), F.min(date_column))).first()[0]
    return CHUNK_ROWS if (span_days or 0) > MAX_UNCHUNKED_DAYS else None


def head_size(length: Column, ratio: Share) -> Column:
    """Compute ``floor(length * ratio)`` in exact arithmetic."""
    fraction = to_exact_fraction(ratio)
    return floor_div(length * fraction.numerator, fraction.denominator)


def split_in_time(
    cutoff: Column | int, head: str = "train", rest: str = "valid"
) -> Column:
    """Label positions below ``cutoff`` as ``head`` and all others as ``rest``.

    The cutoff may be a position, a :func:`head_size`, or ``length`` minus a number of trailing rows.
    """
    return when(col("position") < cutoff, head).otherwise(rest)


def split_series(
    series: Series, cutoff: Column | int, head: str = "train", rest: str = "valid"
) -> Series:
    """Make each side of :func:`split_in_time` a separate series, so that no window crosses the cutoff."""
    position = col("position")
    length = col("length")
    cutoff = lit(cutoff)
    split_columns = {
        "split": split_in_time(cutoff, head, rest),
        "position": when(position < cutoff, position).otherwise(position - cutoff),
        "length": when(position < cutoff, least(length, cutoff)).otherwise(
            length - cutoff
        ),
    }
    return replace(
        series, rows=series.rows.withColumns(split_columns), by=[*series.by, "split"]
    )


def seasonal_fill(
    df: DataFrame,
    by: Sequence[str],
    phase: Column | str,
    cycle: Column | str,
    columns: Sequence[str],
) -> DataFrame:
    """Forward-fill nulls from the latest ``cycle`` with a value at the same ``phase``; ``filled`` counts the fills.

    For daily seasonality, the phase is the time of day and the cycle is the date. Each phase is a separate window
    partition, so even a high-frequency series has at most one row per cycle in each.
    """
    window = (
        Window.partitionBy(*by, phase)
        .orderBy(cycle)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {name: F.last(name, ignorenulls=True).over(window) for name in columns}
    null_count = sum(col(name).isNull().cast("int") for name in columns)
    return (
        df.withColumn("filled", null_count)
        .withColumns(fill_exprs)
        .withColumn("filled", col("filled") - null_count)
    )


def resample(
    df: DataFrame,
    by: Sequence[str],
    bucket: str,
    aggregations: Mapping[str, Column],
    step: str = "1 day",
    chunk_rows: int | None = None,
) -> DataFrame:
    """Aggregate by series and ``bucket`` (a date or truncated timestamp), filling gaps between buckets with 0.

    Rows are aggregated first. Each bucket then generates the empty buckets that follow it, which avoids a calendar
    table join. With ``chunk_rows``, long gaps are split into ranges of that many buckets and filled in parallel.
    """
    interval = F.expr(f"INTERVAL '{step}'")
    buckets_df = df.groupBy(*by, bucket).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    next_bucket = lead(bucket).over(Window.partitionBy(*by).orderBy(bucket))
    range_end = coalesce(
        (next_bucket - interval).cast(df.schema[bucket].dataType), col(bucket)
    )
    ranges_df = buckets_df.withColumns({"_own": col(bucket), "_last": range_end})
    if chunk_rows:
        starts_df = ranges_df.withColumn(
            bucket, explode(sequence(bucket, "_last", interval * chunk_rows))
        )
        chunk_end = (col(bucket) + interval * (chunk_rows - 1)).cast(
            df.schema[bucket].dataType
        )
        num_partitions = get_shuffle_partitions(df.sparkSession)
        ranges_df = starts_df.withColumn(
            "_last", least("_last", chunk_end)
        ).repartition(num_partitions, *by, bucket)
    calendar_df = ranges_df.withColumn(
        bucket, explode(sequence(bucket, "_last", interval))
    )
    zero_filled = [
        zeroifnull(when(col(bucket) == col("_own"), col(name))).alias(name)
        for name in aggregations
    ]
    return calendar_df.select(*by, bucket, *zero_filled)


def trim_to_blocks(series: Series, size: int, phase: Column) -> Series:
    """Drop the partial blocks at both ends of each series and renumber the remaining rows from 0.

    ``phase`` is a row's 0-based index within its block, such as the day of the week in a series without gaps.
    """
    offset = pmod(col("position") - phase, lit(size))
    trimmed_length = floor_div(greatest(col("length") - offset, lit(0)), size) * size
    shifted_df = series.rows.withColumns(
        {"position": col("position") - offset, "length": trimmed_length}
    )
    return series.with_rows(
        shifted_df.where((col("position") >= 0) & (col("position") < col("length")))
    )


def build_fixed_blocks(series: Series, value_column: str, size: int) -> DataFrame:
    """Return the first row of each complete block of ``size`` rows, with the block's ``values`` and ``block_no``."""
    windowed_df = series.scan(
        _make_frame_collector(value_column, values=(0, size - 1)), after=size - 1
    )
    blocks_df = windowed_df.where(
        (col("position") % size == 0) & (col("position") + size <= col("length"))
    )
    return blocks_df.withColumn("block_no", floor_div(col("position"), size))


def build_lookback_windows(
    series: Series, value_column: str, width: int, drop_last: bool = False
) -> DataFrame:
    """Add the previous ``width`` values as ``inputs``, oldest first, dropping rows without enough history."""
    df = series.scan(
        _make_frame_collector(value_column, inputs=(-width, -1)), before=width
    ).where(col("position") >= width)
    return df.where(col("position") < col("length") - 1) if drop_last else df


def build_multi_horizon_windows(
    series: Series, value_column: str, lookback: int, horizon: int
) -> DataFrame:
    """Return rows with a full window of preceding ``inputs`` and a full window of ``targets`` starting at the row."""
    collector = _make_frame_collector(
        value_column, inputs=(-lookback, -1), targets=(0, horizon - 1)
    )
    windowed_df = series.scan(collector, before=lookback, after=horizon - 1)
    return windowed_df.where(
        (F.size("inputs") == lookback) & (F.size("targets") == horizon)
    )


def build_seq2seq_windows(series: Series, value_column: str, width: int) -> DataFrame:
    """Build tumbling windows of ``width`` ``inputs`` with ``targets`` one step ahead. Partial windows are dropped.

    The windows do not overlap, so this uses ``groupBy`` instead of a window frame: each value is copied once, not
    ``width`` times. The order column holds the start of window ``window_no``.
    """
    paired_df = series.scan(
        lambda df, window: df.withColumn("_next", lead(value_column).over(window)),
        after=1,
    )
    steps = array_sort(
        collect_list(struct("position", col(value_column).alias("now"), "_next"))
    )
    windows_df = (
        paired_df.where(col("position") < col("length") - 1)
        .groupBy(*series.by, floor_div(col("position"), width).alias("window_no"))
        .agg(F.min(series.order).alias(series.order), steps.alias("steps"))
    )
    sequence_columns = {"inputs": col("steps.now"), "targets": col("steps._next")}
    return (
        windows_df.where(F.size("steps") == width)
        .withColumns(sequence_columns)
        .drop("steps")
    )


def _make_frame_collector(
    value_column: str, **frames: tuple[int, int]
) -> Callable[[DataFrame, WindowSpec], DataFrame]:
    def collect_frames(df: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = {
            name: collect_list(value_column).over(window.rowsBetween(*bounds))
            for name, bounds in frames.items()
        }
        return df.withColumns(exprs)

    return collect_frames
