"""Reproducible splits, folds and batches.

Exact-size splits do not sort or shuffle the rows. A few histogram passes over the key find the boundary
values, and each row is then assigned to a split by comparison with those constants. Keys must be
unique and non-null.
"""

import math
import operator
from bisect import bisect_right
from collections.abc import Callable, Collection
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from fitwright.functions.draws import DEFAULT_SEED, random_bits, uniform
from fitwright.functions.numeric import floor_div
from fitwright.operators.ranking import add_random_row_numbers
from fitwright.storage import cached

HISTOGRAM_BITS = 11

Share = float | Fraction
# Maps a row count to the sizes of consecutive splits, which sum to that count.
Layout = Callable[[int], dict[str | int, int]]

TEST_FOLD = -1


def to_exact_fraction(ratio: Share) -> Fraction:
    """Convert a decimal ratio to an exact fraction, so that floating-point error cannot change a split size."""
    fraction = Fraction(str(ratio))
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must be within 0..1, not {ratio}.")
    return fraction


def two_way_layout(test_share: Share = 0.25) -> Layout:
    """Return a layout with ``test_share`` of the rows in ``test``, rounded up, and the rest in ``train``."""

    def compute_sizes(count: int) -> dict:
        test_size = math.ceil(count * to_exact_fraction(test_share))
        return {"test": test_size, "train": count - test_size}

    return compute_sizes


def three_way_layout(ratio: Share = 0.2) -> Layout:
    """Return a layout with ``ratio`` of all rows in ``test`` and ``ratio`` of the rest in ``valid``, rounded up."""

    def compute_sizes(count: int) -> dict:
        outer = two_way_layout(ratio)(count)
        inner = two_way_layout(ratio)(outer["train"])
        return {"test": outer["test"], "valid": inner["test"], "train": inner["train"]}

    return compute_sizes


def holdout_layout(ratio: Share = 0.2) -> Layout:
    """Return a layout with ``ratio`` of the rows in ``valid``, to the nearest row, and the rest in ``train``."""

    def compute_sizes(count: int) -> dict:
        valid_size = round(count * to_exact_fraction(ratio))
        return {"valid": valid_size, "train": count - valid_size}

    return compute_sizes


def head_rest_layout(ratio: Share, head: str, rest: str) -> Layout:
    """Return a layout with ``ratio`` of the rows in ``head``, rounded down, and the remainder in ``rest``."""

    def compute_sizes(count: int) -> dict:
        head_size = math.floor(count * to_exact_fraction(ratio))
        return {head: head_size, rest: count - head_size}

    return compute_sizes


def folds(num_folds: int, test_share: Share = 0) -> Layout:
    """Return a layout that holds out ``test_share`` as ``TEST_FOLD`` and divides the rest into folds 0, 1, ...

    Fold sizes differ by at most one.
    """

    def compute_sizes(count: int) -> dict:
        outer = two_way_layout(test_share)(count)
        base_size, remainder = divmod(outer["train"], num_folds)
        return {TEST_FOLD: outer["test"]} | {
            fold: base_size + (fold < remainder) for fold in range(num_folds)
        }

    return compute_sizes


def assign_splits(rows: DataFrame, order: Column, **layouts: Layout) -> DataFrame:
    """Add one split label column per layout. Splits are consecutive ranges of the integer ``order``."""
    return rows.withColumns(build_split_expressions(rows, order, **layouts))


def build_split_expressions(
    rows: DataFrame, order: Column, **layouts: Layout
) -> dict[str, Column]:
    """Build the expressions used by :func:`assign_splits`, so they can be applied to a superset of ``rows``."""
    with cached(rows.select(order.cast("long").alias("value"))) as values_df:
        buckets = _refine_histogram(
            values_df, [_HistogramBucket(-(2**63), 2**63 - 1, 0)]
        )
        count = sum(bucket.size for bucket in buckets)
        sizes = {column: layout(count) for column, layout in layouts.items()}
        end_ranks = {
            column: dict(zip(splits, accumulate(splits.values())))
            for column, splits in sizes.items()
        }
        boundary_ranks = {
            end
            for split_ends in end_ranks.values()
            for end in split_ends.values()
            if end < count
        }
        cutoffs = _find_values_at_ranks(values_df, buckets, boundary_ranks)

    def build_label(split_ends: dict) -> Column:
        cases = [
            (order < cutoffs[end] if end < count else lit(True), name)
            for name, end in split_ends.items()
        ]
        return coalesce(*[when(condition, name) for condition, name in cases])

    return {column: build_label(split_ends) for column, split_ends in end_ranks.items()}


def bernoulli_split_column(
    key: str, train_share: float = 0.85, seed: int = DEFAULT_SEED
) -> Column:
    """Label each key ``train`` or ``valid`` at random. Labels do not depend on other rows; sizes are approximate."""
    return when(uniform(key, seed=seed) < train_share, "train").otherwise("valid")


def exact_split(
    rows: DataFrame, key: str, test_share: Share = 0.25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``split`` column sized by :func:`two_way_layout`."""
    return assign_splits(
        rows, random_bits(key, seed=seed), split=two_way_layout(test_share)
    )


def three_way_split(
    rows: DataFrame, key: str, ratio: Share = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``split`` column sized by :func:`three_way_layout`: 64/16/20 train/valid/test by default."""
    return assign_splits(
        rows, random_bits(key, seed=seed), split=three_way_layout(ratio)
    )


def holdout_split(
    rows: DataFrame, key: str, ratio: Share = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random ``split`` column sized by :func:`holdout_layout`."""
    return assign_splits(rows, random_bits(key, seed=seed), split=holdout_layout(ratio))


def assign_kfold(
    rows: DataFrame,
    key: str,
    num_folds: int,
    test_share: Share = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``fold`` column sized by :func:`folds`."""
    return assign_splits(
        rows, random_bits(key, seed=seed), fold=folds(num_folds, test_share)
    )


def ordered_split(
    rows: DataFrame, key: str, ratio: Share, head: str, rest: str
) -> DataFrame:
    """Add a ``split`` column in integer key order, labelling the first ``ratio`` of the rows as ``head``."""
    return assign_splits(rows, col(key), split=head_rest_layout(ratio, head, rest))


def shuffle_batches(
    rows: DataFrame,
    key: str,
    batch_size: int,
    epochs: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the rows for each 1-based ``epoch_no``, then shuffle and batch each epoch independently.

    Adds ``position``, ``batch_no`` and ``batch_size``. A partial last batch is kept.
    """
    epochs_df = rows.withColumn("epoch_no", explode(sequence(lit(1), lit(epochs))))
    shuffled_df = add_random_row_numbers(
        epochs_df, random_bits("epoch_no", key, seed=seed), ["epoch_no"], size="_size"
    )
    batch_no = floor_div(col("position"), batch_size)
    actual_size = least(lit(batch_size), col("_size") - batch_no * batch_size).cast(
        "int"
    )
    return shuffled_df.withColumns(
        {"batch_no": batch_no, "batch_size": actual_size}
    ).drop("_size")


class _HistogramBucket(NamedTuple):
    low: int
    high: int
    size: int


def _refine_histogram(
    values_df: DataFrame, buckets: Collection[_HistogramBucket]
) -> list[_HistogramBucket]:
    """Subdivide each bucket into about ``2 ** HISTOGRAM_BITS`` finer buckets in a single pass."""
    shift = max(
        0,
        max(bucket.high - bucket.low for bucket in buckets).bit_length()
        - HISTOGRAM_BITS,
    )
    in_buckets = reduce(
        operator.or_,
        [col("value").between(bucket.low, bucket.high) for bucket in buckets],
    )
    grouped = values_df.where(in_buckets).groupBy(shiftright("value", shift))
    return sorted(
        _HistogramBucket(*row[1:])
        for row in grouped.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    )


def _find_values_at_ranks(
    values_df: DataFrame, buckets: list[_HistogramBucket], ranks: Collection[int]
) -> dict[int, int]:
    """Return the value at each 0-based rank, refining the histogram until every rank falls on a bucket edge."""
    while True:
        start_ranks = [0, *accumulate(bucket.size for bucket in buckets)]
        values_by_rank, to_refine = {}, set()
        for rank in ranks:
            index = bisect_right(start_ranks, rank) - 1
            bucket = buckets[index]
            if rank == start_ranks[index] or bucket.low == bucket.high:
                values_by_rank[rank] = bucket.low
            elif rank == start_ranks[index + 1] - 1:
                values_by_rank[rank] = bucket.high
            else:
                to_refine.add(bucket)
        if not to_refine:
            return values_by_rank
        buckets = sorted(
            [bucket for bucket in buckets if bucket not in to_refine]
            + _refine_histogram(values_df, to_refine)
        )
