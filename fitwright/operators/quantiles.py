"""Exact order statistics over the finite values of each feature in a vector column.

Rows are aggregated to counts per distinct value before sorting, so ties add no cost and no feature has to fit in a
single task. When only a few ranks are needed, a sample is used to bracket each one, and values outside a bracket are
only counted (Floyd and Rivest, 1975). Unlike a sketch, the result depends on neither the sample nor the row order.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    sort_array,
)

from fitwright.functions.columns import named
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.numeric import floor_div, is_finite
from fitwright.operators.ranking import running_totals

# Bracket bounds are sample quantiles: these set the number of quantile steps and the sampling fraction.
BRACKET_STEPS, SAMPLE_SHARE = 500, 0.02
# Half-width of a bracket, in standard errors of the sample.
BRACKET_ERRORS = 5


def compute_quantiles(
    rows: DataFrame,
    width: int,
    parts: int,
    vector: str = "features",
    cuts: Sequence[int] = (),
) -> list[list[float]]:
    """Return each feature's sorted distinct values at ranks ``ceil(k * size / parts)`` for ``0 < k < parts``.

    Pass ``cuts`` to compute only a few values of ``k``. Only the values near those ranks are then shuffled.
    """

    def count_cuts_up_to(rank_col: str) -> Column:
        return least(floor_div(col(rank_col) * parts, col("size")), lit(parts - 1))

    def contains_cut(cut: int) -> Column:
        return (count_cuts_up_to("before") < cut) & (count_cuts_up_to("through") >= cut)

    if cuts:
        return _select_values_by_rank(
            rows, width, vector, {cut / parts: contains_cut(cut) for cut in cuts}
        )
    spans_df = _compute_rank_spans(
        _explode_finite_values(rows, vector).groupBy("place", "value").count(), "place"
    )
    return _collect_by_feature_index(
        spans_df.where(count_cuts_up_to("before") < count_cuts_up_to("through")), width
    )


def compute_medians(
    rows: DataFrame, width: int, vector: str = "features"
) -> list[float | None]:
    """Return each feature's median, averaging the two middle values if needed, or None if it has no finite values."""
    is_middle = col("size").between(2 * col("before"), 2 * col("through"))
    return [
        values[0] / 2 + values[-1] / 2 if values else None
        for values in _select_values_by_rank(rows, width, vector, {0.5: is_middle})
    ]


def _select_values_by_rank(
    rows: DataFrame, width: int, vector: str, conditions: dict[float, Column]
) -> list[list[float]]:
    """Return each feature's values whose rank span meets a condition. ``conditions`` is keyed by quantile level."""
    vectors_df = rows.select(named(vector).cast("array<double>"))
    is_selected = array(*conditions.values())[col("bracket")]

    def select_in_brackets(brackets: np.ndarray) -> list[list[float]]:
        partial_df = vectors_df.mapInArrow(
            _make_bracket_counter(brackets),
            "bracket long, place long, value double, count long",
        )
        counts_df = partial_df.groupBy("bracket", "place", "value").agg(
            F.sum("count").alias("count")
        )
        return _collect_by_feature_index(
            _compute_rank_spans(counts_df, "bracket", "place").where(is_selected), width
        )

    brackets = _brackets(rows, width, vector, list(conditions))
    selected = select_in_brackets(brackets)
    if retry_indices := [
        feature_index
        for feature_index, values in enumerate(selected)
        if np.isinf(values).any()
    ]:
        brackets[:, retry_indices] = -math.inf, math.inf
        return select_in_brackets(brackets)
    return selected


def _brackets(
    rows: DataFrame, width: int, vector: str, levels: Sequence[float]
) -> np.ndarray:
    """Estimate lower and upper bounds that very likely contain the quantile, per quantile level and feature."""
    grid = expr(
        f"array({', '.join(f'{step / BRACKET_STEPS}D' for step in range(BRACKET_STEPS + 1))})"
    )
    sample_df = _explode_finite_values(
        rows.sample(SAMPLE_SHARE, DEFAULT_SEED), vector
    ).where(col("place") < width)
    sketches_df = sample_df.groupBy("place").agg(
        count("*"), percentile_approx("value", grid, 2 * BRACKET_STEPS)
    )
    brackets = np.tile([-math.inf, math.inf], (len(levels), width, 1))
    for feature_index, sample_size, quantiles in sketches_df.collect():
        bounds = np.array([-math.inf, *quantiles[1:-1], math.inf])
        for level_brackets, level in zip(brackets, levels):
            margin = (
                BRACKET_ERRORS
                * (math.sqrt(level * (1 - level) / sample_size) + 2 / sample_size)
                + 0.5 / BRACKET_STEPS
            )
            low = math.floor((level - margin) * BRACKET_STEPS)
            high = math.ceil((level + margin) * BRACKET_STEPS)
            level_brackets[feature_index] = bounds.take([low, high], mode="clip")
    return brackets


def _make_bracket_counter(
    brackets: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a mapper that emits each bracket's finite values and counts those below and above it as -inf and +inf."""
    width = brackets.shape[1]

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = pc.list_slice(
                batch.column(0), 0, width, return_fixed_size_list=True
            )
            matrix = padded.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            matrix = np.where(np.isfinite(matrix), matrix, np.nan)
            for bracket_index, (low, high) in enumerate(brackets.transpose(0, 2, 1)):
                row_indices, feature_indices = np.nonzero(
                    (matrix >= low) & (matrix <= high)
                )
                outside_counts = np.append(
                    (matrix < low).sum(axis=0), (matrix > high).sum(axis=0)
                )
                counts = np.append(outside_counts, np.ones_like(feature_indices))
                columns = {
                    "bracket": np.full(len(counts), bracket_index),
                    "place": np.append(np.tile(np.arange(width), 2), feature_indices),
                    "value": np.append(
                        np.repeat([-math.inf, math.inf], width),
                        matrix[row_indices, feature_indices],
                    ),
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(counts > 0)

    return count_values


def _explode_finite_values(rows: DataFrame, vector: str) -> DataFrame:
    values_df = rows.select(
        posexplode_outer(named(vector).cast("array<double>")).alias("place", "value")
    )
    return values_df.where(is_finite(col("value")))


def _compute_rank_spans(counts_df: DataFrame, *by: str) -> DataFrame:
    """Compute each distinct ``value``'s rank span, (``before``, ``through``], and its group's total ``size``."""
    return running_totals(
        counts_df.withColumn("negated", -col("value")), "negated", ["count"], by
    ).select(
        *by,
        "value",
        (col("running_count") - col("count")).alias("before"),
        col("running_count").alias("through"),
        col("total_count").alias("size"),
    )


def _collect_by_feature_index(spans_df: DataFrame, width: int) -> list[list[float]]:
    values_by_index = dict(
        spans_df.groupBy("place").agg(sort_array(collect_set("value"))).collect()
    )
    return [values_by_index.get(feature_index, []) for feature_index in range(width)]
