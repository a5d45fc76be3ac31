"""Expressions on array columns: vectors, class scores, pixels and token sequences."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_max,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    exp,
    expr,
    forall,
    get,
    greatest,
    lit,
    log,
    sequence,
    size,
    transform,
    when,
)

from fitwright.functions.columns import quoted
from fitwright.functions.numeric import is_finite

Side = Literal["pre", "post"]


def assemble_array(column_names: Sequence[str], element_type: str = "double") -> Column:
    """Combine the columns into a single array, in the given order."""
    elements = ", ".join(
        f"CAST({quoted(name)} AS {element_type})" for name in column_names
    )
    return expr(f"CAST(array({elements}) AS array<{element_type}>)")


def is_valid_vector(values: Column, width: int) -> Column:
    """Check that the array contains exactly ``width`` finite numbers. Never returns null."""
    return coalesce(
        (array_size(values) == width) & forall(values, is_finite), lit(False)
    )


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l1_normalize(values: Column) -> Column:
    """Scale an array of positive numbers so that it sums to 1."""
    return _eval_once(
        values,
        lambda arr: _eval_once(array_sum(arr), lambda total: rescale_array(arr, total)),
    )


def argmax(values: Column) -> Column:
    """Return the 0-based index of the largest element. Ties resolve to the first occurrence."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities. The maximum logit is subtracted first to prevent overflow."""
    return l1_normalize(_shifted_exp(logits))


def log_softmax_at(logits: Column, position: Column) -> Column:
    """Return the log probability of the class at ``position``. It stays finite even if the probability underflows."""
    return (
        get(logits, position) - array_max(logits) - log(array_sum(_shifted_exp(logits)))
    )


def rescale_array(values: Column, divisor: Column | float = 255.0) -> Column:
    """Divide every element by ``divisor``."""
    return transform(values, lambda value: value / divisor)


def reshape_array(values: Column, shape: Sequence[int]) -> Column:
    """Reshape a flat array in row-major order; ``(28, 28, 1)`` gives 28 rows of 28 single-channel pixels."""
    for length in reversed(shape[1:]):
        values = _cut(values, length)
    return values


def one_hot(position: Column, width: int) -> Column:
    """One-hot encode a 0-based position as ``width`` values. A null or out-of-range position gives all zeros."""
    encoded = array_insert(array_repeat(lit(0), width - 1), position + 1, 1)
    return when(position.between(0, width - 1), encoded).otherwise(
        array_repeat(lit(0), width)
    )


def truncate_array(values: Column, length: int, truncating: Side = "pre") -> Column:
    """Truncate to at most ``length`` elements. ``pre`` drops elements from the start, ``post`` from the end."""
    start = greatest(size(values) - (length - 1), lit(1)) if truncating == "pre" else 1
    return F.slice(values, start, length)


def pad_sequences(
    ids: Column, length: int, padding: Side = "pre", truncating: Side = "pre"
) -> Column:
    """Zero-pad or truncate to exactly ``length`` ids, on the sides given by ``padding`` and ``truncating``."""

    def pad(truncated: Column) -> Column:
        zeros = array_repeat(lit(0), length - size(truncated))
        return (
            concat(zeros, truncated) if padding == "pre" else concat(truncated, zeros)
        )

    return _eval_once(
        _eval_once(ids, lambda arr: truncate_array(arr, length, truncating)), pad
    )


def _shifted_exp(logits: Column) -> Column:
    return _eval_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )


def _cut(values: Column, chunk_size: int) -> Column:
    if chunk_size == 1:
        return transform(values, lambda value: array(value))

    def split_into_chunks(arr: Column) -> Column:
        starts = sequence(lit(1), size(arr), lit(chunk_size))
        return transform(starts, lambda start: F.slice(arr, start, chunk_size))

    return _eval_once(values, split_into_chunks)


def _eval_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), lambda x: func(x))[0]
