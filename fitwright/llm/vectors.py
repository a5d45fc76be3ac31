"""Helpers for validating vectors and splitting batches by vector length."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, size


def is_finite_vector(vector: Column) -> Column:
    """Return true if the vector is non-empty and all its elements are finite, otherwise false or null."""
    return (size(vector) > 0) & forall(
        vector, lambda value: F.abs(value.cast("double")) < math.inf
    )


def has_direction(vector: Column) -> Column:
    """Return true if the vector is finite and non-zero, otherwise false or null."""
    return is_finite_vector(vector) & exists(vector, lambda value: value != 0)


def split_by_vector_length(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into one batch per ``vector`` length, preserving row order."""
    lengths = pc.list_value_length(batch["vector"])
    return [batch.filter(pc.equal(lengths, length)) for length in pc.unique(lengths)]
