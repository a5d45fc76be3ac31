"""The bridge between array columns and NumPy matrices, for the dense algebra that SQL is slow at."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

TENSOR_BATCH_BYTES = 16 * 2**20


class TensorSpec(NamedTuple):
    """How some ``columns`` of a batch of rows become a matrix with ``size`` values per row."""

    columns: Sequence[str]
    size: int
    of_batch: Callable[[pa.RecordBatch], np.ndarray]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """One or more non-null vectors of equal length, as a matrix with a row each.

    A vector is a list, or the bytes that :func:`to_bytes` gives.
    """
    is_packed = pa.types.is_binary(vectors.type)
    lengths = (
        pc.binary_length(vectors) if is_packed else vectors.value_lengths()
    ).to_numpy(zero_copy_only=False)
    if not (lengths == lengths[0]).all():
        raise ValueError("The vectors of one column must be non-null and equally long.")
    if is_packed:
        _, starts, content = vectors.buffers()
        start = np.frombuffer(starts, np.int32)[vectors.offset]
        return np.frombuffer(content, "<f8", lengths.sum() // 8, start).reshape(
            len(vectors), -1
        )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_bytes(tensor: np.ndarray) -> pa.Array:
    """One binary value per row, holding its values as little-endian doubles."""
    content = pa.py_buffer(np.ascontiguousarray(tensor, "<f8"))
    return pa.Array.from_buffers(
        pa.binary(tensor[0].size * 8), len(tensor), [None, content]
    ).cast(pa.binary())


def to_lists(tensor: np.ndarray) -> pa.Array:
    """One list per row, nested as deeply as the tensor's other axes."""
    values = pa.array(tensor.reshape(-1))
    for length in reversed(tensor.shape[1:]):
        values = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, length, dtype=np.int32), values
        )
    return values


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Where each list starts among the flattened elements, followed by their number."""
    return np.append(
        0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    ).astype(np.int32)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive runs of rows whose sizes, without that of a run's last row, add up to less than ``limit``."""
    runs = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(runs, prepend=-1)).tolist()
    return [slice(*ends) for ends in zip(starts, [*starts[1:], len(sizes)])]


def unflatten_like(lists: pa.Array, values: pa.Array) -> pa.Array:
    """``values``, one per element of ``lists``, grouped in the same way. Null lists stay null."""
    return pa.ListArray.from_arrays(list_offsets(lists), values, mask=lists.is_null())


def concatenate_by_group(lists: pa.Array, parts: pa.Array) -> pa.Array:
    """Like :func:`regroup` for values that are lists themselves, which are joined end to end."""
    return pa.ListArray.from_arrays(
        list_offsets(parts)[list_offsets(lists)], parts.flatten(), mask=lists.is_null()
    )


def map_vectors(
    vectors: Column, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to batches of vectors. A null vector gives null."""

    @arrow_udf("array<double>")
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), pa.list_(pa.float64()))
        results = to_lists(
            np.asarray(function(to_matrix(batch.drop_null())), dtype=np.float64)
        )
        if batch.null_count == 0:
            return results
        present = batch.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(present) - 1, mask=~present))

    return apply_to_batch(vectors)


def map_tensors(
    rows: DataFrame,
    tensors: TensorSpec,
    output: str,
    load: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
    batch_bytes: int = TENSOR_BATCH_BYTES,
) -> DataFrame:
    """Replace the tensors' columns by the flat array ``output``, after the function that ``load`` gives once per task.

    Small rows may become large tensors, so they are built and handed on at most ``batch_bytes``, or one, at a time.
    """
    step = max(1, batch_bytes // (8 * tensors.size))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = load() if load else np.asarray
        for batch in batches:
            for part in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                results = np.asarray(
                    function(tensors.of_batch(part)), np.float64
                ).reshape(len(part), -1)
                kept = {
                    name: part[name]
                    for name in part.column_names
                    if name not in (*tensors.columns, output)
                }
                yield pa.record_batch(kept | {output: to_lists(results)})

    schema = (
        rows.drop(*tensors.columns, output)
        .withColumn(output, lit(None).cast("array<double>"))
        .schema
    )
    return rows.mapInArrow(convert, schema)
