"""Deterministic sharding of training data, and aggregation of NumPy arrays across shards."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from fitwright.functions.matrices import list_offsets, to_matrix
from fitwright.storage import cached, checkpoint

MIN_SHARDS_SETTING = "spark.fitwright.training.minShards"
MIN_SHARDS = 4
MAX_VALUES_SETTING = "spark.fitwright.training.maxShardValues"
MAX_VALUES_PER_SHARD = 8_000_000
VALUES_PER_PIECE = 2**19
# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 32
# Partial sums with more values than this in total are merged in a task, so the driver collects only the result.
MAX_FETCHED_VALUES = 2**17
# Block id for a shard's validation rows. Training blocks are numbered from 0.
VALIDATION_BLOCK = -1

Arrays = dict[str, np.ndarray]


class NoTrainingRowsError(ValueError):
    """Raised when a model is fitted on an empty DataFrame."""

    def __init__(self) -> None:
        super().__init__("There are no rows to train on.")


def pin(rows: DataFrame, key: str, width: int | None = None) -> tuple[DataFrame, int]:
    """Hash-partition the rows by their unique key and sort each shard. Return the DataFrame and the shard count.

    The partitioning depends only on the training rows, not on input files, other rows or the cluster. This makes
    training reproducible and ensures that a lost shard is recomputed identically. The shard count is at least
    ``spark.fitwright.training.minShards`` and grows as needed to keep each shard within
    ``spark.fitwright.training.maxShardValues`` feature values.

    The input is scanned twice, so checkpoint expensive features first or pass their ``width``. Passing ``width`` also
    allows the features to be computed after repartitioning.
    """
    num_rows, num_values = rows.agg(
        F.count("*"), F.sum(F.size("features") if width is None else lit(width))
    ).first()
    if num_rows == 0:
        raise NoTrainingRowsError
    min_shards = int(rows.sparkSession.conf.get(MIN_SHARDS_SETTING, str(MIN_SHARDS)))
    max_shard_values = int(
        rows.sparkSession.conf.get(MAX_VALUES_SETTING, str(MAX_VALUES_PER_SHARD))
    )
    num_shards = max(min_shards, math.ceil(num_values / max_shard_values))
    return rows.repartition(num_shards, key).sortWithinPartitions(key), num_shards


@dataclass(frozen=True)
class Shards:
    """Cached training data with each block serialized into one row, to avoid per-value conversion on every pass."""

    packed: DataFrame
    count: int
    sum_size: int = 0

    def summing(self, size: int) -> "Shards":
        """Return a copy with the result ``size`` set, which :func:`tree_sum` uses to choose where to merge."""
        return replace(self, sum_size=size)

    def total(self, block_fn: Callable[[Arrays], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to the arrays of each block and sum the results."""
        return tree_sum(
            self.packed,
            lambda batches: (
                block_fn(arrays) for _, arrays in _deserialize_blocks(batches)
            ),
            self.count,
            size=self.sum_size,
        )

    def total_given(
        self, state: Any, block_fn: Callable[[Any, Arrays], np.ndarray]
    ) -> np.ndarray:
        """Like :meth:`total`, but broadcast a large ``state`` for this pass only and pass it to ``block_fn`` first."""
        broadcast_state = self.packed.sparkSession.sparkContext.broadcast(state)
        try:
            return self.total(lambda arrays: block_fn(broadcast_state.value, arrays))
        finally:
            broadcast_state.destroy()

    def rows(self, parts: Callable[[Arrays], Iterable[dict]], schema: str) -> DataFrame:
        """Build a DataFrame from the dicts of named columns that ``parts`` yields for each block."""

        def to_record_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(columns)
                for _, arrays in _deserialize_blocks(batches)
                for columns in parts(arrays)
            )

        return self.packed.mapInArrow(to_record_batches, schema)

    def block(self, number: int) -> "Shards":
        """Select one block from every shard. The others are pruned using cache statistics and never reach Python."""
        return Shards(self.packed.where(col("block") == number), self.count)

    def learning_blocks(self) -> int:
        """Return the maximum number of training blocks in any shard, at least 1."""
        return max(self.packed.agg(F.max("block")).first()[0], 0) + 1

    def mapped(self, transform: Callable[[Arrays], Arrays]) -> "Shards":
        """Apply ``transform`` to the arrays of each block. The result is not cached."""

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(block_id, transform(arrays))
                for block_id, arrays in _deserialize_blocks(batches)
            )

        return Shards(
            self.packed.mapInArrow(transform_blocks, self.packed.schema), self.count
        )


@contextmanager
def packed_shards(
    rows: DataFrame,
    key: str,
    cut: Callable[[pa.RecordBatch], Iterable[tuple[int, Arrays]]] | None = None,
    in_pieces: bool = False,
    width: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[Shards]:
    """Partition the rows with :func:`pin` and cache them as serialized blocks for iterative training.

    ``cut`` splits a shard's rows, which include a ``shard`` id column, into ``(block id, arrays)`` pairs. By default,
    each shard is converted with :func:`as_arrays` and stored as block 0. Algorithms that only sum over rows should set
    ``in_pieces``: ``cut`` then receives about ``VALUES_PER_PIECE`` feature values at a time, so no task deserializes a
    whole shard at once.

    ``prepare`` computes the ``width`` features after repartitioning, which avoids shuffling wide features derived from
    small rows. It must preserve the partitioning and sort order.
    """
    sharded_df, num_shards = pin(rows, key, width)
    values_per_chunk = VALUES_PER_PIECE if in_pieces else np.iinfo(np.int64).max

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = _rechunk_batches(batches, values_per_chunk)
        yield from (
            _serialize_block(*block)
            for chunk in chunks
            for block in (cut(chunk) if cut else [(0, as_arrays(chunk))])
        )
        _release_memory()

    prepared_df = (
        (prepare(sharded_df) if prepare else sharded_df)
        .drop(key)
        .withColumn("shard", spark_partition_id())
    )
    with cached(
        prepared_df.mapInArrow(serialize_partition, "block long, content binary")
    ) as blocks_df:
        yield Shards(blocks_df, num_shards)


@contextmanager
def packed_in_place(rows: DataFrame) -> Iterator[Shards]:
    """Cache the rows as serialized chunks without a shuffle. Rounding of sums then depends on the partitioning."""
    values_per_chunk = VALUES_PER_PIECE

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_block(0, as_arrays(chunk))
            for chunk in _rechunk_batches(batches, values_per_chunk)
        )

    with cached(
        rows.mapInArrow(serialize_partition, "block long, content binary")
    ) as blocks_df:
        yield Shards(blocks_df, blocks_df.rdd.getNumPartitions())


def with_default_weight(rows: DataFrame) -> DataFrame:
    """Cast ``weight`` to double, or add it with a value of 1 if the column is missing."""
    return rows.withColumn(
        "weight", col("weight").cast("double") if "weight" in rows.columns else lit(1.0)
    )


def as_arrays(batch: pa.RecordBatch) -> Arrays:
    """Convert a record batch to NumPy arrays: 2-D for list columns and 1-D for all others."""
    return {
        name: (
            to_matrix(column)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        for name, column in zip(batch.schema.names, batch.columns)
    }


def tree_sum(
    rows: DataFrame,
    terms: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    num_partitions: int | None = None,
    add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    size: int = 0,
) -> np.ndarray:
    """Tree-aggregate the same-shaped arrays that ``terms`` yields for each partition and return the flattened sum.

    Partial sums are merged level by level in a deterministic order, at most ``FAN_IN`` per task or on the driver. They
    are sparse-encoded and compressed for transfer. ``add`` can be any function that merges two arrays into one of the
    same size. If the array ``size`` is given and large, the final merge also runs in a task, so the driver collects a
    single array regardless of the row count.
    """
    sums_df = _compute_partition_sums(rows, terms, add)
    if num_partitions is None:
        sums_df = checkpoint(sums_df)
        num_partitions = sums_df.rdd.getNumPartitions()
    while num_partitions > FAN_IN or (
        num_partitions > 1 and num_partitions * size > MAX_FETCHED_VALUES
    ):
        num_partitions = math.ceil(num_partitions / FAN_IN)
        grouped_df = sums_df.repartitionById(
            num_partitions, col("part") % num_partitions
        ).sortWithinPartitions("part")
        sums_df = _compute_partition_sums(
            grouped_df.drop("part"), _decode_partial_sums, add
        )
    partial_sums = sorted(sums_df.collect())
    if not partial_sums:
        raise NoTrainingRowsError
    return reduce(add, (_decode_sparse(*row[1:]) for row in partial_sums)).ravel()


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], values: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks of about ``values`` feature values, independent of the input batch boundaries."""

    def slice_by_chunk() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + list_offsets(batch["features"]).astype(np.int64)
            chunk_ids, start_rows, row_counts = np.unique(
                offsets[:-1] // values, return_index=True, return_counts=True
            )
            yield from zip(chunk_ids, map(batch.slice, start_rows, row_counts))
            base_offset = offsets[-1]

    return (
        pa.concat_batches([batch_slice for _, batch_slice in group])
        for _, group in groupby(slice_by_chunk(), itemgetter(0))
    )


def _release_memory() -> None:
    """Release unused memory to the OS. A reused worker would otherwise retain several times the size of a shard."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _compute_partition_sums(
    rows: DataFrame, terms: Callable, add: Callable
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for term in terms(batches):
            total = term.astype(np.float64) if total is None else add(total, term)
        if total is not None:
            mask, values = _encode_sparse(total)
            yield pa.record_batch(
                {"size": [total.size], "mask": [mask], "values": [values]}
            )

    sums_df = rows.mapInArrow(sum_partition, "size long, mask binary, values binary")
    return sums_df.select(spark_partition_id().alias("part"), "*")


def _decode_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        _decode_sparse(**batch.slice(i, 1).to_pylist()[0])
        for batch in batches
        for i in range(len(batch))
    )


def _encode_sparse(array: np.ndarray) -> tuple[bytes, bytes]:
    """Encode an array as a bitmask of its nonzero positions and the losslessly compressed nonzero values.

    The values are byte-shuffled: all first bytes, then all second bytes, and so on. This compresses well because
    exponents are similar, and counts and single-precision values have zeros in their low-order bytes.
    """
    byte_planes = array[array != 0].view(np.uint8).reshape(-1, 8).T
    return np.packbits(array != 0).tobytes(), pa.compress(
        byte_planes.copy().ravel(), "zstd", asbytes=True
    )


def _decode_sparse(size: int, mask: bytes, values: bytes) -> np.ndarray:
    dense = np.zeros(size)
    is_nonzero = np.unpackbits(np.frombuffer(mask, np.uint8), count=size).view(bool)
    byte_planes = np.frombuffer(
        pa.decompress(values, 8 * np.count_nonzero(is_nonzero), "zstd"), np.uint8
    ).reshape(8, -1)
    dense[is_nonzero] = np.stack(byte_planes, axis=1).view(np.float64).ravel()
    return dense


def _serialize_block(number: int, arrays: Arrays) -> pa.RecordBatch:
    """Serialize a block into one row, compressed because a task receives many rows but deserializes one at a time."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "lz4") as stream:
        pickle.dump(arrays, stream, pickle.HIGHEST_PROTOCOL)
    payload = sink.getvalue()
    column = pa.Array.from_buffers(pa.binary(payload.size), 1, [None, payload]).cast(
        pa.binary()
    )
    return pa.record_batch({"block": [number], "content": column})


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Arrays]]:
    for batch in batches:
        for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
            yield block_id, pickle.load(
                pa.CompressedInputStream(pa.BufferReader(content.as_buffer()), "lz4")
            )
