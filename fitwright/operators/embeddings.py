"""Lookup of precomputed word and category embeddings, and pooling into document vectors."""

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    lit,
    raise_error,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from fitwright.functions.arrays import rescale_array
from fitwright.functions.columns import with_struct_fields
from fitwright.functions.matrices import slice_by_size, list_offsets, to_lists
from fitwright.functions.numeric import floor_div
from fitwright.operators.corpus import join_tokens
from fitwright.operators.joins import collect_if_small, lookup_join

BYTES_PER_VALUE = 8
# Pooled vectors can be much larger than the input documents, so build them in chunks of about this many values.
MAX_VALUES_PER_CHUNK = 2**20

PoolingMode = Literal["sum", "max", "flat", "stretch"]


def check_width(vector: Column, width: int) -> Column:
    """Return ``vector``, raising an error on evaluation if its length is not ``width``."""
    error = raise_error(f"A supplied vector is not {width} wide.")
    return when(array_size(vector) == width, vector).otherwise(error)


def lookup_embeddings(
    df: DataFrame, key: str, vectors: DataFrame, width: int
) -> DataFrame:
    """Join on ``key`` to add each row's embedding ``vector`` and a ``matched`` flag. Unmatched rows get zeros."""
    validated_df = vectors.select(
        key, check_width(col("vector"), width).alias("vector")
    )
    joined_df = lookup_join(df, validated_df, [key], row_bytes=BYTES_PER_VALUE * width)
    vector = col("vector")
    return joined_df.withColumns(
        {"matched": vector.isNotNull(), "vector": coalesce(vector, _zero_vector(width))}
    )


def can_broadcast_vectors(vectors: DataFrame, width: int) -> bool:
    """Return whether :func:`pool_embeddings` will broadcast ``vectors``, preserving partitioning and row order."""
    return (
        collect_if_small(_validate_vectors(vectors, width), BYTES_PER_VALUE * width)
        is not None
    )


def pool_embeddings(
    docs_df: DataFrame,
    tokens_col: str,
    vectors: DataFrame,
    width: int,
    modes: Sequence[PoolingMode] = ("sum",),
    stretches: int = 1,
) -> DataFrame:
    """Add a pooled ``<mode>_vector`` for each mode and ``matched``, the number of tokens that have an embedding.

    ``vectors`` maps unique keys to embeddings. Out-of-vocabulary tokens and empty documents are treated as zeros.
    ``flat`` concatenates the token embeddings. ``stretch`` splits the tokens into ``stretches`` equal segments and
    concatenates the segment means. A small table is broadcast as a matrix to avoid shuffling vectors; a large one is
    joined.
    """
    (key, vector_col), validated_df = vectors.columns, _validate_vectors(vectors, width)
    local_table = collect_if_small(validated_df, BYTES_PER_VALUE * width)
    if local_table is None:
        return _pool_nested(
            join_tokens(docs_df, tokens_col, validated_df, "_vectors"),
            width,
            modes,
            stretches,
        )
    matrix = (
        local_table[vector_col].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    transposed = np.ascontiguousarray(np.vstack([matrix, np.zeros(width)]).T)
    bc_embeddings = docs_df.sparkSession.sparkContext.broadcast(
        (local_table[key].combine_chunks(), transposed)
    )
    field_names = ["matched", *[f"{mode}_vector" for mode in modes]]

    @arrow_udf(
        ", ".join(
            ["matched int", *[f"{name} array<double>" for name in field_names[1:]]]
        )
    )
    def pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, matrix_t = bc_embeddings.value
        for batch in _split_batches(batches, width, modes, stretches):
            token_ids = (
                pc.index_in(batch.flatten(), keys)
                .fill_null(len(keys))
                .to_numpy()
                .astype(np.intp)
            )
            offsets = list_offsets(batch)
            match_counts = np.diff(
                np.append(0, np.cumsum(token_ids < len(keys)))[offsets]
            ).astype(np.int32)
            pooled = [
                _pool_batch(matrix_t, token_ids, offsets, mode, stretches)
                for mode in modes
            ]
            yield pa.StructArray.from_arrays(
                [pa.array(match_counts), *pooled], field_names
            )

    return with_struct_fields(docs_df, pool(tokens_col))


def _validate_vectors(vectors: DataFrame, width: int) -> DataFrame:
    key, vector_col = vectors.columns
    return vectors.select(
        key, check_width(col(vector_col), width).cast("array<double>").alias(vector_col)
    )


def _split_batches(
    batches: Iterator[pa.Array],
    width: int,
    modes: Sequence[PoolingMode],
    stretches: int,
) -> Iterator[pa.Array]:
    values_per_token = width if "flat" in modes else 1
    values_per_doc = width * (len(modes) + stretches - 1)
    for batch in batches:
        sizes = (
            np.diff(list_offsets(batch)).astype(np.int64) * values_per_token
            + values_per_doc
        )
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, MAX_VALUES_PER_CHUNK)
        )


def _pool_batch(
    matrix_t: np.ndarray,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    mode: PoolingMode,
    stretches: int,
) -> pa.Array:
    """Pool a batch, reducing one dimension at a time so that memory is O(tokens) rather than O(tokens * width)."""
    if mode == "flat":
        return pa.ListArray.from_arrays(
            pa.array(offsets * len(matrix_t), pa.int32()), matrix_t.T[token_ids].ravel()
        )
    if mode == "stretch":
        starts = (
            offsets[:-1, None]
            + np.diff(offsets)[:, None] * np.arange(stretches) // stretches
        )
        bounds = np.append(starts, offsets[-1])
        means = (
            _reduce_segments(np.add, matrix_t, token_ids, bounds)
            / np.maximum(np.diff(bounds), 1)[:, None]
        )
        return to_lists(means.reshape(len(starts), -1))
    return to_lists(
        _reduce_segments(
            {"sum": np.add, "max": np.maximum}[mode], matrix_t, token_ids, offsets
        )
    )


def _reduce_segments(
    ufunc: np.ufunc, matrix_t: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    reduce = ufunc.reduceat
    non_empty = np.diff(offsets) > 0
    pooled = np.zeros((len(non_empty), len(matrix_t)))
    pooled[non_empty] = np.column_stack(
        [reduce(values[token_ids], offsets[:-1][non_empty]) for values in matrix_t]
    )
    return pooled


def _pool_nested(
    docs_df: DataFrame, width: int, modes: Sequence[PoolingMode], stretches: int
) -> DataFrame:
    raw_vectors = coalesce("_vectors", F.array())
    vectors = transform(
        raw_vectors, lambda vector: coalesce(vector, _zero_vector(width))
    )
    first_vector = coalesce(get(raw_vectors, 0), _zero_vector(width))

    def sum_vectors(array: Column) -> Column:
        return aggregate(
            array,
            _zero_vector(width),
            lambda acc, vec: zip_with(acc, vec, lambda x, y: x + y),
        )

    def segment_mean(idx: Column) -> Column:
        start, end = (
            floor_div(size(raw_vectors).cast("long") * (idx + i), stretches).cast("int")
            for i in (0, 1)
        )
        segment = array_compact(F.slice(raw_vectors, start + 1, end - start))
        return rescale_array(sum_vectors(segment), greatest(end - start, lit(1)))

    pooled = {
        "sum": sum_vectors(vectors),
        "max": aggregate(
            vectors,
            first_vector,
            lambda acc, vec: zip_with(acc, vec, lambda x, y: greatest(x, y)),
        ),
        "flat": flatten(vectors),
        "stretch": flatten(
            transform(sequence(lit(0), lit(stretches - 1)), segment_mean)
        ),
    }
    new_cols = {"matched": size(array_compact(raw_vectors))} | {
        f"{mode}_vector": pooled[mode] for mode in modes
    }
    return docs_df.withColumns(new_cols).drop("_vectors")


def _zero_vector(width: int) -> Column:
    return array_repeat(lit(0.0), width)
