"""Pack document pieces into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., 2021). The plan is computed from the histogram of piece
lengths, whose size depends on the sequence length rather than the corpus size. Each piece is then mapped to a slot
in the plan by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fitwright.functions.columns import constant, named
from fitwright.functions.draws import DEFAULT_SEED, random_bits
from fitwright.llm.hot_keys import salt_hot_keys
from fitwright.llm.rows import nest_row, tie_breaker, unnest_row
from fitwright.operators.joins import MAX_BROADCAST_ROWS
from fitwright.session import get_shuffle_partitions
from fitwright.sources.tables import small_table
from fitwright.storage import checkpoint


class Placement(NamedTuple):
    """Assignment of ``pieces`` equal-length pieces to consecutive sequences, one per sequence at the same offset."""

    length: int
    pieces: int
    first_sequence: int
    offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign piece lengths, longest first, to the shortest packs with enough remaining capacity.

    A pattern represents consecutive sequences that contain the same lengths, and is extended or split as a unit.
    When no pack has room, only as many new packs are opened as the remaining pieces of that length will fill.
    """
    pattern_heap: list[tuple[int, int, int]] = []
    placements, num_sequences = [], 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if pattern_heap and pattern_heap[0][0] + length <= capacity:
                used, first_sequence, count = heapq.heappop(pattern_heap)
            else:
                used = 0
                first_sequence = num_sequences
                count = max(1, remaining // (capacity // length))
                num_sequences += count
            num_placed = min(count, remaining)
            placements.append(Placement(length, num_placed, first_sequence, used))
            heapq.heappush(pattern_heap, (used + length, first_sequence, num_placed))
            if num_placed < count:
                heapq.heappush(
                    pattern_heap,
                    (used, first_sequence + num_placed, count - num_placed),
                )
            remaining -= num_placed
    return placements


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "start"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``, e.g. from ``token_pieces``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked by a seeded hash of
    ``keys``. Hot keys are salted and the ranking is split into hash ranges, so a skewed length or key does not
    overload a single task. The input is shuffled once, after two passes over its keys; persist it first if it is
    expensive to compute.

    Duplicate rows and rows with null keys each get their own slot. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, and other columns are preserved. Empty input returns no rows. Raises ``ValueError`` if a length
    is null or out of range.
    """
    pieces, salt_col = salt_hot_keys(pieces, keys)
    spark = pieces.sparkSession
    key_hash = random_bits(*map(named, keys), salt_col, seed=seed)
    range_bits = (2 * get_shuffle_partitions(spark)).bit_length()
    length = named("length").cast("long")
    hash_range = shiftright(key_hash, 64 - range_bits)
    content_hash = xxhash64(
        tie_breaker(pieces, "ids"), *{"ids"}.intersection(pieces.columns)
    )
    nested_df = nest_row(
        pieces, length=length, range=hash_range, bits=key_hash, content=content_hash
    )
    counts = checkpoint(
        pieces.groupBy(length.alias("length"), hash_range.alias("range")).count()
    )
    histogram = dict(
        counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not all(size is not None and 1 <= size <= capacity for size in histogram):
        raise ValueError(f"Every piece needs a length of 1 to {capacity}.")

    # A slot is a piece's global rank by descending length, which matches the placement order of the plan.
    length_offsets = [
        0,
        *accumulate(histogram.get(size, 0) for size in range(capacity, 0, -1)),
    ]
    range_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("range")
    ) - col("count")
    first_slot = (
        get(
            constant(length_offsets, "array<long>"),
            (capacity - col("length")).cast("int"),
        )
        + range_offset
    )
    rank_in_range = (
        row_number().over(
            Window.partitionBy("length", "range").orderBy("bits", "content")
        )
        - 1
    )
    joined_df = nested_df.join(
        counts.select("length", "range", first_slot.alias("slot")), ["length", "range"]
    )
    slots = joined_df.select("row", (col("slot") + rank_in_range).alias("slot"))

    plan, bin_size = _build_placement_lookup(spark, plan_packs(histogram, capacity))
    same_bin = expr(f"slot div {bin_size}") == col("cell")
    packed_df = slots.join(
        plan, same_bin & col("slot").between(col("first_slot"), col("last_slot"))
    )
    sequence_id = col("first_sequence") + col("slot") - col("first_slot")
    return unnest_row(packed_df, sequence_id=sequence_id, offset=col("offset")).drop(
        salt_col
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``sequence_id``, ``input_ids`` and ``pieces``.

    ``input_ids`` is padded to ``capacity`` unless its length is a power of two. ``pieces`` lists ``offset``,
    ``length``, ``doc_id`` and ``start`` in order, for building an attention mask. The binary ``ids`` may use a
    narrower integer type, provided all pieces of a sequence use the same width.
    """

    @arrow_udf("array<int>")
    def decode_and_pad(buffers: pa.Array, lengths: pa.Array) -> pa.Array:
        buffers_with_lengths = zip(buffers.to_pylist(), lengths.to_pylist())
        sequences = (
            np.frombuffer(buffer, f"<u{len(buffer) // length}").astype(np.int32)
            for buffer, length in buffers_with_lengths
        )
        ids_with_pad_widths = (
            (ids, 0 if len(ids).bit_count() == 1 else capacity - len(ids))
            for ids in sequences
        )
        return pa.array(
            [
                np.pad(ids, (0, pad_width), constant_values=pad_id)
                for ids, pad_width in ids_with_pad_widths
            ],
            pa.list_(pa.int32()),
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pieces = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        decode_and_pad(token_bytes, "length").alias("input_ids"),
        pieces.alias("pieces"),
    )


def _build_placement_lookup(
    spark: SparkSession, placements: Sequence[Placement]
) -> tuple[DataFrame, int]:
    """Return a lookup table for a binned range join from slots to placements, along with the bin size.

    Each placement's slot range is listed once per fixed-size bin (``cell``) it overlaps. There are no more bins than
    placements, so each piece is compared with two placements on average.
    """
    slot_ends = list(accumulate(placement.pieces for placement in placements))
    bin_size = -(-slot_ends[-1] // len(slot_ends)) if slot_ends else 1
    rows = [
        (
            bin_id,
            end - placement.pieces,
            end - 1,
            placement.first_sequence,
            placement.offset,
        )
        for placement, end in zip(placements, slot_ends)
        for bin_id in range(
            (end - placement.pieces) // bin_size, (end - 1) // bin_size + 1
        )
    ]
    plan = small_table(
        spark,
        rows,
        "cell long, first_slot long, last_slot long, first_sequence long, offset long",
    )
    return broadcast(plan) if len(rows) <= MAX_BROADCAST_ROWS else plan, bin_size
