"""Bit-sliced Hamming distance search that compares 64-bit fingerprints 64 at a time.

Each block of 64 fingerprints is transposed into 64 bit planes, one word per bit position. XORing a plane with the
corresponding probe bit shows which fingerprints in the block differ at that position. Carry-save adders accumulate
the distances in bit-sliced counters, and a block is pruned as soon as all its counters exceed the radius.
"""

import numpy as np

from fitwright.llm.components import union_roots
from fitwright.llm.strips import slice_by_cost, ranges

LANES = 64
PLANES_PER_CHECK = 8
BLOCKS_PER_PASS = 2**15
ALL_LANES = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to ``planes[bit, block]``, where lane ``i`` holds that bit of fingerprint ``64 * block + i``."""
    blocks = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).reshape(-1, LANES)
    lanes = np.arange(LANES, dtype=np.uint64)
    return np.stack(
        [
            np.bitwise_or.reduce((blocks >> bit & 1) << lanes, axis=1)
            for bit in range(64)
        ]
    )


def find_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    skip_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the lanes of its block that are not set in ``skip_mask``.

    Returns the index into ``probes`` and the lane of every match within Hamming distance ``radius``.
    """
    # Initialize the counters so that they overflow exactly when the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]
    active_indices = np.arange(len(probes))
    exceeded = skip_mask
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ half_sum,
            diff_a & diff_b | counters[0] & half_sum,
        )
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        exceeded = exceeded | carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(exceeded != ALL_LANES)
            state = (active_indices, probes, blocks, exceeded, *counters)
            active_indices, probes, blocks, exceeded, *counters = (
                values[remaining] for values in state
            )
    matches, lanes = np.nonzero(
        np.unpackbits((~exceeded).view(np.uint8), bitorder="little").reshape(-1, LANES)
    )
    return active_indices[matches], lanes


def find_component_roots(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the root of each fingerprint, which is the lowest index in its connected component.

    Fingerprints are linked if they share a bucket and differ by at most ``radius`` bits. Buckets are contiguous ranges
    delimited by ``bucket_offsets``. Edges are merged incrementally, so a dense bucket never materializes all its pairs.
    """
    planes = to_bit_planes(fingerprints)
    positions = np.arange(len(fingerprints))
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    first_blocks = (positions + 1) // LANES
    block_counts = (bucket_ends - 1) // LANES - first_blocks + 1
    roots = positions
    for chunk in slice_by_cost(block_counts, BLOCKS_PER_PASS):
        probes = np.repeat(positions[chunk], block_counts[chunk])
        blocks = ranges(first_blocks[chunk], block_counts[chunk])
        skip_mask = _low_lane_mask(probes + 1 - blocks * LANES) | ~_low_lane_mask(
            bucket_ends[probes] - blocks * LANES
        )
        matches, lanes = find_within_radius(
            planes, fingerprints[probes], blocks, skip_mask, radius
        )
        roots = union_roots(roots, probes[matches], blocks[matches] * LANES + lanes)
    return roots


def _low_lane_mask(counts: np.ndarray) -> np.ndarray:
    partial_mask = (np.uint64(1) << np.clip(counts, 0, LANES - 1).astype(np.uint64)) - 1
    return np.where(counts >= LANES, ALL_LANES, partial_mask)
