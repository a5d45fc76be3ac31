"""Pack many texts into one NumPy array to vectorize per-character and per-word operations.

Tasks process Arrow batches in slices of whole texts, so their working memory scales with the slice size or the
longest text rather than the batch size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**18
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Strip:
    """Texts concatenated as bytes or code points, with one whitespace character before, between and after them."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> "Strip":
        return cls(
            np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8),
            _text_offsets(texts),
        )

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> "Strip":
        return cls(
            np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"),
            _text_offsets(texts),
        )

    def words(self) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        is_space = is_whitespace(self.units)
        starts, ends = find_runs(~is_space)
        keep_mask = np.append(True, ~(is_space[1:] & is_space[:-1]))
        new_ends = np.cumsum(ends - starts + 1)
        normalized = np.where(is_space, ord(" "), self.units)[keep_mask]
        return Words(
            normalized,
            new_ends - (ends - starts),
            new_ends,
            np.diff(np.searchsorted(starts, self.bounds)),
        )


@dataclass(frozen=True)
class Words:
    """The words of several texts, with exactly one space around each. ``counts`` holds the word count per text."""

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class SpanHasher:
    """Compute 64-bit polynomial hashes of arbitrary spans of an array. A hash depends only on the span's content."""

    def __init__(self, units: np.ndarray) -> None:
        self.powers = np.cumprod(np.full(len(units) + 1, HASH_BASE, np.uint64))
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.powers[:-1], out=self.sums[1:])
        self.unshift = np.uint64(pow(HASH_BASE, -len(units), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self.sums[ends] - self.sums[starts])
            * self.powers[-1 - starts]
            * self.unshift
        )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of non-null texts into consecutive slices of at most ``max_bytes`` plus one text."""
    return (
        texts[span]
        for span in slice_by_cost(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield one or more consecutive slices, each costing at most ``limit`` plus the cost of its first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(costs) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(costs)])
    )


def is_whitespace(units: np.ndarray) -> np.ndarray:
    """Return a mask of the units that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (units == 0x20) | ((units >= 0x09) & (units <= 0x0D))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. The mask must begin and end with false."""
    transitions = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return transitions[::2], transitions[1::2]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _text_offsets(texts: Sequence) -> np.ndarray:
    return np.cumsum([1, *(len(text) + 1 for text in texts)])
