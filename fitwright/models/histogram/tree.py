"""A binary decision tree stored as arrays of splits, in the order in which they were made."""

from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

# Node IDs double at each level and must fit in 64 bits.
MAX_DEPTH = 62
ROOT_NODE_ID = 1
# With at most this many splits, a tree's node indices fit in one byte.
FEW_SPLITS_THRESHOLD = 127


@dataclass(frozen=True)
class Tree:
    """A decision tree in which split ``j`` sends rows of ``nodes[j]`` left if their feature is at most its threshold.

    The node with ID ``i`` has children with IDs ``2i`` and ``2i + 1``. ``numbers`` (the node IDs) and ``values`` hold
    the root at node index 0, and the children of split ``j`` at node indices ``2j + 1`` and ``2j + 2``.
    """

    numbers: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    @classmethod
    def leaf(cls, value: np.ndarray | float, node_id: int = ROOT_NODE_ID) -> "Tree":
        """Create a tree with a single leaf."""
        return cls(
            np.array([node_id]),
            np.empty(0, np.int32),
            np.empty(0, np.uint8),
            np.array([value]),
        )

    @property
    def nodes(self) -> np.ndarray:
        """The ID of the parent node of each split."""
        return self.numbers[1::2] // 2

    @cached_property
    def cut_at(self) -> np.ndarray:
        """The split index for each node index, or -1 for a leaf."""
        return build_inverse_index(self.places_of(self.nodes), len(self.numbers))

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the tree's arrays, keyed by constructor argument name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def extended(
        self,
        node_ids: np.ndarray,
        features: np.ndarray,
        bin_indices: np.ndarray,
        values: np.ndarray,
    ) -> "Tree":
        """Return a copy with ``node_ids`` split at thresholds ``bin_indices``, given two child ``values`` per split."""
        new_arrays = (
            children(node_ids),
            np.asarray(features, np.int32),
            np.asarray(bin_indices, np.uint8),
            values,
        )
        return Tree(
            *[np.concatenate(pair) for pair in zip(self.arrays().values(), new_arrays)]
        )

    def places_of(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the node index for each node ID."""
        order = np.argsort(self.numbers)
        return order[self.numbers.searchsorted(node_ids, sorter=order)]

    def route(self, matrix: np.ndarray) -> np.ndarray:
        """Return the node index of the leaf that each row reaches."""
        if len(self.features) <= FEW_SPLITS_THRESHOLD and matrix.flags.f_contiguous:
            return self._route_by_columns(matrix)
        node_indices = np.zeros(len(matrix), np.intp)
        active_rows = np.arange(len(matrix) if len(self.features) else 0)
        splits = node_indices[active_rows]
        while len(active_rows):
            node_indices[active_rows] = child_indices = (
                2 * splits
                + 1
                + (matrix[active_rows, self.features[splits]] > self.thresholds[splits])
            )
            splits = self.cut_at[child_indices]
            active_rows = active_rows[splits >= 0]
            splits = splits[splits >= 0]
        return node_indices

    def rows_in(
        self, leaf_ids: np.ndarray, matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that reach any of ``leaf_ids``, and the position of each row's leaf in it."""
        slots = build_inverse_index(self.places_of(leaf_ids), len(self.numbers))[
            self.route(matrix)
        ]
        return np.flatnonzero(slots >= 0), slots[slots >= 0]

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        return self.values.take(self.route(matrix), axis=0)

    def _route_by_columns(self, matrix: np.ndarray) -> np.ndarray:
        """Route rows by comparing a whole column per split, which is far cheaper than a gather per row and level."""
        node_indices = np.zeros(len(matrix), np.uint8)
        for split, parent_index in enumerate(self.places_of(self.nodes).tolist()):
            goes_right = matrix[:, self.features[split]] > self.thresholds[split]
            node_indices += (node_indices == parent_index) * (
                goes_right + np.uint8(2 * split + 1 - parent_index)
            )
        return node_indices.astype(np.intp)


def children(node_ids: np.ndarray) -> np.ndarray:
    """Return the left and right child IDs of each node, interleaved."""
    return (2 * np.asarray(node_ids, np.int64)[:, None] + [0, 1]).ravel()


def build_inverse_index(indices: np.ndarray, size: int) -> np.ndarray:
    """Map each integer in ``[0, size)`` to its position in ``indices``, or to -1 if it is absent."""
    inverse = np.full(size, -1)
    inverse[indices] = np.arange(len(indices))
    return inverse
