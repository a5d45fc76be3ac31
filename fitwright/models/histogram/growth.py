"""Best-first (leaf-wise) growth of one boosted tree (Shi, 2007), from histograms computed one pass at a time.

Splitting one node at a time would cost a pass over the data per split. However, a node's best split does not depend on
when it is made, so growth is simulated using the gains known so far, and a single pass then evaluates the children of
all nodes that were split. A node that misses the leaf budget now can only drop further in rank, so the final order is
identical to sequential splitting, and the number of passes is roughly the tree depth. Only the smaller child's
histogram is aggregated from rows; its sibling's is obtained by subtracting it from the parent's.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from fitwright.models.histogram.bins import Bins, segmented_cumsum
from fitwright.models.histogram.tree import MAX_DEPTH, ROOT_NODE_ID, Tree

# Indices of the statistics summed per histogram cell: negative gradient, Hessian and row count.
RESIDUAL, CURVATURE, ROWS = SUMS = range(3)
# A gain below this fraction of the node's score is treated as rounding error.
NOISE_TOLERANCE = 1e-12
MIN_CURVATURE = 1e-12
MAX_CELLS_PER_PASS = 2**20


@dataclass(frozen=True)
class HistogramBoostingSettings:
    """Boosting hyperparameters. A tree stops growing at ``depth``, at ``leaves`` if set, or when no split has any gain.

    A leaf's value is ``learning_rate * sum(residuals) / (sum(hessians) + penalty)`` (Chen and Guestrin, 2016). If
    ``patience`` is set, boosting stops early after that many rounds without improvement in validation loss.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    depth: int = MAX_DEPTH
    leaves: int | None = 31
    min_leaf_rows: int = 20
    penalty: float = 0.0
    bins: int = 255
    patience: int | None = None

    def __post_init__(self) -> None:
        counts = (
            self.rounds,
            self.depth,
            self.leaves,
            self.min_leaf_rows,
            self.patience,
        )
        if (
            self.depth > MAX_DEPTH
            or self.penalty < 0
            or any(count is not None and count < 1 for count in counts)
        ):
            raise ValueError(
                f"Counts must be at least 1, the depth at most {MAX_DEPTH} and the penalty not negative."
            )


@dataclass
class _Node:
    """A node and its summed statistics. Once evaluated, it holds the ``children`` of its best split, if any has gain.

    The ``histogram`` is retained only while it is needed to evaluate children that could be split further.
    """

    number: int
    sums: np.ndarray
    histogram: np.ndarray | None = None
    gain: float = 0.0
    cell: int = 0
    children: tuple["_Node", ...] = ()

    @property
    def smaller_first(self) -> list["_Node"]:
        return sorted(self.children, key=lambda child: child.sums[ROWS])


class TreeGrower:
    """Grows a single tree. Call :meth:`absorb` with the histograms of the ``wanted`` leaves until none remain."""

    def __init__(self, bins: Bins, settings: HistogramBoostingSettings) -> None:
        self.bins, self.settings = bins, settings
        self.wanted = [ROOT_NODE_ID]
        self._root = _Node(ROOT_NODE_ID, np.zeros(len(SUMS)))
        self._cut = []
        self._parents = []

    def absorb(self, histograms: np.ndarray) -> None:
        """Consume one histogram of ``SUMS`` per leaf in ``wanted``, and select the leaves for the next pass."""
        if self.wanted == [ROOT_NODE_ID]:
            self._root.sums = self.bins.totals(histograms[0])
            self._find_cut(self._root, histograms[0])
        for parent, histogram in zip(self._parents, histograms):
            for child, child_histogram in zip(
                parent.smaller_first, (histogram, parent.histogram - histogram)
            ):
                self._find_cut(child, child_histogram)
            parent.histogram = None
        self._cut = self._best_first()
        expandable_nodes = self._cut[: self._max_cuts - 1]
        pending_parents = [
            node for node in expandable_nodes if node.histogram is not None
        ]
        self._parents = pending_parents[: max(1, MAX_CELLS_PER_PASS // self.bins.size)]
        self.wanted = [parent.smaller_first[0].number for parent in self._parents]

    def tree(self) -> Tree:
        """Return the tree grown so far, with bin indices as thresholds."""
        cells = np.array([node.cell for node in self._cut], np.intp)
        features = self.bins.features[cells]
        child_values = [
            self._step(child) for node in self._cut for child in node.children
        ]
        node_ids = [node.number for node in self._cut]
        return Tree.leaf(self._step(self._root)).extended(
            node_ids, features, cells - self.bins.starts[features], child_values
        )

    def gains(self) -> np.ndarray:
        """Return the total gain per feature of the splits made so far."""
        features = self.bins.features[[node.cell for node in self._cut]]
        return np.bincount(
            features, [node.gain for node in self._cut], len(self.bins.thresholds)
        )

    @property
    def _max_cuts(self) -> int:
        return (self.settings.leaves or 2**self.settings.depth) - 1

    def _best_first(self) -> list[_Node]:
        split_nodes = []
        frontier = []
        new_nodes = [self._root]
        while len(split_nodes) < self._max_cuts:
            for node in new_nodes:
                if node.children:
                    heapq.heappush(frontier, (-node.gain, node.number, node))
            if not frontier:
                break
            split_nodes.append(heapq.heappop(frontier)[-1])
            new_nodes = split_nodes[-1].children
        return split_nodes

    def _find_cut(self, node: _Node, histogram: np.ndarray) -> None:
        left = segmented_cumsum(histogram, self.bins.starts)
        right = node.sums[:, None] - left
        parent_score = self._score(node.sums)
        meets_min_leaf_rows = (
            np.minimum(left[ROWS], right[ROWS]) >= self.settings.min_leaf_rows
        )
        # A split after an empty bin duplicates the previous split, and must not beat it through rounding error.
        gains = np.where(
            meets_min_leaf_rows & (histogram[ROWS] > 0),
            self._score(left) + self._score(right) - parent_score,
            0,
        )
        node.cell, node.gain = int(gains.argmax()), gains.max()
        if node.gain > NOISE_TOLERANCE * parent_score:
            child_sums = enumerate((left, right), start=2 * node.number)
            node.children = tuple(
                _Node(child_id, sums[:, node.cell].copy())
                for child_id, sums in child_sums
            )
            below_max_depth = node.number.bit_length() < self.settings.depth
            has_enough_rows = (
                node.smaller_first[1].sums[ROWS] >= 2 * self.settings.min_leaf_rows
            )
            node.histogram = histogram if below_max_depth and has_enough_rows else None

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sums[RESIDUAL] * self._newton_step(sums)

    def _step(self, node: _Node) -> float:
        return self.settings.learning_rate * self._newton_step(node.sums)

    def _newton_step(self, sums: np.ndarray) -> np.ndarray:
        return sums[RESIDUAL] / np.maximum(
            sums[CURVATURE] + self.settings.penalty, MIN_CURVATURE
        )
