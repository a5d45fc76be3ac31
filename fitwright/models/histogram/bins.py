"""Feature binning and histogram layout."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from fitwright.operators.quantiles import compute_quantiles

MAX_BINS = 256


@dataclass(frozen=True)
class Bins:
    """Ascending bin thresholds per feature. A value's bin is the number of thresholds below it, or 0 if missing.

    A histogram has one cell per bin, with the bins of all features concatenated.
    """

    thresholds: list[list[float]]

    @classmethod
    def fit(cls, train_df: DataFrame, width: int, max_bins: int) -> "Bins":
        """Fit at most ``max_bins`` bins per feature, using exact quantiles of ``features`` over all rows."""
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"A feature needs 2 to {MAX_BINS} bins.")
        return cls(compute_quantiles(train_df, width, max_bins))

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each cell."""
        return np.repeat(
            np.arange(len(self.thresholds)),
            [len(edges) + 1 for edges in self.thresholds],
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each feature's first cell."""
        return self.features.searchsorted(np.arange(len(self.thresholds)))

    @property
    def size(self) -> int:
        """The number of cells in a histogram."""
        return len(self.features)

    def of(self, features: np.ndarray) -> np.ndarray:
        """Convert a feature matrix to ``uint8`` bin indices."""
        columns = zip(
            self.thresholds, fill_missing_with_lowest(features).T, strict=True
        )
        return np.column_stack(
            [
                np.searchsorted(edges, values).astype(np.uint8)
                for edges, values in columns
            ]
        )

    def cells(self, binned: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return each binned value's flat index into concatenated histograms. ``slots`` gives each row's histogram."""
        cells = binned + self.starts
        cells += self.size * slots[:, None]
        return cells.ravel()

    def sums(
        self,
        binned: np.ndarray,
        row_indices: np.ndarray,
        slots: np.ndarray,
        num_slots: int,
        *weights: np.ndarray | None,
    ) -> np.ndarray:
        """Sum ``weights`` over the ascending ``row_indices``, per slot, weight and cell. A None weight counts rows.

        Features are processed one at a time, which is efficient for large column-major matrices.
        """
        histograms = np.empty((num_slots, len(weights), self.size))
        stride = max(map(len, self.thresholds)) + 1
        offsets = slots * stride
        for column, start, end in zip(
            binned.T, self.starts, [*self.starts[1:], self.size]
        ):
            cells = offsets + (
                column if len(row_indices) == len(column) else column.take(row_indices)
            )
            for i, weight in enumerate(weights):
                histograms[:, i, start:end] = np.bincount(
                    cells, weight, num_slots * stride
                ).reshape(num_slots, -1)[:, : end - start]
        return histograms

    def totals(self, histograms: np.ndarray) -> np.ndarray:
        """Return each histogram's total over all rows. Every feature's cells sum to it, so only the first is used."""
        return histograms[..., : len(self.thresholds[0]) + 1].sum(axis=-1)


def fill_missing_with_lowest(features: np.ndarray) -> np.ndarray:
    """Replace null and non-finite values with ``-inf`` so that they fall below every threshold."""
    return np.where(np.isfinite(features), features, -np.inf)


def segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute cumulative sums along each row of a matrix, resetting at each column index in ``starts``."""
    sums = np.cumsum(values, axis=1)
    return sums - np.repeat(
        sums[:, starts] - values[:, starts],
        np.diff(starts, append=values.shape[1]),
        axis=1,
    )
