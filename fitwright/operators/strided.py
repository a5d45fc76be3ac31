"""Long multivariate windows that sample a series at a fixed stride.

A window can be a hundred times larger than its anchor row, so Spark only partitions and sorts the rows, in
overlapping chunks. Windows are materialized batch by batch inside the task that consumes them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead
from pyspark.sql.types import StructType

from fitwright.functions.arrays import assemble_array
from fitwright.functions.matrices import to_bytes, to_lists, to_matrix
from fitwright.operators.series import Series

VALUES_PER_BATCH = 2_000_000
# Parquet options for binary-encoded windows. Each window mostly duplicates the one ``step`` rows earlier. Compressing
# that redundancy requires a codec with long-range matching, and only works within a page.
WINDOW_STORAGE = {
    "compression": "zstd",
    "parquet.page.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
}

WindowUnroller = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]
]


@dataclass(frozen=True)
class StridedWindows:
    """Sorted series chunks in which ``_anchor`` flags the rows that produce a window."""

    chunks: DataFrame
    lookback: int
    step: int
    width: int

    @property
    def size(self) -> int:
        """The number of values in a window."""
        return len(range(0, self.lookback, self.step)) * self.width

    def where(self, condition: Column) -> "StridedWindows":
        """Filter to the windows whose anchor row satisfies ``condition``."""
        return replace(
            self,
            chunks=self.chunks.withColumn(
                "_anchor", col("_anchor") & condition.eqNullSafe(True)
            ),
        )

    def unrolled(self, *keep_columns: str) -> tuple[DataFrame, WindowUnroller]:
        """Return a DataFrame and a function that converts each of its partitions to ``(anchors, windows)`` batches.

        Anchors contain ``keep_columns``. The windows of a batch form a tensor of shape ``(anchors, steps, columns)``.
        """
        offsets = np.arange(-self.lookback, 0, self.step)
        lookback = self.lookback

        def unroll(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
            history = []
            for batch in batches:
                values = np.vstack([*history, to_matrix(batch["_values"])])
                anchor_indices = np.flatnonzero(
                    batch["_anchor"].to_numpy(zero_copy_only=False)
                )
                windows_per_batch = max(
                    1, VALUES_PER_BATCH // (len(offsets) * values.shape[1])
                )
                for start in range(0, len(anchor_indices), windows_per_batch):
                    indices = anchor_indices[start : start + windows_per_batch]
                    yield batch.select(keep_columns).take(indices), values[
                        len(values) - len(batch) + indices[:, None] + offsets
                    ]
                history = [values[-lookback:]]

        return self.chunks.select(*keep_columns, "_values", "_anchor"), unroll

    def map(
        self,
        keep_columns: Sequence[str],
        field_ddl: str,
        func: Callable[[np.ndarray], pa.Array],
    ) -> DataFrame:
        """Return one row per window with ``keep_columns`` and a field that ``func`` computes from the window tensor.

        ``field_ddl`` gives the field's name and type, such as ``"total double"``.
        """
        df, unroll = self.unrolled(*keep_columns)
        output_field = StructType.fromDDL(field_ddl)[0]

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for anchors, windows in unroll(batches):
                yield anchors.append_column(output_field.name, func(windows))

        return df.mapInArrow(
            map_partition, StructType([*df.schema[: len(keep_columns)], output_field])
        )

    def as_arrays(self, *keep_columns: str) -> DataFrame:
        """Return each window as ``inputs``, a nested array with one element per time step."""
        return self.map(keep_columns, "inputs array<array<double>>", to_lists)

    def as_bytes(self, *keep_columns: str) -> DataFrame:
        """Return each window as binary ``inputs`` (row-major little-endian doubles), which is far faster in Parquet."""
        return self.map(keep_columns, "inputs binary", to_bytes)


def build_strided_windows(
    series: Series,
    columns: Sequence[str],
    lookback: int,
    step: int,
    delay: int,
    **offset_columns: tuple[str, int],
) -> StridedWindows:
    """Build a window for each row that has ``lookback`` rows before it and ``delay`` rows after it.

    A window samples ``columns`` from every ``step``-th preceding row, oldest first. Each of ``offset_columns`` adds a
    column to the anchor, given a source column and an offset within ``-lookback..delay``. Targets use offset ``delay``.
    """
    df, partition_keys, is_primary = series.chunks(lookback, delay)
    in_bounds = (col("position") >= lookback) & (
        col("position") + delay < col("length")
    )
    window = Window.partitionBy(*partition_keys).orderBy(series.order)
    shifted_df = df.withColumns(
        {
            name: lead(*lead_args).over(window)
            for name, lead_args in offset_columns.items()
        }
    )
    flagged_df = shifted_df.withColumns(
        {"_values": assemble_array(columns), "_anchor": is_primary & in_bounds}
    )
    return StridedWindows(
        flagged_df.sortWithinPartitions(*partition_keys, series.order),
        lookback,
        step,
        len(columns),
    )
