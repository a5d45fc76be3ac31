"""Parquet tables with a unique key, either written in full or updated incrementally by merging batches."""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from hashlib import sha256
from itertools import count
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)

from fitwright import storage
from fitwright.sources.tables import small_table

# Nearly every key hashes to its own bucket, so a lookup reads about one Parquet page of PAGE_ROWS rows per key.
BUCKETS, PAGE_ROWS = 2**31 - 1, 128
CLUSTERED_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.enable.dictionary#bucket": False,
}
# Cap the buckets per scan so the predicate can be compiled. Lookups above MAX_LOOKUP_KEYS fall back to a full scan.
BUCKETS_PER_SCAN, MAX_LOOKUP_KEYS = 256, 2**15
# A segment is compacted only once the newer segments total at least this many times its size in bytes.
COMPACTION_RATIO = 7


class DuplicateKeyError(ValueError):
    """Raised when a table that requires a unique key contains duplicate keys."""


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``records``."""
    return df.groupBy(*key).agg(F.count("*").alias("records")).where(col("records") > 1)


def require_unique_keys(df: DataFrame, key: Sequence[str], path: str) -> None:
    """Raise :class:`DuplicateKeyError` if the rows to be written to ``path`` contain duplicate keys."""
    if duplicates := find_duplicate_keys(df, key).take(3):
        raise DuplicateKeyError(
            f"{path} was not written, as keys repeat: {[row.asDict() for row in duplicates]}"
        )


def write_keyed_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    partition_spec: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Validate key uniqueness, write the table, and return the rows that were written.

    Duplicate keys raise an error before the target is modified. The write overwrites the whole table or, if
    ``partition_spec`` gives values for some partition columns, exactly the matching partitions, including those that
    receive no rows. Data is staged first, so a failed write leaves the target unchanged. A full overwrite keeps the
    previous table in a sibling ``_replaced-...`` folder.
    """
    df = storage.checkpoint(df)
    require_unique_keys(df, key, path)
    spark = df.sparkSession
    writer = df.write.partitionBy(*partition_by)
    if partition_spec and storage.exists(spark, path):
        stale_folders = _find_stale_partitions(df, path, partition_by, partition_spec)
        writer.option("partitionOverwriteMode", "dynamic").parquet(path, "overwrite")
        for folder in stale_folders:
            df.drop(*partition_by).limit(0).write.parquet(folder, "overwrite")
    else:
        storage.publish_folder(spark, path, writer.parquet)
    return df


def append_clustered(
    df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append rows in small Parquet pages, sorted by ``bucket`` (a hash of the key), for :func:`filter_by_keys`."""
    sort_cols = [*partition_by, "bucket"]
    sorted_df = (
        df.withColumn("bucket", _bucket(key))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_df.write.options(**CLUSTERED_OPTIONS).partitionBy(*partition_by).parquet(
        path, "append"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a table written by :func:`append_clustered` with ``keys_df``, whose columns are the table's key.

    Parquet statistics let the scan skip the files and pages of other buckets, so the rows read scale with the number
    of keys rather than the table size. Falls back to a full scan when the keys would touch most pages.
    """
    lookup_df = storage.checkpoint(
        keys_df.to(df.select(*keys_df.columns).schema).distinct()
    )
    if 0 < lookup_df.count() <= min(MAX_LOOKUP_KEYS, df.count() // PAGE_ROWS):
        buckets = sorted(
            {
                bucket
                for (bucket,) in lookup_df.select(_bucket(keys_df.columns)).collect()
            }
        )
        chunks = (
            buckets[i : i + BUCKETS_PER_SCAN]
            for i in range(0, len(buckets), BUCKETS_PER_SCAN)
        )
        df = reduce(
            DataFrame.union,
            (df.where(_build_bucket_predicate(chunk)) for chunk in chunks),
        )
    return df.join(lookup_df, keys_df.columns, "left_semi").drop("bucket")


class MergeTable:
    """A single-writer, merge-on-read table that applies each batch exactly once.

    ``combine`` reduces rows to one per ``key`` and must be associative and commutative. Each merge writes only its
    own batch as a new segment, and readers combine the segments. Small segments are compacted as they accumulate, so
    segment count and write amplification grow logarithmically with table size. A merge becomes visible only when its
    commit file is published, so a failed merge leaves the table unchanged. Superseded segments are never deleted here.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.combine = combine
        self._empty = small_table(spark, [], f"{schema}, bucket int")
        self._commit = self._last_commit()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit, optionally filtered to the keys in ``only``."""
        segments_df = self._scan(self._commit["segments"])
        return self._combined(
            segments_df
            if only is None
            else filter_by_keys(segments_df, only.select(*self.key))
        )

    def has_merged(self, batch_id: str) -> bool:
        """Check whether the batch was ever merged: its marker file must point to a commit with the same batch ID."""
        if not storage.exists(self.spark, self._note_folder(batch_id)):
            return False
        paths = [
            self._commit_path(int(name))
            for name in storage.list_files(self.spark, self._note_folder(batch_id))
        ]
        commits = (
            storage.read_json(self.spark, path)
            for path in paths
            if storage.exists(self.spark, path)
        )
        return any(commit["batch"] == batch_id for commit in commits)

    def merge(self, batch_id: str, changes_df: DataFrame) -> None:
        """Merge a batch idempotently, skipping it if ``batch_id`` has already been committed."""
        if self.has_merged(batch_id):
            return
        version = self._commit["number"] + 1
        segments = [*self._commit["segments"], self._write(changes_df)]
        sizes = [segment["bytes"] for segment in segments]
        compactable = [
            i
            for i, size in enumerate(sizes[:-1])
            if COMPACTION_RATIO * size <= sum(sizes[i + 1 :])
        ]
        if compactable:
            segments[compactable[0] :] = [
                self._write(self._scan(segments[compactable[0] :]))
            ]
        commit = {"number": version, "batch": batch_id, "segments": segments}
        storage.write_bytes(
            self.spark, storage.join(self._note_folder(batch_id), str(version)), b""
        )
        storage.publish_json(self.spark, self._commit_path(version), commit)
        self._commit = commit

    def live_folders(self) -> list[str]:
        """Return the current segment folders. A retention policy may expire all other folders under ``data``."""
        return [
            storage.join(self.path, segment["folder"])
            for segment in self._commit["segments"]
        ]

    def _commit_path(self, version: int) -> str:
        return storage.join(self.path, "commits", f"{version:08d}.json")

    def _note_folder(self, batch_id: str) -> str:
        return storage.join(self.path, "batches", sha256(batch_id.encode()).hexdigest())

    def _last_commit(self) -> dict:
        """Load the latest commit. Versions are contiguous, so binary search avoids listing an ever-growing log."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            storage.read_json(self.spark, self._commit_path(latest))
            if latest
            else {"number": 0, "segments": []}
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df.drop("bucket")).to(self._empty.drop("bucket").schema)

    def _write(self, df: DataFrame) -> dict:
        folder = storage.unique_name("data/segment")
        with storage.cached(self._combined(df)) as combined_df:
            append_clustered(combined_df, storage.join(self.path, folder), self.key)
        return {
            "folder": folder,
            "bytes": storage.size(self.spark, storage.join(self.path, folder)),
        }

    def _scan(self, segments: Sequence[dict]) -> DataFrame:
        folders = [storage.join(self.path, segment["folder"]) for segment in segments]
        return (
            self.spark.read.schema(self._empty.schema).parquet(*folders)
            if folders
            else self._empty
        )


def _bucket(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(BUCKETS)).cast("int")


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a balanced ``OR`` tree of equalities. A long ``IN`` list is pushed down only as a min/max range."""
    mid = len(buckets) // 2
    return (
        f"({_build_bucket_predicate(buckets[:mid])} OR {_build_bucket_predicate(buckets[mid:])})"
        if mid
        else f"bucket = {buckets[0]}"
    )


def _find_stale_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partition_spec: Mapping[str, Any],
) -> list[str]:
    """Return the folders of existing partitions that match ``partition_spec`` but have no rows in ``df``."""
    existing_df = df.sparkSession.read.schema(df.schema).parquet(path)
    for name, value in partition_spec.items():
        # An empty string partition value is read back as null.
        existing_df = existing_df.where(
            col(name).eqNullSafe(None if value == "" else value)
        )
    values = array(
        *[coalesce(col(name).cast("string"), lit("")) for name in partition_by]
    ).alias("values")
    folders_df = existing_df.select(
        values, regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    )
    stale_df = folders_df.distinct().join(
        df.select(values).distinct(), "values", "left_anti"
    )
    return [unquote(row.folder) for row in stale_df.collect()]
