"""Readers for directory trees of many small files, where the path encodes the dataset split and class.

Spark's built-in file sources are a poor fit: they skip empty files and names that start with ``_`` or ``.``,
and they hold the entire listing in one process. Here the listing is a DataFrame, built one directory level at a
time on the executors, then repartitioned so that file reads are distributed evenly across tasks.

Each directory is listed sequentially by a single task. For directories too large for that, pass a ``manifest``: a
DataFrame of relative ``file_path`` values, such as a storage inventory. This skips the listing, so any number of
tasks can process the same directory.
"""

import os
import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, split_part

from fitwright import storage
from fitwright.operators.joins import lookup_join
from fitwright.operators.prepare import class_label
from fitwright.operators.ranking import add_row_numbers
from fitwright.session import get_shuffle_partitions

BYTES_PER_BATCH = 32 * 2**20
PATHS_PER_BATCH = 10_000


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a PyArrow file system rooted at a fully qualified Spark path, for use on executors."""
    if uri.startswith("file:"):
        return fs.SubTreeFileSystem(re.sub("^file:/+", "/", uri), fs.LocalFileSystem())
    base_fs, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return fs.SubTreeFileSystem(path, base_fs)


def list_tree(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """List the relative ``file_path`` of every file exactly ``depth`` directories below ``root``."""
    uri = storage.qualify_path(spark, root)

    def list_level(
        list_dirs: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            children = (
                path for path, is_dir in _entries(uri, folder) if is_dir == list_dirs
            )
            while paths := list(islice(children, PATHS_PER_BATCH)):
                yield pa.record_batch({"file_path": paths})

    paths_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    for remaining_depth in range(depth, -1, -1):
        children_df = paths_df.mapInArrow(
            partial(list_level, remaining_depth > 0), "file_path string"
        )
        paths_df = children_df.repartition(get_shuffle_partitions(spark), "file_path")
    return paths_df


def read_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Return the ``file_path`` and full binary ``content`` of each listed file."""
    uri = storage.qualify_path(paths_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        records = []
        buffered_bytes = 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with filesystem.open_input_file(path) as stream:
                records.append({"file_path": path, "content": stream.read()})
            buffered_bytes += len(path) + len(records[-1]["content"])
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    return paths_df.select("file_path").mapInArrow(
        read_partition, "file_path string, content binary"
    )


def is_class_path(
    splits: Sequence[str], suffix: str, classes: Sequence[str] | None = None
) -> Column:
    """Check whether ``file_path`` matches ``split/class/name<suffix>`` (case-sensitive)."""
    class_pattern = "|".join(map(re.escape, classes)) if classes else "[^/]+"
    split_pattern = "|".join(map(re.escape, splits))
    return col("file_path").rlike(
        rf"\A(?:{split_pattern})/(?:{class_pattern})/[^/]+{re.escape(suffix)}\z"
    )


def path_part(position: int) -> Column:
    """Return the component of ``file_path`` at a 1-based position: 1 is the split and 2 is the class."""
    return split_part("file_path", lit("/"), lit(position))


def build_class_index(df: DataFrame) -> DataFrame:
    """Assign each distinct ``class_name`` a zero-based ``label`` in code point order."""
    numbered_df = add_row_numbers(df.select("class_name").distinct(), ["class_name"])
    return numbered_df.select("class_name", col("position").cast("int").alias("label"))


def read_text_folders(
    spark: SparkSession,
    root: str,
    splits: Sequence[str],
    classes: Sequence[str],
    suffix: str = ".txt",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Read text files as ``file_path``, ``split``, ``label`` (index into ``classes``) and UTF-8 ``body``."""
    files_df = read_files(
        _list_class_files(spark, root, manifest).where(
            is_class_path(splits, suffix, classes)
        ),
        root,
    )
    return files_df.select(
        "file_path",
        path_part(1).alias("split"),
        class_label(path_part(2), classes).alias("label"),
        col("content").cast("string").alias("body"),
    )


def read_image_folders(
    spark: SparkSession,
    root: str,
    splits: Sequence[str],
    suffix: str,
    manifest: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled, undecoded images and the :func:`build_class_index` result, which needs only the listing."""
    paths_df = storage.checkpoint(
        _list_class_files(spark, root, manifest).where(is_class_path(splits, suffix))
    )
    path_cols = {"split": path_part(1), "class_name": path_part(2)}
    class_index_df = build_class_index(paths_df.withColumns(path_cols))
    labelled_df = lookup_join(
        read_files(paths_df, root).withColumns(path_cols),
        class_index_df,
        ["class_name"],
    )
    size_bytes = length("content").cast("long").alias("size_bytes")
    return (
        labelled_df.select(
            "file_path", "split", "class_name", "label", size_bytes, "content"
        ),
        class_index_df,
    )


def _list_class_files(
    spark: SparkSession, root: str, manifest: DataFrame | None
) -> DataFrame:
    """Return the deduplicated manifest paths, or else the files two directories below ``root``, evenly partitioned."""
    if manifest is None:
        return list_tree(spark, root, 2)
    safe_paths_df = manifest.select("file_path").where(
        ~col("file_path").rlike(r"(\A|/)\.\.?/")
    )
    return safe_paths_df.repartition(
        get_shuffle_partitions(spark), "file_path"
    ).distinct()


def _entries(uri: str, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_dir)`` for each entry in a directory.

    Local and mounted directories are streamed regardless of size. Arrow loads a remote listing all at once.
    """
    filesystem = open_folder(uri)
    if isinstance(filesystem.base_fs, fs.LocalFileSystem):
        with os.scandir(posixpath.join(filesystem.base_path, folder)) as entries:
            yield from (
                (posixpath.join(folder, entry.name), entry.is_dir())
                for entry in entries
            )
    else:
        yield from (
            (entry.path, not entry.is_file)
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
        )
