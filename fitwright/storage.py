"""Shared cluster storage and small-file I/O on any Hadoop-compatible file system.

Data that must survive executor loss is written under ``spark.checkpoint.dir`` or a caller-supplied
folder. This module never deletes files.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="fitwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return join(get_shared_folder(spark), unique_name(name))


def unique_name(prefix: str) -> str:
    """Return a file or folder name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, which freezes the partitioning and truncates the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def join(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list a small folder as sorted relative file paths. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            paths += [
                join(name, child) for child in list_files(spark, join(folder, name))
            ]
        else:
            paths.append(name)
    return sorted(paths)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a model, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=1, default=str).encode())


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a JSON file by staging and renaming it. ``path`` must not already exist."""
    staging_path = unique_name(f"{path}.draft")
    write_json(spark, staging_path, value)
    _rename(spark, staging_path, path)


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder, then rename it to ``path``. Keep any existing folder as a sibling backup."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    staging_path = join(parent, unique_name(f"_draft-{name}"))
    write(staging_path)
    if exists(spark, path):
        _rename(spark, path, join(parent, unique_name(f"_replaced-{name}")))
    _rename(spark, staging_path, path)


def _rename(spark: SparkSession, source: str, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
