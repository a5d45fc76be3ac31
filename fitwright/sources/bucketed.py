"""Tables bucketed and sorted by a unique key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from a catalog. A sidecar file stores the bucket spec next to the data, so any
session can register the table in its own catalog without a metastore.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from fitwright import storage
from fitwright.functions.columns import quoted
from fitwright.sources.keyed import require_unique_keys

LAYOUT_FILE = "_layout.json"


def write_bucketed_table(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Write a new table version with one sorted file per bucket, and return the stored table.

    Tables with matching key types and bucket counts join without a shuffle. Aim for a few hundred megabytes per bucket.
    Key uniqueness is validated on the written files, also without a shuffle. The layout file is updated only after
    validation, so a failed write or duplicate key leaves the current version unchanged. Other versions are not deleted.
    """
    spark = rows.sparkSession
    version = storage.unique_name("version")
    version_dir = storage.qualify_path(spark, storage.join(path, version))
    writer = (
        rows.repartition(buckets, *map(quoted, key))
        .write.bucketBy(buckets, *key)
        .sortBy(*key)
    )
    writer.saveAsTable(
        _catalog_table_name(version_dir), format="parquet", path=version_dir
    )
    stored_df = spark.table(_catalog_table_name(version_dir))
    require_unique_keys(stored_df, key, path)
    layout = {
        "version": version,
        "key": list(key),
        "buckets": buckets,
        "columns": stored_df.schema.toDDL(),
    }
    storage.write_json(spark, storage.join(path, LAYOUT_FILE), layout)
    return stored_df


def read_bucketed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_bucketed_table` in any session."""
    layout = storage.read_json(spark, storage.join(path, LAYOUT_FILE))
    version_dir = storage.qualify_path(spark, storage.join(path, layout["version"]))
    table_name = _catalog_table_name(version_dir)
    key_sql = ", ".join(map(quoted, layout["key"]))
    escaped_location = version_dir.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['columns']}) USING parquet "
        f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {layout['buckets']} BUCKETS LOCATION '{escaped_location}'"
    )
    return spark.table(table_name)


def join_bucketed(
    spark: SparkSession, left_path: str, right_path: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two bucketed tables on their key. Raise ``ValueError`` if their layouts would need a shuffle."""
    paths = (left_path, right_path)
    layouts = [
        storage.read_json(spark, storage.join(path, LAYOUT_FILE)) for path in paths
    ]
    left, right = tables = [read_bucketed_table(spark, path) for path in paths]
    bucket_specs = [
        (layout["buckets"], df.select(*map(quoted, layout["key"])).dtypes)
        for layout, df in zip(layouts, tables)
    ]
    if bucket_specs[0] != bucket_specs[1]:
        raise ValueError(
            f"{left_path} and {right_path} differ in their buckets or keys: {bucket_specs[0]} and {bucket_specs[1]}"
        )
    return left.join(right.hint("merge"), layouts[0]["key"], how)


def _catalog_table_name(version_dir: str) -> str:
    return f"fitwright_{sha256(version_dir.encode()).hexdigest()[:24]}"
