"""Helpers for reading Parquet tables from a data folder and managing a job's output folder."""

import json
import logging
from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitwright import storage
from fitwright.functions.columns import named
from fitwright.session import run_concurrently

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a folder."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def read_model_file(spark: SparkSession, data_dir: str, name: str) -> bytes:
    """Return the content of one file, such as a pretrained model, from the ``model_files`` table."""
    row = (
        read_table(spark, data_dir, "model_files")
        .where(named("file_name") == name)
        .select("content")
        .first()
    )
    if row is None:
        raise FileNotFoundError(f"The table model_files in {data_dir} has no {name}.")
    return bytes(row.content)


def ensure_parallelism(rows: DataFrame, by: str = "_metadata.row_index") -> DataFrame:
    """Repartition a scan with too few input splits so that expensive per-row work uses every core.

    Compressed text is small on disk, so a file can fit in one split and still be slow to parse. A DataFrame with
    enough partitions is returned unchanged, so large inputs are never shuffled. The default partitioning key is
    the Parquet row index, which avoids key skew.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, by)
        if 2 * rows.rdd.getNumPartitions() < num_cores
        else rows
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of fitted statistics, that Spark reads without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class JobOutput:
    """Output location for a job's tables, models and report: ``folder``, or a new path under the shared folder."""

    def __init__(
        self, spark: SparkSession, job: str, folder: str | None = None
    ) -> None:
        self.spark, self.job = spark, job
        self.folder = str(folder) if folder else storage.new_folder_path(spark, job)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the output folder."""
        return storage.join(self.folder, name)

    def claim(self, name: str) -> str:
        """Mark a table as owned by this job and return its path. Raise if it exists but this job did not write it."""
        marker_path = self.path(f"_tables/{self.job}.{name}")
        if not storage.exists(self.spark, marker_path):
            if storage.exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} was not written by {self.job}; choose another folder."
                )
            storage.write_bytes(self.spark, marker_path, b"")
        return self.path(name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write a table with the given Parquet ``options``, overwriting any previous run, and read it back."""
        rows.write.mode("overwrite").options(**options).partitionBy(
            *partition_by
        ).parquet(self.claim(name))
        return self.read(name, rows.schema)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently using :meth:`write`."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read an output table with its columns, including partition columns, in ``schema`` order."""
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return (
            df if df.columns == schema.names else df.select(*map(named, schema.names))
        )

    def report(self, **sections: Any) -> None:
        """Log metrics and write them to ``report.json``. A section may be a small DataFrame of aggregates."""
        metrics = {
            name: _collect_report_rows(value) if isinstance(value, DataFrame) else value
            for name, value in sections.items()
        }
        storage.write_json(self.spark, self.path("report.json"), metrics)
        log.info("%s: %s", self.job, json.dumps(metrics, default=str))


def _collect_report_rows(df: DataFrame) -> list[dict]:
    rows = df.limit(MAX_REPORT_ROWS + 1).toArrow().to_pylist()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            "This table is too large for a report; write it as a table instead."
        )
    return rows
