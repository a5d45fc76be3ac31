"""Shared helpers for streaming jobs: reading sources, deduplicating rows and starting queries."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fitwright import storage


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream. ``max_files_per_trigger`` limits the micro-batch size."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(input_dir)


def deduplicate_stream(
    stream_df: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``. By default, keys are kept in state indefinitely.

    With ``state_ttl``, such as ``"30 days"``, a key expires that long after it arrived, which bounds the state size.
    The watermark uses processing time rather than event time, so rows are never dropped for being late.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    # Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise reach one task.
    pre_deduplicated_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    if state_ttl is None:
        return pre_deduplicated_df.dropDuplicates([key])
    watermarked_df = pre_deduplicated_df.withColumn(
        "_arrived_at", current_timestamp()
    ).withWatermark("_arrived_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_arrived_at")


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, it processes the available data and stops."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", storage.join(output_dir, "checkpoint")
    ).start()
