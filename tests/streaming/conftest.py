from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitwright.sources.tables import small_table
from fitwright.streaming.queries import read_parquet_stream


class StreamingJobRunner:
    """Feed batches to a streaming job, restarting it for each batch so it always resumes from its checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: str,
        start: Callable[[DataFrame, str], StreamingQuery],
    ):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")

    def deliver(self, *rows: tuple) -> None:
        small_table(self.spark, rows, self.schema).write.mode("append").parquet(
            self.inbox
        )
        self._run()

    def crash_before_the_last_commit(self) -> None:
        """Simulate a crash between writing the last batch and committing it to the checkpoint, then restart."""
        commits_dir = Path(self.output, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.iterdir():
            if path.name.strip(".").split(".")[0] == str(last_batch_id):
                path.unlink()
        self._run()

    def _run(self) -> None:
        self.start(
            read_parquet_stream(self.spark, self.inbox, self.schema), self.output
        ).awaitTermination()


@pytest.fixture
def deliveries(spark, tmp_path):
    return lambda schema, start: StreamingJobRunner(spark, tmp_path, schema, start)
