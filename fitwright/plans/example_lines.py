"""Ingest delimited files with one label and feature vector per line: engine signals and garment images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fitwright.operators.splits import Share, build_split_expressions, head_rest_layout
from fitwright.plans.reports import filter_splits
from fitwright.sources.delimited import VectorLineFormat, parse_labelled_vectors
from fitwright.sources.tables import JobOutput, read_table, ensure_parallelism
from fitwright.storage import checkpoint

KEY = "line_id"

# Engine lines: 1 (normal) or -1 (faulty), then 500 readings. Garment lines: a class, then 28 x 28 grayscale pixels.
ENGINE_LINE_FORMAT = VectorLineFormat("\t", 500, label_pattern="-?1")
GARMENT_LINE_FORMAT = VectorLineFormat(
    ",", 784, "0{0,2}[0-9]", "[0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5]", "smallint"
)

# The (train, test) file names for each line format.
FILES_BY_FORMAT = {
    ENGINE_LINE_FORMAT: ("engine_train.tsv", "engine_test.tsv"),
    GARMENT_LINE_FORMAT: ("garment_train.csv", "garment_test.csv"),
}


def read_examples(
    spark: SparkSession, data_dir: str, line_format: VectorLineFormat, output: JobOutput
) -> DataFrame:
    """Return one format's valid lines with ``split``, ``label`` and ``features``; write the rest to ``quarantine``."""
    lines = _read_lines(spark, data_dir).where(
        col("file_name").isin(*FILES_BY_FORMAT[line_format])
    )
    split = when(
        col("file_name") == FILES_BY_FORMAT[line_format][0], "train"
    ).otherwise("test")
    return (
        _parse_lines(lines, [line_format], output)
        .where("valid")
        .select(KEY, split.alias("split"), "label", "features")
    )


def with_validation_split(
    examples: DataFrame, head_fraction: Share, head_name: str, rest_name: str
) -> DataFrame:
    """Split the training rows in line order into ``head_name`` and ``rest_name``. Test rows are unchanged."""
    split_exprs = build_split_expressions(
        filter_splits(examples, "train"),
        col(KEY),
        split=head_rest_layout(head_fraction, head_name, rest_name),
    )
    return examples.withColumn(
        "split", when(col("split") == "train", split_exprs["split"]).otherwise("test")
    )


def labelled_vector_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse lines into labels and vectors, write ``examples`` partitioned by file and quarantine malformed lines."""
    output = JobOutput(spark, "labelled_vector_ingest", output_dir)
    parsed = _parse_lines(_read_lines(spark, data_dir), list(FILES_BY_FORMAT), output)
    output.write(
        "examples", parsed.where("valid").drop("valid"), partition_by=["file_name"]
    )
    return parsed


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "example_lines"))


def _parse_lines(
    lines: DataFrame, line_formats: Sequence[VectorLineFormat], output: JobOutput
) -> DataFrame:
    """Parse the lines and checkpoint the result, retaining raw text only for the malformed lines to quarantine."""
    parsed = parse_labelled_vectors(
        lines,
        [(col("file_name").isin(*FILES_BY_FORMAT[fmt]), fmt) for fmt in line_formats],
        "line_text",
    )
    parsed = checkpoint(
        parsed.withColumn("line_text", when(~col("valid"), col("line_text")))
    )
    output.write(
        "quarantine", parsed.where(~col("valid")).select(KEY, "file_name", "line_text")
    )
    return parsed.select(KEY, "file_name", "valid", "label", "features")


JOBS = [labelled_vector_ingest]
