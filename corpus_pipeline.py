"""Pipeline from raw documents to packed training tokens: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is written to
Parquet and read back, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns, regardless of column names, and every stage accepts an empty DataFrame. Very long
texts are never truncated, so a task needs 20 to 55 times the size of such a text in memory.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from fitwright import storage
from fitwright.llm import queries
from fitwright.llm.mixing import cyclic_weights, mix_sources
from fitwright.llm.packing import pack_pieces
from fitwright.llm.pii import fit_pii_tagger, redact_pii
from fitwright.llm.quality import filter_by_quality
from fitwright.llm.simhash import drop_near_duplicates
from fitwright.session import build_session
from fitwright.sources.tables import JobOutput, read_table

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"
ROW_GROUP_BYTES = 32 * 2**20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, using a classifier fitted on the labels in ``sf_dir``.

    Null and empty texts are scored with an empty feature set. Duplicate rows are either all kept or all dropped.
    Very long texts are scored on all their features.
    """
    _limit_arrow_batch_size(spark)
    return filter_by_quality(
        docs, queries.fit_quality(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the row with the lowest id in each cluster.

    Documents are linked when the SimHashes of their 3-word shingles are within a Hamming distance of 2. Duplicate rows
    form one cluster, as do all null and empty texts. A null id is kept only if its cluster has no non-null id.
    Very long texts are hashed on all their shingles.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null.

    Very long texts are scanned in full.
    """
    _limit_arrow_batch_size(spark)
    redacted = redact_pii(docs, fit_pii_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximate its target weight. Copies of a row keep its ``doc_id``.

    A null source is treated as a separate source, a null text counts as zero words, and duplicate rows are each
    sampled. Very long texts are included in full or dropped, never truncated.
    """
    return mix_sources(docs, cyclic_weights(docs, queries.WEIGHT_CYCLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its token ``ids`` and placement.

    Duplicate rows are all packed, a null or empty text yields only the end-of-text token, and a null id stays null.
    Very long texts span multiple sequences.
    """
    _limit_arrow_batch_size(spark)
    # Packing reads the piece keys before it shuffles the token ids. Materialize the pieces to avoid tokenizing twice.
    pieces = queries.token_pieces_with_checksum(docs)
    pieces_path = storage.new_folder_path(spark, "token_pieces")
    pieces.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        pieces_path, compression="zstd"
    )
    stored_pieces = spark.read.schema(pieces.schema).parquet(pieces_path)
    return pack_pieces(stored_pieces, queries.SEQUENCE_TOKENS).select(
        *queries.PLACEMENT_COLUMNS, "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes a table to ``output_dir`` or the shared directory."""
    output = JobOutput(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since both the JVM and Python hold copies of a batch."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    run(build_session("corpus_pipeline"), *sys.argv[1:])
