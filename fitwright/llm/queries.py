"""Queries that run each corpus operator on its full input table in a data directory, with production settings.

The queries return compact metrics and digests of the operators' output, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fitwright import storage
from fitwright.llm.chat_layouts import normalize_turns
from fitwright.llm.chat_template import ChatTemplate, format_chats
from fitwright.llm.exact_search import exact_top_k, quantize
from fitwright.llm.importance import fit_importance, resample
from fitwright.llm.inverted_index import build_index
from fitwright.llm.lexical_search import ranked_search
from fitwright.llm.licenses import scan_licenses
from fitwright.llm.mixing import cyclic_weights, plan_mix
from fitwright.llm.packing import assemble_sequences, pack_pieces
from fitwright.llm.pii import find_pii, fit_pii_tagger
from fitwright.llm.pii_patterns import PATTERN_KINDS
from fitwright.llm.prefix_forest import nearest_neighbours
from fitwright.llm.quality import (
    SubwordClassifier,
    fit_subword_classifier,
    score_quality,
)
from fitwright.llm.rows import text_or_empty
from fitwright.llm.sharding import record_size, shuffle_into_shards, write_shards
from fitwright.llm.simhash import near_duplicate_groups
from fitwright.llm.tokens import token_pieces
from fitwright.llm.vector_dedup import near_duplicate_vectors
from fitwright.sources.tables import JobOutput, read_table, ensure_parallelism

SEQUENCE_TOKENS = 2048
END_ID = 1
QUALITY_THRESHOLD = 0.3
HOLDOUT_MODULUS = 5
WEIGHT_CYCLE = (5, 2, 1)
SHARDS = 40

PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    pieces = storage.checkpoint(
        token_pieces_with_checksum(_read_documents(spark, data_dir)).drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(*PLACEMENT_COLUMNS)


def training_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents and write the padded ``sequences`` of token ids for training.

    Token ids use a narrow encoding until they are padded, and are staged in Parquet so that packing can read only
    the key columns.
    """
    pieces = token_pieces(
        _read_documents(spark, data_dir), SEQUENCE_TOKENS, END_ID, narrow=True
    )
    staging_dir = storage.new_folder_path(spark, "token_pieces")
    pieces.write.parquet(staging_dir, compression="zstd")
    staged_pieces = spark.read.schema(pieces.schema).parquet(staging_dir)
    sequences = assemble_sequences(
        pack_pieces(staged_pieces, SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )
    return JobOutput(spark, "training_sequences", output_dir).write(
        "sequences", sequences
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th embedding by integer inner product, quantized at scale 256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return exact_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, 5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    scored = score_quality(
        _read_documents(spark, data_dir),
        fit_quality(read_table(spark, data_dir, "documents"), data_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th embedding by inner product, using an LSH forest."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(col("vec_id") % 20 == 0), vectors, 20)


def chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each (``conv_id``, ``record``) row, then hash the turns and loss-mask text extracted from the output."""
    chats = format_chats(normalize_turns(records), template)
    formatted = col("formatted")
    loss_text = array_join(template.masked_texts(formatted, col("loss_spans")), "")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return chats.withColumns(
        {"turns": template.parse(formatted), "trained": loss_text}
    ).select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the pattern-matched spans."""
    pii_df = find_pii(
        _read_documents(spark, data_dir),
        fit_pii_tagger(read_table(spark, data_dir, "documents")),
    )
    return pii_df.select(
        "doc_id",
        *[
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(_format_spans(_filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and their positions in the text."""
    return scan_licenses(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 5, 2, 1 and a budget of 150% of all words."""
    plan = plan_mix(
        _read_documents(spark, data_dir),
        cyclic_weights(read_table(spark, data_dir, "documents"), WEIGHT_CYCLE),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to 40 shuffled shards with equal row counts, and return a manifest of the written rows."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return write_shards(
        sharded, output_dir or storage.new_folder_path(spark, "shards")
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links within its label (cosine >= 0.98) and its group's representative."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance score against the benchmark, and its rank if it is in the 5% resampled."""
    docs = _read_documents(spark, data_dir)
    return resample(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = storage.checkpoint(build_index(_read_documents(spark, data_dir)))
    matches = ranked_search(
        index, read_table(spark, data_dir, "benchmark"), key="item_id"
    )
    return matches.withColumnRenamed("query_id", "item_id")


def fit_quality(docs: DataFrame, data_dir: str) -> SubwordClassifier:
    """Fit the quality classifier on ``docs`` and the labels in ``data_dir``, holding out a deterministic 20%."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_subword_classifier(docs, labels.where(~_is_held_out()), "quality")


def token_pieces_with_checksum(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into token pieces and add the ``ids_crc32`` checksum column."""
    return token_pieces(docs, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), by="doc_id")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
