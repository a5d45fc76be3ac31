"""Readers for text files where line order matters: vocabularies and word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    substring_index,
)

from fitwright.functions.columns import with_pushdown_barrier
from fitwright.functions.text import collapse_whitespace, strip
from fitwright.operators.ranking import add_row_numbers
from fitwright.sources.delimited import VectorLineFormat


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line_text`` with a zero-based ``line_no``. Files in a folder are concatenated in name order.

    The input splits of a large file are read in parallel and ordered by byte offset.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("arrival"),
    )
    numbered_df = add_row_numbers(
        lines_df, ["file_path", "file_block_start", "arrival"], position="line_no"
    )
    return numbered_df.select("line_no", "line_text")


def parse_vocab(lines_df: DataFrame) -> DataFrame:
    """Parse each stripped line as a ``token``, using the ``line_no`` of its last occurrence as ``token_id``."""
    grouped = lines_df.groupBy(strip(col("line_text")).alias("token"))
    return grouped.agg(F.max("line_no").cast("int").alias("token_id"))


def read_vocab(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary file with one token per line. See :func:`parse_vocab`."""
    return parse_vocab(read_numbered_lines(spark, path))


def parse_word_vectors(
    lines_df: DataFrame, width: int, max_words: int | None = None
) -> DataFrame:
    """Parse lines with a word and exactly ``width`` plain decimals into ``word``, ``word_no`` and ``vector``.

    A duplicate word takes the position of its first occurrence and the vector of its last. Vector files list
    frequent words first, so ``max_words`` keeps the most frequent ones.
    """
    valid_df = _normalize_vector_lines(lines_df, width).where("good")
    words_df = valid_df.groupBy(substring_index("fields", " ", 1).alias("word")).agg(
        F.min("line_no").alias("first_line"),
        max_by("fields", "line_no").alias("fields"),
    )
    numbered_df = add_row_numbers(words_df, ["first_line"], position="word_no")
    top_words_df = (
        numbered_df
        if max_words is None
        else numbered_df.where(col("word_no") < max_words)
    )
    vector = _vector_line_format(width).values(col("fields"))
    return top_words_df.select(
        "word", col("word_no").cast("int"), vector.alias("vector")
    )


def find_malformed_vector_lines(lines_df: DataFrame, width: int) -> DataFrame:
    """Return the malformed lines that :func:`parse_word_vectors` skips."""
    return (
        _normalize_vector_lines(lines_df, width)
        .where(~col("good"))
        .select("line_no", "line_text")
    )


def _vector_line_format(width: int) -> VectorLineFormat:
    return VectorLineFormat(" ", width, label_pattern="[^ ]++")


def _normalize_vector_lines(lines_df: DataFrame, width: int) -> DataFrame:
    normalized_df = with_pushdown_barrier(
        lines_df, fields=collapse_whitespace(col("line_text"))
    )
    return normalized_df.withColumn(
        "good", _vector_line_format(width).matches(col("fields"))
    )
