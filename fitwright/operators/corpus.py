"""Tokenization, vocabulary building and sequence encoding. Each document's tokens are stored in one array column."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    desc,
    exists,
    explode_outer,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from fitwright.functions.matrices import unflatten_like
from fitwright.functions.text import clean_text, split_tokens, strip_accents
from fitwright.operators.joins import collect_if_small, salted_join
from fitwright.operators.ranking import add_row_numbers
from fitwright.storage import checkpoint

UNKNOWN_WORD_ID = 1


def basic_tokens(
    text: Column, lower: bool = True, split_punctuation: bool = True
) -> Column:
    """Clean and tokenize text into words, punctuation marks and single ideographs. ``lower`` also strips accents."""
    cleaned = clean_text(text)
    return split_tokens(
        strip_accents(F.lower(cleaned)) if lower else cleaned, split_punctuation
    )


def build_word_vocab(
    docs_df: DataFrame, tokens_col: str, first_id: int = 1, id_limit: int | None = None
) -> DataFrame:
    """Return each ``word`` with its ``occurrences`` and a ``word_id`` assigned by descending frequency.

    Ties are broken in code point order. ID 0 is reserved for padding; set ``first_id=2`` to also reserve
    ``UNKNOWN_WORD_ID``. ``id_limit`` is an exclusive upper bound on the IDs.
    """
    # A plain explode would make Spark tokenize each text a second time to check whether the array is empty.
    words_df = docs_df.select(explode_outer(tokens_col).alias("word")).where(
        F.col("word").isNotNull()
    )
    counts_df = words_df.groupBy("word").agg(count("*").alias("occurrences"))
    ranked_df = add_row_numbers(counts_df, [desc("occurrences"), "word"])
    vocab_df = ranked_df.select(
        "word", (F.col("position") + first_id).alias("word_id"), "occurrences"
    )
    return vocab_df if id_limit is None else vocab_df.where(F.col("word_id") < id_limit)


def map_tokens(
    docs_df: DataFrame,
    tokens_col: str,
    mapping_df: DataFrame,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Add ``output`` by looking up each element of ``tokens_col`` in a key-value table with unique keys.

    Unmatched tokens map to null, or raise an error if ``strict``. A small mapping is broadcast to avoid shuffling
    the corpus. A large one is joined to the exploded tokens, with frequent tokens salted to mitigate skew.
    """
    local_table = collect_if_small(mapping_df)
    if local_table is None:
        mapped_df = join_tokens(docs_df, tokens_col, mapping_df, output)
    else:
        bc_mapping = docs_df.sparkSession.sparkContext.broadcast(
            [col.combine_chunks() for col in local_table.columns]
        )

        @arrow_udf(ArrayType(mapping_df.schema[1].dataType))
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            keys, values = bc_mapping.value
            for batch in batches:
                yield unflatten_like(
                    batch, values.take(pc.index_in(batch.flatten(), keys))
                )

        mapped_df = docs_df.withColumn(output, look_up(tokens_col))
    return require_all_mapped(mapped_df, output) if strict else mapped_df


def require_all_mapped(df: DataFrame, array_col: str) -> DataFrame:
    """Add a lazy check that raises an error when ``array_col`` is evaluated and contains a null from a failed lookup."""
    error = raise_error(f"The vocabulary lacks an entry that {array_col} needs.")
    return df.withColumn(
        array_col, when(exists(array_col, isnull), error).otherwise(F.col(array_col))
    )


def join_tokens(
    docs_df: DataFrame, tokens_col: str, mapping_df: DataFrame, output: str
) -> DataFrame:
    """Apply :func:`map_tokens` for a mapping of any size: explode, join, and collect the values in token order."""
    indexed_df = checkpoint(
        docs_df.withColumn("_document", monotonically_increasing_id())
    )
    exploded_df = indexed_df.select(
        "_document", posexplode(tokens_col).alias("place", "token")
    )
    mapped_df = salted_join(exploded_df, mapping_df.toDF("token", "value"), ["token"])
    ordered = sort_array(collect_list(struct("place", "value")))["value"]
    joined_df = indexed_df.join(
        mapped_df.groupBy("_document").agg(ordered.alias("_values")),
        "_document",
        "left",
    )
    values = when(size(tokens_col) == 0, array()).otherwise(F.col("_values"))
    return joined_df.withColumn(output, values).drop("_document", "_values")


def encode_sequences(
    docs_df: DataFrame,
    tokens_col: str,
    vocab_df: DataFrame,
    output: str,
    unknown_id: int | None = None,
) -> DataFrame:
    """Encode tokens as :func:`build_word_vocab` IDs. Unknown words get ``unknown_id``, or are dropped if it is None."""
    mapped_df = map_tokens(
        docs_df,
        tokens_col,
        vocab_df.select("word", F.col("word_id").cast("int")),
        output,
    )
    if unknown_id is None:
        return mapped_df.withColumn(output, array_compact(output))
    return mapped_df.withColumn(
        output, transform(output, lambda word_id: coalesce(word_id, lit(unknown_id)))
    )
