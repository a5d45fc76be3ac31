"""Review corpus jobs: text cleaning, tokenization, subword encoding, id sequences and word embeddings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    lower,
    size,
    transform,
    when,
)

from fitwright import storage
from fitwright.functions.arrays import pad_sequences
from fitwright.functions.draws import DEFAULT_SEED, random_bits
from fitwright.functions.text import clean_text, normalize_text, words
from fitwright.operators.corpus import (
    UNKNOWN_WORD_ID,
    basic_tokens,
    encode_sequences,
    map_tokens,
    build_word_vocab,
)
from fitwright.operators.embeddings import lookup_embeddings, pool_embeddings
from fitwright.operators.prepare import class_label
from fitwright.operators.ranking import add_row_numbers
from fitwright.operators.subwords import (
    UNKNOWN_PIECE,
    check_round_trip,
    tokenize_sentencepiece,
    tokenize_wordpiece,
)
from fitwright.plans.reports import filter_splits
from fitwright.session import run_concurrently
from fitwright.sources.folders import is_class_path, path_part
from fitwright.sources.lexicon import parse_vocab, parse_word_vectors
from fitwright.sources.tables import (
    JobOutput,
    read_table,
    small_table,
    ensure_parallelism,
    read_model_file,
)

KEY = "review_id"
SPLITS = ["train", "test"]
SENTIMENTS = ["neg", "pos"]

OOV_TOKEN = "<OOV>"
# Head sequences keep the start of a text, use a small vocabulary and map all other words to the OOV id.
HEAD_LENGTH, HEAD_ID_LIMIT = 100, 1000
# Tail sequences keep the end of a text, use a large vocabulary and drop out-of-vocabulary words.
TAIL_LENGTH, TAIL_ID_LIMIT = 20, 100_000
VECTOR_WIDTH, MAX_VECTOR_WORDS = 100, 100_000
DEFAULT_SUBWORD_MODEL = "piece_bpe_32k.model"
PRETRAINED_UNIGRAM_MODEL = "unigram.model"


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reviews."""
    return ensure_parallelism(read_table(spark, data_dir, "reviews"))


def sentiment_label() -> Column:
    """Return the label (0 or 1) for reviews in a sentiment folder, and null otherwise."""
    return when(
        is_class_path(SPLITS, ".txt", SENTIMENTS), class_label(path_part(2), SENTIMENTS)
    )


def read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews in sentiment folders, with their ``words`` and the ``split`` and ``label`` from their path."""
    reviews = read_reviews(spark, data_dir).where(
        is_class_path(SPLITS, ".txt", SENTIMENTS)
    )
    label = class_label(path_part(2), SENTIMENTS)
    return reviews.select(
        KEY,
        path_part(1).alias("split"),
        label.alias("label"),
        words(col("body")).alias("words"),
    )


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each ``word`` and its ``vector`` from the pretrained vector file."""
    vectors = parse_word_vectors(
        _read_lexicon_file(spark, data_dir, "vectors.txt"),
        VECTOR_WIDTH,
        MAX_VECTOR_WORDS,
    )
    return vectors.select("word", "vector")


def build_tail_vocabulary(reviews: DataFrame) -> DataFrame:
    """Build a vocabulary of the most frequent training words, using their frequency ranks as ids."""
    return build_word_vocab(
        filter_splits(reviews, "train"), "words", id_limit=TAIL_ID_LIMIT
    )


def pool_tail_embeddings(spark: SparkSession, data_dir: str, *modes: str) -> DataFrame:
    """Pool the word vectors of each labelled review's tail sequence, once per pooling mode."""
    reviews = read_labelled_reviews(spark, data_dir)
    vocabulary, pretrained_vectors = run_concurrently(
        spark,
        lambda: build_tail_vocabulary(reviews),
        lambda: read_word_vectors(spark, data_dir),
    )
    vectors = vocabulary.join(pretrained_vectors, "word").select(
        col("word_id").cast("int"), "vector"
    )
    return pool_embeddings(
        _with_tail_ids(reviews, vocabulary), "tail_ids", vectors, VECTOR_WIDTH, modes
    )


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip invalid bytes and control characters from headlines and bodies, and normalize whitespace."""
    cleaned_cols = [
        clean_text(col(name)).alias(f"clean_{name}") for name in ("headline", "body")
    ]
    return read_reviews(spark, data_dir).select(KEY, *cleaned_cols)


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace, decompose Unicode characters and drop combining marks. Return cased and lowercase text."""
    return _read_normalized_reviews(spark, data_dir).withColumn(
        "normalized_lower", lower("normalized")
    )


def basic_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review body into lowercase, accent-stripped words, punctuation marks and single ideographs."""
    tokenized_df = read_reviews(spark, data_dir).select(
        KEY, basic_tokens(col("body")).alias("tokens")
    )
    return tokenized_df.withColumn("token_count", size("tokens"))


def wordpiece_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize each review body with the supplied WordPiece vocabulary, and write the pieces and their ids.

    The job fails if a piece has no id, or if the ids do not decode back to the same pieces.
    """
    output = JobOutput(spark, "wordpiece_encode", output_dir)
    lines = add_row_numbers(
        _read_lexicon_file(spark, data_dir, "vocab.txt"), ["line_no"]
    )
    vocabulary = parse_vocab(lines.withColumn("line_no", col("position")))
    tokenized_df = tokenize_wordpiece(
        basic_tokenize(spark, data_dir), "tokens", vocabulary
    )
    unknown_count = size("pieces") - size(array_remove("pieces", UNKNOWN_PIECE))
    encoded_df = output.write(
        "encoded",
        tokenized_df.select(
            KEY, "pieces", "piece_ids", unknown_count.alias("unknown_count")
        ),
    )
    check_round_trip(encoded_df, vocabulary)
    return encoded_df


def subword_model_encode(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each normalized review body into pieces and ids with a SentencePiece model file.

    The model defaults to ``piece_bpe_32k.model`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = (
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_SUBWORD_MODEL}"
    )
    model = storage.read_bytes(spark, path)
    return tokenize_sentencepiece(
        _read_normalized_reviews(spark, data_dir), "normalized", model
    ).drop("normalized")


def subword_sampled_encode(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Encode each review body by sampling one of its 64 best segmentations.

    Use a new seed per epoch for subword regularization. The model is a unigram SentencePiece file, by default the
    one in ``model_files``.
    """
    if model_path:
        model = storage.read_bytes(spark, model_path)
    else:
        model = read_model_file(spark, data_dir, PRETRAINED_UNIGRAM_MODEL)
    sampling_bits = random_bits(KEY, seed=seed)
    return tokenize_sentencepiece(
        _read_normalized_reviews(spark, data_dir), "normalized", model, sampling_bits
    ).drop("normalized")


def word_frequency_vocab(
    spark: SparkSession, data_dir: str, id_limit: int = HEAD_ID_LIMIT
) -> DataFrame:
    """Assign ids to all training words by frequency, after the OOV token. Flag ids below ``id_limit`` as ``kept``."""
    train_df = filter_splits(read_labelled_reviews(spark, data_dir), "train")
    oov_df = small_table(
        spark,
        [(OOV_TOKEN, UNKNOWN_WORD_ID, 0)],
        "word string, word_id bigint, occurrences bigint",
    )
    vocabulary = oov_df.unionByName(
        build_word_vocab(train_df, "words", first_id=UNKNOWN_WORD_ID + 1)
    )
    return vocabulary.withColumn("kept", col("word_id") < id_limit)


def padded_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each labelled review as fixed-length head and tail sequences.

    Head and tail ids are both derived from a word's frequency rank, so words are counted and looked up only once.
    """
    output = JobOutput(spark, "padded_sequences", output_dir)
    reviews = read_labelled_reviews(spark, data_dir)
    vocabulary = output.write("vocabulary", build_tail_vocabulary(reviews))
    ranked_df = map_tokens(
        reviews, "words", vocabulary.select("word", col("word_id").cast("int")), "ranks"
    )
    head_ids = transform(
        "ranks",
        lambda rank: when(rank + 1 < HEAD_ID_LIMIT, rank + 1).otherwise(
            UNKNOWN_WORD_ID
        ),
    )
    return ranked_df.select(
        KEY,
        pad_sequences(head_ids, HEAD_LENGTH, padding="post", truncating="post").alias(
            "head_ids"
        ),
        pad_sequences(array_compact("ranks"), TAIL_LENGTH).alias("tail_ids"),
    )


def embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an embedding matrix by word id from the pretrained vectors. Padding and unmatched words get zeros."""
    reviews = read_labelled_reviews(spark, data_dir)
    vocabulary, pretrained_vectors = run_concurrently(
        spark,
        lambda: build_tail_vocabulary(reviews),
        lambda: read_word_vectors(spark, data_dir),
    )
    padding_df = small_table(spark, [(0, None)], "word_id int, word string")
    word_ids_df = padding_df.unionByName(
        vocabulary.select(col("word_id").cast("int"), "word")
    )
    matrix = lookup_embeddings(word_ids_df, "word", pretrained_vectors, VECTOR_WIDTH)
    return matrix.select("word_id", "word", "matched", "vector")


def pooled_review_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply mean and max pooling to the word vectors of each review's tail sequence. Padding counts as zeros.

    The output table also includes ``flat_vector``, the concatenation of the vectors at all positions.
    """
    output = JobOutput(spark, "pooled_review_vectors", output_dir)
    mean_vector = transform(
        "sum_vector", lambda total: F.round(total / TAIL_LENGTH, 6)
    ).alias("mean_vector")
    pooled_df = pool_tail_embeddings(spark, data_dir, "sum", "max", "flat")
    vectors = pooled_df.select(KEY, "matched", mean_vector, "max_vector", "flat_vector")
    return output.write("vectors", vectors).drop("flat_vector")


def _with_tail_ids(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    encoded_df = encode_sequences(reviews, "words", vocabulary, "tail_ids")
    return encoded_df.withColumn(
        "tail_ids", pad_sequences(col("tail_ids"), TAIL_LENGTH)
    ).drop("words")


def _read_normalized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir).select(
        KEY, normalize_text(col("body")).alias("normalized")
    )


def _read_lexicon_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    lines = read_table(spark, data_dir, "lexicon_lines")
    return lines.where(col("file_name") == file_name).select("line_no", "line_text")


JOBS = [
    clean_corpus,
    normalize_corpus,
    basic_tokenize,
    wordpiece_encode,
    subword_model_encode,
    subword_sampled_encode,
    word_frequency_vocab,
    padded_sequences,
    embedding_matrix,
    pooled_review_vectors,
]
