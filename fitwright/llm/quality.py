"""A fastText-style supervised text classifier using subword embeddings (Joulin et al., 2017).

Words, word bigrams and each word's character n-grams are hashed to rows of an embedding table. A document is
represented by the mean of its embeddings, which a softmax layer classifies. The table and the layer are trained
jointly by stochastic gradient descent on a bounded sample. Scoring uses the full text and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from fitwright import storage
from fitwright.functions.columns import named
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.matrices import to_lists
from fitwright.llm.rows import text_or_empty
from fitwright.llm.samples import bounded_sample
from fitwright.llm.strips import HASH_BASE, SpanHasher, Strip, slice_texts

CHAR_NGRAM_SIZES = (3, 4, 5)
NGRAM_HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubwordTrainingSettings:
    """Training hyperparameters for :class:`SubwordClassifier`.

    The model has ``2 ** bucket_bits`` embeddings and trains on at most ``max_rows`` texts and ``max_bytes`` in total.
    Each of the ``steps`` uses one text, and the learning rate decays linearly from ``learning_rate`` to zero.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 2.0
    max_rows: int = 20_000
    max_bytes: int = 16 * 2**20
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. ``embeddings`` has a row per hash bucket; ``weights`` and ``bias`` have a column per class."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a column of class probabilities for texts of any length. The result depends only on the text.

        A null, empty or blank text has no features, so its probabilities come from the bias alone.
        """
        # The output layer is linear, so apply it once to the embedding table instead of to every document's mean.
        logits = self.embeddings @ (self.weights - self.weights[:, :1])
        broadcast_logits = spark.sparkContext.broadcast(
            np.ascontiguousarray(logits.T[1:])
        )
        bias = self.bias

        @arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            means = np.vstack(
                [
                    _mean_logits(batch.to_pylist(), broadcast_logits.value)
                    for batch in slice_texts(texts)
                ]
            )
            return to_lists(_softmax(means + bias))

        return classify(text_or_empty(text_col))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single NumPy archive."""
        archive = BytesIO()
        np.savez(archive, **vars(self))
        storage.write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordClassifier":
        """Load a model written by :meth:`save`."""
        return cls(**np.load(BytesIO(storage.read_bytes(spark, path))))


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    num_classes: int = 2,
    training: SubwordTrainingSettings = SubwordTrainingSettings(),
    key: str = "doc_id",
    text_col: str = "text",
) -> SubwordClassifier:
    """Fit a classifier for the 0-based class in ``labels[label_col]`` on a seeded sample of the labelled ``docs``.

    Rows with a null key or a null or invalid label are ignored. Null text is treated as empty, and duplicate rows
    count once. If there is no labelled text, the model predicts a uniform distribution.
    """
    texts_df = docs.select(
        named(key).alias("key"), text_or_empty(text_col).alias("text")
    )
    labels_df = labels.select(
        named(key).alias("key"), named(label_col).try_cast("int").alias("label")
    )
    eligible_df = labels_df.where(col("label").between(0, num_classes - 1)).join(
        texts_df.select("key"), "key", "left_semi"
    )
    sample = bounded_sample(
        texts_df, eligible_df, training.max_rows, training.max_bytes, training.seed
    )
    return fit_sgd(
        [row.text for row in sample],
        [row.label for row in sample],
        num_classes,
        training,
    )


def score_quality(
    docs: DataFrame, model: SubwordClassifier, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the non-null probability of class 1, preserving all rows and other columns."""
    return docs.withColumn("score", model.probabilities(docs.sparkSession, text_col)[1])


def filter_by_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep rows whose class 1 probability is at least ``threshold``, unchanged. Identical texts get the same result."""
    return docs.where(model.probabilities(docs.sparkSession, text_col)[1] >= threshold)


def hashed_features(
    texts: Sequence[str], bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index and hash bucket of every occurrence.

    Character n-grams include the spaces around their word. All bigrams of a repeated word hash to the same bucket,
    so repetition is detected even for out-of-vocabulary words.
    """
    words = Strip.of_characters(texts).words()
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = SpanHasher(words.units)(words.starts, words.ends)
    bigram_hashes = (word_hashes[1:] - word_hashes[:-1]) * np.uint64(HASH_BASE)
    is_same_text = text_idx[1:] == text_idx[:-1]
    yield text_idx, (word_hashes >> (64 - bucket_bits)).astype(np.uint32)
    yield text_idx[1:][is_same_text], (
        bigram_hashes[is_same_text] >> (64 - bucket_bits)
    ).astype(np.uint32)

    # Assign each character position to its word, and each space to the following word.
    text_idx = np.repeat(text_idx, words.ends - words.starts + 1)
    is_word_char = words.units != ord(" ")
    ngram_hashes = (
        words.units[:-1] * NGRAM_HASH_BASE + words.units[1:]
    ) * NGRAM_HASH_BASE
    within_word = np.ones(len(ngram_hashes), bool)
    for size in range(3, max(CHAR_NGRAM_SIZES) + 1):
        ngram_hashes = (ngram_hashes[:-1] + words.units[size - 1 :]) * NGRAM_HASH_BASE
        within_word = within_word[:-1] & is_word_char[size - 2 : -1]
        if size in CHAR_NGRAM_SIZES:
            positions = np.flatnonzero(within_word)
            yield text_idx[positions], ngram_hashes[positions] >> (32 - bucket_bits)


def fit_sgd(
    texts: Sequence[str],
    labels: Sequence[int],
    num_classes: int,
    training: SubwordTrainingSettings,
) -> SubwordClassifier:
    """Minimize cross-entropy with SGD, using one text per step and reshuffling every epoch."""
    rng = np.random.default_rng(training.seed)
    dim = training.dimensions
    embeddings = np.zeros((2**training.bucket_bits, dim), np.float32)
    weights = rng.standard_normal((dim, num_classes), np.float32)
    bias = np.log1p(
        np.bincount(np.array(labels, int), minlength=num_classes), dtype=np.float32
    )
    bags = [_bag_of_features(text, training.bucket_bits) for text in texts]
    epochs = -(-training.steps // len(bags)) if bags else 0
    order = [example for _ in range(epochs) for example in rng.permutation(len(bags))][
        : training.steps
    ]
    for step, example in enumerate(order):
        buckets, frequencies = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights + bias)
        error[labels[example]] -= 1
        error *= training.learning_rate * (1 - step / training.steps)
        embeddings[buckets] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(mean, error)
        bias -= error / dim
    return SubwordClassifier(embeddings, weights, bias)


def _bag_of_features(text: str, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their relative frequencies."""
    occurrences = np.concatenate(
        [buckets for _, buckets in hashed_features([text], bucket_bits)]
    )
    buckets, counts = np.unique(occurrences, return_counts=True)
    return buckets, (counts / max(len(occurrences), 1)).astype(np.float32)


def _mean_logits(texts: Sequence[str], logit_tables: np.ndarray) -> np.ndarray:
    """Return each text's mean logits relative to class 0, given a table of per-bucket logits for every other class."""
    sums = np.zeros((len(logit_tables) + 1, len(texts)))
    counts = np.zeros(len(texts))
    for text_idx, buckets in hashed_features(
        texts, logit_tables.shape[1].bit_length() - 1
    ):
        counts += np.diff(np.searchsorted(text_idx, np.arange(len(texts) + 1)))
        sums[1:] += [
            np.bincount(text_idx, table.take(buckets), len(texts))
            for table in logit_tables
        ]
    return (sums / np.maximum(counts, 1)).T


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
