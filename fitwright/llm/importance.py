"""Sample documents that resemble a target corpus, using importance resampling (Xie et al., 2023).

Each corpus is modelled by the bucket frequencies of its hashed word n-grams. A document's weight is the log-likelihood
ratio of its features under the two models. Taking the highest weights after adding Gumbel noise samples without
replacement in proportion to the ratios. Texts are read twice and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from fitwright.functions.columns import named
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.numeric import floor_div
from fitwright.llm.crc_matrices import span_crcs
from fitwright.llm.rows import nest_row, tie_breaker, unnest_row
from fitwright.llm.strips import Words, ranges, slice_texts
from fitwright.llm.terms import extract_terms, to_utf8_bytes
from fitwright.operators.ranking import add_row_numbers
from fitwright.operators.splits import Share, to_exact_fraction
from fitwright.storage import checkpoint, read_json, write_json

# Weights are natural logarithms stored as integer thousandths, so sums do not depend on summation order.
FIXED_POINT_SCALE = 1000
# Every task holds one value per bucket in memory.
MAX_BUCKETS = 2**22
SLICE_BYTES = 2**20
WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``longest`` terms. Each feature's bucket is its CRC-32 modulo ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and bucket of every n-gram, in batches of up to ``WORDS_PER_BATCH`` start positions."""
        text_ends = np.cumsum(terms.counts)
        for batch_start in range(0, len(terms.starts), WORDS_PER_BATCH):
            positions = np.arange(
                batch_start, min(batch_start + WORDS_PER_BATCH, len(terms.starts))
            )
            text_indices = text_ends.searchsorted(positions, "right")
            num_ngrams = np.minimum(text_ends[text_indices] - positions, self.longest)
            starts = np.repeat(terms.starts[positions], num_ngrams)
            ends = terms.ends[ranges(positions, num_ngrams)]
            yield np.repeat(text_indices, num_ngrams), span_crcs(
                terms.units, starts, ends - starts
            ) % self.buckets

    def counts(self, docs: DataFrame, text: str = "text") -> np.ndarray:
        """Count the features per bucket over all untruncated texts. Each task emits at most one count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_counts = np.zeros(self.buckets, np.int64)
            for chunk in (
                chunk
                for batch in batches
                for chunk in slice_texts(batch["text"], SLICE_BYTES)
            ):
                for _, buckets in self.of(extract_terms(chunk)):
                    bucket_counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {
                    "bucket": np.flatnonzero(bucket_counts),
                    "features": bucket_counts[bucket_counts > 0],
                }
            )

        counts_df = docs.select(to_utf8_bytes(text).alias("text")).mapInArrow(
            count_partition, "bucket long, features long"
        )
        buckets, sums = counts_df.groupBy("bucket").sum("features").toArrow().columns
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = sums.to_numpy()
        return totals


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target to the raw corpus, scaled by ``FIXED_POINT_SCALE``."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, text: str = "text") -> Column:
        """Return a struct of the full text's ``n_words``, ``n_features`` and ``weight`` (its summed ``gains``)."""

        @arrow_udf("n_words long, n_features long, weight long")
        def weigh_batch(texts: pa.Array) -> pa.Array:
            stats = np.hstack(
                [
                    self._figures(extract_terms(chunk))
                    for chunk in slice_texts(texts, SLICE_BYTES)
                ]
            )
            return pa.StructArray.from_arrays(
                list(stats), ["n_words", "n_features", "weight"]
            )

        return weigh_batch(to_utf8_bytes(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, so later batches of documents can be weighted consistently."""
        write_json(
            spark,
            path,
            {"features": asdict(self.features), "gains": self.gains.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a model written by :meth:`save`."""
        payload = read_json(spark, path)
        return cls(
            HashedNgrams(**payload["features"]), np.array(payload["gains"], np.int64)
        )

    def _figures(self, terms: Words) -> np.ndarray:
        feature_counts, weights = np.zeros((2, len(terms.counts)), np.int64)
        for text_indices, buckets in self.features.of(terms):
            feature_counts += np.bincount(text_indices, minlength=len(feature_counts))
            np.add.at(weights, text_indices, self.gains.take(buckets))
        return np.stack([terms.counts, feature_counts, weights])


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    text: str = "text",
) -> ImportanceModel:
    """Fit a model from the feature counts of both corpora. Add-one smoothing allows either input to be empty."""
    raw_counts, target_counts = (
        features.counts(df, text) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    sample_fraction: Share = 0.05,
    min_words: int = 20,
    seed: int = DEFAULT_SEED,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank`` for every input row.

    Among rows with at least ``min_words`` terms, the top ``sample_fraction`` by score is sampled, rounded down. Ranks
    are 1-based and ties go to the smaller key, nulls last. All other rows have a null rank.

    A null or empty text has no features and weight 0. A null key gets the same noise as an empty string. Duplicate rows
    are counted separately and get consecutive ranks. Other columns are ignored, and an empty input returns no rows.
    Very long texts are weighted without truncation in linear time, and need about fifteen times their size in memory.
    """
    stats_df = docs.select(
        named(key).alias("doc_id"), model.weigh(text).alias("own")
    ).select("doc_id", "own.*")
    # A unique row id lets the ranking spread heavily duplicated rows across many tasks.
    new_cols = {
        "score": col("weight") + gumbel_noise(col("doc_id"), seed),
        "row": monotonically_increasing_id(),
    }
    scored_df = checkpoint(stats_df.withColumns(new_cols))
    is_eligible = col("n_words") >= min_words
    fraction = to_exact_fraction(sample_fraction)
    ordered_df = add_row_numbers(
        scored_df.where(is_eligible),
        [desc("score"), asc_nulls_last("doc_id"), "n_features", "row"],
    )
    is_sampled = col("position") < floor_div(
        col("size") * fraction.numerator, fraction.denominator
    )
    ranked_df = ordered_df.withColumn("rank", when(is_sampled, col("position") + 1))
    result_df = ranked_df.unionByName(
        scored_df.where(~is_eligible), allowMissingColumns=True
    )
    return result_df.select("doc_id", "n_features", "weight", "score", "rank")


def select_resampled_documents(
    docs: DataFrame,
    model: ImportanceModel,
    sample_fraction: Share = 0.05,
    min_words: int = 20,
    seed: int = DEFAULT_SEED,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows sampled by :func:`resample`, unchanged and with all their columns, regardless of column names.

    Joining back on the sampled keys would shuffle every text and mishandle null and duplicate keys. Instead, the texts
    are rescored without a shuffle and compared with the cutoff, the last sampled row. Of the rows tied with the cutoff
    on score and key, as many are kept as were sampled, using a hash of their columns as the tie-breaker. Other edge
    cases, very long texts and empty input are handled as in :func:`resample`.
    """
    sampled_df = resample(
        docs, model, sample_fraction, min_words, seed, key, text
    ).where(col("rank").isNotNull())
    if (cutoff := sampled_df.orderBy(desc("rank")).first()) is None:
        return docs.limit(0)
    doc_id = col("doc_id")
    has_cutoff_score = col("score") == cutoff.score

    def score_eligible_rows(df: DataFrame) -> DataFrame:
        weighted_df = nest_row(
            df, doc_id=named(key), own=model.weigh(text), others=tie_breaker(df)
        ).select("*", "own.*")
        score = col("weight") + gumbel_noise(doc_id, seed)
        return weighted_df.where(col("n_words") >= min_words).withColumn("score", score)

    has_smaller_key = (
        doc_id.isNotNull() if cutoff.doc_id is None else doc_id < cutoff.doc_id
    )
    above_cutoff_df = score_eligible_rows(docs).where(
        (col("score") > cutoff.score) | (has_cutoff_score & has_smaller_key)
    )
    ties_df = score_eligible_rows(
        docs.where(named(key).eqNullSafe(cutoff.doc_id))
    ).where(has_cutoff_score)
    numbered_ties_df = checkpoint(
        ties_df.withColumn("copy", monotonically_increasing_id())
    )
    num_sampled_ties = sampled_df.where(
        has_cutoff_score & doc_id.eqNullSafe(cutoff.doc_id)
    ).count()
    at_cutoff_df = add_row_numbers(
        numbered_ties_df, ["n_features", "others", "copy"]
    ).where(col("position") < num_sampled_ties)
    return unnest_row(above_cutoff_df.select("row").union(at_cutoff_df.select("row")))


def gumbel_noise(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return deterministic standard Gumbel noise, scaled by ``FIXED_POINT_SCALE`` and rounded down.

    The noise is derived from the first 32 bits of the SHA-256 of ``seed:key``.
    """
    digest = sha2(concat(lit(f"{seed}:"), coalesce(key.cast("string"), lit(""))), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))
