"""Exact BM25 ranked search (Robertson and Zaragoza, 2009) using integer scores.

Corpus statistics are computed over the whole index. Each task then ranks its own segments for a block of queries with
:mod:`fitwright.llm.posting_lists`, so only term counts and each task's top ``k`` per query are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, monotonically_increasing_id

from fitwright.functions.columns import named
from fitwright.llm.inverted_index import Segment, corpus_size, document_frequencies
from fitwright.llm.posting_lists import PostingList, TopKCollector
from fitwright.llm.query_blocks import (
    BLOCK_BYTES,
    ask,
    union_block_results,
    iter_query_blocks,
)
from fitwright.llm.strips import ranges
from fitwright.llm.terms import dictionary_encode_terms, extract_terms, to_utf8_bytes
from fitwright.storage import checkpoint

# Task memory per query, excluding its terms: fixed array overhead, plus an id and a score per result.
QUERY_BYTES, RESULT_BYTES = 512, 16


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Scores are integers, so summation order cannot affect ranks."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be within 0 to 100 percent."
            )

    def weights(self, doc_frequencies: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the inverse document frequency of each term, in thousandths."""
        ratios = (
            (2 * num_docs + 2) / (2 * frequency + 1)
            for frequency in doc_frequencies.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths.

        This is the term frequency at which a term contributes half of its weight.
        """
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries, encoded as indices into their shared ``terms``, with the corpus statistics for scoring."""

    numbers: np.ndarray
    queries: list[np.ndarray]
    terms: pa.Array
    weights: np.ndarray
    corpus: tuple[int, int]
    scoring: Bm25
    k: int

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top documents in the given index rows. Score thresholds carry over between segments."""
        collectors = [TopKCollector(self.k) for _ in self.queries]
        for segment in (
            segment for batch in batches for segment in Segment.of_rows(batch)
        ):
            postings = self.posting_lists(segment)
            for query, collector in zip(self.queries, collectors):
                collector.search(
                    [postings[term] for term in query.tolist() if term in postings],
                    segment.doc_ids,
                )
        yield pa.record_batch(
            {
                "query": np.repeat(
                    self.numbers, [len(collector.ids) for collector in collectors]
                ),
                "found": np.concatenate([collector.ids for collector in collectors]),
                "score": np.concatenate([collector.scores for collector in collectors]),
            }
        )

    def posting_lists(self, segment: Segment) -> dict[int, PostingList]:
        """Return the posting list of each query term present in the segment, scored once for all queries."""
        term_ids = pc.index_in(segment.terms, self.terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        sizes = segment.sizes[matched]
        postings = ranges(np.cumsum(segment.sizes)[matched] - sizes, sizes)
        doc_indices, tf = (
            values[postings].astype(np.int64)
            for values in (segment.documents, segment.frequencies)
        )
        length_norms = self.scoring.damping(segment.lengths, *self.corpus)[doc_indices]
        scores = np.repeat(self.weights[term_ids[matched]], sizes) * (
            10**9 * tf // (1000 * tf + length_norms)
        )
        spans = map(slice, np.cumsum(sizes) - sizes, np.cumsum(sizes))
        return {
            term: PostingList.of(doc_indices[span], scores[span])
            for term, span in zip(term_ids[matched].tolist(), spans)
        }


def ranked_search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    key: str = "query_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``index`` is the stored or checkpointed output of :func:`~fitwright.llm.inverted_index.build_index`, and is read
    twice per block of queries. Each distinct query term counts once, regardless of query length. Only documents with a
    positive score are returned, and ties go to the smaller ``doc_id``.

    Each query row is processed independently, so duplicate queries produce duplicate results and null keys are
    preserved. A null or empty query has no matches, other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    columns = (
        named(key).alias("query_id"),
        to_utf8_bytes(text).alias("text"),
        monotonically_increasing_id().alias("query"),
    )
    numbered_df = checkpoint(queries.select(*columns))
    corpus_stats = corpus_size(index)

    def search_block(query_table: pa.Table) -> DataFrame:
        words = extract_terms(query_table["text"])
        terms, term_ids = dictionary_encode_terms(words)
        query_term_ids = [
            np.unique(ids) for ids in np.split(term_ids, np.cumsum(words.counts)[:-1])
        ]
        idf = scoring.weights(document_frequencies(index, terms), corpus_stats[0])
        block = QueryBlock(
            query_table["query"].to_numpy(),
            query_term_ids,
            terms,
            idf,
            corpus_stats,
            scoring,
            k,
        )
        return ask(index, block, QueryBlock.search, k, "long")

    blocks = iter_query_blocks(
        numbered_df,
        "query",
        length("text") + QUERY_BYTES + RESULT_BYTES * k,
        block_bytes,
    )
    ranked_df = union_block_results(index, map(search_block, blocks), "long").join(
        numbered_df.select("query", "query_id"), "query"
    )
    return ranked_df.select("query_id", "rank", col("found").alias("doc_id"), "score")
