"""An inverted index stored as a table of segments and built without a shuffle.

Each segment indexes a few megabytes of consecutive documents, so even a term that occurs in every document causes no
skew, and each task can rank the documents in its segments independently. Segments store no corpus-level statistics,
so the union of two indexes is the index of the combined corpora.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    inline,
    size,
    xxhash64,
    zeroifnull,
)

from fitwright.functions.columns import named
from fitwright.llm.strips import slice_by_cost
from fitwright.llm.terms import dictionary_encode_terms, extract_terms, to_utf8_bytes
from fitwright.operators.joins import lookup_join
from fitwright.storage import checkpoint

SEGMENT_BYTES = 8 * 2**20
SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, sizes array<long>, "
    "documents binary, frequencies binary"
)


class Segment(NamedTuple):
    """The ids and term counts of a batch of documents, with a posting list for each of their distinct ``terms``.

    The posting lists are concatenated, and ``sizes`` holds their lengths. Each posting is a document's index within the
    segment and the term's frequency in that document. Each list is sorted by ascending document index.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: np.ndarray, texts: pa.Array) -> "Segment":
        """Build a segment from UTF-8 texts, skipping those with no terms."""
        words = extract_terms(texts)
        terms, term_ids = dictionary_encode_terms(words)
        lengths = words.counts[words.counts > 0]
        occurrences = term_ids.astype(np.int64) << 32 | np.repeat(
            np.arange(len(lengths)), lengths
        )
        postings, frequencies = np.unique(occurrences, return_counts=True)
        sizes = np.bincount(postings >> 32)
        return cls(
            doc_ids[words.counts > 0],
            lengths,
            terms,
            sizes,
            postings & 0xFFFFFFFF,
            frequencies,
        )

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> Iterator["Segment"]:
        """Deserialize a batch of index rows into segments."""
        for doc_ids, lengths, terms, sizes, *packed in zip(
            *batch.select(cls._fields).columns
        ):
            doc_ids, lengths, sizes = (
                scalar.values.to_numpy() for scalar in (doc_ids, lengths, sizes)
            )
            buffers = (scalar.as_buffer() for scalar in packed)
            postings = (
                np.frombuffer(buffer, f"<u{len(buffer) // sizes.sum()}")
                for buffer in buffers
            )
            yield cls(doc_ids, lengths, terms.values, sizes, *postings)

    def without(self, doc_ids: np.ndarray) -> "Segment":
        """Return a copy without the given documents, their postings, or terms that occur only in them."""
        doc_mask = ~np.isin(self.doc_ids, doc_ids)
        posting_mask = doc_mask[self.documents]
        sizes = np.add.reduceat(
            posting_mask, np.cumsum(self.sizes) - self.sizes, dtype=np.int64
        )
        doc_indices = (np.cumsum(doc_mask) - 1)[self.documents[posting_mask]]
        posting_fields = (
            self.terms.filter(sizes > 0),
            sizes[sizes > 0],
            doc_indices,
            self.frequencies[posting_mask],
        )
        return Segment(self.doc_ids[doc_mask], self.lengths[doc_mask], *posting_fields)

    def as_row(self) -> pa.RecordBatch:
        """Serialize the segment as one index row, packing each postings array into the smallest dtype that fits."""
        list_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values) for values in self[:4]
        ]
        packed = [
            [values.astype(f"<u{np.min_scalar_type(values.max()).itemsize}").tobytes()]
            for values in self[4:]
        ]
        return pa.record_batch([*list_arrays, *packed], self._fields)


def build_index(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build an index with one row per :class:`Segment`. Write or checkpoint it to reuse it across searches.

    ``key`` must be an integer column. Rows with a null key or no terms are not indexed. Duplicate rows are indexed as
    separate documents, and other columns are ignored. Very long texts are indexed without truncation, and need about
    twenty times their size in memory.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_cost(
                pc.binary_length(batch["text"]).to_numpy(), segment_bytes
            ):
                segment = Segment.of_texts(
                    batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]
                )
                if len(segment.doc_ids):
                    yield segment.as_row()

    texts_df = docs.select(
        named(key).cast("long").alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    return texts_df.where(col("doc_id").isNotNull()).mapInArrow(
        build_segments, SEGMENT_SCHEMA
    )


def remove_documents(
    index: DataFrame, docs: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Delete the keys in ``docs`` from the index, so it ranks as if they were never indexed. Texts are not required.

    Only segments containing a deleted document are rebuilt. Every indexed row with a matching key is removed. Null,
    duplicate and unknown keys and other columns have no effect, and either input may be empty.
    """

    def rebuild_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["removed"].is_null()).select(Segment._fields)
            affected = batch.filter(batch["removed"].is_valid())
            for segment, removed_ids in zip(
                Segment.of_rows(affected), affected["removed"]
            ):
                remaining = segment.without(removed_ids.values.to_numpy())
                if len(remaining.doc_ids):
                    yield remaining.as_row()

    # Hash collisions are harmless: the colliding segments just receive each other's keys to remove as well.
    segments_df = index.select(*Segment._fields, xxhash64("doc_ids").alias("segment"))
    segment_docs_df = segments_df.select(
        "segment", explode(array_distinct("doc_ids")).alias("doc_id")
    )
    matched_df = segment_docs_df.join(
        docs.select(named(key).cast("long").alias("doc_id")).distinct(),
        "doc_id",
        "left_semi",
    )
    removals_df = checkpoint(
        matched_df.groupBy("segment").agg(collect_set("doc_id").alias("removed"))
    )
    max_keys = removals_df.agg(F.max(size("removed"))).first()[0] or 1
    return lookup_join(
        segments_df, removals_df, ["segment"], row_bytes=8 * max_keys
    ).mapInArrow(rebuild_segments, SEGMENT_SCHEMA)


def corpus_size(index: DataFrame) -> tuple[int, int]:
    """Return the number of indexed documents and the total number of term occurrences."""
    lengths_df = index.select(explode("lengths").alias("length"))
    return tuple(lengths_df.agg(count("*"), zeroifnull(F.sum("length"))).first())


def document_frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """Count the indexed documents containing each term. ``terms`` must be distinct and is broadcast."""
    terms_df = index.sparkSession.createDataFrame(
        pa.table({"terms": terms, "place": np.arange(len(terms))})
    )
    matched_df = index.select(inline(arrays_zip("terms", "sizes"))).join(
        broadcast(terms_df), "terms"
    )
    term_ids, doc_counts = matched_df.groupBy("place").sum("sizes").toArrow().columns
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[term_ids.to_numpy()] = doc_counts.to_numpy()
    return frequencies
