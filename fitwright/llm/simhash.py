"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance ``r`` match on at least one
of ``r + 1`` disjoint sets of bit positions, so each set defines a bucket key, and :mod:`fitwright.llm.bit_slices`
compares fingerprints within each bucket. Oversized buckets are split by the same rule on their remaining bits, so no
bucket is truncated and no edge is lost.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from fitwright.functions.columns import constant, named
from fitwright.functions.matrices import list_offsets
from fitwright.llm.bit_slices import find_component_roots
from fitwright.llm.components import connected_components
from fitwright.llm.hot_keys import salt_hot_keys
from fitwright.llm.rows import nest_row, text_or_empty, tie_breaker, unnest_row
from fitwright.llm.strips import Strip, ranges, slice_texts
from fitwright.operators.joins import salted_join
from fitwright.storage import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 4096
HASH_SEED = 42
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. Each shingle of ``shingle_words`` consecutive words is
    joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set in more
    than half of the hashes. Null, empty and blank texts hash to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    fingerprints(chunk.to_pylist(), shingle_words)
                    for chunk in slice_texts(texts)
                ]
            )
        )

    return simhash(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest key in the row's connected component, where two fingerprints are connected if
    they differ in at most ``max_distance`` bits. Null, empty and blank texts have fingerprint 0 and are matched like
    any other. The component id is null only if every key in the component is null. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    A very long text is hashed in full, and a task needs 20 to 55 times its size in memory.
    """
    nodes, representatives, roots = _build_components(
        docs,
        _node_id(key, text),
        fingerprint(text, shingle_words),
        max_distance,
        max_bucket,
    )
    components = representatives.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    labeled = salted_join(nodes, components, ["fingerprint"], "inner")
    return labeled.select(
        col("node.key").alias("doc_id"),
        "fingerprint",
        col("root.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`near_duplicate_groups` group: the smallest key, with nulls last.

    Ties on the key are broken by hashes of the text and the other columns. Heavily duplicated rows are salted.
    """
    docs, salt = salt_hot_keys(docs, [key])
    node = _node_id(key, text, salt)
    _, representatives, roots = _build_components(
        docs, node, fingerprint(text, shingle_words), max_distance, max_bucket
    )
    retained_nodes = representatives.join(roots, "node", "left_anti")
    candidates = nest_row(docs, node=node, others=tie_breaker(docs, text)).join(
        retained_nodes, "node", "left_semi"
    )
    ranked = candidates.withColumn(
        "copy", row_number().over(Window.partitionBy("node").orderBy("others"))
    )
    return unnest_row(ranked.where(col("copy") == 1)).drop(salt)


def hamming_edges(
    nodes: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``node`` pairs with the same connected components as the full graph of matches within ``max_distance``.

    The input ``fingerprint`` values must be distinct. Each bucket emits a spanning forest of its edges, so there are
    fewer pairs than bucket members.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket must be at least 2 ** max_distance."
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, node_ids = batch["members"].flatten().flatten()
            roots = find_component_roots(
                hashes.to_numpy().view(np.uint64),
                list_offsets(batch["members"]),
                max_distance,
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                [node_ids.take(non_roots), node_ids.take(roots[non_roots])],
                ["node", "other"],
            )

    members = collect_list(struct("fingerprint", "node")).alias("members")
    buckets = (
        _assign_buckets(nodes, max_distance, max_bucket)
        .groupBy("free", "shared")
        .agg(members)
    )
    schema = StructType(
        [StructField(name, nodes.schema["node"].dataType) for name in ("node", "other")]
    )
    return (
        buckets.where(size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, schema)
    )


def fingerprints(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Compute :func:`fingerprint` for in-memory UTF-8 texts."""
    words = Strip.of_bytes([text.lower() for text in texts]).words()
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    first_words = ranges(np.cumsum(words.counts) - words.counts, shingle_counts)
    spans = map(
        slice,
        words.starts[first_words].data,
        words.ends[first_words + np.repeat(shingle_lengths, shingle_counts) - 1].data,
    )
    shingles = map(words.units.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_words),
    )
    # Per-text histograms of byte values take eight passes over the hashes, whereas counting bits would take 64.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    num_bins = 256 * len(texts)
    histograms = (
        np.bincount(bin_offsets + values, minlength=num_bins)
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BYTE_TO_BITS for histogram in histograms]
    )
    return np.packbits(
        bit_counts > shingle_counts[:, None] // 2, bitorder="little"
    ).view("<i8")


def _build_components(
    docs: DataFrame, node: Column, simhash: Column, max_distance: int, max_bucket: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's node and fingerprint, the smallest node per fingerprint, and the roots of connected nodes."""
    nodes = checkpoint(docs.select(node, simhash).toDF("node", "fingerprint"))
    representatives = checkpoint(
        nodes.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    return (
        nodes,
        representatives,
        connected_components(hamming_edges(representatives, max_distance, max_bucket)),
    )


def _node_id(key: str, text: str, *salt: str) -> Column:
    """Build a graph node id that sorts by key, nulls last, and distinguishes different texts with the same key."""
    digest = xxhash64(text_or_empty(text), *salt)
    return struct(
        named(key).isNull().alias("unnamed"),
        named(key).alias("key"),
        digest.alias("digest"),
    )


def _assign_buckets(nodes: DataFrame, max_distance: int, max_bucket: int) -> DataFrame:
    """Return one row per node and bucket, keyed by a mask of ``free`` bits and the ``shared`` values of the rest.

    A bucket with ``f`` free bits has at most ``2 ** f`` members, so splitting terminates within a few iterations.
    """
    bucket_keys, assigned = ["free", "shared"], []
    pending, masks = nodes.withColumn("free", lit(-1).cast("long")), [-1]
    while masks:
        submasks = constant(
            {mask: _split_free_bits(mask, max_distance + 1) for mask in masks},
            "map<string, array<long>>",
        )
        bucketed = pending.select(
            "fingerprint",
            "node",
            explode(submasks[col("free").cast("string")]).alias("free"),
        )
        bucketed = bucketed.withColumn(
            "shared", col("fingerprint").bitwiseAND(bitwise_not("free"))
        )
        oversized = checkpoint(
            bucketed.groupBy(*bucket_keys).count().where(col("count") > max_bucket)
        )
        masks = [row.free for row in oversized.select("free").distinct().collect()]
        assigned.append(
            bucketed.join(oversized, bucket_keys, "left_anti") if masks else bucketed
        )
        pending = bucketed.join(oversized, bucket_keys, "left_semi")
    return reduce(DataFrame.unionByName, assigned)


def _split_free_bits(free_mask: int, num_parts: int) -> list[int]:
    """Split the free bits into ``num_parts`` interleaved sets and return the mask left after fixing each set."""
    bits = [bit for bit in range(64) if free_mask >> bit & 1]
    submasks = (
        sum(1 << bit for bit in set(bits) - set(bits[part::num_parts]))
        for part in range(num_parts)
    )
    return [mask - (mask >> 63 << 64) for mask in submasks]
