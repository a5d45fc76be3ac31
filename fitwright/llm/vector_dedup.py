"""Cluster near-duplicate embeddings using LSH (:mod:`fitwright.llm.stable_hashes`) and exact cosine similarity.

Exact duplicates are removed before the search. Each remaining vector is assigned to one bucket per hash table by ID
only, and the vector itself is joined back only for buckets with collisions. Large buckets are split into blocks, and
each pair of blocks forms a tile of bounded size, so no bucket is truncated. A tile emits a neighbor count and one edge
per vector rather than all pairs. A pair is counted only in the first table where it collides, so counts can be summed
without deduplicating pairs.

A large group of near-duplicates would collide again in every table. To avoid this, vectors that share large buckets
with the same representative form a dense cluster (the ``crowd`` column), which is checked once as an extra bucket
ahead of all tables. After that, its members are only compared with vectors outside the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fitwright.functions.columns import named
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.functions.matrices import to_lists, to_matrix
from fitwright.llm.components import connected_components, union_roots
from fitwright.llm.rows import nest_row, tie_breaker, unnest_row
from fitwright.llm.stable_hashes import StableHashes, l2_normalize_rows
from fitwright.llm.vectors import split_by_vector_length, has_direction
from fitwright.operators.joins import lookup_join, salted_join
from fitwright.storage import checkpoint

PAIRS_PER_BATCH = 2**20
# In a bucket of at least this size, the vector with the lowest ID represents a dense cluster.
MIN_DENSE_CLUSTER_SIZE = 32
DENSE_CLUSTER_TABLE = -1
# Identical vectors within a scope are identified by two independent 64-bit hashes.
IDENTITY_COLUMNS = ["identity_1", "identity_2"]


@dataclass(frozen=True)
class VectorDedupSettings:
    """Settings for near-duplicate detection. Vectors match only at a cosine similarity of at least ``min_cosine``.

    ``miss_chance`` bounds the false negative rate for a pair exactly at that threshold; more similar pairs are missed
    far less often. ``block_size`` limits the work per tile and does not affect the result.
    """

    min_cosine: float = 0.98
    miss_chance: float = 1e-5
    block_size: int = 512
    seed: int = DEFAULT_SEED


def near_duplicate_vectors(
    df: DataFrame,
    settings: VectorDedupSettings = VectorDedupSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` is the number of other rows that a row matches directly. ``component_id`` is the smallest key in the
    row's connected component, and the row with that key is marked ``kept``. If ``within`` is set, only rows with the
    same value in that column are compared.

    A row has no matches if its ``within`` value is null, or if its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths never match. Duplicate rows match each other and get the same
    result. A null key is never used as a component ID and is never kept. Other columns are ignored, and empty input
    returns no rows.
    """
    prepared_df = _prepare_rows(df, key, vector, within)
    components_df = _build_components(prepared_df, settings).select(
        *IDENTITY_COLUMNS, "links", col("root.key").alias("least")
    )
    component_id = coalesce("least", "key")
    return salted_join(
        checkpoint(prepared_df.select("key", *IDENTITY_COLUMNS)),
        components_df,
        IDENTITY_COLUMNS,
    ).select(
        col("key").alias("vec_id"),
        zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("key") == component_id, lit(False)).alias("kept"),
    )


def drop_near_duplicate_vectors(
    df: DataFrame,
    settings: VectorDedupSettings = VectorDedupSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`near_duplicate_vectors` component: the smallest key, nulls last.

    Ties on the key are broken by hashes of the vector and the other columns. Rows that are not eligible for matching
    are all kept, even if duplicated. Heavily repeated vectors are pre-aggregated before the shuffle. Other columns
    may have any names, and empty input returns no rows.
    """
    prepared_df = _prepare_rows(df, key, vector, within, others=tie_breaker(df, vector))
    min_vector = F.min(struct("node.unnamed", "node.key", *IDENTITY_COLUMNS)).alias(
        "least"
    )
    retained_df = (
        _build_components(prepared_df, settings)
        .groupBy("root")
        .agg(min_vector)
        .select("least.*")
    )
    min_row = min_by("row", struct(col("key").isNull(), "key", "others")).alias("row")
    deduped_df = (
        prepared_df.where(_is_linkable())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(min_row)
        .join(retained_df, IDENTITY_COLUMNS, "left_semi")
    )
    return unnest_row(
        deduped_df.select("row").union(
            prepared_df.where(col(IDENTITY_COLUMNS[0]).isNull()).select("row")
        )
    )


def find_similar_pairs(
    unit_vectors: np.ndarray, tile_ids: np.ndarray, sides: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs that share a tile and have a cosine of at least ``min_cosine``.

    Rows must be sorted by tile and side. A tile either has only side 0, in which case all its rows are compared with
    each other, or its side -1 is compared with its side 1. Tiles of the same shape are stacked for batched matrix
    multiplication.
    """
    starts = np.flatnonzero(np.append(True, tile_ids[1:] != tile_ids[:-1]))
    shapes = np.add.reduceat(
        np.column_stack([sides <= 0, sides >= 0, sides < 0]).astype(int), starts
    )
    for shape in np.unique(shapes, axis=0):
        (height, width, right_offset), shape_starts = (
            shape,
            starts[(shapes == shape).all(axis=1), None],
        )
        for batch_starts in np.array_split(
            shape_starts,
            min(
                len(shape_starts),
                len(shape_starts) * height * width // PAIRS_PER_BATCH + 1,
            ),
        ):
            left_rows = batch_starts + np.arange(height)
            right_rows = batch_starts + right_offset + np.arange(width)
            is_similar = (
                unit_vectors[left_rows] @ unit_vectors[right_rows].transpose(0, 2, 1)
                >= min_cosine
            )
            tile, left, right = np.nonzero(
                is_similar & (left_rows[:, :, None] < right_rows[:, None])
            )
            yield left_rows[tile, left], right_rows[tile, right]


def _prepare_rows(
    df: DataFrame, key: str, vector: str, within: str | None, **extra_columns: Column
) -> DataFrame:
    """Nest each row in a struct and add ``key``, ``scope``, ``vector`` and ``IDENTITY_COLUMNS``.

    The identity columns are null for rows that are not eligible for matching.
    """
    nested_df = nest_row(
        df,
        key=named(key),
        scope=named(within) if within else lit(0),
        vector=named(vector),
        **extra_columns,
    )
    identity_hashes = {
        name: when(_is_linkable(), xxhash64(lit(name), "scope", "vector"))
        for name in IDENTITY_COLUMNS
    }
    return nested_df.withColumns(identity_hashes)


def _is_linkable() -> Column:
    return col("scope").isNotNull() & has_direction(col("vector"))


def _build_components(
    prepared_df: DataFrame, settings: VectorDedupSettings
) -> DataFrame:
    """Return each distinct vector's ``IDENTITY_COLUMNS``, ``node``, per-row ``links`` count and component ``root``."""
    distinct_df = _deduplicate_vectors(prepared_df.where(_is_linkable()))
    hashes = StableHashes.tuned(
        settings.min_cosine, settings.miss_chance, distinct_df.count(), settings.seed
    )
    tiles_df = _build_tiles(
        distinct_df,
        _assign_blocks(
            _colliding_bucket_entries(distinct_df, hashes), settings.block_size
        ),
    )
    schema = distinct_df.select(
        "node", col("node").alias("other"), col("copies").alias("links")
    ).schema
    edges_df = checkpoint(
        tiles_df.mapInArrow(
            partial(_find_tile_edges, hashes, settings.min_cosine), schema
        )
    )

    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(edges_df.select("node", "other"))
    return (
        distinct_df.join(link_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .select(
            *IDENTITY_COLUMNS,
            "node",
            (col("copies") - 1 + zeroifnull("links")).alias("links"),
            coalesce("root", "node").alias("root"),
        )
    )


def _deduplicate_vectors(prepared_df: DataFrame) -> DataFrame:
    """Return one row per distinct vector, with its row count (``copies``), unique ID (``number``) and ``node``.

    The ``node`` struct sorts by the vector's smallest key, nulls last.
    """
    deduped_df = prepared_df.groupBy(*IDENTITY_COLUMNS).agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        *[first(c).alias(c) for c in ("scope", "vector")],
    )
    numbered_df = checkpoint(
        deduped_df.withColumn("number", monotonically_increasing_id())
    )
    return numbered_df.withColumn(
        "node", struct(col("key").isNull().alias("unnamed"), "key", "number")
    )


def _colliding_bucket_entries(
    distinct_df: DataFrame, hashes: StableHashes
) -> DataFrame:
    """Return each vector's ``number`` and nullable ``crowd`` once per ``table`` where its ``bucket`` has a collision.

    Each dense cluster is added as an extra bucket, in which ``crowd`` is null so that its members are compared.
    """

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in split_by_vector_length(batch)
        ):
            buckets = to_lists(
                hashes.buckets(l2_normalize_rows(to_matrix(chunk["vector"])))
            )
            yield pa.record_batch(
                {"number": chunk["number"], "space": chunk["space"], "buckets": buckets}
            )

    vectors_df = distinct_df.select(
        "number", xxhash64("scope", size("vector")).alias("space"), "vector"
    )
    hashed_df = vectors_df.mapInArrow(
        hash_vectors, "number long, space long, buckets array<long>"
    )
    entries_df = hashed_df.select(
        "number", "space", posexplode("buckets").alias("table", "bucket")
    )
    entries_df = entries_df.select(
        "number", "table", xxhash64("space", "table", "bucket").alias("bucket")
    )
    shared_buckets_df = checkpoint(
        entries_df.groupBy("bucket").count().where(col("count") > 1)
    )
    collisions_df = checkpoint(
        lookup_join(entries_df, shared_buckets_df, ["bucket"], "inner")
    )

    dense_df = collisions_df.where(col("count") >= MIN_DENSE_CLUSTER_SIZE)
    representatives_df = dense_df.groupBy("bucket").agg(F.min("number").alias("leader"))
    clusters_df = checkpoint(
        lookup_join(dense_df, representatives_df, ["bucket"])
        .groupBy("number")
        .agg(F.min("leader").alias("crowd"))
    )
    cluster_buckets_df = clusters_df.select(
        "number",
        lit(DENSE_CLUSTER_TABLE).alias("table"),
        xxhash64("crowd").alias("bucket"),
    )
    return (
        collisions_df.drop("count")
        .join(clusters_df, "number", "left")
        .unionByName(cluster_buckets_df, allowMissingColumns=True)
    )


def _assign_blocks(entries_df: DataFrame, block_size: int) -> DataFrame:
    """Split each ``bucket`` into blocks of ``members``. Each ``block`` is compared with the first ``partners`` blocks.

    A bucket's largest dense cluster fills its last blocks, which are only compared with the remaining blocks. Similar
    vectors collide in many tables, so single-block buckets with identical members are deduplicated, keeping the one
    from the first ``table``.
    """
    cluster_sizes_df = entries_df.groupBy("bucket", "crowd").count()
    largest_cluster = F.max(
        when(col("crowd").isNotNull(), struct("count", "crowd"))
    ).alias("largest")
    largest_size = zeroifnull(col("largest.count"))
    layouts_df = (
        cluster_sizes_df.groupBy("bucket")
        .agg(F.sum("count").alias("size"), largest_cluster)
        .select(
            "bucket",
            col("largest.crowd").alias("largest"),
            ceil((col("size") - largest_size) / block_size).alias("outer"),
            ceil(largest_size / block_size).alias("inner"),
        )
    )
    joined_df = lookup_join(
        entries_df, checkpoint(layouts_df.where(col("outer") > 0)), ["bucket"], "inner"
    )
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    in_largest = col("crowd") == col("largest")
    by_block = joined_df.groupBy(
        "bucket",
        "table",
        when(outer_blocks + inner_blocks > 1, col("bucket")).alias("divided"),
        when(in_largest, outer_blocks + _hash_mod(inner_blocks))
        .otherwise(_hash_mod(outer_blocks))
        .alias("block"),
        when(in_largest, outer_blocks)
        .otherwise(outer_blocks + inner_blocks)
        .alias("partners"),
    )
    blocks_df = by_block.agg(
        sort_array(collect_list(struct("number", "crowd"))).alias("members")
    )
    by_members = blocks_df.groupBy("members", "divided", "block", "partners")
    return by_members.agg(
        F.min("table").alias("table"), min_by("bucket", "table").alias("bucket")
    )


def _hash_mod(modulus: Column) -> Column:
    return pmod(xxhash64("number"), modulus)


def _build_tiles(distinct_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Replicate each block's vectors per partner block, partitioned by ``tile`` and sorted by ``tile`` and ``side``."""
    members_df = blocks_df.select(
        "bucket", "table", "block", "partners", inline("members")
    ).join(distinct_df, "number")
    paired_df = members_df.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tile = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    ).alias("tile")
    side = signum(col("block") - col("partner")).cast("byte").alias("side")
    tiles_df = paired_df.select(
        tile, side, "table", "crowd", "node", "copies", "vector"
    )
    return tiles_df.repartition("tile").sortWithinPartitions("tile", "side", "node")


def _find_tile_edges(
    hashes: StableHashes, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each ``node`` with new matches in a tile, yield the matched row count and its local root as ``other``."""
    for chunk in (
        chunk
        for batch in _rebatch_by_tile(batches)
        for chunk in split_by_vector_length(batch)
    ):
        tile_ids, sides, tables, copies = (
            chunk[name].to_numpy() for name in ("tile", "side", "table", "copies")
        )
        unit_vectors = l2_normalize_rows(to_matrix(chunk["vector"]))
        cluster_ids = chunk["crowd"].fill_null(-1).to_numpy()
        buckets_by_table = hashes.buckets(unit_vectors).T.copy()
        link_counts = np.zeros(len(chunk), np.int64)
        roots = np.arange(len(chunk))
        for left, right in find_similar_pairs(
            unit_vectors, tile_ids, sides, min_cosine
        ):
            is_new = (cluster_ids[left] != cluster_ids[right]) | (cluster_ids[left] < 0)
            left, right = left[is_new], right[is_new]
            for table, buckets in enumerate(
                buckets_by_table[: tables[left].max(initial=0)]
            ):
                is_new = (buckets[left] != buckets[right]) | (tables[left] <= table)
                left, right = left[is_new], right[is_new]
            np.add.at(
                link_counts, np.append(left, right), copies[np.append(right, left)]
            )
            roots = union_roots(roots, left, right)
        linked = np.flatnonzero(link_counts)
        nodes = chunk["node"]
        yield pa.record_batch(
            {
                "node": nodes.take(linked),
                "other": nodes.take(roots[linked]),
                "links": link_counts[linked],
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split batches that are sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = tile_ids.searchsorted(tile_ids[-1])
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending
