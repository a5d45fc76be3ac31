"""Deep random forests with distributed top levels and subtrees grown within single tasks (Panda et al., 2009).

Full passes over the data are needed only while a node is too large for one task, not all the way to the leaves. A
single shuffle then sends each row, binned to one byte per feature, to its subtree in every tree. With small leaves the
model size grows with the data, so the subtrees are stored in a DataFrame.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from fitwright import storage
from fitwright.functions.arrays import l1_normalize
from fitwright.functions.matrices import map_vectors, to_lists, to_matrix
from fitwright.models.histogram.bins import Bins
from fitwright.models.histogram.class_cuts import Cutter, ForestSettings
from fitwright.models.histogram.tree import Tree
from fitwright.models.shards import Arrays, Shards, as_arrays, packed_shards
from fitwright.operators.joins import MAX_BROADCAST_BYTES, collect_if_small
from fitwright.sources.tables import small_table

# Each leaf distributes this many integer votes among the classes, so totals do not depend on summation order.
VOTE_SCALE = 2**16 - 1
MAX_COUNTS_PER_PASS = 2**22
# Approximate number of rows and bytes of subtrees per scoring task.
ROWS_PER_SCORING_GROUP = 1_000_000
BYTES_PER_GROVE = 128 * 2**20
# Votes are shuffled and aggregated in chunks of this many consecutive rows.
ROWS_PER_VOTE_CHUNK = 2**14
MAX_TASKS = 2**17

SUBTREE_KEYS = ["tree", "root"]
PACKED_ROWS_SCHEMA = "tree long, root long, rows long, bins binary, tags binary"


@dataclass(frozen=True)
class Forest:
    """A random forest stored as the top levels of each tree (``tops``) and a DataFrame of ``subtrees``.

    Each top-tree leaf without votes is the root of a subtree, which is serialized in the ``content`` column.
    """

    bins: Bins
    tops: list[Tree]
    subtrees: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``output``, the class probabilities averaged over all trees, for rows with non-null ``features``.

        The subtrees are broadcast if small enough. Otherwise the rows are shuffled to them, with identical results.
        """
        subtree_sizes = sorted(
            self.subtrees.select(*SUBTREE_KEYS, length("content")).collect()
        )
        local_subtrees = (
            collect_if_small(self.subtrees)
            if sum(size for *_, size in subtree_sizes) <= MAX_BROADCAST_BYTES
            else None
        )
        votes_df = (
            self._votes_by_shuffle(df, subtree_sizes)
            if local_subtrees is None
            else self._votes_by_broadcast(df, local_subtrees)
        )
        return votes_df.withColumn("output", l1_normalize(col("output")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bin thresholds, top trees and subtrees to a directory that does not already contain a forest."""
        self.subtrees.write.parquet(storage.join(path, "subtrees"))
        storage.write_bytes(
            spark, storage.join(path, "tops.npy"), serialize_trees(self.tops)
        )
        storage.write_json(
            spark, storage.join(path, "thresholds.json"), self.bins.thresholds
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by :meth:`save`."""
        bins = Bins(storage.read_json(spark, storage.join(path, "thresholds.json")))
        tops = deserialize_trees(
            storage.read_bytes(spark, storage.join(path, "tops.npy"))
        )
        return cls(bins, tops, spark.read.parquet(storage.join(path, "subtrees")))

    def _votes_by_broadcast(self, df: DataFrame, subtrees: pa.Table) -> DataFrame:
        """Broadcast the top trees and the given subtrees, and add their summed votes as ``output``."""
        subtrees_by_key = {
            (row["tree"], row["root"]): row["content"] for row in subtrees.to_pylist()
        }
        broadcast_trees = df.sparkSession.sparkContext.broadcast(
            (serialize_trees(self.tops), subtrees_by_key)
        )
        count_votes = partial(_predict_votes, self.bins)
        return df.withColumn(
            "output",
            map_vectors(
                col("features"),
                lambda features: count_votes(*broadcast_trees.value, features),
            ),
        )

    def _votes_by_shuffle(
        self, df: DataFrame, subtree_sizes: Sequence[tuple[int, int, int]]
    ) -> DataFrame:
        """Add the summed votes as ``output``, given the tree index, root ID and size in bytes of each subtree.

        Consecutive subtrees are packed into groups of bounded size (the ``grove`` column). Each row is shuffled once
        to every group it reaches, which returns one partial sum of votes. To avoid skew, groups that receive many rows
        are salted and their subtrees replicated.
        """
        spark = df.sparkSession
        bins = self.bins
        tops = self.tops
        group_keys = ["grove", "salt"]
        tree_indices, root_ids, byte_sizes = np.array(subtree_sizes).T
        group_ids = (np.cumsum(byte_sizes) - byte_sizes) // BYTES_PER_GROVE
        group_ids_by_tree = [np.full(len(top.numbers), -1) for top in tops]
        for tree_index, top in enumerate(tops):
            group_ids_by_tree[tree_index][
                top.places_of(root_ids[tree_indices == tree_index])
            ] = group_ids[tree_indices == tree_index]

        indexed_df = storage.checkpoint(
            df.withColumn("_row", monotonically_increasing_id())
        )
        packed_df = indexed_df.select("_row", "features").mapInArrow(
            partial(_pack_subtree_group_rows, bins, tops, group_ids_by_tree),
            "grove long, rows long, bins binary, tags binary",
        )
        salt_counts = dict(
            packed_df.groupBy("grove")
            .agg(ceil(F.sum("rows") / ROWS_PER_SCORING_GROUP))
            .collect()
        )
        salt_counts_df = broadcast(
            small_table(spark, salt_counts.items(), "grove long, salts long")
        )
        group_lookup_df = broadcast(
            small_table(
                spark,
                zip(tree_indices, root_ids, group_ids),
                "tree long, root long, grove long",
            )
        )
        salted_df = packed_df.join(salt_counts_df, "grove").withColumn(
            "salt", pmod(xxhash64("tags"), "salts")
        )
        exploded_salt = explode(sequence(lit(0), col("salts") - 1))
        replicated_df = (
            self.subtrees.join(group_lookup_df, SUBTREE_KEYS)
            .join(salt_counts_df, "grove")
            .withColumn("salt", exploded_salt)
            .drop("salts")
        )
        # Groups are hash partitioned, so extra partitions make it less likely that two share a task.
        num_partitions = int(np.clip(4 * sum(salt_counts.values()), 1, MAX_TASKS))
        grouped_rows, grouped_subtrees = (
            side.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for side in (salted_df, replicated_df)
        )
        partial_votes_df = grouped_rows.cogroup(grouped_subtrees).applyInArrow(
            lambda packed_rows, subtrees: _compute_subtree_group_votes(
                tops, packed_rows, subtrees
            ),
            "tally long, places binary, votes binary",
        )
        subtree_votes_df = partial_votes_df.groupBy("tally").applyInArrow(
            lambda chunk: _sum_chunk_votes(tops, chunk), "_row long, _below array<long>"
        )
        votes_df = self._votes_by_broadcast(
            indexed_df.join(subtree_votes_df.hint("merge"), "_row", "left"),
            pa.table({}),
        )
        total_votes = coalesce(
            zip_with("output", "_below", lambda x, y: x + y), "output"
        )
        return votes_df.withColumn("output", total_votes).drop("_row", "_below")


def fit_forest(
    df: DataFrame,
    key: str,
    width: int,
    classes: int,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a random forest on ``features`` of length ``width`` and a ``label`` in ``[0, classes)``.

    Null and non-finite feature values go to the left child.
    """
    train_df = df.select(key, "features", "label")
    bins = Bins.fit(train_df, width, settings.bins)
    with packed_shards(
        train_df, key, partial(_build_binned_block, bins, classes)
    ) as shards:
        counts = shards.total(partial(_compute_root_counts, settings, classes)).astype(
            np.int64
        )
        min_leaf_rows = max(
            settings.min_leaf_rows, math.ceil(settings.min_leaf_share * counts[0])
        )
        cutter = Cutter(bins, classes, settings, min_leaf_rows)
        count_trees = _grow_top_trees(
            shards,
            cutter,
            [
                Tree.leaf(class_counts)
                for class_counts in counts[1:].reshape(-1, classes)
            ],
        )
        subtree_root_masks = [
            cutter.is_open(top.numbers, top.values)
            & ~_exceeds_subtree_limit(top.values, settings)
            for top in count_trees
        ]
        tops = [
            _convert_counts_to_votes(top, ~mask)
            for top, mask in zip(count_trees, subtree_root_masks)
        ]
        packed_df = shards.rows(
            partial(_pack_training_rows, settings, tops), PACKED_ROWS_SCHEMA
        )

        def fit_subtree(packed_rows: pa.Table) -> pa.Table:
            tree_index, root_id = (
                packed_rows[name][0].as_py() for name in SUBTREE_KEYS
            )
            subtree = _convert_counts_to_votes(
                cutter.grow_out(tree_index, root_id, *_unpack_rows(packed_rows))
            )
            return pa.table(
                {
                    "tree": [tree_index],
                    "root": [root_id],
                    "content": [serialize_trees([subtree])],
                }
            )

        num_partitions = int(
            np.clip(sum(map(np.count_nonzero, subtree_root_masks)), 1, MAX_TASKS)
        )
        grouped_rows = packed_df.repartition(num_partitions, *SUBTREE_KEYS).groupBy(
            *SUBTREE_KEYS
        )
        subtrees_df = storage.checkpoint(
            grouped_rows.applyInArrow(
                fit_subtree, "tree long, root long, content binary"
            )
        )
    return Forest(bins, tops, subtrees_df)


def serialize_trees(trees: Sequence[Tree]) -> bytes:
    """Serialize trees as a concatenation of their arrays in NumPy's ``.npy`` format."""
    buffer = io.BytesIO()
    for array in (array for tree in trees for array in tree.arrays().values()):
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_trees(content: bytes) -> list[Tree]:
    """Deserialize the output of :func:`serialize_trees`."""
    stream, trees = io.BytesIO(content), []
    while stream.tell() < len(content):
        trees.append(Tree(*[np.load(stream) for _ in fields(Tree)]))
    return trees


def _grow_top_trees(shards: Shards, cutter: Cutter, tops: list[Tree]) -> list[Tree]:
    """Split all nodes too large for one task, batching nodes across trees up to ``MAX_COUNTS_PER_PASS`` per pass."""

    def find_oversized_nodes(
        tree_index: int, start_index: int
    ) -> list[tuple[int, int]]:
        node_ids = tops[tree_index].numbers[start_index:]
        counts = tops[tree_index].values[start_index:]
        return [
            (tree_index, node_id)
            for node_id in node_ids[
                cutter.is_open(node_ids, counts)
                & _exceeds_subtree_limit(counts, cutter.settings)
            ]
        ]

    counts_per_node = cutter.classes * cutter.bins.size
    pending = [
        entry
        for tree_index in range(len(tops))
        for entry in find_oversized_nodes(tree_index, 0)
    ]
    while pending:
        batch_size, nodes_by_tree = max(
            1, MAX_COUNTS_PER_PASS // counts_per_node
        ), defaultdict(list)
        for tree_index, node_id in pending[:batch_size]:
            nodes_by_tree[tree_index].append(node_id)
        pending = pending[batch_size:]
        requests = {
            tree_index: (tops[tree_index], np.array(node_ids))
            for tree_index, node_ids in nodes_by_tree.items()
        }
        num_counts = counts_per_node * sum(map(len, nodes_by_tree.values()))
        histograms = (
            shards.summing(num_counts)
            .total(partial(_compute_top_tree_histograms, cutter, requests))
            .astype(np.int64)
        )
        for tree_index, (top, node_ids) in requests.items():
            tree_histograms, histograms = np.split(
                histograms, [len(node_ids) * counts_per_node]
            )
            splits = cutter.best_cuts(
                tree_index,
                node_ids,
                tree_histograms.reshape(cutter.classes, len(node_ids), -1),
            )
            tops[tree_index] = top.extended(node_ids[splits.slots], *splits[1:])
            pending += find_oversized_nodes(tree_index, len(top.numbers))
    return tops


def _exceeds_subtree_limit(counts: np.ndarray, settings: ForestSettings) -> np.ndarray:
    return counts.sum(axis=1) > settings.subtree_rows


def _convert_counts_to_votes(tree: Tree, is_final: np.ndarray | bool = True) -> Tree:
    """Return the tree with the class counts of final leaves scaled to votes, and all other nodes zeroed.

    The root of an empty bootstrap sample votes equally for all classes.
    """
    counts = tree.values + ~tree.values.any(axis=1, keepdims=True)
    votes = VOTE_SCALE * counts // counts.sum(axis=1, keepdims=True)
    return replace(
        tree,
        values=np.where(((tree.cut_at < 0) & is_final)[:, None], votes, 0).astype(
            np.uint16
        ),
    )


def _build_binned_block(
    bins: Bins, classes: int, shard: pa.RecordBatch
) -> list[tuple[int, Arrays]]:
    arrays = as_arrays(shard)
    labels = arrays["label"].astype(np.min_scalar_type(classes))
    return [
        (
            0,
            {
                "bins": bins.of(arrays["features"]),
                "label": labels,
                "shard": arrays["shard"][0],
            },
        )
    ]


def _sample_rows_for_tree(
    settings: ForestSettings, tree_index: int, arrays: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's binned features and labels for one tree, resampled by Poisson bootstrap if enabled."""
    if not settings.bootstrap:
        return arrays["bins"], arrays["label"]
    repeats = np.random.default_rng(
        [settings.seed, tree_index, arrays["shard"] + 1]
    ).poisson(size=len(arrays["label"]))
    return np.repeat(arrays["bins"], repeats, axis=0), np.repeat(
        arrays["label"], repeats
    )


def _compute_root_counts(
    settings: ForestSettings, classes: int, arrays: Arrays
) -> np.ndarray:
    """Return the row count, followed by the class counts of each tree's sample."""
    sampled_labels = (
        _sample_rows_for_tree(settings, tree_index, arrays)[1]
        for tree_index in range(settings.trees)
    )
    return np.concatenate(
        [
            [len(arrays["label"])],
            *(np.bincount(labels, minlength=classes) for labels in sampled_labels),
        ]
    )


def _compute_top_tree_histograms(
    cutter: Cutter, requests: Mapping[int, tuple[Tree, np.ndarray]], arrays: Arrays
) -> np.ndarray:
    histograms = []
    column_major = arrays | {"bins": np.asfortranarray(arrays["bins"])}
    for tree_index, (top, node_ids) in requests.items():
        binned, labels = _sample_rows_for_tree(
            cutter.settings, tree_index, column_major
        )
        row_indices, slots = top.rows_in(node_ids, binned)
        slots += labels[row_indices].astype(np.intp) * len(node_ids)
        histograms.append(
            cutter.bins.sums(
                binned, row_indices, slots, cutter.classes * len(node_ids), None
            ).ravel()
        )
    return np.concatenate(histograms)


def _route_rows_to_subtrees(
    top: Tree, binned: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node ID and row indices for each subtree root (a top-tree leaf without votes) that receives rows."""
    leaf_indices = top.route(binned)
    order = np.argsort(
        leaf_indices.astype(np.min_scalar_type(len(top.numbers))), kind="stable"
    )
    for row_indices in np.split(
        order, np.flatnonzero(np.diff(leaf_indices[order], prepend=-1))
    )[1:]:
        if not top.values[leaf_indices[row_indices[0]]].any():
            yield int(top.numbers[leaf_indices[row_indices[0]]]), row_indices


def _pack_subtree_rows(
    tree_index: int, top: Tree, binned: np.ndarray, labels: np.ndarray
) -> Iterator[dict]:
    """Yield a dict of columns with one record per subtree, packing its binned rows and their labels (``tags``)."""
    routed_rows = _route_rows_to_subtrees(top, binned)
    if records := [
        (
            tree_index,
            root_id,
            len(indices),
            binned[indices].tobytes(),
            labels[indices].tobytes(),
        )
        for root_id, indices in routed_rows
    ]:
        yield dict(zip([*SUBTREE_KEYS, "rows", "bins", "tags"], zip(*records)))


def _pack_training_rows(
    settings: ForestSettings, tops: Sequence[Tree], arrays: Arrays
) -> Iterator[dict]:
    for tree_index, top in enumerate(tops):
        yield from _pack_subtree_rows(
            tree_index, top, *_sample_rows_for_tree(settings, tree_index, arrays)
        )


def _unpack_rows(packed_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed records into a binned feature matrix and its tags (labels in training, row IDs in scoring)."""
    num_rows = sum(packed_rows["rows"].to_pylist())
    bin_bytes, tag_bytes = (
        b"".join(packed_rows[name].to_pylist()) for name in ("bins", "tags")
    )
    return np.frombuffer(bin_bytes, np.uint8).reshape(num_rows, -1), np.frombuffer(
        tag_bytes, f"u{len(tag_bytes) // num_rows}"
    ).astype(int)


def _pack_subtree_group_rows(
    bins: Bins,
    tops: Sequence[Tree],
    groves: Sequence[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one packed record per batch and subtree group, with the rows that the group needs and their IDs.

    ``groves`` maps each node index of each top tree to its subtree group ID, or -1 if it has none. A group that holds
    all subtrees of a tree receives every row, which avoids routing the rows through that tree.
    """
    distinct_groups_by_tree = [
        np.unique(group_ids[group_ids >= 0]) for group_ids in groves
    ]
    num_groups = max(group_ids.max() for group_ids in groves) + 1
    for batch in batches:
        binned = bins.of(to_matrix(batch["features"]))
        row_ids = batch["_row"].to_numpy()
        # The extra last mask (group -1) collects the rows that end at a final leaf of a top tree.
        group_masks = np.zeros((num_groups + 1, len(row_ids)), bool)
        column_major = np.asfortranarray(binned)
        for top, group_ids, distinct_groups in zip(
            tops, groves, distinct_groups_by_tree
        ):
            if len(distinct_groups) > 1:
                group_masks[
                    group_ids[top.route(column_major)], np.arange(len(row_ids))
                ] = True
            else:
                group_masks[distinct_groups] = True
        for group_id, row_indices in enumerate(map(np.flatnonzero, group_masks[:-1])):
            if len(row_indices):
                payload = {
                    "bins": [binned.take(row_indices, axis=0).tobytes()],
                    "tags": [row_ids[row_indices].tobytes()],
                }
                yield pa.record_batch(
                    {"grove": [group_id], "rows": [len(row_indices)]} | payload
                )


def _init_votes(tops: Sequence[Tree], num_rows: int) -> np.ndarray:
    return np.zeros(
        (num_rows, tops[0].values.shape[1]), np.min_scalar_type(VOTE_SCALE * len(tops))
    )


def _compute_subtree_group_votes(
    tops: Sequence[Tree], packed_rows: pa.Table, subtrees: pa.Table
) -> pa.Table:
    """Sum the votes of one subtree group, packed by chunk ID (``tally``) with the rows' offsets (``places``)."""
    schema = pa.schema(
        {"tally": pa.int64(), "places": pa.binary(), "votes": pa.binary()}
    )
    if not packed_rows.num_rows:
        return schema.empty_table()
    binned, row_ids = _unpack_rows(packed_rows)
    subtrees_by_key = dict(
        zip(
            zip(*(subtrees[name].to_pylist() for name in SUBTREE_KEYS)),
            subtrees["content"],
        )
    )
    votes = _init_votes(tops, len(row_ids))
    column_major = np.asfortranarray(binned)
    for tree_index in {tree_index for tree_index, _ in subtrees_by_key}:
        for root_id, row_indices in _route_rows_to_subtrees(
            tops[tree_index], column_major
        ):
            if (tree_index, root_id) in subtrees_by_key:
                votes[row_indices] += deserialize_trees(
                    subtrees_by_key[tree_index, root_id].as_py()
                )[0].apply(binned.take(row_indices, axis=0))
    (chunk_ids, offsets), order = np.divmod(row_ids, ROWS_PER_VOTE_CHUNK), np.argsort(
        row_ids, kind="stable"
    )
    records = [
        (
            chunk_ids[row_indices[0]],
            offsets[row_indices].astype(np.uint16).tobytes(),
            votes[row_indices].tobytes(),
        )
        for row_indices in np.split(
            order, np.flatnonzero(np.diff(chunk_ids[order])) + 1
        )
    ]
    return pa.table(list(zip(*records)), schema=schema)


def _sum_chunk_votes(tops: Sequence[Tree], partial_votes: pa.Table) -> pa.Table:
    """Sum the partial votes from all subtree groups for each row of one chunk."""
    votes = _init_votes(tops, ROWS_PER_VOTE_CHUNK)
    has_votes = np.zeros(ROWS_PER_VOTE_CHUNK, bool)
    for packed_offsets, packed_votes in zip(
        partial_votes["places"], partial_votes["votes"]
    ):
        offsets = np.frombuffer(packed_offsets.as_py(), np.uint16)
        votes[offsets] += np.frombuffer(packed_votes.as_py(), votes.dtype).reshape(
            len(offsets), -1
        )
        has_votes[offsets] = True
    row_ids = partial_votes["tally"][0].as_py() * ROWS_PER_VOTE_CHUNK + np.flatnonzero(
        has_votes
    )
    return pa.table(
        {"_row": row_ids, "_below": to_lists(votes[has_votes].astype(np.int64))}
    )


def _predict_votes(
    bins: Bins, packed_tops: bytes, below: Mapping[tuple, bytes], features: np.ndarray
) -> np.ndarray:
    binned = bins.of(features)
    tops = deserialize_trees(packed_tops)
    votes = sum(top.apply(binned).astype(np.int64) for top in tops)
    for tree_index, top in enumerate(tops if below else ()):
        for root_id, row_indices in _route_rows_to_subtrees(top, binned):
            votes[row_indices] += deserialize_trees(below[tree_index, root_id])[
                0
            ].apply(binned[row_indices])
    return votes
