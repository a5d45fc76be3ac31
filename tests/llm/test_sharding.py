from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fitwright.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.conftest import DOCUMENTS_SCHEMA
from tests.support import collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    positions = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(permutation_counts) == 24 and all(
        400 < count < 600 for count in permutation_counts.values()
    )


def test_duplicate_heavy_corpus_is_shuffled_uniformly(table, both_sizes):
    docs_df = table(
        [
            (doc_id, "copy" if doc_id % 4 else str(doc_id), "web")
            for doc_id in range(2003)
        ],
        DOCUMENTS_SCHEMA,
    )
    sharded_df = shuffle_into_shards(docs_df, 7, bucket_bytes=1000)
    assert_balanced_and_contiguous(sharded_df, 7)
    shuffled_ids = [
        doc_id
        for _, _, doc_id in collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
    ]
    assert sorted(shuffled_ids) == list(range(2003))
    assert (
        abs(np.corrcoef(shuffled_ids, range(2003))[0, 1]) < 0.1
        and 0.45 < np.mean(np.diff(shuffled_ids) > 0) < 0.55
    )
    assert collect_sorted_rows(
        shuffle_into_shards(docs_df.repartition(5), 7, bucket_bytes=1000)
    ) == collect_sorted_rows(sharded_df)
    assert collect_sorted_rows(
        shuffle_into_shards(docs_df, 7, seed=1, bucket_bytes=1000)
    ) != collect_sorted_rows(sharded_df)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_writes_edge_case_rows_unchanged_in_slot_order(odd_docs, tmp_path, shards):
    sharded_df = shuffle_into_shards(
        odd_docs.withColumn("Slot", odd_docs.source), shards
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df, shards)
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        odd_docs
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_writes_empty_table_and_rejects_overwrite(no_docs, tmp_path):
    sharded_df = shuffle_into_shards(no_docs, 3)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path / "shards"))
