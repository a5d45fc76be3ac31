"""Compare each query's output on the sample tables with a brute-force reference implementation."""

import math
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from fitwright.llm import queries, queries_sql
from fitwright.llm.chat_layouts import aggregate_turns
from fitwright.sources.tables import read_table
from tests.llm import plain
from tests.support import (
    assert_matches_sql,
    derive_data_dir,
    load,
    load_rows,
    pairwise_roc_auc,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in load_rows(data_dir, "documents")
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_packed_documents(spark, data_dir, texts):
    packed_rows = queries.packed_documents(spark, data_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*plain.token_ids(text), 1], "<u4")
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert np.mean(plain.validate_sequence_lengths(packed_rows, 2048)) > 0.99 * 2048


def test_training_sequences_contain_all_document_tokens(spark, tiny_dir, tmp_path):
    chunks_by_doc = defaultdict(list)
    for _, ids, chunks in queries.training_sequences(
        spark, tiny_dir, str(tmp_path)
    ).collect():
        assert len(ids).bit_count() == 1 and not any(
            ids[sum(chunk.length for chunk in chunks) :]
        )
        for chunk in chunks:
            chunks_by_doc[chunk.doc_id].append(
                (chunk.start, ids[chunk.offset : chunk.offset + chunk.length])
            )
    expected = {
        row["doc_id"]: [*plain.token_ids(row["text"]), 1]
        for row in load_rows(tiny_dir, "documents")
    }
    assert {
        doc_id: [token_id for _, ids in sorted(doc_chunks) for token_id in ids]
        for doc_id, doc_chunks in chunks_by_doc.items()
    } == expected


def test_exact_neighbours(spark, data_dir):
    rows = load_rows(data_dir, "embeddings")
    result_df = queries.exact_neighbours(spark, data_dir)
    quantized = {
        row["vec_id"]: [math.floor(256 * value) for value in row["embedding"]]
        for row in rows
    }
    assert collect_sorted_rows(result_df) == plain.top_k(
        {vec_id: vector for vec_id, vector in quantized.items() if vec_id % 50 == 0},
        quantized,
        5,
    )
    assert_matches_sql(result_df, data_dir, queries_sql.EXACT_NEIGHBOURS_SQL)


def test_quality_scores(spark, data_dir, texts):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(texts) and scores.score.between(0, 1).all()
    assert (
        scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    test_set = scores[scores.held_out].merge(load(data_dir, "labels"))
    assert (
        pairwise_roc_auc(test_set.quality, test_set.score) >= 0.98
        and (test_set.predicted == test_set.quality).mean() >= 0.95
    )


def test_simhash_components(spark, data_dir, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in plain.hamming_components(fingerprints, 2).items()
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, data_dir)) == sorted(
        expected
    )


def test_approximate_neighbours(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in load_rows(data_dir, "embeddings")
    }
    expected = plain.top_k(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0},
        vectors,
        20,
    )
    actual = collect_sorted_rows(queries.approximate_neighbours(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == plain.inner_product(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_chat_digests(spark, data_dir):
    rows = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in load_rows(data_dir, "conversations")
    ]
    digests_df = queries.chat_digests(
        aggregate_turns(read_table(spark, data_dir, "conversations"))
    )
    assert [row[:5] for row in collect_sorted_rows(digests_df)] == plain.chat_digests(
        rows
    )
    assert_matches_sql(digests_df, data_dir, queries_sql.CONVERSATION_DIGESTS_SQL)


def test_personal_data(spark, data_dir, texts):
    rows = queries.personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = [
            "%s:%d:%d" % span for span in plain.pattern_spans(texts[row.doc_id])
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in plain.PII_PATTERNS
        ]
        assert row.base_sha256 == digest(
            ",".join(expected_spans)
        ) and row.spans.startswith(",".join(expected_spans))
    assert sum(bool(row.spans) and not sum(row[1:5]) for row in rows) <= 0.002 * len(
        rows
    )


def test_document_licenses(spark, data_dir, texts):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    normalized_lines = {
        doc_id: [" ".join(line.lower().split()) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: [
            license_id
            for notice, license_id in notices.items()
            if notice.lower() in normalized_lines[doc_id]
        ]
        for doc_id in texts
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.document_licenses(spark, data_dir), "doc_id", "licenses"
            )
        )
        == expected
    )
    assert any(expected.values())


def test_source_mix(spark, data_dir, texts):
    mix = (
        queries.source_mix(spark, data_dir)
        .toPandas()
        .merge(load(data_dir, "documents"))
    )
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(plain.words(text)) for doc_id, text in texts.items()
    }
    by_source = mix.groupby("source")
    sizes = by_source["size"].sum().to_numpy()
    weights = np.resize([5, 2, 1], len(sizes))
    low = 0
    high = 2.0 * sizes.sum()
    for _ in range(100):
        mid = (low + high) / 2
        targets = np.minimum(weights * mid, 2 * sizes)
        low, high = (mid, high) if targets.sum() < 1.5 * sizes.sum() else (low, mid)
    np.testing.assert_allclose(by_source.target.first(), targets)
    assert (abs(by_source.taken.sum() - targets) < by_source["size"].max()).all() and (
        mix.taken <= 2 * mix["size"]
    ).all()

    content_hashes = map(plain.spark_hash, mix.source, mix.text)
    mix["draw"] = [
        plain.spark_hash("42", doc_id, content_hash)
        for doc_id, content_hash in zip(mix.doc_id, content_hashes)
    ]
    for (source, source_rows), sampling_rate in zip(
        mix.sort_values(["size", "draw"]).groupby("source"), targets / sizes
    ):
        offset = plain.spark_hash("42", source) % 2**64 / 2**64
        prefix_sums = list(
            accumulate([sampling_rate] * len(source_rows), initial=offset)
        )
        assert source_rows.copies.tolist() == np.diff(np.floor(prefix_sums)).tolist()


def test_shuffled_shards(spark, data_dir, texts):
    result_df = queries.shuffled_shards(spark, data_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(expected)
    assert collect_sorted_rows(result_df, "shard", "slot") == [
        divmod(position, len(texts) // 40) for position in range(len(texts))
    ]

    buckets, expected_order = defaultdict(list), []
    for row_hash, doc_id in sorted(
        (plain.spark_hash("42", doc_id, text), doc_id) for doc_id, text in texts.items()
    ):
        buckets[row_hash % 40].append(doc_id)
    for bucket, doc_ids in sorted(buckets.items(), reverse=True):
        rng, positions = np.random.default_rng([42, bucket]), list(range(len(doc_ids)))
        for i in range(len(doc_ids) - 1, 0, -1):
            j = rng.integers(i + 1)
            positions[i], positions[j] = positions[j], positions[i]
        expected_order += [doc_id for _, doc_id in sorted(zip(positions, doc_ids))]
    assert [
        doc_id
        for _, _, doc_id in collect_sorted_rows(result_df, "shard", "slot", "doc_id")
    ] == expected_order


def test_embedding_components(spark, data_dir, tmp_path):
    # The sample has no near-duplicate vectors, so add three synthetic copies of each with increasing perturbation.
    perturbed_sql = """SELECT vec_id + step * 1000000 AS vec_id, if(vec_id % 9 = step, -1, label) AS label,
        list_transform(embedding, lambda x, i: (x + step * 0.008 * (vec_id % 6) * sin(i * vec_id))::FLOAT) AS embedding
        FROM embeddings, range(4) AS steps(step)"""
    derived_dir = derive_data_dir(data_dir, tmp_path, embeddings=perturbed_sql)
    embeddings = load(derived_dir, "embeddings")
    expected = plain.cosine_groups(
        embeddings.vec_id.tolist(),
        np.stack(embeddings.embedding),
        embeddings.label.to_numpy(),
    )
    result_df = queries.embedding_components(spark, derived_dir)
    assert_matches_sql(result_df, derived_dir, queries_sql.EMBEDDING_COMPONENTS_SQL)
    assert collect_sorted_rows(result_df) == expected and {
        num_edges for _, num_edges, _, _ in expected
    } == {0, 1, 2, 3}


def test_benchmark_like_sample(spark, data_dir, texts):
    expected = plain.importance_resample(
        list(texts.items()), load(data_dir, "benchmark").text
    )
    assert collect_sorted_rows(
        queries.benchmark_like_sample(spark, data_dir)
    ) == sorted(expected)


def test_benchmark_matches(spark, data_dir, texts):
    items = [(row["item_id"], row["text"]) for row in load_rows(data_dir, "benchmark")]
    result_df = queries.benchmark_matches(spark, data_dir)
    assert collect_sorted_rows(result_df) == sorted(
        plain.bm25_ranking(list(texts.items()), items)
    )
    assert_matches_sql(result_df, data_dir, queries_sql.BENCHMARK_MATCHES_SQL)
