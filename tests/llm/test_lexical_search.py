import pickle
import subprocess
import sys
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.inverted_index import Segment, build_index, remove_documents
from fitwright.llm.lexical_search import Bm25, ranked_search
from fitwright.llm.posting_lists import (
    PostingList,
    TopKCollector,
    build_hybrid_iterators,
)
from fitwright.storage import checkpoint
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import get_physical_plan, collect_sorted_rows
from tests.test_shipping import UNPICKLE_WITHOUT_PACKAGE_SCRIPT

TEXTS = "doc_id long, text string"
QUERIES = "query_id long, text string"


def random_posting_lists(
    rng: np.random.Generator, num_docs: int, num_lists: int, max_score: int
) -> list[PostingList]:
    sizes = np.ceil(num_docs ** rng.uniform(0, 1, num_lists)).astype(int)
    doc_lists = [np.sort(rng.choice(num_docs, size, replace=False)) for size in sizes]
    return [
        PostingList.of(docs, rng.integers(0, max_score + 1, len(docs)))
        for docs in doc_lists
    ]


@settings(max_examples=80, deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 12),
    st.sampled_from([1, 3, 10**9]),
    st.integers(1, 30),
)
def test_hybrid_evaluation_matches_exhaustive_scoring(
    num_docs, num_lists, max_score, k
):
    rng = np.random.default_rng([num_docs, num_lists])
    collector = TopKCollector(k)
    total_scores = Counter()
    for doc_ids in rng.permutation(3 * num_docs).reshape(3, -1):
        posting_lists = random_posting_lists(rng, num_docs, num_lists, max_score)
        collector.search(posting_lists, doc_ids)
        for postings in posting_lists:
            total_scores.update(dict(zip(doc_ids[postings.documents], postings.scores)))
    assert (
        list(zip(-collector.scores, collector.ids))
        == sorted((-score, key) for key, score in total_scores.items() if score)[:k]
    )


def test_short_posting_lists_merge_into_one_iterator_with_tight_bound():
    short_lists = [
        PostingList.of(np.array([i, 50]), np.array([10, 4])) for i in range(3)
    ]
    long_list, merged_list = build_hybrid_iterators(
        [*short_lists, PostingList.of(np.arange(100), np.ones(100, int))], 100
    )
    assert (long_list.bound, merged_list.bound, merged_list.documents.tolist()) == (
        1,
        12,
        [0, 1, 2, 50],
    )


def test_search_skips_most_postings_in_long_lists(monkeypatch):
    rng = np.random.default_rng(0)
    probe_counts = []
    original_skip_to = PostingList.skip_to
    monkeypatch.setattr(
        PostingList,
        "skip_to",
        lambda self, targets: probe_counts.append(len(targets))
        or original_skip_to(self, targets),
    )
    long_lists = [
        PostingList.of(np.arange(50_000), rng.integers(1, 10, 50_000)) for _ in range(5)
    ]
    short_lists = [
        PostingList.of(np.arange(i, 50_000, 250), rng.integers(100, 1000, 200))
        for i in range(5)
    ]
    TopKCollector(10).search(long_lists + short_lists, np.arange(50_000))
    assert sum(probe_counts) < 0.02 * 5 * 50_000


def test_build_index_includes_all_terms_without_shuffle(odd_docs):
    index_df = build_index(odd_docs, segment_bytes=500)
    postings = Counter()
    for segment in (
        segment
        for batch in index_df.toArrow().to_batches()
        for segment in Segment.of_rows(batch)
    ):
        terms = np.repeat(segment.terms.to_pylist(), segment.sizes)
        postings.update(
            zip(segment.doc_ids[segment.documents], terms, segment.frequencies)
        )
    doc_term_freqs = [
        (key, Counter(plain.terms(text)))
        for key, text, _ in EDGE_CASE_ROWS
        if key is not None
    ]
    assert postings == Counter(
        (key, *entry)
        for key, term_freqs in doc_term_freqs
        for entry in term_freqs.items()
    )
    assert "Exchange" not in get_physical_plan(index_df)


def test_edge_case_ranking_matches_reference_implementation(odd_docs, both_sizes):
    docs = [row[:2] for row in EDGE_CASE_ROWS]
    results_df = ranked_search(
        checkpoint(build_index(odd_docs)), odd_docs, 4, key="doc_id"
    )
    assert Counter(collect_sorted_rows(results_df)) == Counter(
        plain.bm25_ranking(docs, docs, 4)
    )


def test_persisted_index_ranking_is_independent_of_segment_and_block_size(
    spark, table, tmp_path
):
    keys = Random(0).sample(range(900), 900)
    docs = [(key, "the " + generate_text(key if key % 3 else 0, 25)) for key in keys]
    queries = [(key, "The " + generate_text(key, 1 + key)) for key in range(12)]
    build_index(table(docs, TEXTS).repartition(3), segment_bytes=20_000).write.parquet(
        str(tmp_path / "index")
    )
    results_df = ranked_search(
        spark.read.parquet(str(tmp_path / "index")),
        table(queries, QUERIES),
        block_bytes=4000,
    )
    assert collect_sorted_rows(results_df) == plain.bm25_ranking(docs, queries)


def test_incrementally_updated_index_matches_full_rebuild(table, both_sizes):
    old_docs = [(key % 150, generate_text(key, 25)) for key in range(200)]
    new_docs = [(key, generate_text(key, 9)) for key in range(500, 540)]
    deleted_ids = [*range(60), 70, 70, 501, 9999, None]
    queries = [(key, generate_text(key, 6)) for key in range(55, 75)]
    index_df = build_index(table(old_docs, TEXTS), segment_bytes=2000).union(
        build_index(table(new_docs, TEXTS))
    )
    updated_index_df = checkpoint(
        remove_documents(
            checkpoint(index_df),
            table([(key, 1) for key in deleted_ids], "doc_id int, segment int"),
        )
    )
    docs = [(key, text) for key, text in old_docs + new_docs if key not in deleted_ids]
    assert collect_sorted_rows(
        ranked_search(updated_index_df, table(queries, QUERIES))
    ) == plain.bm25_ranking(docs, queries)
    indexed_terms = {
        term
        for (terms,) in updated_index_df.select("terms").collect()
        for term in terms
    }
    assert indexed_terms == {term for _, text in docs for term in plain.terms(text)}


def test_removing_no_documents_or_all_documents(odd_docs, no_docs):
    index_df = checkpoint(build_index(odd_docs))
    assert collect_sorted_rows(
        remove_documents(index_df, no_docs)
    ) == collect_sorted_rows(index_df)
    assert (
        collect_sorted_rows(remove_documents(index_df, odd_docs))
        == collect_sorted_rows(remove_documents(build_index(no_docs), odd_docs))
        == []
    )


def test_zero_idf_term_returns_no_results(spark, table):
    docs_df = spark.range(1200).selectExpr(
        "id AS doc_id", "if(id = 7, 'all rare', 'all') AS text"
    )
    results_df = ranked_search(
        checkpoint(build_index(docs_df)),
        table([(1, "all"), (2, "ALL, rare, rare")], QUERIES),
    )
    assert collect_sorted_rows(results_df, "query_id", "rank", "doc_id") == [(2, 1, 7)]


def test_empty_documents_or_queries_return_no_rows(odd_docs, no_docs, table):
    blank_df = table([(1, "?!"), (2, None)], TEXTS)
    for docs_df, queries_df in [
        (no_docs, odd_docs),
        (odd_docs, no_docs),
        (blank_df, odd_docs),
        (odd_docs, blank_df),
    ]:
        assert (
            collect_sorted_rows(
                ranked_search(
                    checkpoint(build_index(docs_df)), queries_df, key="doc_id"
                )
            )
            == []
        )


def test_broadcast_block_unpickles_without_package_installed(spark, table, monkeypatch):
    docs_df = table([(1, "a b")], TEXTS)
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    assert (
        ranked_search(checkpoint(build_index(docs_df)), docs_df, key="doc_id").count()
        == len(broadcast_values)
        == 1
    )
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=pickle.dumps(broadcast_values),
        check=True,
    )


def test_rejects_out_of_range_parameters(no_docs):
    with pytest.raises(ValueError, match="percent"):
        Bm25(b_percent=101)
    with pytest.raises(ValueError, match="at least 1"):
        ranked_search(build_index(no_docs), no_docs, 0)
