from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.bit_slices import find_component_roots
from fitwright.llm.components import connected_components
from fitwright.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    hamming_edges,
    near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.conftest import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)
from tests.support import collect_sorted_rows


def generate_similar_fingerprints(seed: int, count: int, bits: int = 64) -> list[int]:
    """Generate distinct fingerprints by repeatedly flipping a few of the highest ``bits`` bits of an earlier one."""
    rng = Random(seed)
    hashes = [rng.getrandbits(64) for _ in range(3)]
    while len(hashes) < count:
        flip_mask = sum(
            1 << 63 - bit for bit in rng.sample(range(bits), rng.randint(1, 5))
        )
        hashes = list(dict.fromkeys([*hashes, rng.choice(hashes) ^ flip_mask]))
    return hashes


@settings(deadline=None)
@given(
    st.lists(st.text("aAÉß \n\x0b\x1c\xa0\0", max_size=30), max_size=5),
    st.integers(1, 4),
)
def test_fingerprints_match_reference_simhash(texts, shingle_size):
    actual = (
        fingerprints([text.encode() for text in texts], shingle_size)
        .view(np.uint64)
        .tolist()
    )
    assert actual == [plain.simhash(text, shingle_size) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_popcount(radius):
    hashes = generate_similar_fingerprints(radius, 400)
    bounds = [0, 1, 64, 128, 131, 400]
    expected = {}
    for start, end in zip(bounds, bounds[1:]):
        expected |= plain.hamming_components(
            dict(enumerate(hashes[start:end], start)), radius
        )
    assert (
        dict(
            enumerate(
                find_component_roots(
                    np.array(hashes, np.uint64), np.array(bounds), radius
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_bucket", [4096, 16])
def test_splitting_oversized_buckets_preserves_connectivity(table, max_bucket):
    hashes = dict(enumerate(generate_similar_fingerprints(1, 500, bits=20)))
    nodes_df = table(
        [(node, value - (value >> 63 << 64)) for node, value in hashes.items()],
        "node long, fingerprint long",
    )
    edges = collect_sorted_rows(hamming_edges(nodes_df, 2, max_bucket))
    assert plain.components(hashes, edges) == plain.hamming_components(hashes, 2)


def test_connected_components_handles_long_path_star_and_cycles(table, both_sizes):
    path = Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 250)),
        (400, 400),
        (501, 500),
        (500, 501),
    ]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_rows(connected_components(table(edges, "a long, b long")))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_handles_edge_cases(odd_docs, both_sizes):
    groups = [
        (doc_id, fingerprint % 2**64, root)
        for doc_id, fingerprint, root in near_duplicate_groups(odd_docs).collect()
    ]
    roots = [1, 1, 1, 3, 3, None, 4, 4, 4, 4, -7, 8]
    expected = [
        (doc_id, plain.simhash(text), root)
        for (doc_id, text, _), root in zip(EDGE_CASE_ROWS, roots)
    ]
    assert sorted(groups, key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = [
        (*EDGE_CASE_ROWS[idx], *CONFLICTING_COLUMN_NAMES[:-1], None)
        for idx in (0, 3, 4, 5, 7, 10, 11)
    ]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_deduplicates_large_group_of_exact_and_near_duplicates(table, as_if_large):
    base_text = generate_text(0, 400)
    texts = {
        doc_id: [base_text, f"{base_text} {doc_id}", generate_text(doc_id, 30)][
            doc_id % 3
        ]
        for doc_id in range(10, 250)
    }
    expected = plain.hamming_components(
        {doc_id: plain.simhash(text) for doc_id, text in texts.items()}, 2
    )
    docs_df = table(
        [(doc_id, text, "web") for doc_id, text in texts.items()], DOCUMENTS_SCHEMA
    )
    assert (
        dict(
            collect_sorted_rows(
                near_duplicate_groups(docs_df), "doc_id", "component_id"
            )
        )
        == expected
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id") == [
        (root,) for root in sorted(set(expected.values()))
    ]
    assert len(set(expected.values())) < 100


def test_empty_input_returns_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
