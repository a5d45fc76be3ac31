"""Tests for PII detection and redaction. All names, addresses, card numbers and phone numbers are fictitious."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.pii import (
    SPANS_SCHEMA,
    PiiTagger,
    PiiTrainingSettings,
    find_pii,
    fit_on_examples,
    fit_pii_tagger,
    redact,
    redact_pii,
)
from fitwright.llm.pii_patterns import Span, pattern_spans
from fitwright.llm.pii_supervision import generate_synthetic_examples
from fitwright.llm.skip_chain import SkipChain, TokenGraph
from tests.llm import plain
from tests.llm.conftest import generate_text
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"a@@..  -+()_é\n019",
    "256",
    "0255",
    "a.b",
    "1.2",
    "4111111111111111",
    "+1 555",
    "555-0199",
]


@pytest.fixture(scope="module")
def tagger() -> PiiTagger:
    return fit_on_examples(
        list(generate_synthetic_examples([generate_text(0, 5000)], 3000, seed=1))
    )


def tag_and_redact(tagger: PiiTagger, text: str) -> str:
    return redact(text, tagger.tag([text])[0])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_matching_agrees_with_reference_patterns(text):
    assert pattern_spans(text) == plain.pattern_spans(text)


def test_long_character_runs_do_not_cause_excessive_backtracking():
    text = "a" * 10**6 + "@ " + "0" * 10**5 + ".0.0.1 x@example.org"
    assert [span.kind for span in pattern_spans(text)] == ["email", "ip"]


@pytest.mark.parametrize(
    ("skips", "tolerance"),
    [([[1], [3]], 1e-3), ([[0, 1], [3, 4]], 0.02)],
    ids=["tree", "loop"],
)
def test_belief_propagation_approximates_exact_marginals(skips, tolerance):
    rng = np.random.default_rng(0)
    edges = [np.array([[0, 1, 3], [1, 2, 4]]), np.array(skips)]
    crf = SkipChain(rng.standard_normal((3, 5)), 0.7 * rng.standard_normal((2, 3, 3)))
    unary = np.zeros((3, 5))
    pairwise = np.zeros((2, 3, 3))
    for labels in map(np.array, product(range(3), repeat=5)):
        coupling_indices = [
            (edge_type, labels[left], labels[right])
            for edge_type, endpoints in enumerate(edges)
            for left, right in endpoints.T
        ]
        potential = np.exp(
            crf.weights[labels, range(5)].sum()
            + sum(crf.couplings[index] for index in coupling_indices)
        )
        unary[labels, range(5)] += potential
        np.add.at(pairwise, tuple(zip(*coupling_indices)), potential)
    marginals = crf.marginals(
        TokenGraph(np.ones((3, 5), bool), np.arange(5)[None], np.ones((1, 5)), edges)
    )
    for estimate, exact in zip(marginals, (unary, pairwise)):
        np.testing.assert_allclose(estimate, exact / unary[:, 0].sum(), atol=tolerance)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "🙂 Quill spoke. We met Dr. Ada Quill in Paris.",
            "🙂 [NAME] spoke. We met Dr. [NAME] in Paris.",
        ),
        (
            "Dear Émile,\nsee the note for ÉMILE.",
            "Dear [NAME],\nsee the note for [NAME].",
        ),
        (
            "write to ada.quill@example.org and Ada Quill will answer",
            "write to [EMAIL] and [NAME] will answer",
        ),
        ("see info@example.org. Info is there.", "see [EMAIL]. Info is there."),
        (
            "use 4111111111111111, the one with 1111, not 2222",
            "use [CARD], the one with [NUMBER], not 2222",
        ),
        ("on +1 (212) 555-0142 or just 555-0142", "on [PHONE] or just [NUMBER]"),
        ("at +1 (212) 555-0142 4111111111111111 now", "at +[NUMBER] now"),
        ("from 10.0.0.1@example.org and 10.0.0.256", "from [EMAIL] and 10.0.0.256"),
    ],
)
def test_labels_are_consistent_across_a_document(tagger, text, expected):
    assert tag_and_redact(tagger, text) == expected


def test_skip_edges_propagate_name_labels_over_long_distances(tagger):
    text = "Signed by Ada Quill. " + f"{generate_text(1, 500)}. Quill agreed. " * 100
    assert tag_and_redact(tagger, text).count("[NAME]") == 101
    linear_chain_tagger = replace(
        tagger,
        field=replace(tagger.field, couplings=tagger.field.couplings * [[[1]], [[0]]]),
    )
    assert tag_and_redact(linear_chain_tagger, text).count("[NAME]") == 1


@pytest.mark.parametrize(
    "text",
    [
        "Quill spoke. The Quill Society met in New York in 1984.",
        "Der Der Der " * 500,
        "SALE!! 555-0142 " * 300,
    ],
)
def test_text_without_pii_cues_is_not_tagged(tagger, text):
    assert tagger.tag(["we met Dr. Quill and Dr.", text, "tel: 555-0142"])[1] == []


def test_generic_greetings_are_not_redacted(tagger):
    non_pii_texts = [
        "Hello World is a program. World peace matters.",
        "Dear Sir or Madam,",
        "Hi Team, ask Customer Care.",
    ]
    assert [tag_and_redact(tagger, text) for text in non_pii_texts] == non_pii_texts
    assert (
        tag_and_redact(tagger, "Hello World, and dear Quillon Marsh, welcome")
        == "Hello World, and dear [NAME], welcome"
    )


def test_held_out_passages_are_tagged_accurately(tagger):
    texts, true_spans = zip(
        *generate_synthetic_examples([generate_text(2, 5000)], 600, seed=2)
    )
    tagged_positions = [
        {
            (text_idx, pos)
            for text_idx, spans in enumerate(spans_per_text)
            for _, start, end in spans
            for pos in range(start, end)
        }
        for spans_per_text in (tagger.tag(texts), true_spans, map(pattern_spans, texts))
    ]
    predicted = tagged_positions[0] - tagged_positions[2]
    expected = tagged_positions[1] - tagged_positions[2]
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_tagger_learns_from_provided_annotations(spark, table, tmp_path):
    texts = [
        f"{generate_text(doc_id, 5)} Dr. Quill and dear Marlow {generate_text(-doc_id, 5)}"
        for doc_id in range(60)
    ]
    spans = [
        (doc_id, [Span("name", text.index("Quill"), text.index("Quill") + 5)])
        for doc_id, text in enumerate(texts)
    ]
    docs_df = table(enumerate(texts), "doc_id long, text string")
    annotations_df = table(spans, f"doc_id long, spans {SPANS_SCHEMA}")
    fit_pii_tagger(docs_df, annotations_df).save(spark, str(tmp_path / "tagger.json"))
    reloaded = PiiTagger.load(spark, str(tmp_path / "tagger.json"))
    assert (
        tag_and_redact(reloaded, "so Dr. Vane and dear Holt left")
        == "so Dr. [NAME] and dear Holt left"
    )


def test_preserves_edge_case_rows(odd_docs, both_sizes):
    tagger = fit_pii_tagger(
        odd_docs, training=PiiTrainingSettings(examples=600, steps=60)
    )
    docs_df = odd_docs.replace(" \t\n", "x@example.org", "text")
    assert collect_sorted_rows(redact_pii(docs_df, tagger)) == collect_sorted_rows(
        docs_df.replace("x@example.org", "[EMAIL]", "text")
    )
    spans = collect_sorted_rows(find_pii(docs_df, tagger), "spans")
    assert spans == [([],)] * (len(spans) - 1) + [([("email", 0, 13)],)]


def test_fit_on_empty_input_returns_usable_model(no_docs):
    tagger = fit_pii_tagger(no_docs)
    assert tag_and_redact(tagger, "ask Mrs. Vane") == "ask Mrs. [NAME]"
    assert (
        find_pii(no_docs, tagger).collect()
        == redact_pii(no_docs, tagger).collect()
        == []
    )
