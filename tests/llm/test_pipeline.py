"""Tests for the pipeline from documents to packed tokens. Each stage is validated against the previous stage's output."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from fitwright.llm import queries
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import load


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory) -> list[pd.DataFrame]:
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return [
        load(data_dir, "documents"),
        *(pd.read_parquet(output_dir / name) for name, _ in corpus_pipeline.STAGES),
    ]


def test_intermediate_stages_preserve_document_schema(stages):
    assert all(stage.dtypes.equals(stages[0].dtypes) for stage in stages[1:-1])


def test_quality_filter_drops_only_low_quality_documents(stages, data_dir):
    labels = load(data_dir, "labels")
    retention_rate = labels.doc_id.isin(stages[1].doc_id).groupby(labels.quality).mean()
    assert retention_rate[0] <= 0.05 and retention_rate[1] >= 0.99


def test_deduplication_keeps_min_doc_id_per_group(stages):
    roots = plain.hamming_components(
        dict(zip(stages[1].doc_id, map(plain.simhash, stages[1].text))), 2
    )
    assert sorted(stages[2].doc_id) == sorted(set(roots.values())) != sorted(roots)


def test_redaction_removes_pii_and_preserves_other_texts(stages):
    joined = stages[2].merge(
        stages[3], on="doc_id", suffixes=("_before", ""), validate="1:1"
    )
    had_pii = joined.text_before.map(plain.pattern_spans).map(bool)
    assert (
        len(joined) == len(stages[2])
        and had_pii.any()
        and not joined.text.map(plain.pattern_spans).map(bool).any()
    )
    assert (joined.text == joined.text_before)[~had_pii].mean() >= 0.998 and (
        joined.n_chars == joined.text.str.len()
    ).all()


def test_mixing_upsamples_whole_rows_to_budget(stages):
    words_before, words_after = (
        sum(len(plain.words(text)) for text in stage.text) for stage in stages[3:5]
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.02)
        and stages[4].doc_id.value_counts().max() == 2
    )
    assert len(stages[4].merge(stages[3])) == len(stages[4])


def test_packing_preserves_all_tokens_of_upsampled_rows(stages):
    tokenized_docs = [
        (row.doc_id, np.array([*plain.token_ids(row.text), 1], "<u4"))
        for row in stages[4].itertuples()
    ]
    expected = [
        (doc_id, start, ids[start : start + 2048].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(zip(stages[5].doc_id, stages[5].start, stages[5].ids)) == Counter(
        expected
    )
    assert (
        np.mean(plain.validate_sequence_lengths(stages[5].itertuples(), 2048))
        > 0.99 * 2048
    )


def count_edge_case_rows_after(stage, docs_df, data_dir: str) -> Counter:
    """Run a stage, assert that the extra columns are unchanged, and count each edge-case row in the output."""
    result_df = stage(docs_df.sparkSession, docs_df, data_dir)
    rows = result_df.collect()
    assert result_df.columns == docs_df.columns and {row[3:] for row in rows} == {
        docs_df.first()[3:]
    }
    return Counter(row[:3] for row in rows)


def test_quality_filter_applies_threshold_to_edge_cases(
    odd_docs, tiny_dir, monkeypatch
):
    model = queries.fit_quality(odd_docs, tiny_dir)
    monkeypatch.setattr(queries, "fit_quality", lambda *_: model)

    def compute_score(text: str | None) -> float:
        buckets = plain.subword_buckets(text, 18)
        mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        return exp_logits[1] / exp_logits.sum()

    expected = Counter(
        row
        for row in EDGE_CASE_ROWS
        if compute_score(row[1]) >= queries.QUALITY_THRESHOLD
    )
    assert (
        count_edge_case_rows_after(corpus_pipeline.filter_quality, odd_docs, tiny_dir)
        == expected
    )


def test_deduplication_keeps_one_duplicate_and_one_blank_text(odd_docs, tiny_dir):
    expected = Counter(EDGE_CASE_ROWS[idx] for idx in (0, 3, 4, 5, 7, 10, 11))
    assert (
        count_edge_case_rows_after(
            corpus_pipeline.remove_near_duplicates, odd_docs, tiny_dir
        )
        == expected
    )


def test_redaction_preserves_edge_cases_without_pii(odd_docs, tiny_dir):
    assert count_edge_case_rows_after(
        corpus_pipeline.redact_personal_data, odd_docs, tiny_dir
    ) == Counter(EDGE_CASE_ROWS)


def test_mixing_doubles_small_sources_and_drops_source_without_words(
    odd_docs, tiny_dir
):
    output_counts = count_edge_case_rows_after(
        corpus_pipeline.mix_to_weights, odd_docs, tiny_dir
    )
    for row, input_count in Counter(EDGE_CASE_ROWS).items():
        assert output_counts[row] / input_count in {"books": (1, 2), "Web": (0,)}.get(
            row[2], (2,)
        )


def test_packing_preserves_all_tokens_of_edge_cases(spark, odd_docs, tiny_dir):
    chunks = corpus_pipeline.pack_sequences(spark, odd_docs, tiny_dir).collect()
    tokenized_docs = [
        (doc_id, np.array([*plain.token_ids(text), 1], "<u4"))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, ids[start : start + 2048].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(
        (chunk.doc_id, chunk.start, bytes(chunk.ids)) for chunk in chunks
    ) == Counter(expected)
    plain.validate_sequence_lengths(chunks, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tiny_dir, no_docs, name, stage):
    assert stage(spark, no_docs, tiny_dir).collect() == []
