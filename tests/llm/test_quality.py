"""Tests for the quality classifier. Low-quality examples are deliberately corrupted copies of synthetic prose."""

from collections import Counter

import numpy as np
import pytest

from fitwright.llm.quality import (
    SubwordClassifier,
    SubwordTrainingSettings,
    fit_sgd,
    fit_subword_classifier,
    hashed_features,
    filter_by_quality,
    score_quality,
)
from fitwright.llm.samples import bounded_sample
from tests.llm import plain
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import collect_sorted_rows, evaluate_expression

FAST_TRAINING = SubwordTrainingSettings(bucket_bits=14, steps=3000)


def example(key: int) -> tuple[str, int]:
    """Return a (text, label) pair: 0 for pipe-delimited words, 1 for prose and 2 for repeated words."""
    text = generate_text(key, 40)
    return [
        text.replace(" ", " | "),
        text,
        " ".join(f"{word} " * 10 for word in text.split()[:4]),
    ][key % 3], key % 3


@pytest.fixture(scope="module")
def model() -> SubwordClassifier:
    return fit_sgd(*zip(*map(example, range(150))), 3, FAST_TRAINING)


def test_features_include_unigrams_bigrams_and_char_ngrams():
    texts = ["a née\tword  word", "", " \n", "🙂x"]
    feature_counts = Counter(
        text_idx
        for text_indices, _ in hashed_features(texts, 20)
        for text_idx in text_indices
    )
    for text_idx, words in enumerate(map(plain.words, texts)):
        num_char_ngrams = sum(
            max(len(word) + 3 - size, 0) for word in words for size in (3, 4, 5)
        )
        assert (
            feature_counts[text_idx]
            == len(words) + max(len(words) - 1, 0) + num_char_ngrams
        )


def test_classifies_unseen_texts(spark, table, model):
    texts, labels = zip(*map(example, range(1000, 1150)))
    probabilities = np.array(
        evaluate_expression(
            table([(text,) for text in texts], "text string"),
            model.probabilities(spark),
        )
    )
    assert (probabilities.argmax(axis=1) == labels).mean() >= 0.97


def test_score_is_softmax_of_mean_embedding(odd_docs, model, both_sizes):
    scored_df = score_quality(odd_docs, model)
    assert scored_df.columns == [
        *odd_docs.columns,
        "score",
    ] and scored_df.count() == len(EDGE_CASE_ROWS)
    for text, score in collect_sorted_rows(scored_df, "text", "score"):
        buckets = np.concatenate(
            [
                buckets
                for _, buckets in hashed_features(
                    [text or ""], FAST_TRAINING.bucket_bits
                )
            ]
        )
        mean_embedding = model.embeddings[buckets].sum(axis=0, dtype=float) / max(
            len(buckets), 1
        )
        exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_detects_low_quality_text_after_long_clean_prefix(table, model):
    clean_prefix = generate_text(1, 3000)
    corrupted_suffix = generate_text(2, 30_000).replace(" ", " | ")
    docs_df = table(
        [(1, clean_prefix, 0.0), (2, clean_prefix + corrupted_suffix, 1.0)],
        "doc_id int, text string, score double",
    )
    assert collect_sorted_rows(
        filter_by_quality(docs_df, model, 0.3), "doc_id", "score"
    ) == [(1, 0.0)]


def test_model_is_unaffected_by_invalid_labels_and_partitioning(spark, table, tmp_path):
    docs = [(doc_id, example(doc_id)[0]) for doc_id in range(40)]
    labels = [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(30)]
    dirty_labels = [*labels, labels[0], (None, 1), (31, None), (32, 7), (99, 0)]

    def fit(doc_rows: list, label_rows: list, num_partitions: int) -> SubwordClassifier:
        docs_df = table(doc_rows, "doc_id long, text string").repartition(
            num_partitions
        )
        return fit_subword_classifier(
            docs_df,
            table(label_rows, "doc_id long, good int"),
            "good",
            training=FAST_TRAINING,
        )

    fit(docs, labels, 1).save(spark, str(tmp_path / "model.npz"))
    reloaded = SubwordClassifier.load(spark, str(tmp_path / "model.npz"))
    np.testing.assert_equal(
        vars(fit([*docs[::-1], docs[3], (None, "x")], dirty_labels, 3)), vars(reloaded)
    )


def test_empty_training_set_gives_uniform_probabilities(table, odd_docs, no_docs):
    model = fit_subword_classifier(
        no_docs,
        table([(1, 1)], "doc_id long, good int"),
        "good",
        training=FAST_TRAINING,
    )
    assert set(collect_sorted_rows(score_quality(odd_docs, model), "score")) == {(0.5,)}
    assert filter_by_quality(no_docs, model, 0.3).collect() == []


def test_bounded_sample_respects_row_and_size_limits_without_truncation(table):
    texts_df = table(
        [(key, "é" * (1000 if key % 10 == 0 else 10)) for key in range(200)],
        "key long, text string",
    )
    assert (
        len(bounded_sample(texts_df, texts_df.select("key"), 25, 10**6, seed=1)) == 25
    )
    assert [
        row.text
        for row in bounded_sample(texts_df, texts_df.select("key"), 100, 410, seed=1)
    ] == ["é" * 10] * 20


def test_training_and_scores_match_reference_sgd(table):
    texts = ["a née\tword  word", "x | y | x", ""]
    labels = [1, 0, 1]
    training = SubwordTrainingSettings(bucket_bits=8, dimensions=4, steps=9)
    rng = np.random.default_rng(42)
    embeddings, weights, bias = (
        np.zeros((256, 4)),
        rng.standard_normal((4, 2), np.float32) * 1.0,
        np.log([2.0, 3.0]),
    )

    def forward(text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        buckets = plain.subword_buckets(text, 8)
        mean_embedding = sum(
            (embeddings[bucket] / len(buckets) for bucket in buckets), np.zeros(4)
        )
        return (
            buckets,
            mean_embedding,
            np.exp(mean_embedding @ weights + bias)
            / np.exp(mean_embedding @ weights + bias).sum(),
        )

    for step, text_idx in enumerate(
        np.concatenate([rng.permutation(3) for _ in range(3)])
    ):
        buckets, mean_embedding, probabilities = forward(texts[text_idx])
        delta = (
            training.learning_rate
            * (1 - step / 9)
            * (np.eye(2)[labels[text_idx]] - probabilities)
        )
        for bucket in buckets:
            embeddings[bucket] += weights @ delta / len(buckets)
        weights, bias = weights + np.outer(mean_embedding, delta), bias + delta / 4
    eval_texts = [*texts, generate_text(1, 30), "🙂"]
    scored_df = score_quality(
        table(enumerate(eval_texts), "id int, text string"),
        fit_sgd(texts, labels, 2, training),
    )
    assert [row[2] for row in collect_sorted_rows(scored_df)] == pytest.approx(
        [forward(text)[2][1] for text in eval_texts], abs=1e-5
    )
