import os
import re

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from fitwright.plans import reviews
from tests import plain_text
from tests.support import accuracy, load_rows, collect_sorted_rows


def bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], reviews.DEFAULT_SUBWORD_MODEL)


@pytest.fixture(scope="module")
def corpus(data_dir) -> list[dict]:
    return sorted(
        load_rows(data_dir, "reviews"), key=lambda review: review["review_id"]
    )


@pytest.fixture(scope="module")
def processor() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=bpe_path())


def test_cleaning_matches_reference(spark, data_dir, corpus):
    expected = [
        (
            row["review_id"],
            plain_text.clean(row["headline"]),
            plain_text.clean(row["body"]),
        )
        for row in corpus
    ]
    assert collect_sorted_rows(reviews.clean_corpus(spark, data_dir)) == expected


def test_normalization_matches_reference(spark, data_dir, corpus):
    texts = {row["review_id"]: plain_text.normalize(row["body"]) for row in corpus}
    assert collect_sorted_rows(reviews.normalize_corpus(spark, data_dir)) == [
        (review_id, text, text and text.lower()) for review_id, text in texts.items()
    ]


def test_tokenization_matches_reference(spark, data_dir, corpus):
    tokens_by_id = {row["review_id"]: plain_text.tokens(row["body"]) for row in corpus}
    assert collect_sorted_rows(reviews.basic_tokenize(spark, data_dir)) == [
        (review_id, tokens, len(tokens)) for review_id, tokens in tokens_by_id.items()
    ]


def test_wordpiece_encoding_matches_reference(spark, data_dir, corpus):
    lines = [
        line
        for line in load_rows(data_dir, "lexicon_lines")
        if line["file_name"] == "vocab.txt"
    ]
    vocab = {
        line["line_text"].strip(): i
        for i, line in enumerate(sorted(lines, key=lambda line: line["line_no"]))
    }
    for review, row in zip(
        corpus,
        collect_sorted_rows(reviews.wordpiece_encode(spark, data_dir)),
        strict=True,
    ):
        pieces = [
            piece
            for word in plain_text.tokens(review["body"])
            for piece in plain_text.word_pieces(word, vocab)
        ]
        assert row == (
            review["review_id"],
            pieces,
            [vocab[piece] for piece in pieces],
            pieces.count("[UNK]"),
        )


def test_subword_encoding_matches_sentencepiece_on_full_texts(
    spark, data_dir, corpus, processor
):
    texts = {
        row["review_id"]: plain_text.normalize(row["body"] or "") for row in corpus
    }
    expected = [
        (review_id, processor.encode(text, out_type=str), processor.encode(text))
        for review_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(reviews.subword_model_encode(spark, data_dir)) == expected
    )


def test_sampled_encoding_reconstructs_text_and_samples_from_nbest_segmentations(
    spark, data_dir, corpus
):
    [model_proto] = [
        row["content"]
        for row in load_rows(data_dir, "model_files")
        if row["file_name"] == "unigram.model"
    ]
    unigram = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    outcomes = []
    for review, (_, pieces, ids) in zip(
        corpus,
        collect_sorted_rows(reviews.subword_sampled_encode(spark, data_dir)),
        strict=True,
    ):
        text = plain_text.normalize(review["body"] or "")
        assert "".join(pieces) == "".join(
            f"\u2581{word}" for word in text.split(" ") if word
        )
        assert ids == unigram.piece_to_id(pieces) and (0, 0) not in zip(ids, ids[1:])
        assert not any(re.search(r"\d,$", piece) for piece in pieces)
        # SentencePiece's n-best search is exact only for short texts, and splitting off a comma changes the score.
        if 0 < len(ids) < 100 and not re.search(r"\d,", text):
            scores = np.array(
                [
                    sum(unigram.get_score(candidate))
                    for candidate in unigram.nbest_encode_as_ids(text, 64)
                ]
            )
            score = sum(unigram.get_score(ids))
            weights = np.exp(0.1 * (scores - scores.max()))
            assert score in scores
            outcomes.append(
                (
                    score == scores.max(),
                    weights[scores == scores.max()].sum() / weights.sum(),
                )
            )
    is_best, best_probs = np.array(outcomes).T
    assert len(is_best) > 400 and abs(is_best.sum() - best_probs.sum()) < 5 * np.sqrt(
        (best_probs * (1 - best_probs)).sum()
    )


def test_sampled_encoding_requires_unigram_model(spark, tiny_dir):
    with pytest.raises(ValueError, match="needs a unigram model"):
        reviews.subword_sampled_encode(spark, tiny_dir, bpe_path())
