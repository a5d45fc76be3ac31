import io
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from fitwright.operators import corpus, embeddings, subwords
from tests.support import collect_sorted_rows


@pytest.fixture
def documents(table):
    return table(
        [(1, ["b", "a", "x", "b"]), (2, []), (3, None), (4, ["c", "a"])],
        "id int, words array<string>",
    )


@pytest.fixture
def vectors(table):
    return table(
        [("a", [1.0, -2.0]), ("b", [3.0, -1.0]), ("c", [0.5, -4.0])],
        "word string, vector array<double>",
    )


def test_word_ids_are_ordered_by_frequency_then_lexicographically(
    documents, both_sizes
):
    vocab_df = corpus.build_word_vocab(documents, "words", first_id=2, id_limit=5)
    assert collect_sorted_rows(vocab_df) == [("a", 2, 2), ("b", 3, 2), ("c", 4, 1)]


@pytest.mark.parametrize(
    ("unknown_id", "first"), [(None, [3, 2, 3]), (1, [3, 2, 1, 3])]
)
def test_oov_words_are_dropped_or_mapped_to_unknown_id(
    table, documents, both_sizes, unknown_id, first
):
    vocab_df = table([("a", 2), ("b", 3), ("c", 4)], "word string, word_id long")
    encoded_df = corpus.encode_sequences(
        documents, "words", vocab_df, "ids", unknown_id
    )
    assert collect_sorted_rows(encoded_df, "id", "ids") == [
        (1, first),
        (2, []),
        (3, None),
        (4, [4, 2]),
    ]


def test_strict_mapping_raises_on_missing_id(table, both_sizes):
    ids_df = table([(1, [7, 8]), (2, [9])], "id int, ids array<int>")
    mapping_df = table([(7, "a"), (8, "b")], "id int, token string")
    mapped_df = corpus.map_tokens(
        ids_df.where("id = 1"), "ids", mapping_df, "back", strict=True
    )
    assert collect_sorted_rows(mapped_df, "back") == [(["a", "b"],)]
    with pytest.raises(PySparkException, match="vocabulary lacks"):
        corpus.map_tokens(ids_df, "ids", mapping_df, "back", strict=True).collect()


def test_pooling_counts_duplicates_and_treats_oov_words_as_zeros(
    documents, vectors, both_sizes
):
    pooled_df = embeddings.pool_embeddings(
        documents, "words", vectors, 2, ["sum", "max", "flat"]
    )
    assert collect_sorted_rows(pooled_df.drop("words")) == [
        (1, 3, [7, -4], [3, 0], [3, -1, 1, -2, 0, 0, 3, -1]),
        (2, 0, [0, 0], [0, 0], []),
        (3, 0, [0, 0], [0, 0], []),
        (4, 2, [1.5, -6], [1, -2], [0.5, -4, 1, -2]),
    ]


def test_pooling_with_empty_embedding_table_returns_zeros(documents, vectors):
    pooled_df = embeddings.pool_embeddings(documents, "words", vectors.limit(0), 2)
    assert collect_sorted_rows(pooled_df, "matched", "sum_vector") == [(0, [0, 0])] * 4


def test_lookup_zero_fills_oov_words_and_rejects_dimension_mismatch(
    table, vectors, both_sizes
):
    words_df = table([("a",), ("A",)], "word string")
    embedded_df = embeddings.lookup_embeddings(words_df, "word", vectors, 2)
    assert collect_sorted_rows(embedded_df) == [
        ("A", [0, 0], False),
        ("a", [1, -2], True),
    ]
    with pytest.raises(Exception, match="not 3 wide"):
        embeddings.lookup_embeddings(words_df, "word", vectors, 3).collect()


def test_wordpiece_matches_greedily_and_maps_partial_matches_to_unk(table, both_sizes):
    vocab = ["[UNK]", "re", "rel", "##load", "##oad", "##ed", "##lax", "a", "##a", ""]
    vocab_df = table(
        [(token, i) for i, token in enumerate(vocab)], "token string, token_id int"
    )
    texts = [["reloaded", "reloads", "relax"], [], ["a" * 400], ["a" * 401]]
    encoded_df = subwords.tokenize_wordpiece(
        table(enumerate(texts), "id int, tokens array<string>"), "tokens", vocab_df
    )
    expected = [
        ["rel", "##oad", "##ed", "[UNK]", "[UNK]"],
        [],
        ["a", *["##a"] * 399],
        ["[UNK]"],
    ]
    assert collect_sorted_rows(encoded_df, "id", "pieces", "piece_ids") == [
        (i, pieces, [vocab.index(piece) for piece in pieces])
        for i, pieces in enumerate(expected)
    ]
    subwords.check_round_trip(encoded_df, vocab_df)
    with pytest.raises(ValueError, match="do not map back"):
        subwords.check_round_trip(
            encoded_df, vocab_df.withColumn("token_id", col("token_id") + 1)
        )


def test_wordpiece_raises_on_oov_word_when_vocab_has_no_unk_token(table):
    documents_df = table([(["b"],)], "tokens array<string>")
    vocab_df = table([("a", 0)], "token string, token_id int")
    with pytest.raises(PySparkException, match="vocabulary lacks"):
        subwords.tokenize_wordpiece(documents_df, "tokens", vocab_df).collect()


@pytest.fixture(scope="module")
def unigram_model() -> bytes:
    """Train a SentencePiece model on synthetic text, with pieces that combine a digit and a comma."""
    model_buffer = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["1, aba2, b2, ab2, 1 2 abab baba ab ba , b"] * 50),
        model_writer=model_buffer,
        vocab_size=30,
        hard_vocab_limit=False,
        user_defined_symbols=["2,", f"{subwords.WORD_START_MARKER}1,"],
        minloglevel=2,
    )
    return model_buffer.getvalue()


def test_sentencepiece_splits_comma_from_preceding_digit(table, unigram_model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=unigram_model)
    assert {"2,", f"{subwords.WORD_START_MARKER}1,"} <= set(
        processor.encode("1, b2,", out_type=str)
    )
    documents_df = table([(1, "1, b2,"), (2, None)], "id int, text string")
    (_, pieces, ids), null_text_row = collect_sorted_rows(
        subwords.tokenize_sentencepiece(documents_df, "text", unigram_model).drop(
            "text"
        )
    )
    assert (
        "".join(pieces).replace(subwords.WORD_START_MARKER, " ") == " 1, b2,"
        and pieces.count(",") == 2
    )
    assert ids == processor.piece_to_id(pieces) and null_text_row == (2, [], [])


def test_sampling_depends_on_seed_but_not_on_partitioning(spark, unigram_model):
    documents_df = spark.range(30).withColumn("text", lit("abab baba ababa"))

    def sample_pieces(df) -> list[tuple]:
        return collect_sorted_rows(
            subwords.tokenize_sentencepiece(df, "text", unigram_model, col("id")),
            "id",
            "pieces",
        )

    samples = sample_pieces(documents_df)
    assert samples == sample_pieces(documents_df.repartition(1))
    assert (
        len({tuple(pieces) for _, pieces in samples}) > 5
        and len({"".join(pieces) for _, pieces in samples}) == 1
    )


@given(
    st.lists(st.lists(st.integers(0, 5), max_size=3), max_size=6), st.integers(1, 64)
)
def test_n_best_combinations_match_brute_force(loss_increments, n_best):
    losses = [list(accumulate(increments, initial=0)) for increments in loss_increments]
    actual = subwords.find_n_best_combinations(losses, n_best)
    assert [loss for loss, _ in actual] == sorted(map(sum, product(*losses)))[:n_best]
    assert all(
        loss == sum(losses[word][option] for word, option in choices.items())
        for loss, choices in actual
    )
    assert len({frozenset(choices.items()) for _, choices in actual}) == len(actual)


def test_sample_frequencies_match_smoothed_n_best_scores_of_full_text(
    spark, unigram_model
):
    processor = sentencepiece.SentencePieceProcessor(model_proto=unigram_model)
    text = "abab baba ababa ab"
    documents_df = spark.range(4000).withColumn("text", lit(text))
    samples = collect_sorted_rows(
        subwords.tokenize_sentencepiece(documents_df, "text", unigram_model, col("id")),
        "piece_ids",
    )
    counts = Counter(round(sum(processor.get_score(ids)), 3) for (ids,) in samples)
    best_scores = np.round(
        [
            sum(processor.get_score(ids))
            for ids in processor.nbest_encode_as_ids(text, 64)
        ],
        3,
    )
    assert len(best_scores) == len({tuple(ids) for (ids,) in samples}) == 64 and set(
        counts
    ) == set(best_scores)
    for score, count in counts.items():
        expected = (
            4000
            * np.exp(0.1 * best_scores[best_scores == score]).sum()
            / np.exp(0.1 * best_scores).sum()
        )
        assert abs(count - expected) < 5 * expected**0.5
