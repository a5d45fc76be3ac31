import json

import numpy as np
import pyarrow as pa
import pytest

from fitwright.models.onnx_writer import GraphWriter
from fitwright.models.sentences import (
    EncoderRuntime,
    EncoderSettings,
    SentenceEncoder,
    build_attention_encoder,
)
from tests.onnx_graphs import build_flatten_graph
from tests.plain_text import self_attention_mean
from tests.support import get_physical_plan, collect_sorted_rows

EMBEDDING_TABLE = np.random.default_rng(0).normal(size=(12, 9))


def build_lookup_graph(shape: list, inputs: dict[str, str]) -> bytes:
    """Build an encoder graph that ignores its mask and looks up ``EMBEDDING_TABLE[token_id + token_type]``."""
    graph = GraphWriter()
    input_names = [
        graph.input(name, element_type, shape) for name, element_type in inputs.items()
    ]
    ids = graph.apply("Add", "ids", "types") if "types" in input_names else "ids"
    return graph.finish(
        graph.apply("Gather", EMBEDDING_TABLE.astype(np.float32), ids),
        "float32",
        [*shape, 9],
    )


@pytest.fixture
def encoder(table) -> SentenceEncoder:
    vectors_df = table(
        [(f"w{idx}", vector) for idx, vector in enumerate(EMBEDDING_TABLE.tolist())],
        "word string, vector array<double>",
    )
    return build_attention_encoder(vectors_df, 9)


def test_embedding_is_mean_pooled_self_attention_over_full_text(
    spark, table, encoder, random, both_sizes, tmp_path
):
    encoder.save(spark, str(tmp_path))
    sequences = [
        random.integers(12, size=length)
        for length in (1, 2, 7, 8, 9, 127, 128, 129, 256, 5000)
    ]
    texts = [
        " unknown, ".join(f"W{word_id}" for word_id in word_ids)
        for word_ids in sequences
    ] + [None, "", "unknown words"]
    embeddings_df = SentenceEncoder.load(spark, str(tmp_path)).embed(
        table(enumerate(texts), "id int, body string"), "body"
    )
    rows = collect_sorted_rows(embeddings_df)
    assert (
        embeddings_df.columns == ["id", "tokens", "embedding"]
        and [row[1:] for row in rows[-3:]] == [(0, None)] * 3
    )
    for word_ids, (_, num_tokens, embedding) in zip(sequences, rows):
        assert num_tokens == len(word_ids) and embedding == pytest.approx(
            self_attention_mean(EMBEDDING_TABLE[word_ids]), abs=1e-12
        )
    assert both_sizes == "as_if_large" or "Exchange" not in get_physical_plan(
        embeddings_df
    )


def test_embeddings_are_bitwise_identical_regardless_of_batching(encoder, random):
    sequences = [
        random.integers(1, 13, size=length).tolist()
        for length in random.integers(0, 300, size=80)
    ]
    unbatched_runtime, batched_runtime = (
        EncoderRuntime(encoder.graph, encoder.settings, token_budget)
        for token_budget in (1, 100_000)
    )
    expected = [
        unbatched_runtime.mean_vectors(pa.array([ids], pa.list_(pa.int64())))[0].as_py()
        for ids in sequences
    ]
    assert (
        batched_runtime.mean_vectors(pa.array([[1], *sequences])[1:]).to_pylist()
        == expected
    )


def test_batches_respect_token_budget_and_limit_padding(encoder, random):
    lengths = random.integers(1, 129, size=3000)
    batches = list(
        EncoderRuntime(encoder.graph, encoder.settings, 1024).batches(lengths)
    )
    assert sorted(np.concatenate([indices for indices, _ in batches])) == list(
        range(3000)
    )
    assert all(
        len(indices) * padded_length <= 1024
        and 0 <= padded_length - lengths[indices].max()
        for indices, padded_length in batches
    )
    assert (
        sum(len(indices) * padded_length for indices, padded_length in batches)
        < 1.07 * lengths.sum()
    )


@pytest.mark.parametrize(
    ("shape", "inputs"),
    [
        (["batch", "length"], {"ids": "int32", "present": "float32"}),
        (["batch", "length"], {"Mask": "bool", "ids": "int64", "types": "int64"}),
        ([3, 6], {"ids": "int64", "types": "int64", "mask": "int64"}),
    ],
)
def test_runtime_adapts_to_graph_input_signature(shape, inputs):
    runtime = EncoderRuntime(
        build_lookup_graph(shape, inputs),
        EncoderSettings("words", 4, [10], [11], padding_id=9),
    )
    means = runtime.mean_vectors(
        pa.array([[1, 2, 3, 4, 5], [], [6], [7, 7]])
    ).to_pylist()
    expected = [
        EMBEDDING_TABLE[ids].mean(axis=0)
        for ids in ([10, 1, 2, 3, 4, 11, 10, 5, 11], [10, 6, 11], [10, 7, 7, 11])
    ]
    assert means.pop(1) is None
    np.testing.assert_allclose(means, expected, atol=1e-6)


def test_loads_external_encoder_from_graph_and_vocabulary_file(spark, table, tmp_path):
    (tmp_path / "model.onnx").write_bytes(
        build_lookup_graph(["batch", "length"], {"ids": "int64", "mask": "int64"})
    )
    (tmp_path / "vocab.txt").write_text("[PAD]\n[UNK]\n[CLS]\nplay\n##ing\n!\n")
    (tmp_path / "encoder.json").write_text(
        json.dumps({"tokenizer": "wordpiece", "opening_ids": [2]})
    )
    texts_df = table([("Playing chess!",)], "text string")
    row = SentenceEncoder.load(spark, str(tmp_path)).embed(texts_df, "text").first()
    assert row.tokens == 4 and row.embedding == pytest.approx(
        EMBEDDING_TABLE[[2, 3, 4, 1, 5]].mean(axis=0), abs=1e-6
    )


def test_rejects_incompatible_graphs():
    with pytest.raises(ValueError, match="takes ids and a mask"):
        EncoderRuntime(build_flatten_graph((3,)), EncoderSettings())
    with pytest.raises(ValueError, match="only 6 tokens"):
        EncoderRuntime(
            build_lookup_graph([1, 6], {"ids": "int64", "mask": "int64"}),
            EncoderSettings(),
        )
