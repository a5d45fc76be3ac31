import string
import tracemalloc

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fitwright.operators import subwords
from tests.support import load_rows


def test_split_batches_keeps_texts_intact_and_seeds_aligned(monkeypatch):
    monkeypatch.setattr(subwords, "TEXT_BYTES_AT_ONCE", 10)
    texts = ["abcde", "", "fghij", "k" * 50, "l"]
    chunks = list(
        subwords._split_batches(iter([(pa.array(texts), pa.array(range(5)))]))
    )
    assert [seeds.to_pylist() for _, seeds in chunks] == [[0, 1, 2], [3], [4]]
    assert [
        text for chunk_texts, _ in chunks for text in chunk_texts.to_pylist()
    ] == texts


def test_sampler_cache_uses_under_two_kilobytes_per_word(tiny_dir):
    [model] = [
        row["content"]
        for row in load_rows(tiny_dir, "model_files")
        if row["file_name"] == "unigram.model"
    ]
    sample = subwords._make_segmentation_sampler(
        SentencePieceProcessor(model_proto=subwords._build_word_level_model(model))
    )
    # Synthetic words with many possible segmentations.
    suffixes = np.random.default_rng(0).choice(list(string.ascii_lowercase), (200, 5))
    words = ["interestingentertainment" + "".join(suffix) for suffix in suffixes]
    tracemalloc.start()
    try:
        assert all(
            "".join(sample(word, seed)) == subwords.WORD_START_MARKER + word
            for seed, word in enumerate(words)
        )
        assert tracemalloc.get_traced_memory()[0] < 2000 * len(words)
    finally:
        tracemalloc.stop()
