"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitwright import storage
from fitwright.functions.columns import named
from fitwright.llm.rows import text_or_empty
from fitwright.llm.strips import SpanHasher, is_whitespace, ranges, slice_texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
ID_BYTES = 4

TEXT_SLICE_BYTES = 2**19
WORDS_PER_CALL = 128
CACHE_BYTES = 24 * 2**20
SLOT_BITS = 21

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = sorted(
    {chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()}
)


def token_pieces(
    docs: DataFrame,
    max_length: int,
    eos_id: int,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    narrow: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the ids into pieces of ``max_length`` plus any remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit). The tokenizer is a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in
    ``TOKENIZER_DIR``. It never truncates or adds special tokens, but a special token that appears literally in a text
    is encoded as its id. With ``narrow``, ids use only the 1, 2 or 4 bytes needed for the vocabulary and ``eos_id``.

    A null or empty text produces the piece ``[eos_id]``. Null keys and duplicate rows are tokenized like any other
    row, and other columns are ignored.
    A very long text is tokenized in full, and a task needs 20 to 55 times its size in memory.
    """
    spark = docs.sparkSession
    path = (
        tokenizer_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], DEFAULT_TOKENIZER).resolve()}"
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": storage.read_bytes(spark, path).decode()}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        id_bytes = (
            np.min_scalar_type(max(encoder.largest_id, eos_id)).itemsize
            if narrow
            else ID_BYTES
        )
        for batch in batches:
            keys = batch["doc_id"]
            for texts in slice_texts(batch["text"], TEXT_SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                yield _split_into_pieces(
                    keys,
                    ids.astype(f"<u{id_bytes}", copy=False),
                    offsets,
                    max_length,
                    eos_id,
                )
                keys = keys[len(texts) :]

    texts = docs.select(named(key).alias("doc_id"), text_or_empty(text).alias("text"))
    fields = [
        StructField("doc_id", texts.schema["doc_id"].dataType),
        *StructType.fromDDL(PIECE_SCHEMA),
    ]
    return texts.mapInArrow(tokenize, StructType(fields))


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word and gives the same result as encoding whole texts.

    A byte-level tokenizer never merges a word with the whitespace, period or comma that follows it, so texts can be
    split at those points. Other tokenizers bypass the cache and receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.by_word = _is_plain_byte_level(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A byte-level token string has one character per byte.
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])
        self.known_words = _BinaryArrayBuilder()
        self.known_ids = _BinaryArrayBuilder()
        self.slots = np.zeros(2**SLOT_BITS, np.int32)

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary, whose ids may not be contiguous."""
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and each text's start offset followed by the total."""
        if not self.by_word:
            return self._tokenize(texts)
        data, offsets = _to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _from_buffers(pa.large_binary(), data, boundaries).dictionary_encode()
        ids, word_offsets = _to_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words via the cache. Hash slots can collide, so each hit is verified."""
        if self.known_words.nbytes + self.known_ids.nbytes > CACHE_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = max(len(self.known_words) * 3 // 4, 1)
            self.known_words.truncate(num_retained)
            self.known_ids.truncate(num_retained)
        data, offsets = _to_buffers(words)
        slots = SpanHasher(data)(offsets[:-1], offsets[1:]) >> (64 - SLOT_BITS)
        entries = np.minimum(self.slots[slots], len(self.known_words) - 1)
        misses = np.flatnonzero(
            pc.not_equal(self.known_words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        entries[misses] = self.slots[slots[misses]] = len(self.known_words) + np.arange(
            len(misses)
        )
        self.known_ids.extend(self._tokenize_words(words.take(misses)))
        self.known_words.extend(words.take(misses))
        return self.known_ids.take(entries)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them wherever their tokens cannot merge to reduce per-call overhead."""
        data, offsets = _to_buffers(words)
        split_points = np.union1d(
            offsets[~np.isin(offsets, _find_word_ends(data))], offsets[::WORDS_PER_CALL]
        )
        ids, _ = self._tokenize(_from_buffers(pa.large_string(), data, split_points))
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, "right"
        )
        return _from_buffers(pa.large_binary(), ids, token_offsets * ID_BYTES)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.extend(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.asarray(ids, "<u4"), np.array(offsets)


class _BinaryArrayBuilder:
    """An array of binary values that grows in place, initialized with a single empty value."""

    def __init__(self) -> None:
        self.content = bytearray()
        self.bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self.content) + self.bounds.itemsize * len(self.bounds)

    def extend(self, values: pa.Array) -> None:
        data, offsets = _to_buffers(values)
        self.bounds.frombytes((offsets[1:] + len(self.content)).tobytes())
        self.content.extend(data.tobytes())

    def truncate(self, count: int) -> None:
        del self.content[self.bounds[count] :], self.bounds[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        return _from_buffers(
            pa.large_binary(), np.asarray(self.content), np.asarray(self.bounds)
        ).take(indices)


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether the tokenizer is byte-level, splits on the default regex and reproduces the text exactly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    affixes = (
        pre_tokenizer.get("add_prefix_space"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    )
    added_tokens = config.get("added_tokens", [])
    crosses_boundary = any(
        token["lstrip"] or token["rstrip"] or re.search("[^!-~]|[.,]", token["content"])
        for token in added_tokens
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or any(affixes) or crosses_boundary)
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find offsets where ASCII whitespace follows definite non-whitespace, or a period or comma follows a-z."""
    whitespace_offsets = np.flatnonzero(is_whitespace(data[2:])) + 2
    prev_byte = data[whitespace_offsets - 1]
    second_prev_byte = data[whitespace_offsets - 2]
    after_text = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~np.isin(second_prev_byte, UNICODE_SPACE_BYTES)
    )
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punct_offsets - 1] >= ord("a")) & (
        data[punct_offsets - 1] <= ord("z")
    )
    return np.concatenate([whitespace_offsets[after_text], punct_offsets[after_letter]])


def _split_into_pieces(
    keys: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
    ids_with_eos = np.insert(ids, offsets[1:], eos_id)
    pieces = _from_buffers(
        pa.large_binary(), ids_with_eos, np.append(0, np.cumsum(lengths)) * ids.itemsize
    )
    columns = [
        keys.take(doc_indices),
        starts,
        lengths,
        token_counts[doc_indices],
        pieces.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
