"""Subword tokenization of a corpus with a supplied vocabulary or model."""

import heapq
import math
import random
import re
import sys
import zlib
from array import array
from collections.abc import Callable, Container, Iterator, Sequence
from functools import lru_cache
from typing import TYPE_CHECKING

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    when,
)

from fitwright.functions.columns import with_struct_fields
from fitwright.functions.matrices import (
    slice_by_size,
    concatenate_by_group,
    unflatten_like,
)
from fitwright.operators.corpus import join_tokens, require_all_mapped
from fitwright.operators.joins import MAX_BROADCAST_BYTES, collect_if_small, salted_join
from fitwright.storage import checkpoint

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

# WordPiece: the out-of-vocabulary token, the prefix of non-initial pieces, and the maximum word length to tokenize.
UNKNOWN_PIECE = "[UNK]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 400

# Limit the text tokenized at a time, since pieces held as Python objects take many times the memory of their text.
TEXT_BYTES_AT_ONCE = 2**17

# SentencePiece: the word-start marker, and the n-best size and smoothing parameter for sampling.
WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
CANDIDATES, SMOOTHING = 64, 0.1

# The log level at which SentencePiece reports errors only.
LOG_LEVEL_ERROR = 2
# Maximum number of distinct words whose segmentations are cached per task.
WORD_CACHE_SIZE = 100_000
ENCODING_SCHEMA = "pieces array<string>, piece_ids array<int>"


def tokenize_wordpiece(
    documents_df: DataFrame, tokens: str, vocabulary: DataFrame
) -> DataFrame:
    """Add ``pieces`` and ``piece_ids`` by splitting each token with greedy longest-match-first WordPiece.

    ``vocabulary`` has ``token`` and ``token_id`` columns; a piece without an id is an error. A small vocabulary is
    broadcast, and each task caches the pieces of each distinct word. With a large one, the distinct words of the
    corpus are tokenized using a join and mapped back onto the documents.
    """
    vocabulary = vocabulary.select("token", col("token_id").cast("int"))
    local_vocab = collect_if_small(vocabulary)
    if local_vocab is None:
        documents_df = checkpoint(documents_df)
        words_df = documents_df.select(explode(tokens).alias("word")).distinct()
        nested_df = join_tokens(
            documents_df,
            tokens,
            _tokenize_by_join(words_df, vocabulary.select("token")),
            "pieces",
        )
        encoded_df = join_tokens(
            nested_df.withColumn("pieces", flatten("pieces")),
            "pieces",
            vocabulary,
            "piece_ids",
        )
        return require_all_mapped(encoded_df, "piece_ids")
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(
        dict(zip(*local_vocab.to_pydict().values()))
    )

    @arrow_udf(ENCODING_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_to_id = broadcast_vocab.value
        tokenize_word = lru_cache(WORD_CACHE_SIZE)(
            lambda word: _split_longest_match(word, token_to_id)
        )
        for token_lists in batches:
            words = token_lists.flatten().dictionary_encode()
            pieces = pa.array(
                map(tokenize_word, words.dictionary.to_pylist()), pa.list_(pa.string())
            )
            ids = unflatten_like(
                pieces,
                pa.array(
                    map(token_to_id.get, pieces.flatten().to_pylist()), pa.int32()
                ),
            )
            yield _build_encoding_struct(
                *[
                    concatenate_by_group(token_lists, field.take(words.indices))
                    for field in (pieces, ids)
                ]
            )

    return require_all_mapped(
        with_struct_fields(documents_df, encode(tokens)), "piece_ids"
    )


def check_round_trip(encoded_df: DataFrame, vocabulary: DataFrame) -> None:
    """Raise ``ValueError`` unless every id in ``piece_ids`` maps back to its corresponding piece."""
    pairs_df = (
        encoded_df.select(inline(arrays_zip("pieces", "piece_ids")))
        .toDF("token", "token_id")
        .distinct()
    )
    if mismatches := pairs_df.join(vocabulary, ["token_id", "token"], "left_anti").take(
        3
    ):
        raise ValueError(f"These ids do not map back to their pieces: {mismatches}")


def tokenize_sentencepiece(
    documents_df: DataFrame, text: str, model: bytes, row_seed: Column | None = None
) -> DataFrame:
    """Add ``pieces`` and ``piece_ids`` using a serialized SentencePiece model. Null text gives empty lists.

    A comma after a digit always becomes a separate piece, so that numbers are tokenized the same in any context.
    With ``row_seed``, an integer column, a unigram model samples from the n-best segmentations of the whole text
    (Kudo, 2018). Sampling is deterministic for a given seed, so task retries produce the same output.
    """
    if len(model) > MAX_BROADCAST_BYTES:
        raise ValueError("The subword model is too large to be held by every task.")
    broadcast_models = documents_df.sparkSession.sparkContext.broadcast(
        (model, None if row_seed is None else _build_word_level_model(model))
    )

    @arrow_udf(ENCODING_SCHEMA)
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor, set_min_log_level

        set_min_log_level(LOG_LEVEL_ERROR)
        processor, word_processor = (
            proto and SentencePieceProcessor(model_proto=proto)
            for proto in broadcast_models.value
        )
        vocab_pieces = pa.array(processor.id_to_piece(list(range(len(processor)))))
        segment = (
            _make_segmentation_sampler(word_processor)
            if word_processor
            else lambda value, _: processor.encode(value, out_type=str)
        )
        for texts, seeds in _split_batches(batches):
            piece_lists = list(map(segment, texts.to_pylist(), seeds.to_pylist()))
            pieces = pa.array(piece_lists, pa.list_(pa.string()))
            if replacements := _build_comma_replacements(
                pieces.flatten().unique().to_pylist(), processor
            ):
                replaced = [
                    [part for piece in row for part in replacements.get(piece, [piece])]
                    for row in piece_lists
                ]
                pieces = pa.array(replaced, pieces.type)
            ids = pc.index_in(pieces.flatten(), vocab_pieces).fill_null(
                processor.unk_id()
            )
            yield _build_encoding_struct(pieces, unflatten_like(pieces, ids))

    return with_struct_fields(
        documents_df,
        encode(coalesce(text, lit("")), lit(0) if row_seed is None else row_seed),
    )


def find_n_best_combinations(
    losses: Sequence[Sequence[float]], count: int
) -> list[tuple[float, dict[int, int]]]:
    """Return the ``count`` lowest-loss combinations of one option per word, as ``(loss, {word: option})`` pairs.

    Words that use option 0 are omitted from the mapping. Each word's ``losses`` must be ascending and start at 0.
    This is a best-first search. With the words sorted by the loss of option 1, each combination has exactly one parent
    of equal or lower loss, and is reached by advancing the parent's last word to its next option, adding the next
    word, or replacing the last word with the next one.
    """
    ambiguous_words = (
        word for word, word_losses in enumerate(losses) if len(word_losses) > 1
    )
    words = heapq.nsmallest(count, ambiguous_words, key=lambda word: losses[word][1])
    option_losses = [losses[word] for word in words]
    n_best = [(0.0, {})]
    frontier = [(option_losses[0][1], 0, 1, ())] if words else []
    while frontier and len(n_best) < count:
        loss, i, option, prefix = heapq.heappop(frontier)
        combination = (*prefix, (words[i], option))
        n_best.append((loss, dict(combination)))
        if option + 1 < len(option_losses[i]):
            heapq.heappush(
                frontier,
                (
                    loss - option_losses[i][option] + option_losses[i][option + 1],
                    i,
                    option + 1,
                    prefix,
                ),
            )
        if i + 1 < len(option_losses):
            heapq.heappush(
                frontier, (loss + option_losses[i + 1][1], i + 1, 1, combination)
            )
            if option == 1:
                heapq.heappush(
                    frontier,
                    (
                        loss - option_losses[i][1] + option_losses[i + 1][1],
                        i + 1,
                        1,
                        prefix,
                    ),
                )
    return n_best


def _split_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    for texts, seeds in batches:
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), TEXT_BYTES_AT_ONCE
        ):
            yield texts[row_slice], seeds[row_slice]


def _build_word_level_model(model: bytes) -> bytes:
    """Return a copy of the unigram model configured to tokenize one normalized word at a time."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    proto = ModelProto.FromString(model)
    spans_words = any(WORD_START_MARKER in piece.piece[1:] for piece in proto.pieces)
    if proto.trainer_spec.model_type != TrainerSpec.UNIGRAM or spans_words:
        raise ValueError(
            "Sampling needs a unigram model whose pieces stay within words."
        )
    proto.normalizer_spec.add_dummy_prefix = (
        proto.normalizer_spec.remove_extra_whitespaces
    ) = False
    return proto.SerializeToString()


def _make_segmentation_sampler(
    word_processor: "SentencePieceProcessor",
) -> Callable[[str, int], list[str]]:
    """Return a function that takes a text and a seed and samples one of the text's n-best segmentations.

    SentencePiece's built-in n-best search fails on long texts, and its sampler cannot be seeded per row. A text's score
    is the sum of its words' scores, so its n-best segmentations can be derived exactly from the per-word results.
    """
    scores = word_processor.get_score(list(range(len(word_processor))))

    @lru_cache(WORD_CACHE_SIZE)
    def get_candidates(word: str) -> tuple[Sequence[float], Sequence[str], bytes]:
        """Return the ascending losses relative to the best segmentation, its pieces, and all candidates compressed.

        Most words in a text use their best segmentation, so the alternatives are cached in compressed form.
        """
        options = word_processor.nbest_encode_as_pieces(word, CANDIDATES)
        costs = [
            -sum(scores[piece_id] for piece_id in word_processor.piece_to_id(pieces))
            for pieces in options
        ]
        ranked = sorted(zip(costs, map(" ".join, options)))
        losses = array("d", [cost - ranked[0][0] for cost, _ in ranked])
        best = ranked[0][1].split(" ")
        return (
            losses,
            tuple(map(sys.intern, best)),
            zlib.compress("  ".join(option for _, option in ranked).encode(), 1),
        )

    def get_pieces(
        best: Sequence[str], compressed: bytes, option: int
    ) -> Sequence[str]:
        return (
            zlib.decompress(compressed).decode().split("  ")[option].split(" ")
            if option
            else best
        )

    def sample(text: str, seed: int) -> list[str]:
        candidates = list(
            map(
                get_candidates,
                re.findall(
                    f"(?s).[^{WORD_START_MARKER}]*",
                    word_processor.normalize(_prefix_words_with_space(text)),
                ),
            )
        )
        losses, combinations = zip(
            *find_n_best_combinations(
                [word_losses for word_losses, _, _ in candidates], CANDIDATES
            )
        )
        [sampled] = random.Random(seed).choices(
            combinations, [math.exp(-SMOOTHING * loss) for loss in losses]
        )
        word_pieces = (
            get_pieces(best, compressed, sampled.get(i, 0))
            for i, (_, best, compressed) in enumerate(candidates)
        )
        return [piece for pieces in word_pieces for piece in pieces]

    return sample


def _prefix_words_with_space(text: str) -> str:
    return "".join(f" {word}" for word in text.split(" ") if word)


def _build_encoding_struct(pieces: pa.Array, ids: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pieces, ids], ["pieces", "piece_ids"])


def _split_longest_match(word: str, vocabulary: Container[str]) -> list[str]:
    if len(word) > MAX_WORD_LENGTH:
        return [UNKNOWN_PIECE]
    pieces, prefix = [], ""
    while word:
        length = next(
            (
                length
                for length in range(len(word), 0, -1)
                if prefix + word[:length] in vocabulary
            ),
            0,
        )
        if length == 0:
            return [UNKNOWN_PIECE]
        pieces.append(prefix + word[:length])
        word, prefix = word[length:], CONTINUATION_PREFIX
    return pieces


def _tokenize_by_join(words_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each word with its pieces, using a join to narrow the vocabulary to the word's substrings first."""
    max_token_length = entries.agg(F.max(F.length("token"))).first()[0] or 1
    word = col("word")
    start = col("start")
    length = col("length")
    spans_df = (
        words_df.where(F.length(word).between(1, MAX_WORD_LENGTH))
        .withColumn("start", explode(sequence(lit(1), F.length(word))))
        .withColumn(
            "length",
            explode(
                sequence(
                    lit(1), least(lit(max_token_length), F.length(word) - start + 1)
                )
            ),
        )
    )
    piece = concat(
        when(start > 1, CONTINUATION_PREFIX).otherwise(""), word.substr(start, length)
    )
    matched_df = salted_join(
        spans_df.select(word, piece.alias("token")), entries, ["token"], "inner"
    )
    word_vocab_df = words_df.join(
        matched_df.groupBy("word").agg(collect_set("token").alias("known")),
        "word",
        "left",
    )

    @arrow_udf("array<string>")
    def tokenize_words(words: pa.Array, word_vocabs: pa.Array) -> pa.Array:
        pairs = zip(words.to_pylist(), word_vocabs.to_pylist())
        return pa.array(
            [_split_longest_match(text, set(vocab or ())) for text, vocab in pairs],
            pa.list_(pa.string()),
        )

    return word_vocab_df.select(word, tokenize_words(word, "known").alias("pieces"))


def _build_comma_replacements(
    pieces: list[str], processor: "SentencePieceProcessor"
) -> dict[str, list[str]]:
    """Map each piece that ends in a digit and a comma to replacement pieces with the comma split off."""
    replacements = {}
    for piece in pieces:
        if piece.endswith(",") and piece[-2:-1].isdigit():
            first, *rest = processor.encode(
                re.sub(f"{WORD_START_MARKER}|,$", "", piece), out_type=str
            )
            first = (
                first
                if piece.startswith(WORD_START_MARKER)
                else first.removeprefix(WORD_START_MARKER)
            )
            replacements[piece] = [part for part in (first, *rest, ",") if part]
    return replacements
