"""Sentence embeddings from a frozen contextual encoder (Reimers and Gurevych, 2019).

Encoders have a maximum sequence length, so each text is split into chunks. Within a task, chunks of similar length
are padded and batched, and the non-padding token embeddings are mean-pooled per text. No shuffle is needed, and
token embeddings never leave the task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, arrow_udf, col, size

from fitwright import storage
from fitwright.functions.columns import named
from fitwright.functions.matrices import list_offsets, to_lists, to_matrix
from fitwright.functions.text import words
from fitwright.models.inference import MAX_MODEL_BYTES, create_onnx_session
from fitwright.models.onnx_writer import ELEMENT_TYPES, GraphWriter
from fitwright.operators.corpus import basic_tokens, map_tokens
from fitwright.operators.subwords import tokenize_wordpiece
from fitwright.sources.lexicon import read_vocab

GRAPH = "model.onnx"
MANIFEST = "encoder.json"
VOCABULARY_FILE = "vocab.txt"
# Chunks are padded to a multiple of this, so a chunk's padding, and hence its result, never depends on its batch.
LENGTH_BUCKET_SIZE = 8
TOKENS_PER_BATCH = 4096
# ONNX element types whose NumPy dtype has a different name.
NUMPY_TYPES = {"float": "float32", "double": "float64"}
# Attention score for masked positions, which get zero weight after the softmax.
ATTENTION_MASK_VALUE = -1e300


@dataclass(frozen=True)
class EncoderSettings:
    """Tokenization settings. Texts are split into chunks of ``stretch`` tokens, wrapped in the opening and closing ids.

    The ``words`` tokenizer looks up lowercase words and skips out-of-vocabulary ones. The ``wordpiece`` tokenizer
    splits lowercase tokens into subwords.
    """

    tokenizer: Literal["words", "wordpiece"] = "words"
    stretch: int = 128
    opening_ids: Sequence[int] = ()
    closing_ids: Sequence[int] = ()
    padding_id: int = 0


@dataclass(frozen=True)
class SentenceEncoder:
    """An ONNX graph that maps token ids and a padding mask to token embeddings, plus its vocabulary.

    The vocabulary has the columns ``token`` and ``token_id``.
    """

    graph: bytes
    vocabulary: DataFrame
    settings: EncoderSettings = EncoderSettings()

    def __post_init__(self) -> None:
        if len(self.graph) > MAX_MODEL_BYTES:
            raise ValueError("The ONNX graph is too large to be held by every task.")

    def embed(
        self, documents: DataFrame, text_col: str, batch_tokens: int = TOKENS_PER_BATCH
    ) -> DataFrame:
        """Replace ``text_col`` with ``tokens`` (the token count) and ``embedding`` (null if there are no tokens)."""
        broadcast_graph = documents.sparkSession.sparkContext.broadcast(self.graph)
        settings = self.settings

        @arrow_udf("array<double>")
        def mean_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                EncoderRuntime(
                    broadcast_graph.value, settings, batch_tokens
                ).mean_vectors,
                batches,
            )

        output_cols = {"tokens": size("_ids"), "embedding": mean_vectors("_ids")}
        return (
            self._with_ids(documents, text_col)
            .withColumns(output_cols)
            .drop("_tokens", "_ids")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the graph and vocabulary under unique names, then the manifest that references them."""
        names = {
            "graph": f"{storage.unique_name('model')}.onnx",
            "vocabulary": storage.unique_name("vocabulary"),
        }
        storage.write_bytes(spark, storage.join(folder, names["graph"]), self.graph)
        self.vocabulary.write.parquet(storage.join(folder, names["vocabulary"]))
        storage.write_json(
            spark, storage.join(folder, MANIFEST), asdict(self.settings) | names
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentenceEncoder":
        """Read what :meth:`save` wrote, or a folder with ``model.onnx``, ``vocab.txt`` and optional ``encoder.json``.

        A graph that is no text encoder is refused here, before any task starts.
        """
        manifest_path = storage.join(folder, MANIFEST)
        settings = (
            storage.read_json(spark, manifest_path)
            if storage.exists(spark, manifest_path)
            else {}
        )
        graph = storage.read_bytes(
            spark, storage.join(folder, settings.pop("graph", GRAPH))
        )
        vocab_path = storage.join(folder, settings.pop("vocabulary", VOCABULARY_FILE))
        EncoderRuntime(graph, EncoderSettings(**settings))
        vocabulary = (
            read_vocab(spark, vocab_path)
            if vocab_path.endswith(".txt")
            else spark.read.parquet(vocab_path)
        )
        return cls(graph, vocabulary, EncoderSettings(**settings))

    def _with_ids(self, documents: DataFrame, text_col: str) -> DataFrame:
        vocabulary = self.vocabulary.select("token", col("token_id").cast("int"))
        if self.settings.tokenizer == "wordpiece":
            tokens_df = documents.withColumn(
                "_tokens", basic_tokens(named(text_col))
            ).drop(text_col)
            return (
                tokenize_wordpiece(tokens_df, "_tokens", vocabulary)
                .drop("pieces")
                .withColumnRenamed("piece_ids", "_ids")
            )
        tokens_df = documents.withColumn("_tokens", words(named(text_col))).drop(
            text_col
        )
        return map_tokens(tokens_df, "_tokens", vocabulary, "_ids").withColumn(
            "_ids", array_compact("_ids")
        )


class EncoderRuntime:
    """An ONNX inference session for an encoder whose first output is the token embeddings.

    The attention mask is the input with ``mask`` in its name, falling back to the second input. The first remaining
    input receives the token ids, and any others, such as token type ids, receive zeros. Each input is cast to its
    declared element type and resized to the graph's static shape, if it has one.
    """

    def __init__(
        self,
        graph: bytes,
        settings: EncoderSettings,
        batch_tokens: int = TOKENS_PER_BATCH,
    ) -> None:
        self.session = create_onnx_session(graph)
        self.settings = settings
        self.batch_tokens = batch_tokens
        inputs = self.session.get_inputs()
        self.output = self.session.get_outputs()[0]
        if (
            len(inputs) < 2
            or any(len(spec.shape) != 2 for spec in inputs)
            or len(self.output.shape) != 3
        ):
            raise ValueError(
                "A text encoder takes ids and a mask of [batch, length], and gives a vector per token."
            )
        self.mask = next(
            (spec for spec in inputs if "mask" in spec.name.lower()), inputs[1]
        )
        self.ids, *self.others = [spec for spec in inputs if spec is not self.mask]
        self.fixed_batch, self.fixed_length = (
            dim if isinstance(dim, int) else 0 for dim in self.ids.shape
        )
        self.markers = len(settings.opening_ids) + len(settings.closing_ids)
        if 0 < self.fixed_length < settings.stretch + self.markers:
            raise ValueError(
                f"The encoder takes only {self.fixed_length} tokens; choose a shorter stretch."
            )

    def mean_vectors(self, sequences: pa.Array) -> pa.Array:
        """Mean-pool each id sequence, including its chunks' special tokens. Empty sequences produce null."""
        ids = sequences.flatten().to_numpy()
        offsets = list_offsets(sequences)
        chunk_size = self.settings.stretch
        if not len(ids):
            return pa.nulls(len(sequences), pa.list_(pa.float64()))
        chunk_counts = -(-np.diff(offsets) // chunk_size)
        row_indices = np.repeat(np.arange(len(sequences)), chunk_counts)
        first_chunks = np.cumsum(chunk_counts) - chunk_counts
        starts = offsets[row_indices] + chunk_size * (
            np.arange(len(row_indices)) - first_chunks[row_indices]
        )
        lengths = np.minimum(offsets[row_indices + 1] - starts, chunk_size)
        chunk_indices, sums = [], []
        for batch, padded_length in self.batches(lengths + self.markers):
            chunk_indices.append(batch)
            sums.append(
                self._masked_sums(
                    *self._inputs(ids, starts[batch], lengths[batch], padded_length)
                )
            )
        totals = np.add.reduceat(
            np.vstack(sums)[np.argsort(np.concatenate(chunk_indices))],
            first_chunks[chunk_counts > 0],
        )
        means = to_lists(
            totals
            / (np.diff(offsets) + self.markers * chunk_counts)[chunk_counts > 0, None]
        )
        return means.take(
            pa.array(np.cumsum(chunk_counts > 0) - 1, mask=chunk_counts == 0)
        )

    def batches(self, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Bucket chunks by padded length and yield ``(chunk indices, padded length)`` for each batch.

        Unless the graph has a fixed batch size, each batch fits the token budget or holds a single chunk.
        """
        padded_lengths = (
            np.full_like(lengths, self.fixed_length)
            if self.fixed_length
            else lengths + -lengths % LENGTH_BUCKET_SIZE
        )
        for length in np.unique(padded_lengths).tolist():
            bucket, batch_size = np.flatnonzero(
                padded_lengths == length
            ), self.fixed_batch or max(1, self.batch_tokens // length)
            yield from (
                (bucket[start : start + batch_size], length)
                for start in range(0, len(bucket), batch_size)
            )

    def _inputs(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        padded_length: int,
    ) -> tuple:
        prefix_ids = self.settings.opening_ids
        suffix_ids = self.settings.closing_ids
        positions = np.arange(padded_length) - len(prefix_ids)
        input_ids = ids.take(starts[:, None] + positions, mode="clip")
        input_ids[:, : len(prefix_ids)] = prefix_ids
        np.put_along_axis(
            input_ids,
            len(prefix_ids) + lengths[:, None] + np.arange(len(suffix_ids)),
            suffix_ids,
            axis=1,
        )
        mask = positions < lengths[:, None] + len(suffix_ids)
        return np.where(mask, input_ids, self.settings.padding_id), mask

    def _masked_sums(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        shape = (self.fixed_batch or len(ids), ids.shape[1])
        feed = {}
        for spec, values in [
            (self.ids, ids),
            (self.mask, mask),
            *((other, 0 * ids) for other in self.others),
        ]:
            element_type = spec.type.removeprefix("tensor(").removesuffix(")")
            feed[spec.name] = np.resize(values, shape).astype(
                NUMPY_TYPES.get(element_type, element_type)
            )
        token_embeddings = self.session.run([self.output.name], feed)[0][: len(ids)]
        return token_embeddings.sum(axis=1, dtype=np.float64, where=mask[:, :, None])


def build_attention_encoder(
    vectors: DataFrame,
    width: int,
    distance_scale: float = 8.0,
    settings: EncoderSettings = EncoderSettings(),
) -> SentenceEncoder:
    """Build an encoder from word vectors alone, using one self-attention layer with no learned weights.

    ``vectors`` holds unique words and their vectors ``x``, and must fit in an ONNX graph. The attention score from word
    ``i`` to word ``j`` is ``dot(x[i], x[j]) / sqrt(width) - |i - j| / distance_scale`` (ALiBi; Press et al., 2022).
    Each word's output is the ``tanh`` of the sum of its own vector and the attention-weighted mean.
    """
    max_vectors = MAX_MODEL_BYTES // (8 * width)
    word_vectors = (
        vectors.toDF("token", "vector")
        .limit(max_vectors + 1)
        .toArrow()
        .sort_by("token")
    )
    if len(word_vectors) > max_vectors:
        raise ValueError(f"A graph can hold only {max_vectors} of these vectors.")
    embeddings = np.vstack(
        [
            np.zeros((1, width)),
            *[
                to_matrix(chunk)
                for chunk in word_vectors["vector"].chunks
                if len(chunk)
            ],
        ]
    )
    vocabulary = pa.table(
        {
            "token": word_vectors["token"],
            "token_id": np.arange(1, len(embeddings), dtype=np.int32),
        }
    )
    return SentenceEncoder(
        _build_attention_graph(embeddings, distance_scale),
        vectors.sparkSession.createDataFrame(vocabulary),
        settings,
    )


def _build_attention_graph(embeddings: np.ndarray, distance_scale: float) -> bytes:
    graph = GraphWriter()
    shape = ["batch", "length"]
    width = embeddings.shape[1]
    ids = graph.input("input_ids", "int64", shape)
    mask = graph.input("attention_mask", "bool", shape)
    op = graph.apply
    x = op("Gather", embeddings, ids)
    dot_products = op("MatMul", x, op("Transpose", x, perm=[0, 2, 1]))
    positions = op("CumSum", op("Cast", mask, to=ELEMENT_TYPES["float64"]), 1)
    distances = op(
        "Abs",
        op("Sub", op("Unsqueeze", positions, [2]), op("Unsqueeze", positions, [1])),
    )
    # Divide last: ONNX Runtime would fuse a Div that directly follows a MatMul, applying it in single precision.
    scores = op(
        "Div",
        op("Sub", dot_products, op("Mul", distances, width**0.5 / distance_scale)),
        width**0.5,
    )
    attention = op(
        "Softmax",
        op("Where", op("Unsqueeze", mask, [1]), scores, ATTENTION_MASK_VALUE),
        axis=2,
    )
    return graph.finish(
        op("Tanh", op("Add", x, op("MatMul", attention, x))), "float64", [*shape, width]
    )
