"""Detect and redact PII using regex patterns and a skip-chain conditional random field (CRF).

Patterns detect PII with a fixed format, and their matches are always kept. The CRF adds names and numbers introduced
by a cue word, and propagates each label to similar tokens in the same document: from "Dr. Ada Quill" to a bare "Quill"
pages later, or from a card number to its last four digits. Tagging does not require a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitwright import storage
from fitwright.functions.columns import named
from fitwright.functions.draws import DEFAULT_SEED
from fitwright.llm.pii_patterns import Span, pattern_spans
from fitwright.llm.pii_supervision import generate_synthetic_examples
from fitwright.llm.pii_tokens import IS_EVIDENCE, OTHER, extract_mentions
from fitwright.llm.rows import text_or_empty
from fitwright.llm.samples import bounded_sample
from fitwright.llm.skip_chain import SkipChain, fit_skip_chain
from fitwright.llm.strips import slice_texts

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class PiiTrainingSettings:
    """Training settings for the PII tagger.

    The training sample is limited to ``max_rows`` texts and ``max_bytes`` in total. Without annotations, ``examples``
    synthetic passages are generated from it. Training runs for ``steps`` steps, each on one of ``batches`` batches.
    """

    max_rows: int = 1000
    max_bytes: int = 2 * 2**20
    examples: int = 3000
    batches: int = 12
    steps: int = 360
    learning_rate: float = 1.5
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF tagger. A token is labeled as PII if its PII probability is at least ``threshold``."""

    field: SkipChain
    threshold: float = 0.7

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's pattern matches followed by its CRF spans, both ordered by kind and start."""
        matches = [pattern_spans(text) for text in texts]
        mentions = extract_mentions(texts, matches)
        probabilities, _ = self.field.marginals(mentions.graph)
        labels = np.where(
            probabilities[OTHER] <= 1 - self.threshold,
            probabilities[1:].argmax(axis=0) + 1,
            OTHER,
        )
        return [
            regex_spans + sorted(crf_spans)
            for regex_spans, crf_spans in zip(matches, mentions.spans(labels))
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        arrays = {name: values.tolist() for name, values in vars(self.field).items()}
        storage.write_json(spark, path, {"field": arrays, "threshold": self.threshold})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiTagger":
        """Load a model written by :meth:`save`."""
        payload = storage.read_json(spark, path)
        return cls(
            SkipChain(
                **{name: np.array(values) for name, values in payload["field"].items()}
            ),
            payload["threshold"],
        )


def fit_pii_tagger(
    docs: DataFrame,
    annotations: DataFrame | None = None,
    training: PiiTrainingSettings = PiiTrainingSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> PiiTagger:
    """Fit the CRF on a seeded sample of ``docs``.

    ``annotations`` holds the ``key`` and complete ``spans`` for a subset of documents, in the :func:`find_pii` format.
    If omitted, labels are generated by :mod:`fitwright.llm.pii_supervision`, which works even on empty input. Rows
    with a null key are not sampled, null texts are treated as empty, and duplicate rows count once.
    """
    texts = docs.select(named(key).alias("key"), text_or_empty(text).alias("text"))
    eligible_df = (
        texts.select("key")
        if annotations is None
        else annotations.select(named(key).alias("key"), "spans")
    )
    sample = bounded_sample(
        texts, eligible_df, training.max_rows, training.max_bytes, training.seed
    )
    if annotations is None:
        examples = list(
            generate_synthetic_examples(
                [row.text for row in sample], training.examples, training.seed
            )
        )
    else:
        examples = [
            (row.text, [Span(*span) for span in row.spans or []]) for row in sample
        ]
    return fit_on_examples(examples, training)


def fit_on_examples(
    examples: Sequence[tuple[str, list[Span]]],
    training: PiiTrainingSettings = PiiTrainingSettings(),
) -> PiiTagger:
    """Fit the CRF on in-memory annotated texts."""
    batches = []
    for batch_index in range(training.batches):
        texts, spans = (
            [example[i] for example in examples[batch_index :: training.batches]]
            for i in (0, 1)
        )
        mentions = extract_mentions(texts, [pattern_spans(text) for text in texts])
        batches.append((mentions.graph, mentions.labels(spans)))
    return PiiTagger(
        fit_skip_chain(batches, IS_EVIDENCE, training.steps, training.learning_rate)
    )


def find_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Add or replace a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII span in the text.

    Offsets are zero-based code points with an exclusive end. The kinds are ``email``, ``ip``, ``card`` and ``phone``
    from the patterns, then ``name`` and ``number`` from the CRF; within a kind, spans are in text order. Null or
    empty texts have no spans. Spans depend only on the text, and all rows and other columns are preserved.
    Very long texts are scanned in full, so a task needs 20 to 55 times the text size in memory.
    """
    return docs.withColumn(
        "spans", _apply_tagger(tagger, text, SPANS_SCHEMA, lambda _, spans: spans)
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Replace each :func:`find_pii` span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Texts without PII, null texts, duplicate rows and all other columns are preserved.
    """
    redacted = _apply_tagger(
        tagger,
        text,
        "string",
        lambda doc_text, spans: redact(doc_text, spans) if spans else None,
    )
    return docs.withColumn(text, coalesce(redacted, named(text)))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace spans in ``text`` with placeholders. Overlapping spans are merged and take the kind of the first."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _apply_tagger(
    tagger: PiiTagger,
    text: str,
    data_type: str,
    postprocess: Callable[[str, list[Span]], Any],
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @arrow_udf(data_type)
    def tag(texts: pa.Array) -> pa.Array:
        chunks = (chunk.to_pylist() for chunk in slice_texts(texts))
        return pa.concat_arrays(
            [
                pa.array(list(map(postprocess, chunk, tagger.tag(chunk))), arrow_type)
                for chunk in chunks
            ]
        )

    return tag(text_or_empty(text))
