"""Per-character Python reference implementations of text processing, used to test the Spark expressions."""

import string
import unicodedata
from itertools import groupby

import numpy as np

IDEOGRAPH_BLOCKS = [
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x2A6DF),
    (0x2A700, 0x2CEAF),
    (0x2F800, 0x2FA1F),
]


def clean(text: str | bytes | None) -> str | None:
    def clean_char(char: str) -> str:
        category = unicodedata.category(char)
        if char in "\t\n\r" or category == "Zs":
            return " "
        return (
            ""
            if category in ("Cc", "Cf") or char == "\N{REPLACEMENT CHARACTER}"
            else char
        )

    if text is None:
        return None
    return "".join(
        map(
            clean_char,
            text.decode(errors="ignore") if isinstance(text, bytes) else text,
        )
    )


def normalize(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", " ".join(text.split()))
    return decomposed.translate(
        {ord(char): None for char in decomposed if unicodedata.combining(char)}
    )


def tokens(text: str | None) -> list[str]:
    def classify_char(char: str) -> str:
        is_ideograph = any(
            first <= ord(char) <= last for first, last in IDEOGRAPH_BLOCKS
        )
        if (
            is_ideograph
            or char in string.punctuation
            or unicodedata.category(char)[0] == "P"
        ):
            return "single"
        return "space" if char.isspace() else "letter"

    decomposed = unicodedata.normalize("NFD", clean(text or "").lower())
    runs = groupby(
        (char for char in decomposed if unicodedata.category(char) != "Mn"),
        classify_char,
    )
    tokenizers = {
        "single": list,
        "letter": lambda run: ["".join(run)],
        "space": lambda run: [],
    }
    return [token for char_class, run in runs for token in tokenizers[char_class](run)]


def words(text: str | None) -> list[str]:
    separators = dict.fromkeys(
        map(ord, "\t\n" + string.punctuation.replace("'", "")), " "
    )
    return [
        word for word in (text or "").lower().translate(separators).split(" ") if word
    ]


def word_pieces(word: str, vocab: dict[str, int]) -> list[str]:
    def segment(remaining: str, prefix: str) -> list[str | None]:
        matches = [
            remaining[:end]
            for end in range(1, len(remaining) + 1)
            if prefix + remaining[:end] in vocab
        ]
        if not matches:
            return [None] if remaining else []
        return [prefix + matches[-1], *segment(remaining[len(matches[-1]) :], "##")]

    pieces = segment(word, "") if len(word) <= 400 else [None]
    return ["[UNK]"] if None in pieces else pieces


def self_attention_mean(vectors: np.ndarray) -> np.ndarray:
    """Apply self-attention within each chunk of 128 word vectors, then mean-pool the outputs."""
    outputs = []
    for chunk in np.split(vectors, range(128, len(vectors), 128)):
        for position, query in enumerate(chunk):
            weights = np.exp(
                chunk @ query / len(query) ** 0.5
                - np.abs(position - np.arange(len(chunk))) / 8
            )
            outputs.append(np.tanh(query + weights @ chunk / weights.sum()))
    return np.mean(outputs, axis=0)
