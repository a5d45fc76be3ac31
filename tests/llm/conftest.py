"""Synthetic document fixtures that cover edge cases."""

from random import Random

import pytest

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "node",
    "identity",
    "bits",
    "bucket",
    "position",
    "length",
    "copy",
    "key",
    "Size",
    "a.b",
    "_range",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    syllables = ["ka", "lo", "mi", "né", "ru", "sa", "ti", "vo", "ßa", "ün"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "web"),
    (1, generate_text(1, 60), "web"),
    (2, generate_text(1, 60), "books"),
    (3, generate_text(3, 40), "books"),
    (3, generate_text(4, 45), None),
    (None, generate_text(5, 30), "web"),
    (None, None, None),
    (4, None, "web"),
    (5, "", "Web"),
    (6, " \t\n", "web"),
    (-7, "One WORD 🙂 日本語", "wiki"),
    (8, generate_text(8, 60_000), "books"),
]


@pytest.fixture
def odd_docs(table):
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return table(
        [(*row, *CONFLICTING_COLUMN_NAMES[:-1], None) for row in EDGE_CASE_ROWS],
        f"{DOCUMENTS_SCHEMA}, {extra_schema}",
    )


@pytest.fixture
def no_docs(table):
    return table([], DOCUMENTS_SCHEMA)
