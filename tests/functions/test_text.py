import random
import unicodedata

import pytest
from pyspark.sql.functions import col

from fitwright.functions import text
from fitwright.operators.corpus import basic_tokens
from tests import plain_text
from tests.support import evaluate_expression

# Control characters, whitespace, combining marks, ligatures, special casing, punctuation and CJK block boundaries.
EDGE_CASE_CODE_POINTS = [
    *range(0x100),
    0x130,
    0x301,
    0x37E,
    0x903,
    0x94D,
    0x1680,
    0x1FEF,
    *range(0x2000, 0x2030),
    0x2260,
]
EDGE_CASE_CODE_POINTS += [
    0x3000,
    0x30AC,
    0x3400,
    0x4DC0,
    0x4E00,
    0xD55C,
    0xF900,
    0xFB01,
    0xFEFF,
    0xFFFD,
    0x1F642,
    0x20000,
    0x2F800,
]


@pytest.fixture(scope="module")
def samples() -> list[str | None]:
    # Synthetic, deliberately corrupt text.
    choices = random.Random(1).choices
    alphabet = [*map(chr, EDGE_CASE_CODE_POINTS), *"abcDEF  " * 30]
    return [None, "", "  ", *["".join(choices(alphabet, k=40)) for _ in range(500)]]


@pytest.mark.parametrize(
    ("expression", "rule"),
    [
        (text.clean_text, plain_text.clean),
        (text.normalize_text, plain_text.normalize),
        (text.words, plain_text.words),
        (basic_tokens, plain_text.tokens),
        (text.strip, lambda value: value and value.strip()),
    ],
)
def test_expressions_match_reference_implementation(table, samples, expression, rule):
    df = table([(sample,) for sample in samples], "text string")
    assert evaluate_expression(df, expression(col("text"))) == [
        rule(sample) for sample in samples
    ]


def test_invalid_bytes_are_dropped(table):
    # Synthetic random bytes.
    rng = random.Random(2)
    samples = [
        b"caf\xc3\xa9 \xc3",
        b"\xed\xa0\x80x",
        b"\xf0\x9f\x99a",
        *[rng.randbytes(6) for _ in range(300)],
    ]
    df = table([(sample,) for sample in samples], "text binary")
    assert evaluate_expression(df, text.clean_text(col("text"))) == [
        plain_text.clean(sample) for sample in samples
    ]


def test_tokenization_options(table):
    df = table([("Héllo, 世界! ΟΔΟΣ",)], "text string")
    assert evaluate_expression(df, basic_tokens(col("text"))) == [
        ["hello", ",", "世", "界", "!", "οδος"]
    ]
    cased_tokens = basic_tokens(col("text"), lower=False, split_punctuation=False)
    assert evaluate_expression(df, cased_tokens) == [
        ["Héllo,", "世", "界", "!", "ΟΔΟΣ"]
    ]


def test_nfc_and_nfd_text_normalize_identically(table):
    df = table(
        [(unicodedata.normalize(form, " Ångström  x"),) for form in ("NFC", "NFD")],
        "text string",
    )
    assert (
        evaluate_expression(df, text.normalize_text(col("text"))) == ["Angstrom x"] * 2
    )
    assert (
        evaluate_expression(df, text.normalize_text(col("text"), remove_space=False))
        == [" Angstrom  x"] * 2
    )


def test_very_long_word_is_not_split(table):
    word = "aж" * 200_000
    assert evaluate_expression(
        table([(word,)], "text string"), basic_tokens(col("text"))
    ) == [[word]]
