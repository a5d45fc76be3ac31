"""Text cleaning and tokenization.

Character classes are listed explicitly because Java, Python and SQL engines define the regex shorthands differently.
Everything runs in the JVM except Unicode decomposition, which has no Spark built-in and needs a Python UDF.
"""

import re
import string
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Regex character classes, without the enclosing brackets.
SPACES = r"\t\n\r\p{Zs}"
INVISIBLE = r"\x{FFFD}\p{Cc}\p{Cf}"
WHITE_SPACE = r"\x09-\x0D\x1C-\x1F\x85\x{2028}\x{2029}\p{Zs}"
TOKEN_SEPARATORS = r" \x{2028}\x{2029}"
# Java matches enumerated ASCII characters in one step but checks ranges sequentially, so punctuation is enumerated.
WORD_SEPARATORS = r" \t\n" + re.escape(string.punctuation.replace("'", ""))
PUNCTUATION = re.escape(string.punctuation) + r"\p{P}"
# The Unicode blocks of unified and compatibility CJK ideographs.
IDEOGRAPHS = r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2A6DF}\x{2A700}-\x{2CEAF}\x{2F800}-\x{2FA1F}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"\A[{WHITE_SPACE}]+|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z", ""
    )


def clean_text(text: Column) -> Column:
    """Normalize spaces and remove invalid UTF-8, control and format characters from a string or binary column."""
    normalized = _replace_special_chars(
        make_valid_utf8(text.cast("string")), SPACES, " "
    )
    return _replace_special_chars(normalized, INVISIBLE, "")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(
        regexp_replace(_replace_special_chars(text, WHITE_SPACE, " "), "  +", " ")
    )


def normalize_text(text: Column, remove_space: bool = True) -> Column:
    """Optionally collapse whitespace, then apply NFKD normalization and drop combining characters."""
    text = collapse_whitespace(text) if remove_space else text
    return _decompose(
        text, "NFKD", lambda character: unicodedata.combining(character) != 0
    )


def strip_accents(text: Column) -> Column:
    """Apply NFD normalization and drop non-spacing marks."""
    return _decompose(
        text, "NFD", lambda character: unicodedata.category(character) == "Mn"
    )


def split_tokens(cleaned_text: Column, split_punctuation: bool = True) -> Column:
    """Split cleaned text into words. Each CJK ideograph and, by default, each punctuation mark is a separate token."""
    standalone_chars = IDEOGRAPHS + (PUNCTUATION if split_punctuation else "")
    word_pattern = (
        f"(?:[{string.ascii_letters}]++|[^{TOKEN_SEPARATORS}{standalone_chars}])++"
    )
    return _extract_matches(cleaned_text, f"{word_pattern}|[^{TOKEN_SEPARATORS}]")


def words(text: Column) -> Column:
    """Split text into lowercase words on spaces, tabs, line feeds and ASCII punctuation other than the apostrophe."""
    return _extract_matches(lower(text), f"[^{WORD_SEPARATORS}]+")


def _replace_special_chars(text: Column, char_class: str, replacement: str) -> Column:
    """Replace characters in ``char_class``. Printable ASCII, most of any corpus, skips the slower category checks."""
    return regexp_replace(text, f"[[^ -~]&&[{char_class}]]", replacement)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _decompose(text: Column, form: str, is_mark: Callable[[str], bool]) -> Column:
    def strip_marks(value: str | None) -> str | None:
        if value is None or value.isascii():
            return value
        decomposed = unicodedata.normalize(form, value)
        for mark in filter(is_mark, set(decomposed)):
            decomposed = decomposed.replace(mark, "")
        return decomposed

    @arrow_udf("string")
    def decompose(batch: pa.Array) -> pa.Array:
        return pa.array(
            [strip_marks(value) for value in batch.to_pylist()], pa.string()
        )

    return decompose(text)
