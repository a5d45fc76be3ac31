"""License detection by hashing normalized text, based on the SPDX matching guidelines.

Documents and known license texts are normalized the same way and then joined on their digests. Only a complete known
text can match. It must span the whole document, a passage that ends at a paragraph boundary, a single paragraph or a
single line, so prose that merely mentions a license is not flagged.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from fitwright.functions.columns import constant, named
from fitwright.llm.license_texts import iter_license_texts
from fitwright.llm.rows import text_or_empty
from fitwright.operators.joins import lookup_join
from fitwright.sources.tables import small_table

# Spelling variant -> canonical spelling.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Category precedence for documents with multiple licenses: the first that applies wins. "reserved" comes last because
# "All rights reserved" often precedes a license grant.
CATEGORIES = ("noncommercial", "copyleft", "permissive", "reserved")

# Patterns for phrases that name the copyright holder, mapped to their generic replacements.
HOLDER_PATTERN = ".{1,160}?"
HOLDER_PHRASES = {
    f"(?:neither the names? of {HOLDER_PATTERN} may|the names? of {HOLDER_PATTERN} may not) be used to endorse": "no name may endorse",
    f"provided by {HOLDER_PATTERN} as is": "provided by the holder as is",
    f"as is and {HOLDER_PATTERN} disclaims": "as is and the holder disclaims",
    f"in no event shall {HOLDER_PATTERN} be liable": "in no event shall the holder be liable",
}
HOLDER_KEYWORDS = ("to endorse", "as is", "be liable")

# Known texts of at least MIN_PASSAGE characters are also searched for as passages, by prefix and length.
MIN_PASSAGE, OPENING = 150, 32
MAX_PASSAGE_SHAPES = 10_000

TAG = "spdx license identifier "
TAG_OPERATOR = " (?:or(?! later)|and|with) "

# Require a copyright symbol or a year, so a wrapped sentence that happens to start with "copyright" does not match.
# Names can contain periods, so the statement runs to the end of the line unless a possible license grant follows.
COPYRIGHT_MARK = r"(?:©|\(c\) *[0-9]{4}|copyright[ :]*(?:©|\(c\)|[0-9]{4}|[<\[{]y))"
GRANT_KEYWORD = (
    r"(?:licen[sc]ed|released|distributed|this|spdx|permission|redistribution)\b"
)
COPYRIGHT = rf"{COPYRIGHT_MARK}[^\n]*?(?:[.;] +(?={GRANT_KEYWORD})|$)"
# Directly before a license grant, "all rights reserved" is part of the copyright statement.
REDUNDANT_RIGHTS_RESERVED = r"all rights reserved(?=\n++(?:redistribution and use|permission is hereby|permission to use))"
LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
LINE_PREFIX = rf"(?md)^[^\p{{L}}\p{{N}}©(\n]*+(?:{COPYRIGHT}|{LIST_MARKER})"
NON_WORD_CHARS = r"[^\p{L}\p{N}\n]++"


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in license texts and notices with columns ``license``, ``category`` and ``text``."""
    return small_table(
        spark, iter_license_texts(), "license string, category string, text string"
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Detect licenses and return one row per document.

    The columns are ``doc_id``, ``digest``, the sorted ``licenses``, their strictest ``category``, and ``matches``.
    Each match has a ``license`` and an ``extent``: ``document``, ``paragraph`` or ``line`` (with a zero-based
    ``number``), ``passage``, or ``operand`` of an SPDX expression. The join uses digests only, and the shuffle is
    limited to one row per document plus the matches.

    Documents with no license, including null or empty texts, get empty lists and a null category. Rows with the same
    key (including null) and normalized text are deduplicated. Other columns are ignored, and empty input returns no
    rows. Very long texts are scanned in full, so a task needs 20 to 55 times the text size in memory.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    entries = _with_normalized_text(catalogue, "text", "license", "category").where(
        col("wording") != ""
    )
    license_digests = entries.select(
        "license", "category", sha2("wording", 256).alias("part_digest")
    ).distinct()

    normalized_docs = _with_normalized_text(
        docs, text, named(key).alias("doc_id")
    ).withColumn("digest", sha2("wording", 256))
    parts = concat(
        array(_part_struct("document", lit(0), col("digest"))),
        _hash_parts(
            "paragraph",
            when(size("paragraphs") > 1, col("paragraphs")).otherwise(array()),
        ),
        _hash_parts("line", transform(split("lines", r"\n"), _normalize_wording)),
        _hash_parts("passage", _candidate_passages(entries), numbered=False),
        _hash_parts("operand", _split_spdx_expression(col("lines")), numbered=False),
    )
    joined_df = lookup_join(
        normalized_docs.select("doc_id", "digest", inline(parts)),
        license_digests,
        ["part_digest"],
    )

    is_match = col("license").isNotNull()
    category_rank = array_position(
        constant(CATEGORIES, "array<string>"), col("category")
    )
    return (
        joined_df.where(is_match | (col("extent") == "document"))
        .groupBy("doc_id", "digest")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.min(when(is_match, struct(category_rank, "category")))["category"].alias(
                "category"
            ),
            sort_array(
                collect_set(when(is_match, struct("license", "extent", "number")))
            ).alias("matches"),
        )
    )


def normalize_lines(text: Column) -> Column:
    """Lowercase each line, collapse whitespace, and strip copyright statements, list markers and punctuation."""
    lines = replace(lower(text), lit("&"), lit(" and "))
    words = regexp_replace(regexp_replace(lines, LINE_PREFIX, ""), NON_WORD_CHARS, " ")
    trimmed = replace(
        replace(trim(words), lit(" \n"), lit("\n")), lit("\n "), lit("\n")
    )
    return regexp_replace(trimmed, REDUNDANT_RIGHTS_RESERVED, "")


def _with_normalized_text(
    df: DataFrame, text: str, *keep_cols: Column | str
) -> DataFrame:
    """Select ``keep_cols`` and the normalized text as ``lines``, ``paragraphs`` and a single-line ``wording``."""

    def normalize_paragraph(paragraph: Column) -> Column:
        return _normalize_wording(replace(paragraph, lit("\n"), lit(" ")))

    lines_df = df.select(
        *keep_cols, normalize_lines(text_or_empty(text)).alias("lines")
    )
    paragraphs_df = lines_df.withColumn(
        "paragraphs", transform(split("lines", r"\n{2,}"), normalize_paragraph)
    )
    return paragraphs_df.withColumn(
        "wording", array_join(array_remove("paragraphs", ""), " ")
    )


def _normalize_wording(words: Column) -> Column:
    """Canonicalize spelling variants and replace copyright holder names with generic phrases."""
    padded = concat(lit(" "), words, lit(" "))
    replacements = constant(
        [
            [f" {variant} ", f" {canonical} "]
            for variant, canonical in SPELLING_VARIANTS.items()
        ],
        "array<array<string>>",
    )
    respelled = aggregate(
        replacements, padded, lambda acc, pair: replace(acc, pair[0], pair[1])
    )
    without_holders = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), HOLDER_PHRASES.items(), respelled
    )
    # Most texts need no replacements, and a single regex check is cheaper than attempting each one.
    needs_replacement = padded.rlike(
        f" (?:{'|'.join([*SPELLING_VARIANTS, *HOLDER_KEYWORDS])}) "
    )
    return trim(when(needs_replacement, without_holders).otherwise(words))


def _candidate_passages(entries: DataFrame) -> Column:
    """Extract passages that have the prefix and length of a long known text and end at a paragraph boundary.

    Passages equal to the whole document or a whole paragraph are excluded.
    """
    long_texts = entries.where(F.length("wording") >= MIN_PASSAGE)
    signatures = long_texts.select(
        left("wording", lit(OPENING)), F.length("wording")
    ).distinct()
    if len(signatures := signatures.take(MAX_PASSAGE_SHAPES + 1)) > MAX_PASSAGE_SHAPES:
        raise ValueError(
            f"A catalogue can have at most {MAX_PASSAGE_SHAPES} long texts."
        )
    patterns = {prefix: [] for prefix, _ in signatures}
    for prefix, length in signatures:
        patterns[prefix].append(
            "(?s)" + prefix.replace(" ", r"\s") + rf".{{{length - OPENING}}}(?![^\n])"
        )
    matched_prefixes = F.filter(
        constant(list(patterns), "array<string>"),
        lambda prefix: col("wording").contains(prefix),
    )
    candidate_patterns = flatten(
        transform(
            matched_prefixes,
            lambda prefix: constant(patterns, "map<string, array<string>>")[prefix],
        )
    )
    text_with_breaks = array_join(array_remove("paragraphs", ""), "\n")
    matches = flatten(
        transform(
            candidate_patterns,
            lambda pattern: regexp_extract_all(text_with_breaks, pattern, 0),
        )
    )
    passages = transform(matches, lambda passage: replace(passage, lit("\n"), lit(" ")))
    return F.filter(
        passages,
        lambda passage: (passage != col("wording"))
        & ~array_contains("paragraphs", passage),
    )


def _split_spdx_expression(lines: Column) -> Column:
    """Split compound SPDX expressions into one tag per license."""
    expressions = regexp_extract_all(lines, lit(f"{TAG}(.*{TAG_OPERATOR}.*)"), 1)
    operands = flatten(
        transform(expressions, lambda expression: split(expression, TAG_OPERATOR))
    )
    return transform(operands, lambda operand: concat(lit(TAG), operand))


def _hash_parts(extent: str, parts: Column, numbered: bool = True) -> Column:
    return transform(
        parts,
        lambda part, index: _part_struct(
            extent, when(lit(numbered), index), sha2(part, 256)
        ),
    )


def _part_struct(extent: str, number: Column, digest: Column) -> Column:
    return struct(
        lit(extent).alias("extent"), number.alias("number"), digest.alias("part_digest")
    )
