"""Build the token graph that the skip-chain model uses to tag names and personal numbers.

A token is a run of letters and digits. PII candidates become variables in the graph: capitalized words, numbers, and
the words in an email's local part. All other tokens are fixed to "no entity" and serve as context. Features encode
token shapes, punctuation and cue words, never the words themselves, so a fitted model retains no training text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

import numpy as np

from fitwright.llm.pii_patterns import Span, is_card
from fitwright.llm.skip_chain import TokenGraph
from fitwright.llm.strips import SpanHasher, Strip, ranges, find_runs

LABELS = ("other", "name", "number", "email")
OTHER, NAME, NUMBER, EMAIL = range(len(LABELS))

# One- or two-word phrases that typically precede PII.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "monsieur",
        "madame",
        "mme",
        "señor",
        "señora",
        "sra",
    ),
    "greeting": (
        "dear",
        "hello",
        "hi",
        "hallo",
        "lieber",
        "liebe",
        "bonjour",
        "hola",
        "estimado",
        "estimada",
    ),
    "closing": ("regards", "sincerely", "grüße", "cordialement", "atentamente"),
    "naming": (
        "name is",
        "written by",
        "signed by",
        "name ist",
        "m'appelle",
        "me llamo",
    ),
    "field": ("name", "author", "patient", "customer", "attn", "nom", "nombre"),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "mobile",
        "fax",
        "call",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "account": (
        "card",
        "account",
        "ssn",
        "passport",
        "ending in",
        "konto",
        "compte",
        "cuenta",
    ),
}
NO_CUE, CHECKSUM_CUE = 0, len(CUES) + 1

# Words that often appear capitalized after a cue but are not personal names.
NON_NAME_WORDS = {
    "address": (
        "sir",
        "sirs",
        "madam",
        "reader",
        "user",
        "friend",
        "member",
        "colleague",
        "editor",
    ),
    "audience": (
        "world",
        "all",
        "everyone",
        "everybody",
        "there",
        "team",
        "friends",
        "colleagues",
        "readers",
        "users",
    ),
    "audience_abroad": ("welt", "zusammen", "leute", "tous", "mundo", "todos"),
    "office": ("service", "support", "care", "unknown", "anonymous"),
}

# Recognized separators between tokens. Any other separator, or the start of a text, is a BREAK.
GAPS = {
    "space": (" ",),
    "hyphen": ("-", "'", "’"),
    "dot": (".",),
    "bracket": (" (", ") ", ": ("),
    "stop": (". ",),
    "comma": (", ", ",\n", ",\r\n"),
    "colon": (": ", ":", ".: ", " #"),
}
BREAK, SPACE, HYPHEN, DOT, BRACKET, STOP, COMMA, COLON = range(len(GAPS) + 1)

# Token shapes. Numbers are bucketed by length, with NUMBER_LENGTHS as the inclusive upper bounds.
PLAIN, CAPITALIZED, UPPER, INITIAL, DIGITS = range(5)
NUMBER_LENGTHS = (2, 3, 4, 6, 12, 19)
NUM_SHAPES = DIGITS + len(NUMBER_LENGTHS) + 1
RUN_SIZES, RUN_PLACES = len(NUMBER_LENGTHS) + 1, 4

# Words are similar if they match case-insensitively; numbers are similar if their trailing digits match.
SIMILAR_WORD_LENGTH, SIMILAR_DIGITS = 3, 4

# Cardinality of each feature template's components, in the order used by `_extract_features`.
EVIDENCE_TEMPLATES = (
    (CHECKSUM_CUE + 1, NUM_SHAPES, RUN_PLACES),
    (CHECKSUM_CUE + 1, COLON + 1),
    (CHECKSUM_CUE + 1, RUN_SIZES),
)
CONTEXT_TEMPLATES = (
    (NUM_SHAPES, COLON + 1, NUM_SHAPES),
    (NUM_SHAPES, COLON + 1, NUM_SHAPES),
    (NUM_SHAPES, RUN_SIZES),
)
TEMPLATE_OFFSETS = np.cumsum([0, *map(prod, EVIDENCE_TEMPLATES + CONTEXT_TEMPLATES)])
IS_EVIDENCE = (
    np.arange(TEMPLATE_OFFSETS[-1]) < TEMPLATE_OFFSETS[len(EVIDENCE_TEMPLATES)]
)


@dataclass(frozen=True)
class Mentions:
    """The token graph for a batch of texts, with each variable's offsets in the strip. Texts start at ``bounds``."""

    graph: TokenGraph
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text ``spans`` to variable labels, replacing a disallowed label with the first allowed one."""
        span_labels = _spans_to_labels(self.starts, self.ends, self.bounds, spans)
        allowed = self.graph.allowed
        return np.where(
            allowed[span_labels, np.arange(len(span_labels))],
            span_labels,
            allowed.argmax(axis=0),
        )

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge chained tokens with the same label into entity spans per text, excluding pattern matches."""
        labels = np.where(self.graph.allowed[OTHER], labels, OTHER)
        left, right = self.graph.edges[0]
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[right] = labels[left] == labels[right]
        first_idx, last_idx = (
            np.flatnonzero((labels != OTHER) & ~joined)
            for joined in (is_continuation[:-1], is_continuation[1:])
        )
        spans_by_text: list[list[Span]] = [[] for _ in self.bounds[1:]]
        for label, start, end in zip(
            labels[first_idx], self.starts[first_idx], self.ends[last_idx]
        ):
            text_idx = np.searchsorted(self.bounds, start, "right") - 1
            spans_by_text[text_idx].append(
                Span(
                    LABELS[label],
                    int(start - self.bounds[text_idx]),
                    int(end - self.bounds[text_idx]),
                )
            )
        return spans_by_text


def extract_mentions(
    texts: Sequence[str], matches: Sequence[Sequence[Span]]
) -> Mentions:
    """Build the token graph for full texts. Variables inside pattern ``matches`` are fixed to the match's label."""
    tokens = _Tokens(Strip.of_characters(texts))
    # Only the local part of an email address can contain a name.
    trimmed_matches = [
        [_trim_to_mailbox(text, span) for span in spans]
        for text, spans in zip(texts, matches)
    ]
    fixed_labels = _spans_to_labels(
        tokens.starts, tokens.ends, tokens.bounds, trimmed_matches
    )
    candidates = np.flatnonzero((tokens.shapes != PLAIN) | (fixed_labels != OTHER))
    is_non_name = (
        _lookup_classes(
            tokens.hash(tokens.starts[candidates], tokens.ends[candidates]),
            NON_NAME_WORDS,
        )
        != 0
    )
    is_context = ((tokens.cues_ending_at(candidates) != NO_CUE) | is_non_name) & (
        fixed_labels[candidates] == OTHER
    )
    variable_idx, tokens.shapes[candidates[is_context]] = candidates[~is_context], PLAIN
    starts = tokens.starts[variable_idx]
    ends = tokens.ends[variable_idx]
    fixed_labels = fixed_labels[variable_idx]

    is_number = tokens.shapes[variable_idx] >= DIGITS
    is_unlabelled = fixed_labels == OTHER
    allowed = np.arange(len(LABELS))[:, None] == fixed_labels
    allowed[NAME] |= is_unlabelled & ~is_number
    allowed[NUMBER] |= is_unlabelled & is_number

    is_chained = _chain_mask(tokens, variable_idx)
    skip_edges, context_weights = _build_skip_edges(tokens, variable_idx, is_unlabelled)
    features, has_cue = _extract_features(tokens, variable_idx, is_chained)
    # Split context potentials across similar tokens so a word's rarity penalty applies once, not per occurrence.
    values = (
        np.array(
            [has_cue] * len(EVIDENCE_TEMPLATES)
            + [context_weights] * len(CONTEXT_TEMPLATES)
        )
        * is_unlabelled
    )
    chain_edges = np.flatnonzero(is_chained) - np.array([[1], [0]])
    return Mentions(
        TokenGraph(allowed, features, values, [chain_edges, skip_edges]),
        starts,
        ends,
        tokens.bounds,
    )


class _Tokens:
    """Offsets and shapes of all tokens in a strip. Gaps and cues are looked up on demand for selected tokens."""

    def __init__(self, strip: Strip) -> None:
        code_points = np.flatnonzero(np.bincount(strip.units))
        shape_table = np.zeros(code_points[-1] + 1, np.int8)
        lowercase_table = np.zeros(code_points[-1] + 1, np.uint32)
        shape_table[code_points] = [_token_shape(chr(code)) for code in code_points]
        lowercase_table[code_points] = [
            ord(chr(code).lower()[0]) for code in code_points
        ]
        char_shapes = shape_table.take(strip.units)
        self.units = strip.units
        self.bounds = strip.bounds
        self.hash = SpanHasher(lowercase_table.take(strip.units))
        self.starts, self.ends = find_runs(char_shapes >= PLAIN)
        self.is_first = np.zeros(len(self.starts) + 1, bool)
        self.is_first[np.searchsorted(self.starts, strip.bounds)] = True

        self.shapes = char_shapes[self.starts].astype(np.int64)
        word_idx = np.flatnonzero(self.shapes == CAPITALIZED)
        number_idx = np.flatnonzero(self.shapes == DIGITS)
        second_char = char_shapes[self.starts[word_idx] + 1]
        self.shapes[word_idx] = np.select(
            [second_char < PLAIN, second_char == PLAIN], [INITIAL, CAPITALIZED], UPPER
        )
        lengths = (self.ends - self.starts)[number_idx]
        is_digit = char_shapes[ranges(self.starts[number_idx], lengths)] == DIGITS
        only_digits = (
            np.bincount(
                np.repeat(np.arange(len(number_idx)), lengths),
                is_digit,
                len(number_idx),
            )
            == lengths
        )
        self.shapes[number_idx] = np.where(
            only_digits, DIGITS + np.searchsorted(NUMBER_LENGTHS, lengths), PLAIN
        )

    def gaps_before(self, token_idx: np.ndarray) -> np.ndarray:
        gap_hashes = self.hash(
            self.ends[token_idx - 1], self.starts.take(token_idx, mode="clip")
        )
        return np.where(
            self.is_first[token_idx], BREAK, _lookup_classes(gap_hashes, GAPS)
        )

    def cues_ending_at(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the class of the cue ending at each token, ignoring suffixes of dotted or hyphenated words."""
        starts = self.starts[np.array([token_idx, token_idx - 1])]
        is_standalone = ~np.isin(self.units[starts - 1], (ord("."), ord("-")))
        unigram_cues, bigram_cues = (
            _lookup_classes(self.hash(starts, self.ends[token_idx]), CUES)
            * is_standalone
        )
        return np.where(bigram_cues != NO_CUE, bigram_cues, unigram_cues)

    def text(self, token_idx: int) -> str:
        return (
            self.units[self.starts[token_idx] : self.ends[token_idx]]
            .tobytes()
            .decode("utf-32-le")
        )


def _chain_mask(tokens: _Tokens, variable_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the variables that can continue the previous variable's name or number."""
    gaps = tokens.gaps_before(variable_idx)
    shapes = tokens.shapes[variable_idx]
    prev_shapes = np.roll(shapes, 1)
    is_name_gap = np.isin(gaps, (SPACE, HYPHEN)) | (prev_shapes == INITIAL) & np.isin(
        gaps, (DOT, STOP)
    )
    can_join = np.where(
        shapes >= DIGITS, np.isin(gaps, (SPACE, HYPHEN, DOT, BRACKET)), is_name_gap
    )
    return (
        can_join
        & (np.diff(variable_idx, prepend=-2) == 1)
        & ((shapes >= DIGITS) == (prev_shapes >= DIGITS))
    )


def _build_skip_edges(
    tokens: _Tokens, variable_idx: np.ndarray, is_unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the skip edges between similar tokens in each text, and each variable's context weight.

    In each group of similar tokens, the first unlabelled token links to the other unlabelled tokens and to one token
    with a fixed label. This star topology keeps the edge count linear in the number of tokens and propagates a
    message across a text of any length in two steps.
    """
    starts = tokens.starts[variable_idx]
    ends = tokens.ends[variable_idx]
    is_number = tokens.shapes[variable_idx] >= DIGITS
    eligible = np.flatnonzero(
        ends - starts >= np.where(is_number, SIMILAR_DIGITS, SIMILAR_WORD_LENGTH)
    )
    hashes = tokens.hash(
        np.where(is_number, ends - SIMILAR_DIGITS, starts)[eligible], ends[eligible]
    )
    text_ids = np.searchsorted(tokens.bounds, starts[eligible], "right")
    order = np.lexsort((~is_unlabelled[eligible], hashes, text_ids))
    eligible = eligible[order]
    hashes = hashes[order]
    text_ids = text_ids[order]
    is_hub = (np.diff(text_ids, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
    group_ids = np.cumsum(is_hub) - 1
    is_leaf = ~is_hub & np.roll(is_unlabelled[eligible], 1)
    context_weights = np.ones(len(variable_idx))
    context_weights[eligible] = (
        1 / np.maximum(np.bincount(group_ids, is_unlabelled[eligible]), 1)[group_ids]
    )
    return (
        np.array([eligible[is_hub][group_ids[is_leaf]], eligible[is_leaf]]),
        context_weights,
    )


def _extract_features(
    tokens: _Tokens, variable_idx: np.ndarray, is_chained: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each variable's feature index per template, and whether its run of chained variables has a cue."""
    shapes = tokens.shapes[variable_idx]
    lengths = (tokens.ends - tokens.starts)[variable_idx]
    gap_before = tokens.gaps_before(variable_idx)
    gap_after = tokens.gaps_before(variable_idx + 1)
    prev_shapes = np.where(gap_before == BREAK, PLAIN, tokens.shapes[variable_idx - 1])
    next_shapes = np.where(
        gap_after == BREAK, PLAIN, tokens.shapes.take(variable_idx + 1, mode="clip")
    )

    run_ids = np.cumsum(~is_chained) - 1
    run_starts = np.flatnonzero(~is_chained)
    run_position = np.minimum(
        np.arange(len(variable_idx)) - run_starts[run_ids], RUN_PLACES - 1
    )
    length_bucket = np.searchsorted(
        NUMBER_LENGTHS, np.bincount(run_ids, lengths)[run_ids]
    )
    run_size = np.where(
        shapes >= DIGITS,
        length_bucket,
        np.minimum(np.bincount(run_ids)[run_ids], RUN_SIZES - 1),
    )
    cue = np.where(
        gap_before[run_starts] == BREAK,
        NO_CUE,
        tokens.cues_ending_at(np.maximum(variable_idx[run_starts] - 1, 0)),
    )
    long_numbers = np.flatnonzero((shapes >= DIGITS) & (lengths > NUMBER_LENGTHS[-2]))
    cue[[run_ids[i] for i in long_numbers if is_card(tokens.text(variable_idx[i]))]] = (
        CHECKSUM_CUE
    )
    cue = cue[run_ids]

    evidence = (
        (cue, shapes, run_position),
        (cue, gap_before[run_starts][run_ids]),
        (cue, run_size),
    )
    context = (
        (shapes, gap_before, prev_shapes),
        (shapes, gap_after, next_shapes),
        (shapes, run_size),
    )
    feature_idx = [
        np.ravel_multi_index(parts, dims)
        for parts, dims in zip(
            evidence + context, EVIDENCE_TEMPLATES + CONTEXT_TEMPLATES
        )
    ]
    return np.array(feature_idx) + TEMPLATE_OFFSETS[:-1, None], cue != NO_CUE


def _spans_to_labels(
    starts: np.ndarray,
    ends: np.ndarray,
    bounds: np.ndarray,
    spans: Sequence[Sequence[Span]],
) -> np.ndarray:
    """Label each token by the span that overlaps it. Span kinds other than name and email map to NUMBER."""
    labels = np.full(len(starts), OTHER)
    for text_offset, text_spans in zip(bounds, spans):
        for kind, start, end in text_spans:
            covered = slice(
                ends.searchsorted(text_offset + start, "right"),
                starts.searchsorted(text_offset + end),
            )
            labels[covered] = LABELS.index(kind) if kind in LABELS else NUMBER
    return labels


def _trim_to_mailbox(text: str, span: Span) -> Span:
    return (
        span._replace(end=text.index("@", span.start)) if span.kind == "email" else span
    )


def _lookup_classes(
    hashes: np.ndarray, classes: Mapping[str, Sequence[str]]
) -> np.ndarray:
    """Map each string hash to the 1-based index of the class containing that string, or 0 if there is no match."""
    strip = Strip.of_characters(
        [string for strings in classes.values() for string in strings]
    )
    known_hashes = SpanHasher(strip.units)(strip.bounds[:-1], strip.bounds[1:] - 1)
    class_ids = np.repeat(
        np.arange(len(classes)) + 1, [len(strings) for strings in classes.values()]
    )
    order = np.argsort(known_hashes)
    nearest = order.take(np.searchsorted(known_hashes[order], hashes), mode="clip")
    return np.where(known_hashes[nearest] == hashes, class_ids[nearest], 0)


def _token_shape(character: str) -> int:
    """Return the shape of a token starting with this character, or -1 if the character is not alphanumeric."""
    if not character.isalnum():
        return -1
    return (
        DIGITS
        if "0" <= character <= "9"
        else CAPITALIZED if character.isupper() else PLAIN
    )
