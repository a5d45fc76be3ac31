"""Brute-force reference implementations of the corpus operators in pure Python."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, combinations, dropwhile, pairwise

import numpy as np
import xxhash
from tokenizers import Tokenizer

from fitwright.llm.licenses import SPELLING_VARIANTS
from fitwright.llm.quality import NGRAM_HASH_BASE
from fitwright.llm.strips import HASH_BASE

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def validate_sequence_lengths(chunks, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that IDs are consecutive and chunks are contiguous and fit ``capacity``."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    sequence_lengths = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def simhash(text: str | None, size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if roots[left] != roots[right]
    ]:
        for left, right in unmerged_edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return components(fingerprints, edges)


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii(pii_type, match[0])
    ]


def top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    """Return (query ID, rank, candidate ID, inner product) rows for the top ``k`` candidates per query."""
    rows = []
    for query_id, query in queries.items():
        eligible = {
            key: vector
            for key, vector in candidates.items()
            if key != query_id and len(vector) == len(query)
        }
        neighbors = sorted(
            (-inner_product(query, vector), key) for key, vector in eligible.items()
        )[:k]
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(neighbors, start=1)
        ]
    return sorted(rows)


def inner_product(left, right):
    *_, total = accumulate(x * y for x, y in zip(left, right))
    return total


def terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def ngram_buckets(text: str | None) -> list[int]:
    tokens = terms(text)
    ngrams = [
        tokens[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(tokens) - size + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def importance_resample(
    docs: list[tuple], target_texts: list[str], percent: int = 5
) -> list[tuple]:
    """Return a (key, feature count, weight, score, rank) row per document. Unselected documents have no rank."""
    features = [ngram_buckets(text) for _, text in docs]
    raw_counts, target_counts = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (features, map(ngram_buckets, target_texts))
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows = []
    for (key, _), buckets in zip(docs, features):
        key_hash = int(
            sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16
        )
        weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((key_hash + 0.5) / 2**32)))
        rows.append([key, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [row for row, (_, text) in zip(rows, docs) if len(terms(text)) >= 20]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return list(map(tuple, rows))


def bm25_ranking(docs: list[tuple], queries: list[tuple], k: int = 10) -> list[tuple]:
    """Return (query ID, rank, document ID, BM25 score) rows for the top ``k`` documents per query."""
    doc_term_freqs = [
        (key, tf)
        for key, text in docs
        if (tf := Counter(terms(text))) and key is not None
    ]
    num_docs = len(doc_term_freqs)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    rows = []
    for query_id, text in queries:
        query_terms, scores = set(terms(text)), []
        for key, tf in doc_term_freqs:
            length_norm = 100 - 90 + 90 * tf.total() * num_docs // total_length
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
                for t in query_terms
                if tf[t]
            )
            scores.append((-score, key))
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], start=1)
            if score
        ]
    return rows


def cosine_groups(
    keys: list[int], matrix: np.ndarray, labels: np.ndarray, min_cosine: float = 0.98
) -> list[tuple]:
    """Compare all pairs and return (key, degree, smallest key in the component, whether the two keys match) rows."""
    norms = np.sqrt(np.square(matrix := matrix.astype(float)).sum(axis=1))
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = components(
        keys,
        [(keys[left], keys[right]) for left, right in np.argwhere(np.triu(adjacency))],
    )
    return sorted(
        (key, degree, roots[key], roots[key] == key)
        for key, degree in zip(keys, adjacency.sum(axis=1).tolist())
    )


def chat_digests(rows: list[tuple]) -> list[tuple]:
    """Return an (ID, turn count, turns digest, assistant text length, assistant text digest) row per conversation."""
    conversations, digests = defaultdict(list), []
    for key, _, role, text in sorted(rows):
        conversations[key].append((role, text))
    for key, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (
                key,
                len(turns),
                sha256(transcript).hexdigest(),
                len(assistant_text),
                sha256(assistant_text.encode()).hexdigest(),
            )
        )
    return digests


def normalize_license_text(text: str) -> str:
    """Remove copyright statements, list markers, punctuation and copyright holder names, and standardize spelling."""
    tokens = []
    for line in text.lower().replace("&", " and ").split("\n"):
        line = "".join(
            dropwhile(
                lambda character: not character.isalnum() and character not in "©(",
                line,
            )
        )
        marker, separator, rest = line.partition(" ")
        if re.match(r"(copyright )?(©|\(c\) \d{4})|copyright \d{4}", line):
            grant_prefixes = ("licensed", "released", "this", "permission")
            line = " ".join(
                dropwhile(
                    lambda sentence: not sentence.startswith(grant_prefixes),
                    line.split(". "),
                )
            )
        elif separator and re.fullmatch(r"\(?(\d\d?|[a-z]|[ivx]{2,4})[.)]", marker):
            line = rest
        tokens += "".join(
            character if character.isalnum() else " " for character in line
        ).split()
    normalized = f" {' '.join(tokens)} "
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = normalized.replace(f" {variant} ", f" {canonical} ")
    for prefix, suffix, replacement in [
        ("neither the name of", "may be used to endorse", "no name may endorse"),
        ("provided by", "as is", "provided by the holder as is"),
        ("as is and", "disclaims", "as is and the holder disclaims"),
        ("in no event shall", "be liable", "in no event shall the holder be liable"),
    ]:
        before, _, rest = normalized.partition(f" {prefix} ")
        name, matched_suffix, after = rest.partition(f" {suffix} ")
        normalized = (
            f"{before} {replacement} {after}"
            if matched_suffix and len(name) <= 160
            else normalized
        )
    return normalized.strip()


def subword_buckets(text: str, num_bits: int) -> list[int]:
    """Return the hash bucket of every word, word bigram and within-word character 3- to 5-gram."""
    encoded_words = [list(map(ord, word)) for word in words(text)]
    word_hashes = [
        sum(code * HASH_BASE ** (i + 2) for i, code in enumerate(word)) % 2**64
        for word in encoded_words
    ]
    bigram_hashes = [
        (second - first) * HASH_BASE % 2**64 for first, second in pairwise(word_hashes)
    ]
    padded_words = [[ord(" "), *word, ord(" ")] for word in encoded_words]
    char_ngrams = [
        word[i : i + size]
        for word in padded_words
        for size in (3, 4, 5)
        for i in range(len(word) - size + 1)
    ]
    ngram_hashes = [
        sum(
            code * int(NGRAM_HASH_BASE) ** (len(ngram) - i)
            for i, code in enumerate(ngram)
        )
        % 2**32
        for ngram in char_ngrams
    ]
    return [value >> (64 - num_bits) for value in word_hashes + bigram_hashes] + [
        value >> (32 - num_bits) for value in ngram_hashes
    ]


def spark_hash(*values: int | str) -> int:
    """Compute Spark's ``xxhash64`` of 64-bit integers and strings, seeding each hash with the previous one."""
    digest = 42
    for value in values:
        content = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(content, digest)
    return digest - (digest >> 63 << 64)


def _is_valid_pii(pii_type: str, candidate: str) -> bool:
    digits = re.sub("[^0-9]", "", candidate)
    if pii_type == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if pii_type == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return pii_type == "email" or 9 <= len(digits) <= 15
