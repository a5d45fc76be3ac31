"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, card numbers and phone numbers.

Each kind is matched left to right without overlaps. A match that fails validation is discarded, and its substrings
are not retried. All searches run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """A labeled text span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the valid pattern matches, ordered by kind and then by start offset."""
    spans = list(_find_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", IP, _is_ip),
            ("card", CARD, is_card),
            ("phone", PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_card(number: str) -> bool:
    """Return whether ``number`` has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(DIGIT.findall(number))]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_phone(number: str) -> bool:
    return 9 <= len(DIGIT.findall(number)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and scanning backward for the local part.

    Matching the local part first would take quadratic time on long words.
    """
    min_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()
