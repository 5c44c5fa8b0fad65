"""Regex patterns and validators for PII that can be identified without context."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


# Maps each kind to (required character, regex, validator). A match counts only if group 1 is captured. Other matches
# consume a failed prefix, which would otherwise be rescanned from each of its characters.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        bool,
    ),
    "ip": (
        ".",
        re.compile(r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
        _is_ip_address,
    ),
    "card": ("", re.compile(r"[0-9]((?:[ -]?[0-9])++)"), _is_card),
    "phone": ("+", re.compile(r"\+([0-9][ ().0-9-]+[0-9])"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind, then start."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS.items()
        if required_char in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
