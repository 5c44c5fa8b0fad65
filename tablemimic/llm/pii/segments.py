"""Candidate segment generation and segment-level feature extraction.

An entity can appear anywhere in a text, but is limited to a single line and a maximum number of tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from tablemimic.llm.pii.patterns import extract_digits, passes_luhn

MAX_TOKENS = 16
MAX_WORDS = 8
# Size of the left context window searched for a segment's cue words.
CONTEXT_TOKENS = 5
# Sentinel piece used to pad both ends of a text.
BOUNDARY = ""

# A piece is a token together with its leading whitespace.
_TOKEN_PATTERN = re.compile(r"\s*+(?:[^\W_]+|\S)")
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_CHARACTERS_AT_ONCE = 1 << 14


class Segment(NamedTuple):
    """A candidate entity covering code points ``start`` to ``end`` of a text, with its features."""

    start: int
    end: int
    features: list[str]


class Token(NamedTuple):
    gap: str
    word: str
    shape: str
    is_word: bool


def iter_candidate_segments(text: str) -> Iterator[Segment]:
    """Yield all candidate segments in ascending order of end offset."""
    pieces = [
        BOUNDARY,
        BOUNDARY,
        *_TOKEN_PATTERN.findall(text.rstrip()),
        BOUNDARY,
        BOUNDARY,
    ]
    tokens = list(map(token_of, pieces))
    ends = list(accumulate(map(len, pieces)))
    words_before = [0, *accumulate(token.is_word for token in tokens)]
    for last, last_token in enumerate(tokens):
        if not last_token.is_word or _is_compound(*tokens[last : last + 3]):
            continue
        for first in range(last, max(1, last - MAX_TOKENS), -1):
            first_token = tokens[first]
            if words_before[last + 1] - words_before[first] > MAX_WORDS:
                break
            if can_open(first_token) and not _is_compound(
                *tokens[first - 2 : first + 1]
            ):
                start = ends[first] - len(pieces[first].lstrip())
                yield Segment(
                    start, ends[last], extract_features(pieces, tokens, first, last)
                )
            if first_token.gap == "\n":
                break


def split_into_chunks(text: str) -> Iterator[str]:
    """Split ``text`` into moderately sized chunks that end on token boundaries, dropping trailing whitespace."""
    start, size = 0, len(text.rstrip())
    while start < size:
        end = _TOKEN_PATTERN.match(
            text, min(start + _CHARACTERS_AT_ONCE, size - 1)
        ).end()
        yield text[start:end]
        start = end


def count_tokens(text: str) -> int:
    """Count the tokens in ``text``. A segment's shape and outline strings have the same token count as the segment."""
    return len(_TOKEN_PATTERN.findall(text))


def token_of(piece: str) -> Token:
    word = piece.lstrip()
    if word.isdigit():
        shape = f"9{min(len(word), 20)}"
    elif word.isalpha():
        shape = "a" if word.islower() else "Aa" if word.istitle() else "U"
    elif word.isalnum():
        shape = f"x{min(len(word).bit_length(), 6)}"
    else:
        shape = word
    gap = "\n" if "\n" in piece or piece == BOUNDARY else "" if word == piece else " "
    return Token(gap, word.lower() if word.isalpha() else shape, shape, word.isalnum())


def can_open(token: Token) -> bool:
    return token.is_word or token.shape == "("


def can_link(token: Token) -> bool:
    return token.shape in (".", "-", "_", "/") and not token.gap


def _is_compound(left: Token, connector: Token, right: Token) -> bool:
    """Return whether the tokens form a compound such as ``3.14`` or ``top-ten``, which an entity cannot split."""
    return left.is_word and right.is_word and can_link(connector) and not right.gap


def extract_features(
    pieces: Sequence[str], tokens: Sequence[Token], first: int, last: int
) -> list[str]:
    """Extract features for tokens ``first`` through ``last``. ``SegmentSearch`` must account for every feature."""
    segment_tokens = tokens[first : last + 1]
    prev_token = tokens[first - 1]
    next_token = tokens[last + 1]
    first_token = segment_tokens[0]
    last_token = segment_tokens[-1]
    content = "".join(pieces[first : last + 1]).lstrip()
    digits = extract_digits(content)
    outline = first_token.shape[0] + "".join(
        token.gap + token.shape[0] for token in segment_tokens[1:]
    )
    cues = [
        token.word
        for token in tokens[max(0, first - CONTEXT_TOKENS) : first]
        if token.is_word
    ][::-1] + ["", ""]
    features = [
        "bias",
        "shape="
        + first_token.shape
        + "".join(token.gap + token.shape for token in segment_tokens[1:]),
        "outline=" + outline,
        f"tokens={len(segment_tokens)}",
        f"digits={min(len(digits), 20)}",
        f"size={len(content).bit_length()}",
        f"ends={first_token.shape} {last_token.shape}",
        "opens=" + first_token.shape,
        "closes=" + last_token.shape,
        "first=" + first_token.word,
        "last=" + last_token.word,
        f"left={prev_token.shape}{first_token.gap}{first_token.shape[0]}",
        f"right={last_token.shape[0]}{next_token.gap}{next_token.shape}",
        "before=" + prev_token.word,
        "after=" + next_token.word,
        "cue=" + cues[0],
        f"cues={cues[1]} {cues[0]}",
        *dict.fromkeys("near=" + cue for cue in cues[:2]),
        *dict.fromkeys("has=" + token.word for token in segment_tokens),
        *dict.fromkeys("holds=" + token.shape for token in segment_tokens),
    ]
    if 13 <= len(digits) <= 19 and all(
        token.shape[0] in "9-" for token in segment_tokens
    ):
        features += [
            f"luhn={passes_luhn(digits)}",
            f"luhn={passes_luhn(digits)} {outline}",
        ]
    if _IBAN_PATTERN.fullmatch(compact := content.replace(" ", "")):
        remainder = (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
        )
        features.append(f"iban={remainder == 1}")
    return features
