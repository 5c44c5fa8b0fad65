"""Generation of random text that matches a regular expression.

Python's ``re`` parses the pattern once, and each node becomes a built-in Spark expression. Alternatives,
repeat counts and characters are sampled uniformly and independently. Wildcards and negated classes draw from
printable ASCII, unbounded quantifiers are capped at ``UNBOUNDED_REPEAT_LIMIT``, anchors emit nothing and a positive
lookaround emits its own text.
"""

from __future__ import annotations

import re
import string
from re import _parser as regex_parser

from tablemimic.functions.draws import RowRandom
from tablemimic.functions.sql import Sql, literal
from tablemimic.functions.strings import (
    ALPHABETS,
    random_length,
    random_chars,
    exclude_chars,
)

UNBOUNDED_REPEAT_LIMIT = 100

_CATEGORY_ALPHABETS = {
    regex_parser.CATEGORY_DIGIT: string.digits,
    regex_parser.CATEGORY_NOT_DIGIT: exclude_chars(string.printable, string.digits),
    regex_parser.CATEGORY_SPACE: ALPHABETS["whitespace"],
    regex_parser.CATEGORY_NOT_SPACE: ALPHABETS["nonwhitespace"],
    regex_parser.CATEGORY_WORD: ALPHABETS["word"],
    regex_parser.CATEGORY_NOT_WORD: ALPHABETS["nonword"],
}

CaptureGroups = dict[int, Sql]


def generate_matching_text(rng: RowRandom, pattern: str | re.Pattern) -> Sql:
    """Generate random text that fully matches ``pattern``.

    Unsupported constructs raise an error rather than being ignored: negative lookarounds, conditionals and
    backreferences to a group that may not have participated in the match.
    """
    return _generate_sequence(_parse_regex(pattern), rng, {})


def min_match_length(pattern: str | re.Pattern) -> int:
    """Return the minimum length of a string that matches ``pattern``."""
    return _parse_regex(pattern).getwidth()[0]


def _parse_regex(pattern: str | re.Pattern) -> regex_parser.SubPattern:
    compiled = re.compile(pattern)
    return regex_parser.parse(compiled.pattern, compiled.flags)


def _generate_sequence(
    parts: regex_parser.SubPattern, rng: RowRandom, groups: CaptureGroups
) -> Sql:
    exprs = [
        _generate_node(part, rng.named(position), groups)
        for position, part in enumerate(parts)
    ]
    return f"concat({', '.join(exprs)})" if exprs else "''"


def _generate_node(part: tuple, rng: RowRandom, groups: CaptureGroups) -> Sql:
    match part:
        case (regex_parser.LITERAL, code_point):
            return literal(chr(code_point))
        case (regex_parser.AT, _):
            return "''"
        case (regex_parser.ASSERT, (_, subpattern)):
            return _generate_sequence(subpattern, rng, groups)
        case (regex_parser.SUBPATTERN, (group_id, _, _, subpattern)):
            groups[group_id] = _generate_sequence(subpattern, rng, groups)
            return groups[group_id]
        case (regex_parser.GROUPREF, group_id) if group_id in groups:
            # Random values are deterministic per row key, so reusing the expression reproduces the captured text.
            return groups[group_id]
        case (regex_parser.BRANCH, (_, branches)):
            cases = (
                f"WHEN {index} THEN {_generate_sequence(branch, rng.named(index), dict(groups))}"
                for index, branch in enumerate(branches)
            )
            return (
                f"CASE {rng.named('option').below(len(branches))} {' '.join(cases)} END"
            )
        case (
            regex_parser.MAX_REPEAT | regex_parser.MIN_REPEAT,
            (min_count, max_count, subpattern),
        ):
            max_count = (
                max(min_count, UNBOUNDED_REPEAT_LIMIT)
                if max_count == regex_parser.MAXREPEAT
                else max_count
            )
            return _generate_repeat(subpattern, min_count, max_count, rng, groups)
    alphabet = _get_node_alphabet(part)
    if not alphabet:
        raise ValueError(f"cannot generate text for the pattern part {part[0]}")
    return random_chars(rng, alphabet, 1, 1)


def _generate_repeat(
    subpattern: regex_parser.SubPattern,
    min_count: int,
    max_count: int,
    rng: RowRandom,
    groups: CaptureGroups,
) -> Sql:
    alphabet = _get_node_alphabet(subpattern[0]) if len(subpattern) == 1 else None
    if alphabet:
        return random_chars(rng, alphabet, min_count, max_count)
    count = random_length(rng, min_count, max_count)
    index_var = f"_turn{len(rng.keys)}"
    body = _generate_sequence(subpattern, rng.per(index_var), dict(groups))
    if min_count:
        # The index counts down, so the last repetition, which later backreferences refer to, always has index 1.
        _generate_sequence(subpattern, rng.per("1"), groups)
    return f"if({count} = 0, '', array_join(transform(sequence({count}, 1), {index_var} -> {body}), ''))"


def _get_node_alphabet(part: tuple) -> str | None:
    """Return the characters allowed by a single-character node, or ``None`` for any other node."""
    match part:
        case (regex_parser.LITERAL, code_point):
            return chr(code_point)
        case (regex_parser.NOT_LITERAL, code_point):
            return exclude_chars(string.printable, chr(code_point))
        case (regex_parser.ANY, _):
            return exclude_chars(string.printable, "\n")
        case (regex_parser.RANGE, (first, last)):
            return "".join(map(chr, range(first, last + 1)))
        case (regex_parser.CATEGORY, category):
            return _CATEGORY_ALPHABETS[category]
        case (regex_parser.IN, [(regex_parser.NEGATE, _), *members]):
            return exclude_chars(
                string.printable, "".join(map(_get_node_alphabet, members))
            )
        case (regex_parser.IN, members):
            return exclude_chars("".join(map(_get_node_alphabet, members)), "")
    return None
