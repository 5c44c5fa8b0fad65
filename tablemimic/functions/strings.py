"""Generation of random text from an alphabet."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from tablemimic.errors import UnknownName
from tablemimic.functions.draws import RowRandom
from tablemimic.functions.sql import Sql, array_literal, literal


def exclude_chars(characters: Iterable[str], exclude: Iterable[str]) -> str:
    """Return the distinct ``characters`` that are not in ``exclude``, in order of first occurrence."""
    excluded = set(exclude)
    return "".join(
        character
        for character in dict.fromkeys(characters)
        if character not in excluded
    )


_ALPHANUMERIC = string.ascii_letters + string.digits

# Predefined ASCII alphabets, by name.
ALPHABETS = {
    "printable": string.printable,
    "letters": string.ascii_letters,
    "uppercase": string.ascii_uppercase,
    "lowercase": string.ascii_lowercase,
    "digits": string.digits,
    "punctuation": string.punctuation,
    "nondigits": string.ascii_letters + string.punctuation,
    "nonletters": string.digits + string.punctuation,
    "whitespace": string.whitespace,
    "nonwhitespace": exclude_chars(string.printable, string.whitespace),
    "normal": _ALPHANUMERIC + " ",
    "word": _ALPHANUMERIC + "_",
    "nonword": exclude_chars(string.printable, _ALPHANUMERIC + "_"),
    "unambiguous": exclude_chars(_ALPHANUMERIC, "0O1lI"),
    "postalsafe": _ALPHANUMERIC + " .-#/",
    "urlsafe": _ALPHANUMERIC + "-._~",
    "domainsafe": _ALPHANUMERIC + "-",
}

# Maximum size of the lookup table of character combinations, which lets one draw pick several characters at once.
_MAX_CHUNKS = 4096
# One 64-bit draw yields this many decimal digits without noticeable bias.
_DIGITS_PER_DRAW = 14


def get_alphabet(name: str) -> str:
    if name not in ALPHABETS:
        raise UnknownName(
            f"unknown alphabet {name!r}; choose from {', '.join(ALPHABETS)}"
        )
    return ALPHABETS[name]


@dataclass(frozen=True)
class TextSpec:
    """Specification for random text of ``min_length`` to ``max_length`` characters from ``alphabet``.

    Each character of ``include`` is inserted at a random position and counts toward the length. Characters of
    ``exclude`` are never sampled. ``alphabet`` holds the characters themselves, not a name; see ``get_alphabet``.
    """

    alphabet: str
    min_length: int = 1
    max_length: int = 10
    include: str = ""
    exclude: str = ""

    def __post_init__(self) -> None:
        if not 0 <= self.min_length <= self.max_length:
            raise ValueError("lengths must satisfy 0 <= min_length <= max_length")
        if len(self.include) > self.max_length:
            raise ValueError("the required characters do not fit into max_length")
        if not exclude_chars(self.alphabet, self.exclude):
            raise ValueError("no character is left to draw")


def random_text(rng: RowRandom, spec: TextSpec) -> Sql:
    """Generate text that satisfies ``spec``, sampling the length, characters and insert positions uniformly."""
    min_length = max(spec.min_length - len(spec.include), 0)
    max_length = spec.max_length - len(spec.include)
    text = random_chars(
        rng, exclude_chars(spec.alphabet, spec.exclude), min_length, max_length
    )
    length = random_length(rng, min_length, max_length)
    for index, character in enumerate(spec.include):
        position = rng.named("position", index).below(f"{length} + {index + 1}")
        text = f"overlay({text} PLACING {literal(character)} FROM int({position}) + 1 FOR 0)"
    return text


def random_length(rng: RowRandom, min_length: int, max_length: int) -> Sql:
    if min_length == max_length:
        return str(min_length)
    return f"({min_length} + int({rng.named('length').below(max_length - min_length + 1)}))"


def random_chars(
    rng: RowRandom, alphabet: str, min_length: int, max_length: int
) -> Sql:
    """Sample ``random_length`` characters independently from ``alphabet``, which must not contain duplicates."""
    length = random_length(rng, min_length, max_length)
    if len(alphabet) == 1 or max_length == 0:
        return f"repeat({literal(alphabet[0])}, {length})"
    if set(alphabet) == set(string.digits) and max_length <= _DIGITS_PER_DRAW:
        return f"left(lpad(string({rng.below(10**max_length)}), {max_length}, '0'), {length})"

    chunk_size = 1
    while chunk_size < max_length and len(alphabet) ** (chunk_size + 1) <= _MAX_CHUNKS:
        chunk_size += 1
    chunks = [
        "".join(characters) for characters in product(alphabet, repeat=chunk_size)
    ]

    def sample_chunk(chunk_rng: RowRandom) -> Sql:
        return f"{array_literal(chunks, 'string')}[int({chunk_rng.below(len(chunks))})]"

    if chunk_size == max_length:
        return f"left({sample_chunk(rng)}, {length})"
    offsets = f"sequence(0, greatest({length} - 1, 0), {chunk_size})"
    return f"left(array_join(transform({offsets}, _place -> {sample_chunk(rng.per('_place'))}), ''), {length})"
