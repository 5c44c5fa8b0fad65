"""Vectorised pruning of the candidate segments in full texts, keeping the few that could be entities.

Text outside entities scores 0, so a segment without a positive score is never part of the best labelling. Segments
are pruned by an upper bound on their score, with weights rounded up and the best case assumed for any checksum.
That bound is computed only where a looser, much cheaper bound, evaluated for every segment, is positive.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import accumulate, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablemimic.llm.pii.segments import (
    CONTEXT_TOKENS,
    BOUNDARY,
    MAX_TOKENS,
    MAX_WORDS,
    Segment,
    Token,
    can_link,
    can_open,
    count_tokens,
    extract_features,
    split_into_chunks,
    token_of,
)

_POINTS_AT_ONCE = 1 << 18
_OPENERS_AT_ONCE = 1 << 15
# Number of tokens after a segment's first token that it can depend on.
_LOOKAHEAD_TOKENS = MAX_TOKENS + 1
# Per length, selects the last token of the segments starting at all but a block's final ``_LOOKAHEAD_TOKENS`` tokens.
_LAST_TOKEN_SLICES = {
    length: slice(length - 1, length - 1 - _LOOKAHEAD_TOKENS)
    for length in range(1, MAX_TOKENS + 1)
}
# Out-of-vocabulary sentinel. Tokens never contain whitespace, so it cannot collide with one.
_UNKNOWN = "\t"
# Exceeds the feature count of any segment, so that sums of quantised weights fit in int16.
_MAX_FEATURES = 2 * MAX_TOKENS + 32
# NumPy copies rows of this many quantised weights much faster than narrower ones.
_MIN_COLUMNS = 16
_SIGNATURES = 1 << 20
# Sentinel for a text boundary. It is outside the Unicode range, so no text contains it.
_BOUNDARY_CODE_POINT = sys.maxunicode + 1
_SPACE, _MARK, _SMALL, _CAPITAL, _OTHER_ALPHANUMERIC = range(5)
_PLAIN_TOKENS = [
    Token(gap, _UNKNOWN, shape, True)
    for gap in ("", " ", "\n")
    for shape in ("a", "Aa")
]


class _DictionaryEncoded(NamedTuple):
    """A dictionary-encoded sequence, stored as ``codes`` that index into its distinct ``values``."""

    codes: np.ndarray
    values: list

    @classmethod
    def of(cls, items: Iterable[Hashable]) -> _DictionaryEncoded:
        value_to_code = defaultdict(count().__next__)
        return cls(
            np.fromiter(map(value_to_code.__getitem__, items), np.int64),
            list(value_to_code),
        )

    def at(self, indices: np.ndarray) -> _DictionaryEncoded:
        return _DictionaryEncoded(self.codes[indices], self.values)

    def shifted(self, by: int) -> _DictionaryEncoded:
        return _DictionaryEncoded(np.roll(self.codes, by), self.values)

    def map(self, func: Callable) -> _DictionaryEncoded:
        return _DictionaryEncoded.of(map(func, self.values)).at(self.codes)

    def array(self, func: Callable) -> np.ndarray:
        return np.array(list(map(func, self.values)))[self.codes]

    def joined(
        self, other: _DictionaryEncoded, separator: str = ""
    ) -> _DictionaryEncoded:
        size = len(other.values)
        pairs = self.codes * size + other.codes
        if len(self.values) * size <= 4 * len(pairs):
            lookup = np.zeros(len(self.values) * size, np.int64)
            lookup[pairs] = 1
            distinct = np.flatnonzero(lookup)
            lookup[distinct] = np.arange(len(distinct))
            codes = lookup[pairs]
        else:
            distinct, codes = np.unique(pairs, return_inverse=True)
        return _DictionaryEncoded(
            codes,
            [
                self.values[p // size] + separator + other.values[p % size]
                for p in distinct.tolist()
            ],
        )

    def previous_equal(self) -> np.ndarray:
        """Return the index of each item's previous occurrence, or -1 if there is none."""
        order = np.argsort(
            self.codes.astype(np.min_scalar_type(len(self.values))), kind="stable"
        )
        previous = np.full(len(order), -1)
        previous[order[1:]] = np.where(np.diff(self.codes[order]) == 0, order[:-1], -1)
        return previous


class _TokenBlock:
    """A block of code points ending on a token boundary, with the start and end offsets of each token."""

    def __init__(self, code_points: np.ndarray) -> None:
        self.points = code_points
        self.classes = _build_character_classes().take(code_points)
        in_token = self.classes != _SPACE
        in_word = self.classes >= _SMALL
        is_break = np.concatenate([[True], ~(in_word[:-1] & in_word[1:]), [True]])
        self.starts = np.flatnonzero(in_token & is_break[:-1])
        self.ends = np.flatnonzero(in_token & is_break[1:]) + 1

    def pieces(self, indices: np.ndarray) -> _DictionaryEncoded:
        buffers = [
            None,
            pa.py_buffer(np.append(0, self.ends) * self.points.itemsize),
            pa.py_buffer(self.points),
        ]
        encoded = (
            pa.Array.from_buffers(pa.large_binary(), len(self.ends), buffers)
            .take(indices)
            .dictionary_encode()
        )
        boundary_bytes = _boundary_padding(1).tobytes()
        distinct = encoded.dictionary.to_pylist()
        texts = [
            (
                BOUNDARY
                if raw == boundary_bytes
                else raw.decode("utf-32-le", "surrogatepass")
            )
            for raw in distinct
        ]
        return _DictionaryEncoded(encoded.indices.to_numpy(), texts)

    def owners(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of the piece containing each code point selected by ``mask``."""
        return np.searchsorted(self.ends, np.flatnonzero(mask), "right")


class SegmentSearch:
    """Candidate segment search for a model with one row of ``weights`` per entry of ``features``."""

    def __init__(self, features: Mapping[str, int], weights: np.ndarray) -> None:
        self._features = features
        self._absent = len(weights)
        self._n_kinds = weights.shape[1]
        scale = np.iinfo(np.int16).max // _MAX_FEATURES / (np.abs(weights).max() or 1)
        quantised = np.vstack(
            [np.floor(weights * scale) + 1, np.zeros(weights.shape[1])]
        ).astype(np.int16)
        self._weights = np.pad(
            quantised, [(0, 0), (0, max(0, _MIN_COLUMNS - weights.shape[1]))], "edge"
        )
        self._words = {
            word for name in features for word in name.partition("=")[2].split(" ")
        } | {""}
        self._may_be_known = np.zeros(_SIGNATURES, bool)
        self._may_be_known[
            [
                sum(ord(letter) ** 3 for letter in word[1:]) % _SIGNATURES
                for word in self._words
            ]
        ] = True
        shape_features = (
            name for name in features if name.startswith(("shape=", "outline="))
        )
        self._beginnings = {
            prefix for name in shape_features for prefix in accumulate(name)
        }
        luhn, iban = (
            [name for name in features if name.startswith(prefix)]
            for prefix in ("luhn=", "iban=")
        )
        self._card_gain = self._most(n for n in luhn if " " in n) + self._most(
            n for n in luhn if " " not in n
        )
        self._account_gain = self._most(iban)
        self._ends_gain = self._most_by("ends=", lambda pair: pair.partition(" ")[0])
        # Per segment length, an upper bound on the score from its token count, size, shape and outline features.
        self._length_gain = self._by_number("tokens=", MAX_TOKENS) + self._by_number(
            "size=", 64
        ).max(axis=0)
        shape_gain, outline_gain = (
            self._most_by(prefix, count_tokens) for prefix in ("shape=", "outline=")
        )
        for length in _LAST_TOKEN_SLICES:
            self._length_gain[length] += shape_gain.get(length, 0) + outline_gain.get(
                length, 0
            )

    def promising(self, texts: Sequence[str]) -> Iterator[tuple[int, Segment]]:
        """Yield (text index, segment) for every candidate that may score above 0 for some kind, in arbitrary order."""
        text_starts = list(
            accumulate(
                (len(text.rstrip()) + CONTEXT_TOKENS for text in texts),
                initial=CONTEXT_TOKENS,
            )
        )
        for offset, block in _blocks(texts):
            candidates = list(self._search(block))
            pieces = block.pieces(
                np.array(
                    [
                        i
                        for a, b in candidates
                        for i in range(a - CONTEXT_TOKENS, b + 2)
                    ],
                    int,
                )
            )
            tokens, codes = list(map(token_of, pieces.values)), iter(
                pieces.codes.tolist()
            )
            for first, last in candidates:
                window = list(islice(codes, CONTEXT_TOKENS + last - first + 2))
                features = extract_features(
                    [pieces.values[c] for c in window],
                    [tokens[c] for c in window],
                    CONTEXT_TOKENS,
                    len(window) - 2,
                )
                start = offset + int(block.starts[first])
                end = offset + int(block.ends[last])
                text_index = bisect_right(text_starts, start) - 1
                yield text_index, Segment(
                    start - text_starts[text_index],
                    end - text_starts[text_index],
                    features,
                )

    def _tokens(self, block: _TokenBlock) -> _DictionaryEncoded:
        """Convert each piece to a token, bypassing ``_token`` for plain words known to be out of vocabulary."""
        first_char_classes = block.classes[block.starts]
        is_irregular = block.classes > _SMALL
        is_irregular[block.starts] = False
        prefix_hashes = np.cumsum(
            block.points * block.points * block.points, dtype=np.uint32
        )
        needs_parsing = self._may_be_known[
            (prefix_hashes[block.ends - 1] - prefix_hashes[block.starts]) % _SIGNATURES
        ]
        needs_parsing |= (first_char_classes != _SMALL) & (
            first_char_classes != _CAPITAL
        )
        needs_parsing[block.owners(is_irregular)] = True
        gaps = (block.starts > np.append(0, block.ends[:-1])).astype(np.int64)
        gaps[block.owners(block.points == ord("\n"))] = 2
        codes = 2 * gaps + (first_char_classes == _CAPITAL)
        indices = np.flatnonzero(needs_parsing)
        parsed = block.pieces(indices).map(self._token)
        codes[indices] = parsed.codes + len(_PLAIN_TOKENS)
        return _DictionaryEncoded(codes, _PLAIN_TOKENS + parsed.values)

    def _search(self, block: _TokenBlock) -> Iterator[tuple[int, int]]:
        """Yield the first and last token indices of unpruned segments, extending each batch one token at a time."""
        tokens = self._tokens(block)
        words = tokens.map(lambda t: t.word)
        shapes = tokens.map(lambda t: t.shape)
        suffixes = tokens.map(lambda t: t.gap + t.shape), tokens.map(
            lambda t: t.gap + t.shape[:1]
        )
        initial_prefixes = shapes.map(lambda shape: "shape=" + shape), shapes.map(
            lambda shape: "outline=" + shape[:1]
        )
        is_word = tokens.array(lambda t: t.is_word)

        starts, ends = block.starts, block.ends
        digit_cumsum = np.searchsorted(
            np.flatnonzero((block.points >= ord("0")) & (block.points <= ord("9"))),
            ends,
        )
        size_weights = self._by_number("size=", 64)
        digit_weights = self._by_number("digits=", 20)
        digit_weights[13:20] += self._card_gain
        digit_weights[2:] += self._account_gain
        length_weights = self._by_number("tokens=", MAX_TOKENS)

        start_scores = self._opening(words, shapes, suffixes[1], is_word)
        end_scores = self._closing(words, shapes, suffixes[0])
        presence_features = {"has=": words, "holds=": shapes}
        presence_rows = [
            (self._rows(prefix, seq), seq.previous_equal())
            for prefix, seq in presence_features.items()
        ]
        is_candidate = _build_candidate_mask(tokens, is_word)
        is_candidate &= self._ceiling_is_positive(
            tokens, start_scores, end_scores, digit_weights, digit_cumsum
        )
        max_lengths = (
            is_candidate * np.arange(MAX_TOKENS + 1, dtype=np.uint8)[:, None]
        ).max(axis=0)
        start_indices = np.flatnonzero(max_lengths[CONTEXT_TOKENS:]) + CONTEXT_TOKENS
        for batch_start in range(0, len(start_indices), _OPENERS_AT_ONCE):
            first = start_indices[batch_start : batch_start + _OPENERS_AT_ONCE]
            scores, prefixes = start_scores.take(first, axis=0), [
                prefix.at(first) for prefix in initial_prefixes
            ]
            for length in range(1, MAX_TOKENS + 1):
                last = first + length - 1
                for rows, previous in presence_rows:
                    scores += self._weights.take(
                        np.where(previous[last] < first, rows[last], self._absent),
                        axis=0,
                    )
                bound = scores + end_scores.take(last, axis=0)
                bound += (size_weights + length_weights[length]).take(
                    np.frexp(ends[last] - starts[first])[1], axis=0
                )
                bound += digit_weights.take(
                    digit_cumsum[last] - digit_cumsum[first - 1], axis=0, mode="clip"
                )
                bound += self._weigh(
                    "ends=", shapes.at(first).joined(shapes.at(last), " ")
                )
                for prefix in prefixes:
                    bound += self._weigh("", prefix)
                matches = np.unique(np.flatnonzero(bound > 0) // bound.shape[1])
                matches = matches[is_candidate[length, first[matches]]]
                yield from zip(first[matches].tolist(), last[matches].tolist())

                active = np.flatnonzero(max_lengths[first] > length)
                if not len(active):
                    break
                first, scores = first[active], scores.take(active, axis=0)
                extended = (
                    prefix.at(active).joined(suffix.at(first + length))
                    for prefix, suffix in zip(prefixes, suffixes)
                )
                prefixes = [
                    prefix.map(
                        lambda name: name if name in self._beginnings else _UNKNOWN
                    )
                    for prefix in extended
                ]

    def _ceiling_is_positive(
        self,
        tokens: _DictionaryEncoded,
        start_scores: np.ndarray,
        end_scores: np.ndarray,
        digit_weights: np.ndarray,
        digit_cumsum: np.ndarray,
    ) -> np.ndarray:
        """Return a (length, first token) mask of segments whose loose upper bound is positive for some kind.

        Segment-level features take their maximum weight, which reduces the bound to a running sum over tokens.
        """
        word_weights = self._weights[
            [self._row("has=" + token.word) for token in tokens.values]
        ]
        shape_weights = self._weights[
            [self._row("holds=" + token.shape) for token in tokens.values]
        ]
        ends_gain = np.array(
            [
                self._ends_gain.get(token.shape, self._weights[self._absent])
                for token in tokens.values
            ]
        )
        # Repeated words and shapes count once, so add positive weights for every token but negative weights only for
        # the first, which cannot be a repeat.
        gains = word_weights.clip(min=0) + shape_weights.clip(min=0)
        first_scores = word_weights.clip(max=0) + shape_weights.clip(max=0) + ends_gain
        digit_bounds = np.maximum.accumulate(digit_weights)
        max_digits = (
            np.roll(digit_cumsum, 1 - MAX_TOKENS) - np.roll(digit_cumsum, 1)
        ).clip(0, len(digit_weights) - 1)

        is_positive = np.zeros(
            (MAX_TOKENS + 1, len(start_scores) - _LOOKAHEAD_TOKENS), bool
        )
        for kind in range(self._n_kinds):
            bound = (
                start_scores[:, kind]
                + first_scores[:, kind].take(tokens.codes)
                + digit_bounds[:, kind].take(max_digits)
            )
            running_sum = bound[:-_LOOKAHEAD_TOKENS]
            gain = gains[:, kind].take(tokens.codes)
            end_score = end_scores[:, kind].copy()
            for length, last in _LAST_TOKEN_SLICES.items():
                running_sum += gain[last]
                is_positive[length] |= (
                    running_sum + end_score[last] > -self._length_gain[length, kind]
                )
        return is_positive

    def _opening(
        self,
        words: _DictionaryEncoded,
        shapes: _DictionaryEncoded,
        outlines: _DictionaryEncoded,
        is_word: np.ndarray,
    ) -> np.ndarray:
        """Return the score contribution of starting a segment at each token."""
        indices = np.arange(len(is_word))
        prev_word_index = np.append(
            -1, np.maximum.accumulate(np.where(is_word, indices, -1))
        )
        nearest = prev_word_index[:-1]
        padded_words = _DictionaryEncoded.of([*words.values, ""]).at(
            np.append(words.codes, -1)
        )
        cue, prev_cue = (
            padded_words.at(np.where(i >= indices - CONTEXT_TOKENS, i, -1))
            for i in (nearest, prev_word_index[nearest.clip(0)])
        )
        scores = self._weigh("opens=", shapes) + self._weights[self._row("bias")]
        scores += self._weigh("first=", words)
        scores += self._weigh("left=", shapes.shifted(1).joined(outlines))
        scores += self._weigh("before=", words.shifted(1))
        scores += self._weigh("cue=", cue)
        scores += self._weigh("cues=", prev_cue.joined(cue, " "))
        scores += self._weigh("near=", cue)
        prev_cue_rows = np.where(
            prev_cue.codes == cue.codes, self._absent, self._rows("near=", prev_cue)
        )
        scores += self._weights.take(prev_cue_rows, axis=0)
        return scores

    def _closing(
        self,
        words: _DictionaryEncoded,
        shapes: _DictionaryEncoded,
        shapes_with_gap: _DictionaryEncoded,
    ) -> np.ndarray:
        """Return the score contribution of ending a segment at each token."""
        scores = self._weigh("closes=", shapes)
        scores += self._weigh("last=", words)
        scores += self._weigh(
            "right=",
            shapes.map(lambda shape: shape[:1]).joined(shapes_with_gap.shifted(-1)),
        )
        scores += self._weigh("after=", words.shifted(-1))
        return scores

    def _token(self, piece: str) -> Token:
        gap, word, shape, is_word = token = token_of(piece)
        return token if word in self._words else Token(gap, _UNKNOWN, shape, is_word)

    def _row(self, name: str) -> int:
        return self._features.get(name, self._absent)

    def _rows(self, prefix: str, texts: _DictionaryEncoded) -> np.ndarray:
        return texts.array(lambda text: self._row(prefix + text))

    def _weigh(self, prefix: str, texts: _DictionaryEncoded) -> np.ndarray:
        return self._weights.take(self._rows(prefix, texts), axis=0)

    def _by_number(self, prefix: str, max_value: int) -> np.ndarray:
        return self._weights[
            [self._row(f"{prefix}{value}") for value in range(max_value + 1)]
        ]

    def _most(self, names: Iterable[str]) -> np.ndarray:
        """Return the maximum weight per kind among the named features, floored at 0."""
        return self._weights[[self._absent, *map(self._row, names)]].max(axis=0)

    def _most_by(
        self, prefix: str, key_func: Callable[[str], Hashable]
    ) -> dict[Hashable, np.ndarray]:
        """Group the features with ``prefix`` by ``key_func`` of their suffix, and apply ``_most`` to each group."""
        groups = defaultdict(list)
        for name in self._features:
            if name.startswith(prefix):
                groups[key_func(name.removeprefix(prefix))].append(name)
        return {key: self._most(names) for key, names in groups.items()}


def _build_candidate_mask(
    tokens: _DictionaryEncoded, is_word: np.ndarray
) -> np.ndarray:
    """Return a (length, first token) mask of segments that could be entities."""
    same_line = tokens.array(lambda t: t.gap != "\n")
    is_attached = tokens.array(lambda t: t.is_word and not t.gap)
    starts_compound = (
        is_word & np.roll(tokens.array(can_link), -1) & np.roll(is_attached, -2)
    )
    can_start = tokens.array(can_open) & ~np.roll(starts_compound, 2)
    can_end = is_word & ~starts_compound
    can_extend = can_start[:-_LOOKAHEAD_TOKENS]
    next_on_same_line = np.roll(same_line, -1)
    n_words = np.zeros(len(can_extend), np.uint8)
    is_candidate = np.zeros((MAX_TOKENS + 1, len(can_extend)), bool)
    for length, last in _LAST_TOKEN_SLICES.items():
        n_words += is_word[last]
        is_candidate[length] = can_extend & can_end[last] & (n_words <= MAX_WORDS)
        can_extend &= next_on_same_line[last]
    return is_candidate


def _blocks(texts: Iterable[str]) -> Iterator[tuple[int, _TokenBlock]]:
    """Yield (offset, block) over the concatenated texts, each preceded by ``CONTEXT_TOKENS`` boundary sentinels.

    Offsets count both code points and sentinels. Blocks overlap so that each token has ``CONTEXT_TOKENS`` tokens
    before it and ``_LOOKAHEAD_TOKENS`` after it in exactly one block.
    """
    padding = _boundary_padding(CONTEXT_TOKENS)
    overlap = CONTEXT_TOKENS + _LOOKAHEAD_TOKENS
    offset, buffer, size = 0, [padding], 0
    for text in texts:
        chunks = (
            np.frombuffer(chunk.encode("utf-32-le", "surrogatepass"), "<u4")
            for chunk in split_into_chunks(text)
        )
        for code_points in chain(chunks, [padding]):
            buffer.append(code_points)
            size += len(code_points)
            if (
                size >= _POINTS_AT_ONCE
                and len((block := _TokenBlock(np.concatenate(buffer))).ends) > overlap
            ):
                yield offset, block
                consumed = int(block.ends[-overlap - 1])
                offset = offset + consumed
                buffer = [block.points[consumed:]]
                size = 0
    yield offset, _TokenBlock(
        np.concatenate([*buffer, _boundary_padding(_LOOKAHEAD_TOKENS)])
    )


def _boundary_padding(length: int) -> np.ndarray:
    return np.full(length, _BOUNDARY_CODE_POINT, "<u4")


@cache
def _build_character_classes() -> np.ndarray:
    characters = np.arange(_BOUNDARY_CODE_POINT, dtype="<u4").view("<U1")
    is_letter = np.strings.isalpha(characters)
    class_masks = {
        _SPACE: np.strings.isspace(characters),
        _SMALL: is_letter & np.strings.islower(characters),
        # Exclude U+0130, the only uppercase letter that lowercases to two code points.
        _CAPITAL: is_letter & np.strings.isupper(characters) & (characters != "İ"),
        _OTHER_ALPHANUMERIC: np.strings.isalnum(characters),
    }
    return np.append(
        np.select(list(class_masks.values()), list(class_masks), _MARK), _MARK
    ).astype(np.uint8)
