"""Vectorized word-level text encoding, with no per-word Python overhead on cache hits."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A cache is reset once its words and their encoded values exceed this size.
CACHE_BYTES = 96 << 20

_SLOT_BITS = 22
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def as_binary(self) -> pa.Array:
        """Return the rows as an Arrow binary array without copying the values."""
        offsets = (
            self.bounds
            if self.values.itemsize == 1
            else self.bounds * self.values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_bytes(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes in ``strings``, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def look_up_byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return ``table[a, b]`` for each pair of adjacent bytes."""
    return table.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]


class WordCache:
    """A direct-mapped cache that encodes the words of each text, in order, as 32-bit integers.

    ``find_boundaries`` flags the adjacent byte pairs that span a word boundary, and ``encode_words`` encodes uncached
    words as little-endian bytes. Each word hashes to one slot and is compared in full with the word stored there.
    On a miss, the word is encoded and replaces that slot's entry.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._find_cuts = find_boundaries
        self._compute = encode_words
        self._slots: np.ndarray | None = None
        self._words = _ByteStringPool()
        self._numbers = _ByteStringPool()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._find_cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        pool_indices = self._entries(RaggedArray(data, word_offsets))
        encoded, encoded_offsets = flat_bytes(self._numbers.take(pool_indices))
        return RaggedArray(
            encoded.view("<u4"),
            encoded_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _entries(self, words: RaggedArray) -> np.ndarray:
        """Return each word's index in the pools, encoding and appending any cache misses."""
        if (
            self._slots is None
            or self._words.n_bytes + self._numbers.n_bytes > CACHE_BYTES
        ):
            self._slots, self._words, self._numbers = (
                np.zeros(1 << _SLOT_BITS, np.int32),
                _ByteStringPool(),
                _ByteStringPool(),
            )
        slots = _hash_to_slots(words)
        word_bytes = words.as_binary()
        pool_indices = self._slots.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(pool_indices), word_bytes)
        )
        if len(misses):
            new_words = word_bytes.take(misses).dictionary_encode()
            pool_indices[misses] = self._slots[slots[misses]] = (
                len(self._words) + new_words.indices.to_numpy()
            )
            self._numbers.extend(self._compute(new_words.dictionary))
            self._words.extend(new_words.dictionary)
        return pool_indices


class _ByteStringPool:
    """An append-only list of byte strings that avoids allocating a Python object per entry.

    Entry 0 is an empty sentinel, so it never matches a word.
    """

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = bytearray(16)

    def __len__(self) -> int:
        return len(self._bounds) // 8 - 1

    @property
    def n_bytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flat_bytes(strings)
        self._bounds += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        strings = RaggedArray(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._bounds, np.int64)
        )
        return strings.as_binary().take(indices)


def _hash_to_slots(words: RaggedArray) -> np.ndarray:
    """Map each word to a cache slot by hashing its first and last eight bytes."""
    byte_windows = np.ndarray(
        len(words.values), "<u8", words.values.tobytes() + bytes(8), strides=1
    )
    starts, ends = words.bounds[:-1], words.bounds[1:]
    window_lengths = np.minimum(ends - starts, 8)
    masks = _BYTE_MASKS.take(window_lengths)
    hashes = (byte_windows[starts] & masks) * _HASH_MULTIPLIER
    hashes ^= (hashes >> 32) ^ (byte_windows[ends - window_lengths] & masks)
    return (hashes * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(np.int64)
