"""Word shingling and MinHash, with LSH band keys and odd sketches derived from the MinHash values.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by two documents
cancel in the XOR of their sketches, so its popcount estimates how many differ, most accurately when few do.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, sketch array<long>"
)

_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over ``shingle_words``-word shingles, with a Jaccard similarity threshold of ``percent / 100``.

    Text is ASCII-lowercased and split on ASCII whitespace. A pair exactly at the threshold shares no band with
    probability ``(1 - (percent / 100) ** band_rows) ** bands``. This false negative rate is three in a million by
    default, and far lower above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6
    sketch_words: int = 8
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        word_chunks = (
            match[0].lower().split()
            for match in _TEXT_CHUNK_PATTERN.finditer(text or b" ")
        )
        word_hashes = np.concatenate(
            [
                np.fromiter(map(xxh3_64_intdigest, chunk), np.uint64, len(chunk))
                for chunk in word_chunks
            ]
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def is_similar(
        self,
        intersection_size: np.ndarray | int,
        size: int,
        other_size: np.ndarray | int,
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute one ``SIGNATURE_SCHEMA`` struct per text.

        ``digest`` is a 128-bit hash of the full shingle set, or null if the set is empty.
        """
        shingle_sets = [self.shingles(text) for text in texts.to_pylist()]
        hashes = np.stack(
            [self._samples(shingles) for shingles in shingle_sets]
        ).astype(np.uint64)
        hashes |= np.arange(hashes.shape[1], dtype=np.uint64) << 32
        for _ in range(2):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "bands": _to_long_arrays(
                hashes.reshape(len(shingle_sets), self.bands, self.band_rows).sum(
                    axis=2
                )
            ),
            "sketch": _to_long_arrays(self._odd_sketches(hashes)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @cached_property
    def sketch_limit(self) -> int:
        """Maximum Hamming distance between sketches of similar texts, exceeded with probability below 1e-6."""
        n_permutations = self.bands * self.band_rows
        n_bits = 64 * self.sketch_words
        similarity = self.percent / 100
        expected_flips = 2 * n_permutations * (1 - similarity)
        decay = math.exp(-2 * expected_flips / n_bits)
        sampling_variance = (
            4 * n_permutations * similarity * (1 - similarity) * decay**2
        )
        collision_variance = n_bits / 4 * (1 - decay**2) - expected_flips * decay**2
        return math.ceil(
            n_bits / 2 * (1 - decay)
            + _STANDARD_ERRORS * math.sqrt(sampling_variance + collision_variance)
        )

    def _samples(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        hashes = (shingles >> 32).astype(np.uint32) | 1
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                (
                    hashes[start : start + _SHINGLES_PER_BATCH, None]
                    * self._multipliers
                ).min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def _odd_sketches(self, hashes: np.ndarray) -> np.ndarray:
        word_indices = (hashes >> 6) % self.sketch_words
        bit_masks = np.uint64(1) << (hashes & 63)
        words = [
            np.bitwise_xor.reduce(bit_masks * (word_indices == i), axis=1)
            for i in range(self.sketch_words)
        ]
        return np.stack(words, axis=1)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.bands * self.band_rows, dtype=np.uint32
            )
            | 1
        )


def _to_long_arrays(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
