"""A size-bounded Bloom filter that prunes non-matching rows before a join's shuffle.

Each key hashes to one block of the filter and to one bit in each word of that block. The filter is a DataFrame of
blocks, built with an aggregation and applied with a broadcast join.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast bitset at 32 MB. With more keys than these blocks are sized for, the false positive rate rises.
MAX_BLOCKS = 1 << 19

_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 8
_BIT_INDEX_WIDTH = 6


class KeyBloomFilter:
    """Splits rows into those whose key may be present in ``build_df`` and those whose key is definitely absent.

    Keys on both sides must have the same type. Null is treated as a regular key value.
    """

    def __init__(self, build_df: DataFrame, key: Column) -> None:
        self._n_blocks = min(
            MAX_BLOCKS, max(1, math.ceil(build_df.count() / _KEYS_PER_BLOCK))
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(key, word))
            for word in range(_WORDS_PER_BLOCK)
        )
        words = F.array(*map(F.bit_or, bit_masks)).alias("words")
        self._blocks = F.broadcast(
            build_df.groupBy(self._block_no(key).alias("block_no")).agg(words)
        )

    def possible(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(self._blocks, self._passes(key), "left_semi")

    def absent(self, rows: DataFrame, key: Column) -> DataFrame:
        return rows.join(self._blocks, self._passes(key), "left_anti")

    def _passes(self, key: Column) -> Column:
        bit_checks = (
            F.getbit(self._blocks["words"][word], _bit_index(key, word)) == 1
            for word in range(_WORDS_PER_BLOCK)
        )
        return reduce(
            operator.and_, bit_checks, self._blocks["block_no"] == self._block_no(key)
        )

    def _block_no(self, key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(self._n_blocks))


def _bit_index(key: Column, word: int) -> Column:
    return (
        F.shiftright(F.xxhash64(key), _BIT_INDEX_WIDTH * word)
        .bitwiseAND(63)
        .cast("int")
    )
