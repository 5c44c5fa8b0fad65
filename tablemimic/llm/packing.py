"""Bin packing of documents into fixed-length training sequences, using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the whole corpus is planned from its length histogram, which has at
most ``capacity`` entries. The plan is identical to the result of sequential packing, at any scale.
Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.llm.documents import text_bytes
from tablemimic.llm.numbering import add_group_row_number
from tablemimic.llm.tasks import make_arrow_udf, map_batches, repartition_if_small
from tablemimic.llm.tokens import ID_BYTES, DocumentEncoder
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import collect_bounded

DEFAULT_SEQUENCE_LENGTH = 2048


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding ``contents[length]`` pieces of each length."""

    contents: Counter[int]
    repeats: int


def tokenize_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize ``docs`` into ``doc_id``, ``piece``, ``start``, ``length`` and little-endian 32-bit ``ids``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    A null or empty text yields only the end-of-document token. Every row is treated as a separate document, even if
    its id is null or duplicated.
    """
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts, partial(_tokenize_and_split, encoder, capacity), schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add a 0-based ``sequence_id`` and an ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` columns.

    Other columns are passed through, so drop ``ids`` first if only the layout is needed.
    """
    materialized_pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    counts = dict(
        collect_bounded(
            "piece lengths", materialized_pieces.groupBy("length").count(), capacity
        )
    )
    ranked_pieces = add_group_row_number(
        materialized_pieces,
        "length",
        ["doc_id", "piece"],
        "offset",
        max(counts.values(), default=0),
    )
    slot_layout = _SlotLayout(plan_sequences(counts, capacity))
    slot_udf = make_arrow_udf(
        pieces.sparkSession, slot_layout, "sequence_id long, offset long"
    )
    slot = slot_udf(F.struct("length", F.col("offset").alias("rank")))
    with_slots = ranked_pieces.select(
        F.struct("*").dropFields("offset").alias("row"), slot.alias("place")
    )
    return with_slots.select("row.*", "place.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    columns = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        ids,
    ]
    return (
        packed_pieces.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan for ``counts[length]`` pieces of each length.

    Each sequence is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces, if that leaves less unused space. The resulting pattern is repeated in bulk
    as many times as the remaining pieces allow.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(counts)] = list(counts.values())
    plan = []
    while remaining_counts.any():
        contents, free_space = Counter(), capacity
        while len(
            candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])
        ):
            length = int(candidate_lengths[-1])
            contents[length] = min(int(remaining_counts[length]), free_space // length)
            remaining_counts[length] -= contents[length]
            free_space -= length * contents[length]
        shortest = min(contents)
        pair = (
            _find_best_pair(remaining_counts, shortest, shortest + free_space)
            if free_space and contents.total() > 1
            else []
        )
        contents.update(pair)
        for length in pair:
            remaining_counts[length] -= 1
        contents -= Counter({shortest: bool(pair)})
        extra_repeats = min(
            int(remaining_counts[length]) // count for length, count in contents.items()
        )
        for length, count in contents.items():
            remaining_counts[length] -= extra_repeats * count
        remaining_counts[shortest] += bool(pair)
        plan.append(PackingPattern(contents, 1 + extra_repeats))
    return plan


def _find_best_pair(
    remaining_counts: np.ndarray, replaced_length: int, free_space: int
) -> list[int]:
    lengths = np.flatnonzero(remaining_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), shorter + longer, 0
    )
    if totals.max(initial=0) <= replaced_length:
        return []
    # Break ties in favour of the most balanced pair, which saves very short pieces for later gaps.
    best_index = np.flatnonzero(totals == totals.max())[-1]
    return [int(longer[best_index]), int(shorter[best_index])]


class _SlotLayout:
    """A packing plan expanded into runs of slots, one run per pattern and piece length, sorted by length."""

    def __init__(self, plan: list[PackingPattern]) -> None:
        runs, sequence_id = [], 0
        for contents, repeats in plan:
            offset = 0
            for length, count in contents.items():
                runs.append((length, sequence_id, offset, count, count * repeats))
                offset += length * count
            sequence_id += repeats
        run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        (
            self._lengths,
            self._sequences,
            self._offsets,
            self._per_sequence,
            slot_counts,
        ) = run_table.T
        self._first_seats = np.cumsum(slot_counts) - slot_counts

    def __call__(self, pieces: pa.StructArray) -> pa.Array:
        length, rank = (column.to_numpy() for column in pieces.flatten())
        slot = self._first_seats[np.searchsorted(self._lengths, length)] + rank
        run = np.searchsorted(self._first_seats, slot, "right") - 1
        repeat, position = np.divmod(
            slot - self._first_seats[run], self._per_sequence[run]
        )
        columns = [
            self._sequences[run] + repeat,
            self._offsets[run] + position * length,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def _tokenize_and_split(
    encoder: DocumentEncoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            end_offsets = range(len(ids) // ID_BYTES, 0, -capacity)
            for piece, (start, end) in enumerate(pairwise([0, *reversed(end_offsets)])):
                yield doc_id, piece, start, end - start, ids[
                    start * ID_BYTES : end * ID_BYTES
                ]
