"""Test sequence packing against a sequential reference implementation and the documents' token IDs."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemimic.llm.packing import (
    tokenize_into_pieces,
    assemble_sequences,
    pack_pieces,
    plan_sequences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows_equal


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(sequence) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        yield sorted(sequence)


def get_planned_packing(lengths, capacity):
    plan = plan_sequences(Counter(lengths), capacity)
    return [
        sorted(length_counts.elements())
        for length_counts, repeats in plan
        for _ in range(repeats)
    ]


def test_swaps_one_piece_for_better_fitting_pair():
    assert get_planned_packing([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12), max_size=9))
@settings(deadline=None, max_examples=500)
def test_plan_matches_sequential_reference(counts):
    lengths = list(Counter(counts).elements())
    assert get_planned_packing(lengths, 24) == list(reference_packing(lengths, 24))


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    counts = {length: 10**10 // (20 + length) for length in range(1, 2049)}
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 10_000
    assert (
        sum(repeats for _, repeats in plan)
        < 1.001 * sum(length * n for length, n in counts.items()) / 2048
    )
    with pytest.raises(ValueError, match="1 to 8"):
        plan_sequences({9: 1}, 8)


def test_sequences_contain_every_token_exactly_once(spark, encoder, library_ids):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(n, n % 30) for n in range(200)),
            ]
        )
    ]
    rows += [(None, "no id"), (900, "twice"), (900, "twice")]
    docs_df = make_documents(spark, rows)
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, encoder, 64), 64)
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array(library_ids(text), "<u4")
        chunks = np.split(
            token_ids, range((len(token_ids) - 1) % 64 + 1, len(token_ids), 64)
        )
        offsets = np.cumsum([0, *map(len, chunks)]).tolist()
        expected += [
            (doc_id, n, offsets[n], len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    assert_rows_equal([row[:5] for row in pieces], expected)

    sequences = defaultdict(bytes)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (
            len(sequences[row.sequence_id]) == 4 * row.offset
            and row.offset + row.length <= 64
        )
        sequences[row.sequence_id] += row.ids
    assert len(sequences) <= sum(row.length for row in pieces) / 64 + 4
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
    assert_rows_equal(
        pack_pieces(tokenize_into_pieces(docs_df.coalesce(1), encoder, 64), 64), pieces
    )
