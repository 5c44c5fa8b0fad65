"""Test exact deduplication against an in-memory reference that groups full texts."""

from collections import defaultdict
from functools import reduce
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemimic.llm.exact_dedup import Fingerprinter, drop_exact_duplicates, find_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

LONG_TEXT = generate_text(0, 40_000)
TEXTS = [*EDGE_CASE_TEXTS, "a b", "ab", "a  b", "a\t\nb", "A b", "a\u00a0b"]
TEXTS += [LONG_TEXT, LONG_TEXT.replace(" ", "\r\n"), LONG_TEXT[:-1] + "!"]
ROWS = [
    *enumerate(TEXTS),
    (None, "a  b"),
    (None, "alone"),
    (50, "twice"),
    (50, "twice"),
    (50, "same id"),
]
ROWS += [(100 + n, f"{n % 20:03d}") for n in range(30)]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        members.sort()
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][-1], len(members), rank == 0, sha256(
                content
            ).hexdigest()


@pytest.mark.parametrize(
    "fingerprints",
    [Fingerprinter(), Fingerprinter(modulus=2)],
    ids=["sound", "colliding"],
)
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprints):
    assert_rows_equal(
        find_copies(make_documents(spark, ROWS), fingerprints),
        reference_exact_dedup(ROWS),
    )


@given(st.binary(max_size=200), st.integers(1, 40))
@settings(deadline=None)
def test_chunk_hashes_sum_to_full_content_hash(content, chunk_size):
    hasher = Fingerprinter(chunk_bytes=chunk_size)
    offsets = range(0, len(content), chunk_size)
    hashes = (
        hasher.shifted_hash(content[i : i + chunk_size], len(content[i + chunk_size :]))
        for i in offsets
    )
    assert (
        sum(hashes) % hasher.modulus
        == reduce(lambda acc, byte: acc * hasher.base + byte, content, 0)
        % hasher.modulus
    )


def test_deduplicates_skewed_group_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr("tablemimic.operators.skew.TASK_ROWS", 20)
    docs_df = make_documents(
        spark,
        [(n, "hot") for n in range(300)]
        + [(0, "hot"), (7, "other"), (None, None), (None, None)],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "kept") == [
        (0, "hot", "mine"),
        (7, "other", "mine"),
        (None, None, "mine"),
    ]
