"""Tests for sharding against a reference greedy algorithm that assigns one group at a time."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tablemimic.llm.sharding import (
    assign_shards,
    schedule,
    text_group_key,
    text_size,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows_equal


def reference_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def get_scheduled_loads(counts, n_shards):
    plan = list(schedule(sorted(counts.items(), reverse=True), n_shards))
    assert {size: shard_counts.total() for size, shard_counts in plan} == counts
    return [
        sum(size * shard_counts[shard] for size, shard_counts in plan)
        for shard in range(n_shards)
    ]


@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 40), max_size=8),
    st.integers(1, 7),
)
@settings(deadline=None, max_examples=500)
def test_schedule_matches_greedy_reference(counts, n_shards):
    assert get_scheduled_loads(counts, n_shards) == reference_shard_loads(
        Counter(counts).elements(), n_shards
    )


def test_schedule_scales_to_billions_of_groups_with_skew():
    assert get_scheduled_loads({10**14: 1, 1_000: 3 * 10**10}, 4) == [
        10**14,
        10**13,
        10**13,
        10**13,
    ]


def test_identical_texts_share_a_shard_and_slots_are_contiguous(spark, any_size):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n % 150, n % 150) for n in range(300)),
                *["hot"] * 150,
            ]
        )
    ]
    rows += [(None, "no id"), (900, "twice"), (900, "twice")]
    sharded = assign_shards(
        make_documents(spark, rows), 5, text_group_key(), text_size()
    ).collect()
    assert_rows_equal([row[:2] for row in sharded], rows)

    slots = defaultdict(list)
    shards_by_text = defaultdict(set)
    sizes = Counter()
    loads = Counter()
    for row in sharded:
        text = (row.text or "").encode()
        slots[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
        sizes[text] += len(text) + 1
        loads[row.shard] += len(text) + 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert {len(shards) for shards in shards_by_text.values()} == {1} and {
        row.size for row in sharded
    } == {"mine"}
    assert [loads[shard] for shard in range(5)] == reference_shard_loads(
        sizes.values(), 5
    )


def test_write_shards_partitions_by_shard_and_handles_empty_input(spark, tmp_path):
    docs = make_documents(spark, enumerate([generate_text(0, 300_000), "b", "c"]))
    for name, df in (("some", docs), ("none", docs.limit(0))):
        write_shards(df, str(tmp_path / name), 2)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "some")).select("doc_id", "shard"),
        [(0, 0), (1, 1), (2, 1)],
    )
    assert not list((tmp_path / "none").glob("shard=*"))
