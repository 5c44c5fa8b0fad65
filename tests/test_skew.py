"""Test that joins and running totals return the same results with and without hot key splitting."""

import random
from collections import Counter
from itertools import groupby

from tablemimic.operators import skew
from tablemimic.operators.skew import join_lookup, number_rows, with_running_totals
from tests.support import assert_rows_equal, failing, get_executed_plan, table


def test_join_lookup_matches_standard_join(spark, any_size):
    df = table(
        spark,
        "k int, v int",
        [(1, 0)] * 40 + [(None, i) for i in range(20)] + [(i, i) for i in range(30)],
    )
    lookup_df = table(
        spark,
        "k bigint, name string",
        [(1, "hot"), (2, "a"), (2, "b"), (None, "null"), (99, "unused")],
    )
    df = df.selectExpr("*", "map('v', v) AS unhashable")
    for how in ("left", "inner", "left_anti"):
        assert_rows_equal(
            join_lookup(df, lookup_df, ["k"], how), df.join(lookup_df, ["k"], how)
        )


def test_only_small_lookups_are_broadcast(spark):
    df = spark.range(10)
    lookup_df = spark.range(5).selectExpr("id", "1 AS one")
    assert "BroadcastHashJoin" in get_executed_plan(join_lookup(df, lookup_df, ["id"]))
    assert "Broadcast" not in get_executed_plan(
        join_lookup(df, lookup_df, ["id"], lookup_bytes=skew.BROADCAST_BYTES + 1)
    )


def test_large_lookup_with_underestimated_size_is_not_broadcast(spark):
    keys_df = spark.range(200_000)
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(spark.range(10), keys_df, ["id"])
    )
    large_lookup_df = keys_df.selectExpr("id", "repeat(string(id), 100) AS text")
    assert "Broadcast" not in get_executed_plan(
        join_lookup(spark.range(10), large_lookup_df, ["id"])
    )


def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, monkeypatch, without_coalescing
):
    monkeypatch.setattr(skew, "TASK_ROWS", 1_000)
    df = spark.range(0, 60_000, 1, 32).selectExpr("if(id % 3 > 0, -1, id) AS k")
    joined_df = join_lookup(
        df, spark.range(-1, 100).toDF("k"), ["k"], lookup_bytes=skew.BROADCAST_BYTES + 1
    )
    rows_per_partition = Counter(
        joined_df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
    )
    assert (
        rows_per_partition.total() == 60_000
        and max(rows_per_partition.values()) < 20_000
    )


def test_running_totals_match_sequential_sum(spark, any_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), rng.randint(1, 4), i)
        for i in range(200)
    ]
    rows += [("single", 2, 0), ("b", 1, None)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        sorted_rows, prefix_sum = (
            sorted(group, key=lambda row: (row[1], -1 if row[2] is None else row[2])),
            0,
        )
        for key, weight, label in sorted_rows:
            sum_with_ties = sum(other[1] for other in sorted_rows if other[1] <= weight)
            expected.append(
                (
                    key,
                    weight,
                    label,
                    prefix_sum,
                    prefix_sum + weight,
                    sum(row[1] for row in sorted_rows),
                    sum_with_ties,
                )
            )
            prefix_sum += weight
    totals_df = with_running_totals(
        table(spark, "k string, w int, v int", rows),
        ["k"],
        ["w", "v"],
        {"w": "w"},
        ["w"],
    )
    assert_rows_equal(
        totals_df.select("k", "w", "v", "before_w", "running_w", "total_w", "tied_w"),
        expected,
    )


def test_number_rows_without_partition_keys(spark, any_size):
    numbered_df = number_rows(
        spark.range(50).selectExpr("49 - id AS v").repartition(4), [], ["v"], "n"
    )
    assert_rows_equal(numbered_df, [(v, v + 1) for v in range(50)])
    assert number_rows(spark.range(0), [], ["id"], "n").count() == 0


def test_large_lookup_exploded_from_small_input_is_not_broadcast(spark):
    exploded_df = spark.range(2).selectExpr(
        "explode(sequence(1L, 100000L)) AS id", "repeat('x', 500) AS text"
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookup(spark.range(10), exploded_df, ["id"])
    )


def test_hot_keys_can_be_detected_without_evaluating_input(spark):
    keys_df = spark.range(100)
    join_lookup(
        failing(keys_df),
        keys_df,
        ["id"],
        lookup_bytes=skew.BROADCAST_BYTES + 1,
        same_keys=keys_df,
    )
