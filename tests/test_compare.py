"""Tests for table and column reconciliation."""

from decimal import Decimal
from math import inf, nan

import pytest

from tablemimic.errors import SchemaMismatch
from tablemimic.operators import compare
from tests.support import assert_rows_equal, collect_sorted_rows, table


def test_tables_are_compared_as_sets_of_rows(spark):
    shared = [(None, nan), ([1, None], 0.5)]
    first = table(
        spark,
        "a array<int>, x double",
        [*shared, *shared, ([], 1.0), ([], 1.0), ([1, 2], 1.0)],
    )
    second = table(
        spark, "a array<int>, x double", [*shared, (None, 1.0), ([2, 1], 1.0)]
    ).select("x", "a")
    only_first = [([], 1.0), ([1, 2], 1.0)]
    only_second = [(None, 1.0), ([2, 1], 1.0)]
    expected = [("first_only", *row) for row in only_first] + [
        ("second_only", *row) for row in only_second
    ]
    assert_rows_equal(compare.diff_tables(first, second).differences, expected)
    assert_rows_equal(compare.diff_subset(first, second).differences, only_first)
    assert (
        compare.diff_tables(first, first.distinct()).agrees()
        and not compare.diff_tables(first, second).agrees()
    )
    assert compare.diff_subset(first.where("x = 0.5"), second).agrees()


@pytest.mark.parametrize(
    "other", ["a array<bigint>", "b array<int>", "a array<int>, extra int"]
)
def test_tables_with_different_schemas_never_match(spark, other):
    first = table(spark, "a array<int>", [])
    second = table(spark, other, [])
    for comparison in (
        compare.diff_tables(first, second),
        compare.diff_subset(first, second),
        compare.diff_tables_approx(first, second, 1),
    ):
        assert not comparison.agrees() and comparison.type_mismatch
        with pytest.raises(SchemaMismatch):
            comparison.differences.count()


def test_nullability_check_is_opt_in(spark):
    non_nullable_df = spark.range(1)
    nullable_df = table(spark, "id bigint", [0])
    assert compare.diff_tables(non_nullable_df, nullable_df).agrees()
    assert not compare.diff_tables(
        non_nullable_df, nullable_df, check_nullability=True
    ).agrees()


def test_column_comparison_is_null_safe(spark):
    df = table(
        spark, "a int, b int", [(1, 1), (None, None), (1, 2), (None, 1), (1, None)]
    )
    assert_rows_equal(
        compare.diff_columns(df, "a", "b").differences, [(1, 2), (None, 1), (1, None)]
    )
    cast_df = df.selectExpr("a", "bigint(a) AS b")
    assert not compare.diff_columns(cast_df, "a", "b").agrees()
    assert not compare.diff_columns_approx(cast_df, "a", "b", 1).agrees()


def test_tolerance_is_relative_to_magnitude_of_first_value(spark):
    matches = [
        (4.0, 5.0),
        (-4.0, -3.0),
        (0.0, 0.0),
        (None, None),
        (nan, nan),
        (inf, inf),
    ]
    mismatches = [
        (4.0, 5.5, 0.375),
        (-4.0, 4.0, 2.0),
        (0.0, 1e-9, None),
        (None, 1.0, None),
        (1.0, nan, nan),
        (inf, 1.0, nan),
    ]
    df = table(spark, "a double, b double", matches + [row[:2] for row in mismatches])
    assert_rows_equal(
        compare.diff_columns_approx(df, "a", "b", 0.25).differences, mismatches
    )
    extremes_df = table(spark, "a int, b int", [(-(2**31), 2**31 - 1)])
    assert not compare.diff_columns_approx(extremes_df, "a", "b", 0.25).agrees()


def test_tables_match_only_within_tolerance(spark):
    first, second = (
        table(spark, "k string, x decimal(30,20)", [(None, Decimal(x))])
        for x in ("1.10", "1.34")
    )
    assert compare.diff_tables_approx(first, second, 0.22).agrees()
    assert not compare.diff_tables_approx(first, second, 0.21).agrees()


def test_unmatched_rows_are_paired_in_order_within_each_group(spark, any_size):
    first = [("hot", 100.0 * n) for n in range(1, 30)] + [
        ("a", None),
        ("a", 5.0),
        ("b", 1.0),
        ("b", 1.0),
    ]
    second = [("hot", 100.0 * n + 1) for n in range(1, 31)] + [("a", 4.0), ("a", 5.0)]
    tables = (table(spark, "k string, x double", rows) for rows in (first, second))
    assert collect_sorted_rows(
        compare.diff_tables_approx(*tables, 0.01).differences
    ) == [
        ("a", 1, "differs", None, 4.0),
        ("b", 1, "first_only", 1.0, None),
        ("hot", 30, "second_only", None, 3001.0),
    ]


def test_approx_diff_handles_all_exact_or_all_approximate_columns(spark):
    assert not compare.diff_tables_approx(spark.range(2), spark.range(3), 10).agrees()
    assert compare.diff_tables_approx(
        table(spark, "x float", [1.0]), table(spark, "x float", [1.5]), 0.5
    ).agrees()
