"""Tests for derived ages, code summaries, date ordering and custom derivations."""

from datetime import date
from itertools import product

from pyspark.sql import functions as F

from tablemimic.functions import ages, codes
from tablemimic.operators import derive
from tests.support import assert_rows_equal, evaluate, collect_sorted_rows, table


def test_age_band_boundaries(spark):
    bands = {
        (-400, 0): (7001, 0.002),
        (1, 6): (7002, 0.010),
        (7, 28): (7003, 0.048),
        (29, 90): (7004, 0.167),
        (91, 181): (7005, 0.375),
        (182, 272): (7006, 0.625),
        (273, 364): (7007, 0.875),
        (43_800, 80_000): (120, 120.0),
    }
    cases = {days: age for bounds, age in bands.items() for days in bounds} | {
        None: (None, None)
    }
    cases |= {
        days: (years, days / 365)
        for days, years in ((365, 1), (547, 1), (548, 2), (7305, 20), (43_799, 120))
    }
    ages_expr = f"struct({ages.encode_age('x')}, {ages.fractional_age('x')})"
    assert list(map(tuple, evaluate(spark, ages_expr, cases, "int"))) == list(
        cases.values()
    )


def test_parse_birth_month_returns_null_for_malformed_input(spark):
    texts = ["022001", "131990", "001985", "31972", " 071950", "1965-04", "", None]
    assert (
        evaluate(spark, ages.parse_birth_month("x"), texts)
        == [date(2001, 2, 1)] + [None] * 7
    )


def test_infant_codes_are_decoded_and_other_ages_are_unchanged(spark):
    decoded = evaluate(
        spark, ages.decode_age("x"), [*range(7000, 7009), 38, None], "int"
    )
    assert decoded == [
        7000,
        0.002,
        0.010,
        0.048,
        0.167,
        0.375,
        0.625,
        0.875,
        7008,
        38,
        None,
    ]


def test_code_summaries_keep_gaps_and_ignore_placeholders(spark):
    cases = {
        ("abcd", "bcde", None): ("abc", "abc,bcd", "abcd,bcde", 2),
        (None, "😀éxy", "&"): (None, ",😀éx,&", ",😀éxy,&", 1),
        ("-", "", "ab,,"): ("-", "-,,ab", "-,,ab", 2),
        (None, None, None): (None, "", "", None),
    }
    codes_df = table(spark, "d_4_01 string, d_4_02 string, d_4_03 string", cases)
    derived_df = derive.apply_derivations(
        codes_df, derive.derive_code_summaries("d", 3)
    )
    assert_rows_equal(
        derived_df.select("d_3_01", "d_3_concat", "d_4_concat", "d_count"),
        cases.values(),
    )


def test_dates_are_sorted_across_columns_with_nulls_last(spark):
    rows = list(
        product([None, date(1800, 1, 1), date(2020, 1, 1), date(2020, 1, 2)], repeat=3)
    )
    dates_df = table(spark, "a date, b date, c date", rows)
    sort_step = derive.sort_across_columns(["a", "b", "c"])
    expected = [sorted(row, key=lambda day: day or date.max) for row in rows]
    assert_rows_equal(derive.apply_derivations(dates_df, sort_step), expected)
    assert_rows_equal(
        derive.apply_derivations(dates_df, sort_step, sort_step), expected
    )


def test_derivations_apply_in_order_and_invalid_ones_are_reported(spark, caplog):
    steps = [
        ("b", "a + 1"),
        ("c", F.col("b") * 2),
        ("lost", "absent"),
        ("garbled", "a +* 1"),
        ("b", "c + b"),
    ]
    derived = derive.derive_in_order(table(spark, "a int", [1]), steps)
    assert derived.rows.columns == ["a", "b", "c"] and collect_sorted_rows(
        derived.rows
    ) == [(1, 6, 4)]
    assert [name for name, _ in derived.skipped] == ["lost", "garbled"]
    assert "skipping the derivation of lost" in caplog.text


def test_first_value_is_propagated_even_when_null(spark, any_size):
    rows = [("hot", n, str(n)) for n in range(1, 40)] + [
        ("hot", None, "late"),
        ("p", 2, "x"),
        ("p", 1, None),
    ]
    df = table(
        spark,
        "e string, n int, v string",
        [*rows, (None, 1, "own"), (None, 2, "other")],
    ).repartition(3)
    result_df = derive.propagate_first_values(df, ["e"], ["n"], {"v": "v"})
    assert_rows_equal(
        result_df.select("e", "v"),
        [("hot", "1")] * 40 + [("p", None)] * 2 + [(None, "own"), (None, "other")],
    )


def test_count_codes_handles_many_columns(spark):
    assert evaluate(spark, codes.count_codes(["x"] * 30), ["A01", "&", None]) == [
        30,
        None,
        None,
    ]
