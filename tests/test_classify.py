"""Tests for value type inference."""

import pytest

from tablemimic.operators import classify
from tablemimic.operators.classify import (
    inspect_columns,
    inspect_numbers,
    inspect_sample,
    collect_value_types,
)
from tests.support import (
    assert_count_within_tolerance,
    collect_sorted_rows,
    count_shuffled_records,
)

DATE_EXPR = "date_add(DATE'2020-01-01', int(id))"
COLUMNS = {
    "stored_date": (DATE_EXPR, "DATE"),
    "null_date": ("date(NULL)", "DATE"),
    "timestamp": (f"timestamp({DATE_EXPR})", "DATE"),
    "iso_text": (f"string({DATE_EXPR})", "DATE"),
    "compact_text": (f"date_format({DATE_EXPR}, 'yyyyMMdd')", "DATE"),
    "short_text": (f"date_format({DATE_EXPR}, 'dd/MM/yy')", "DATE"),
    "one_date_is_enough": ("if(id = 500, '31/12/2020', 'n/a')", "DATE"),
    "number_shaped_like_a_date": ("20200101", "CATEGORICAL"),
    "fractions": ("id % 2 / 2", "CONTINUOUS"),
    "decimal_fractions": ("CAST(0.5 AS decimal(16, 15))", "CONTINUOUS"),
    "fractions_as_text": ("string(id % 2 / 2)", "CONTINUOUS"),
    "whole_numbers_as_text": ("string(double(id % 11))", "CATEGORICAL"),
    "hundred_codes": ("id % 100", "CATEGORICAL"),
    "hundred_and_one_codes": ("id % 101", "CONTINUOUS"),
    "spelling_counts": ("concat(id % 60, if(id < 500, '', '.0'))", "CONTINUOUS"),
    "one_word_is_enough": ("if(id = 7, 'x', string(id / 3))", "CATEGORICAL"),
    "long_notes": ("concat(repeat('word ', 50), id)", "CATEGORICAL"),
    "long_numbers": ("concat(repeat('1', 60), id)", "CONTINUOUS"),
    "not_finite": ("double(if(id % 2 = 0, 'NaN', 'inf'))", "CATEGORICAL"),
    "flags": ("id % 2 = 0", "CATEGORICAL"),
    "nulls": ("string(NULL)", "CATEGORICAL"),
}


def columns(spark, n_rows):
    return spark.range(0, n_rows, 1, 4).selectExpr(
        *(f"{expr} AS {name}" for name, (expr, _) in COLUMNS.items())
    )


def test_infers_value_type_of_each_column(spark):
    assert collect_value_types(inspect_columns(columns(spark, 1000))) == {
        name: value_type for name, (_, value_type) in COLUMNS.items()
    }


def test_empty_table_is_classified_by_schema(spark):
    types = collect_value_types(inspect_columns(columns(spark, 0)))
    assert types == dict.fromkeys(COLUMNS, "CATEGORICAL") | dict.fromkeys(
        ["stored_date", "null_date", "timestamp"], "DATE"
    )


def test_date_formats_and_cardinality_threshold_are_configurable(spark):
    df = spark.range(20_000).selectExpr(
        "'2020-01-01' AS iso", "id % 5000 AS at_limit", "id % 5001 AS above"
    )
    stats_df = inspect_columns(df, date_formats=["ddMMyy"], max_codes=5000)
    assert collect_value_types(stats_df) == {
        "iso": "CATEGORICAL",
        "at_limit": "CATEGORICAL",
        "above": "CONTINUOUS",
    }


def test_inspect_numbers_estimates_cardinality_of_numeric_columns_only(spark):
    stats = {
        row.field_name: row
        for row in inspect_numbers(
            columns(spark, 5000).selectExpr("*", "xxhash64(*) key")
        ).collect()
    }
    assert "iso_text" not in stats and 4500 < stats["key"].n_distinct < 5500
    assert [stats[name][2:] for name in ("key", "fractions", "not_finite")] == [
        (False, True),
        (True, True),
        (False, False),
    ]


def test_all_columns_use_the_same_deterministic_sample(spark):
    df = columns(spark, 50_000)
    stats_df = inspect_sample(df, 0.01)
    [(sample_size,)] = collect_sorted_rows(stats_df.select("n_rows").distinct())
    assert_count_within_tolerance(sample_size, 500)
    assert collect_sorted_rows(stats_df) == collect_sorted_rows(
        inspect_sample(df, 0.01)
    )


@pytest.mark.parametrize(
    "inspect", [classify.inspect_text, classify.inspect_dates, inspect_columns]
)
def test_shuffle_size_does_not_grow_with_key_cardinality(spark, inspect):
    def measure_shuffle(n_keys):
        keys_df = spark.range(0, n_keys, 1, 2).selectExpr(
            "id", "concat('K', id) AS key"
        )
        return count_shuffled_records(spark, lambda: inspect(keys_df).collect())

    assert 0 < measure_shuffle(150_000) == measure_shuffle(450_000)
