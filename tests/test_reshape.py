"""Tests for melting, pivoting, schema conformance and parent table lookups."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from tablemimic import Records, TableSpec
from tablemimic.errors import SchemaMismatch, UnknownName
from tablemimic.operators.conform import conform, conform_with_cast_errors
from tablemimic.operators.lookups import ForeignKey, KeyedTable, add_parent_fields
from tablemimic.operators.reshape import attach_value_types, melt, to_long, to_wide
from tests.support import assert_rows_equal, collect_sorted_rows, table

SAMPLE_DATE = date(2020, 1, 2)


@pytest.fixture
def wide(spark):
    return table(
        spark,
        "k int, d date, e date, i int, b bigint, x double, s string",
        [(1, SAMPLE_DATE, None, 3, 4, 0.5, "a")],
    )


@pytest.mark.parametrize(
    ("columns", "value_type", "values"),
    [
        (["d", "e"], "date", [SAMPLE_DATE, None]),
        (["b", "i"], "bigint", [4, 3]),
        (["i", "x"], "double", [3.0, 0.5]),
        (["d", "i"], "string", ["2020-01-02", "3"]),
        (["e", "s"], "string", [None, "a"]),
        ([], "string", []),
    ],
)
def test_melt_casts_to_common_type(wide, columns, value_type, values):
    melted_df = melt(wide, columns, keep=["k"])
    assert melted_df.dtypes == [
        ("k", "int"),
        ("field_name", "string"),
        ("value", value_type),
    ]
    assert collect_sorted_rows(melted_df) == [
        (1, *pair) for pair in zip(columns, values)
    ]


def test_melt_rejects_unknown_column(wide):
    with pytest.raises(UnknownName, match="missing"):
        melt(wide, ["d", "missing"])


def test_to_wide_reverses_melt(spark):
    original_df = table(spark, "k int, a int, b int", [(1, 2, None), (None, 4, 5)])
    melted_df = melt(original_df.union(original_df), ["b", "a"], keep=["k"])
    assert_rows_equal(to_wide(melted_df, ["k"], "value"), original_df)
    assert_rows_equal(
        to_wide(melted_df, ["k"], "value", ["never", "b"]),
        [(1, None, None), (None, None, 5)],
    )


def test_to_long_selects_value_column_by_data_type_and_labels_by_declared_type(wide):
    records = Records(
        wide.select("k", "d", "e", "i", "s"),
        "t",
        TableSpec(value_types={"d": "DATE", "s": "ID"}),
    )
    assert collect_sorted_rows(to_long(records, keep=["k"])) == [
        ("t", 1, "d", "DATE", None, None, SAMPLE_DATE),
        ("t", 1, "e", "CATEGORICAL", None, None, None),
        ("t", 1, "i", "CATEGORICAL", None, 3.0, None),
        ("t", 1, "s", "ID", "a", None, None),
    ]


def test_undeclared_fields_default_to_categorical(spark):
    declared_types_df = table(
        spark, "field_name string, value_type string", [("a", "DATE"), ("b", "")]
    )
    typed_df = attach_value_types(
        table(spark, "field_name string", "abc"), declared_types_df
    )
    assert collect_sorted_rows(typed_df) == [
        ("a", "DATE"),
        ("b", "CATEGORICAL"),
        ("c", "CATEGORICAL"),
    ]


def test_conform_reorders_casts_drops_and_adds_columns(wide, caplog):
    conformed_df = conform(wide, StructType.fromDDL("X int, absent date, d string"))
    assert conformed_df.dtypes == [("X", "int"), ("absent", "date"), ("d", "string")]
    assert collect_sorted_rows(conformed_df) == [(0, None, "2020-01-02")]
    assert "absent" in caplog.text


def test_strict_conform_rejects_only_missing_required_columns(wide):
    required_schema = StructType.fromDDL("k int, absent int NOT NULL")
    with pytest.raises(SchemaMismatch, match="absent"):
        conform(wide, required_schema, strict=True)
    assert collect_sorted_rows(conform(wide, required_schema)) == [(1, None)]
    assert collect_sorted_rows(
        conform(wide, StructType.fromDDL("k int NOT NULL, absent int"), strict=True)
    ) == [(1, None)]


def test_conform_reports_fields_with_cast_errors(spark):
    raw_df = table(
        spark, "n string, d string", [("1", "2020-01-02"), ("", "soon"), (None, "x")]
    )
    typed_df = conform_with_cast_errors(
        raw_df, StructType.fromDDL("n int, d date, absent int")
    )
    assert_rows_equal(
        typed_df.select("n", "original.d", "bad_fields"),
        [(1, "2020-01-02", ""), (None, "soon", "d,n"), (None, "x", "d")],
    )


@pytest.fixture
def visits(spark):
    towns = KeyedTable(
        "towns", table(spark, "id int, town string", [(1, "North"), (2, "South")])
    )
    wards_df = table(
        spark,
        "site int, number int, town_id int, open boolean",
        [(1, 1, 1, True), (1, 2, 2, False)],
    )
    people_df = table(spark, "id int, town_id int", [(7, 2), (8, None)])
    town_fks = [ForeignKey(towns, {"town_id": "id"})]
    ward_fk = ForeignKey(
        KeyedTable("wards", wards_df, town_fks),
        {"site": "site", "ward": "number"},
        where="open",
    )
    rows = [(1, 1, 1, 7)] * 9 + [(2, 1, 2, 8), (3, None, 1, 9), (4, 1, 1, None)]
    foreign_keys = [
        ward_fk,
        ForeignKey(KeyedTable("people", people_df, town_fks), {"person": "id"}),
    ]
    return KeyedTable(
        "visits",
        table(spark, "id int, site int, ward int, person int", rows),
        foreign_keys,
    )


def test_add_parent_fields_supports_composite_keys_filters_and_header(
    spark, visits, any_size
):
    fields = {"treated_in": "wards.town", "lives_in": "People.TOWN", "period": "Period"}
    result = add_parent_fields(
        visits, fields, header=table(spark, "period string", ["May"])
    )
    assert result.columns == [*visits.rows.columns, *fields]
    expected = [(1, "North", "South")] * 9 + [
        (2, None, None),
        (3, None, None),
        (4, "North", None),
    ]
    assert_rows_equal(result.select("id", *fields), [(*row, "May") for row in expected])


@pytest.mark.parametrize(
    ("field", "reason"),
    [("county", "no declared"), ("people.open", "no declared"), ("town", "several")],
)
def test_add_parent_fields_rejects_unreachable_and_ambiguous_fields(
    visits, field, reason
):
    with pytest.raises(UnknownName, match=reason):
        add_parent_fields(visits, {"x": field})


def test_to_long_preserves_timestamps_when_enabled(spark):
    timestamp = datetime(2020, 1, 2, 3, 4, 5)
    long_df = to_long(
        Records(
            table(spark, "at timestamp_ntz, day date", [(timestamp, SAMPLE_DATE)]), "t"
        ),
        timestamps=True,
    )
    assert collect_sorted_rows(
        long_df, "field_name", "value_date", "value_timestamp"
    ) == [("at", SAMPLE_DATE, timestamp), ("day", SAMPLE_DATE, None)]
