"""Tests for SQL quoting and for parsing numbers and dates from strings. The malformed inputs are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DataType

from tablemimic.functions import parsing
from tablemimic.functions.sql import array_literal, ident, is_in, literal
from tests.support import evaluate

NUMERIC_STRING_PATTERN = (
    r" ?[+-]?([0-9]{1,20}\.?|[0-9]{0,9}\.[0-9]{1,9})([eE][+-]?[0-9]{1,2})? ?"
)
EDGE_CASE_TEXTS = [
    "it's",
    "back\\slash",
    "\\%",
    "${env:HOME}",
    "line\nbreak",
    "\\u0041",
    "é😀",
    "`",
    "",
    "\x00",
]


@settings(max_examples=15, deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=20))
def test_string_literals_round_trip(spark, texts):
    texts = texts + EDGE_CASE_TEXTS
    row = (
        spark.range(1)
        .selectExpr(array_literal(texts, "string"), *map(literal, texts))
        .first()
    )
    assert list(row) == [texts, *texts]


def test_non_string_literals_round_trip(spark):
    values = [None, True, -3, 2**40, 0.1, -1e300, math.inf, date(1800, 1, 1)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    numbers = (
        spark.range(1)
        .selectExpr(array_literal([0.1, None, -math.inf, math.nan], "double"))
        .first()[0]
    )
    assert numbers[:3] == [0.1, None, -math.inf] and math.isnan(numbers[3])


def test_ident_escapes_special_characters_and_is_in_handles_empty_list(spark):
    column_name = "a.b `c`"
    assert tuple(
        spark.range(1)
        .toDF(column_name)
        .selectExpr(ident(column_name), is_in("1", []))
        .first()
    ) == (0, False)


def check(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_is_number_matches_only_numeric_strings(spark):
    valid = ["007", ".75", "3.7", "5.", " -2 ", "+1e400", "1E-3"]
    invalid = [
        "",
        " ",
        ".",
        "1,204",
        "NaN",
        "Infinity",
        "12D",
        "1e",
        "--1",
        "1 2",
        "1\n",
        "\t1",
        "٣",
    ]
    check(
        spark,
        parsing.is_number("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None},
    )


def test_to_integer_truncates_toward_zero(spark):
    cases = {
        "3.7": 3,
        "-2.5": -2,
        "-.9": 0,
        "+5 ": 5,
        " 007": 7,
        "1.5e2": 150,
        "25e-1": 2,
        "1e-999999999": 0,
    }
    cases |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "1e999": None,
        "n/a": None,
    }
    check(
        spark,
        parsing.to_integer("x", "int"),
        cases | {"": None, None: None, "2.1474836479e9": 2**31 - 1},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.from_regex(NUMERIC_STRING_PATTERN, fullmatch=True), min_size=30, max_size=60
    )
)
def test_to_integer_matches_python_decimal(spark, texts):
    expected = {text: int(Decimal(text.strip())) for text in texts}
    check(
        spark,
        parsing.to_integer("x", "bigint"),
        {
            text: value if -(2**63) <= value < 2**63 else None
            for text, value in expected.items()
        },
    )


def test_to_integer_preserves_bigint_precision(spark):
    cases = {
        "9007199254740993": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "9223372036854775808": None,
    }
    check(
        spark,
        parsing.to_integer("x", "bigint"),
        cases | {"0." + "9" * 50: 0, "0" * 60 + "1": 1},
    )


def test_to_date_requires_exact_format_match(spark):
    expected_date = date(2019, 3, 14)
    valid = dict.fromkeys(
        ["2019-03-14", "20190314", "14/03/19", "14/03/2019", "140319"], expected_date
    )
    invalid = [
        "2019-3-14",
        "2019-02-30",
        "290219",
        " 140319",
        "2019-03-14 tbc",
        "14-03-2019",
        "2019-03-14\n",
        "",
        None,
    ]
    cases = (
        valid
        | dict.fromkeys(invalid)
        | {"290200": date(2000, 2, 29), "01/01/99": date(2099, 1, 1)}
    )
    check(spark, parsing.to_date("x", parsing.COMMON_DATE_FORMATS), cases)


def test_to_date_with_custom_formats(spark):
    check(
        spark,
        parsing.to_date("x", ["d MMM yyyy"]),
        {"4 Mar 2019": date(2019, 3, 4), "4 Xyz 2019": None},
    )
    with pytest.raises(ValueError, match="unsupported"):
        parsing.to_date("x", ["yyyy-QQ"])


def test_to_leading_date_ignores_space_separated_suffix(spark):
    valid = dict.fromkeys(
        [" 2019-06-14 ", "2019-06-14 tbc\nlater", "2019-06-14 10:00"], date(2019, 6, 14)
    )
    check(
        spark,
        parsing.to_leading_date("x"),
        valid | dict.fromkeys(["2019-06-14T10", "2019-06", "2019-06-31 x"]),
    )


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "double",
            "int",
            {2.9: 2, -2.9: -2, 3e9: None, math.inf: None, math.nan: None},
        ),
        ("string", "double", {"1.5": 1.5, "12D": None, "NaN": None}),
        ("date", "string", {date(2020, 1, 2): "2020-01-02"}),
        ("date", "int", {date(2020, 1, 2): None}),
        ("int", "date", {20200102: None}),
    ],
)
def test_convert_type_casts_or_returns_null(spark, source, target, cases):
    check(
        spark,
        parsing.convert_type("x", DataType.fromDDL(source), DataType.fromDDL(target)),
        cases,
        source,
    )
