"""Mock tables that match their profile pass the fidelity checks, and any single injected fault fails them."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tablemimic import MockSpec, Records, TableSpec
from tablemimic.functions.sql import as_columns
from tablemimic.operators.coverage import profile_coverage
from tablemimic.operators.derive import sort_across_columns
from tablemimic.operators.faithfulness import compute_profile_deviation
from tablemimic.operators.generate import MockTable
from tablemimic.queries import quality
from tablemimic.sources.scratch import materialize
from tests.support import make_profile, collect_sorted_rows

TABLE_SCHEMA = (
    "person string, code int, level int, day date, minutes int, price decimal(4, 1), weight double, sex int,"
    " born int, first date, last date, unprofiled string"
)
DATES = [date(2020, 1, day) for day in (1, 2, 3)]


def field(name, value_type, **columns):
    return [
        dict(zip(columns, row), field_name=name, value_type=value_type)
        for row in zip(*columns.values())
    ]


PROFILE = [
    *field(
        "code",
        "CATEGORICAL",
        value_string=["7", "07", "8", "word"],
        weight=[5, 5, 20, 10],
    ),
    *field("level", "DISCRETE", value_numeric=[1.5, 2, 1e12], weight=[50, 40, 10]),
    *field("day", "DATE", value_date=DATES, weight=[10, 30, 0]),
    *field("minutes", "CONTINUOUS", value_numeric_array=[[-3.5, 0, 0, 2, 90, 2**32]]),
    *field("price", "CONTINUOUS", value_numeric_array=[[0.25, 0.25, 0.5, 2000]]),
    *field("weight", "CONTINUOUS", value_numeric_array=[[1, 1, 2, 50]]),
    *field(
        "sex",
        "DEMOGRAPHIC_CATEGORICAL",
        value_string_array=[["1"], ["2"], ["1", "x"]],
        weight_array=[[1.0], [1.0], [0.3, 0.9]],
        weight=[40, 40, 20],
    ),
    *field(
        "born",
        "DEMOGRAPHIC_DATE",
        value_string=["1", "2", "x"],
        value_numeric=[0.98] * 3,
        weight=[20] * 3,
    ),
    *field("first", "DATE", value_date=DATES, weight=[5, 5, 30]),
    *field("last", "DATE", value_date=DATES, weight=[30, 5, 5]),
    *field("key", "RELATIONSHIP", value_numeric=[0, 1, 4], weight=[1, 1, 2]),
]

# One fault per table: (column, replacement expression, check expected to fail).
FAULTS = {
    "category": ("code", "if(entity_no % 3 = 0, 7, code)", ("code", "values")),
    "discrete": (
        "level",
        "if(entity_no = (SELECT min(entity_no) FROM drawn), 3, level)",
        ("level", "values"),
    ),
    "date": ("day", "DATE'1999-01-01'", ("day", "values")),
    "outside": ("minutes", "if(entity_no < 9, -777, minutes)", ("minutes", "values")),
    "shape": ("weight", "if(weight > 2, 50D, weight)", ("weight", "values")),
    "mix": ("sex", "if(sex = 2, 9, sex)", ("sex", "values")),
    "per_record": (
        "sex",
        "lag(sex, 50, sex) OVER (ORDER BY hash(entity_no, row_no))",
        ("sex", "consistency"),
    ),
    "birth": ("born", "if(born = 2, 1, born)", ("born", "values")),
    "sorted": ("last", "first", ("stay", "values")),
    "invented": ("unprofiled", "'x'", ("unprofiled", "values")),
    "not_drawn": ("price", "CAST(NULL AS decimal(4, 1))", ("price", "values")),
    "histogram": ("person", "concat(person, row_no)", ("", "records")),
}


@pytest.fixture(scope="module")
def spec(spark):
    stay_cols = ["first", "last"]
    schema = StructType.fromDDL(TABLE_SCHEMA)
    return MockSpec(
        schema,
        {"person": "[A-Z]{16}"},
        derivations=[sort_across_columns(stay_cols)],
        ascending={"stay": stay_cols},
    )


@pytest.fixture(scope="module")
def mock(spark, spec):
    return materialize(
        MockTable(make_profile(spark, PROFILE), "t", spec).generate(8_000), "mock"
    )


def test_each_injected_fault_fails_only_its_expected_check(spark, spec, mock):
    mock.createOrReplaceTempView("drawn")
    variants_df = mock.selectExpr(
        "*", "explode(array('faithful', 'no_profile')) AS kind"
    )
    for name, (column, fault_expr, _) in FAULTS.items():
        variants_df = variants_df.union(
            mock.withColumns(as_columns({column: fault_expr, "kind": f"'{name}'"}))
        )
    profile = make_profile(
        spark,
        [
            row | {"table_name": f"t_{n}"}
            for n in ("faithful", *FAULTS)
            for row in PROFILE
        ],
    )
    tables = Records(
        materialize(variants_df, "faulty"),
        "t",
        TableSpec(entity_key="person"),
        split_by="kind",
    )
    report = compute_profile_deviation([tables], profile, {"t": spec}).collect()

    failed_checks = {
        tuple(row[:3])
        for row in report
        if not row.passed and row.table_name != "t_no_profile"
    }
    assert failed_checks == {
        (f"t_{name}", *check) for name, (*_, check) in FAULTS.items()
    }
    assert sum(row.table_name == "t_faithful" for row in report) == 13
    assert [
        row.field_name
        for row in report
        if row.table_name == "t_no_profile" and row.passed
    ] == ["unprofiled"]


def test_date_error_rate_must_match_profile(spark):
    spec = MockSpec(
        StructType.fromDDL("person string, born int, single int"),
        {"person": "[A-Z]{16}"},
    )
    dates = {
        "value_string": ["1", "01", "2", "x", None],
        "value_numeric": [0.3, 0.8, 1.0, None, 0.5],
    }
    profile_rows = [
        *field("born", "DEMOGRAPHIC_DATE", **dates, weight=[50, 10, 20, 10, 10]),
        *field(
            "single",
            "DEMOGRAPHIC_DATE",
            value_string=["1", None],
            value_numeric=[0.5, 0.5],
            weight=[5, 5],
        ),
        *field("key", "RELATIONSHIP", value_numeric=[1, 2, 5], weight=[1, 1, 2]),
    ]
    mock_df = materialize(
        MockTable(make_profile(spark, profile_rows), "t", spec).generate(20_000), "mock"
    )
    error_free_exprs = {
        "born": "first(born) OVER (PARTITION BY entity_no ORDER BY row_no)",
        "kind": "'flawless'",
    }
    variants_df = mock_df.selectExpr("*", "'faithful' AS kind").union(
        mock_df.withColumns(as_columns(error_free_exprs))
    )
    profile = make_profile(
        spark,
        [
            row | {"table_name": name}
            for name in ("t_faithful", "t_flawless")
            for row in profile_rows
        ],
    )
    tables = Records(
        materialize(variants_df, "both"),
        "t",
        TableSpec(entity_key="person"),
        split_by="kind",
    )
    report = compute_profile_deviation([tables], profile, {"t": spec}).collect()

    failed_checks = {tuple(row[:3]) for row in report if not row.passed}
    assert failed_checks == {
        ("t_flawless", "born", "values"),
        ("t_flawless", "born", "consistency"),
    }
    assert max(row.allowed_distance for row in report) < 0.035


def test_lost_share_matches_generated_null_rate(spark, spec, mock):
    coverage_df = profile_coverage(make_profile(spark, PROFILE), {"t": spec}).where(
        "source = 'drawn'"
    )
    lost_shares = dict(collect_sorted_rows(coverage_df, "field_name", "lost_share"))
    null_rates = (
        mock.selectExpr(
            *(f"avg(int({name} IS NULL)) AS {name}" for name in lost_shares)
        )
        .first()
        .asDict()
    )
    assert lost_shares == pytest.approx(null_rates, abs=0.025)
    spot_check_cols = ("code", "level", "minutes", "sex", "born")
    assert [round(lost_shares[name], 2) for name in spot_check_cols] == [
        0.25,
        0.1,
        0.1,
        0.15,
        0.33,
    ]


def test_report_distinguishes_valid_and_faulty_stored_tables(spark, data_dir):
    report_df = quality.mock_follows_profile(spark, data_dir)
    failure_counts = dict(
        report_df.selectExpr("table_name", "int(NOT passed) AS failed")
        .groupBy("table_name")
        .sum()
        .collect()
    )
    assert len(failure_counts) == 7 and failure_counts.pop("emergency_1314") > 100
    assert 0 in failure_counts.values() and 0 < max(failure_counts.values()) < 30
