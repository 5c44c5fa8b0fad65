"""A small dataset for end-to-end job tests. All records, people and approvals are fictional."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tablemimic.dataset import Dataset, TableFamily
from tablemimic.operators.derive import derive_short_codes
from tablemimic.plans.release import ReleaseForm
from tests.support import table

NOW = datetime(2021, 5, 4, 12, 56, 45)
RELEASE_FORM = ReleaseForm(
    safety_dt="2021-05-04 12:56",
    source_database_name="secure",
    target_database_name="open",
    table_name="profile",
    reviewer_name="A. Checker",
    reviewer_email="checker@clinic.example",
    reviewed_date="2021-04-28",
    approver_name="B. Manager",
    approver_email="manager@clinic.example",
    approved_date="2021-05-02",
)


def field_specs(spark: SparkSession) -> DataFrame:
    schema = "field_name string, data_type string, value_type string, id_pattern string, visits_pos int, calls_pos int"
    rows = [
        ("code_01", "string", "CATEGORICAL", "", 5, 0),
        ("group_01", "string", "DERIVED", "", 6, 0),
        ("year", "string", "", "", 1, 1),
        ("patient", "string", "ID", "MOCK[A-Z]{16}", 2, 2),
        ("visit", "bigint", "ID", "[0-9]{12}", 3, 3),
        ("sex", "string", "DEMOGRAPHIC_CATEGORICAL", "", 4, 0),
        ("day", "date", "DATE", "", 7, 0),
        ("minutes", "int", "CONTINUOUS", "", 8, 0),
    ]
    return table(spark, schema, rows)


def dataset(specs: DataFrame) -> Dataset:
    visits = TableFamily(
        "visits",
        "visit",
        range(2018, 2021),
        [derive_short_codes("code", "group", slots=1, length=1)],
    )
    return Dataset(
        [visits, TableFamily("calls", "visit", range(1999, 2001))],
        "patient",
        "year",
        specs,
    )


def make_visits(spark: SparkSession) -> DataFrame:
    """Build two years of data for 100 patients with three visits a year. One visit per year has the code ``rare``."""
    rows = [
        (
            year,
            f"P{n // 3}",
            n,
            str(n // 3 % 2),
            "rare" if n == 0 else f"{'AB'[n % 2]}1",
            date(2019, 1, 1 + n % 4),
            n,
        )
        for year in ("1819", "1920")
        for n in range(300)
    ]
    return table(
        spark,
        "year string, patient string, visit bigint, sex string, code_01 string, day date, minutes int",
        rows,
    )
