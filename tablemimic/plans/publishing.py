"""Stages 5 and 6: publish selected mock tables to the user-facing area and validate them."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemimic.dataset import MOCK_PREFIX, Dataset
from tablemimic.errors import MissingTableError
from tablemimic.layouts import compare_schemas
from tablemimic.operators.faithfulness import compute_profile_deviation
from tablemimic.operators.mock_rules import check_mock_rules
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.plans.profiling import combine_yearly_tables
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import create_small_df
from tablemimic.sources.tables import Tables
from tablemimic.specs import Records

PUBLISHED = "published"
NO_MATCH = "no_match"
EXCLUDED = "excluded"
NOT_INCLUDED = "not_included"

# A mock table must have more rows than this to be useful.
MIN_ROWS = 100

_PUBLISH_REPORT_SCHEMA = (
    "table_name string, outcome string, source_rows bigint, published_rows bigint"
)
_CHECK_REPORT_SCHEMA = (
    "table_name string, n_rows bigint, missing_columns string, extra_columns string, retyped_columns string,"
    " passed boolean"
)


@dataclass(frozen=True)
class TableFilter:
    """Select tables whose name contains a match for the regex ``pattern``.

    A non-empty ``include`` narrows the selection; ``exclude`` takes precedence.
    """

    pattern: str
    include: Collection[str] = ()
    exclude: Collection[str] = ()

    def outcome(self, name: str) -> str:
        if not re.search(self.pattern, name):
            return NO_MATCH
        if name in self.exclude:
            return EXCLUDED
        return PUBLISHED if not self.include or name in self.include else NOT_INCLUDED


def publish_tables(
    source: Tables, target: Tables, table_filter: TableFilter
) -> DataFrame:
    """Overwrite each selected table's data and schema in ``target``, and return a report on every source table."""
    outcomes = {name: table_filter.outcome(name) for name in source.tables()}
    selected_tables = [
        name for name, outcome in outcomes.items() if outcome == PUBLISHED
    ]
    run_in_parallel(
        target.spark,
        selected_tables,
        lambda name: target.replace(name, source.read(name)),
    )
    source_counts = source.count_rows(list(outcomes))
    published_counts = target.count_rows(selected_tables)
    report_rows = [
        (name, outcome, source_counts[name], published_counts.get(name))
        for name, outcome in outcomes.items()
    ]
    return create_small_df(target.spark, report_rows, _PUBLISH_REPORT_SCHEMA)


@dataclass(frozen=True)
class TableCheckResult:
    """A validation ``report`` with a ``passed`` flag per row, and the overall pass/fail result."""

    report: DataFrame
    passed: bool

    @classmethod
    def of(cls, report_df: DataFrame) -> TableCheckResult:
        """Materialize the report so that every check runs. The result fails if any check fails."""
        materialized_df = materialize(report_df, "checks")
        return cls(materialized_df, materialized_df.where("NOT passed").isEmpty())


def check_tables(
    tables: Tables, dataset: Dataset, pattern: str = f"^{MOCK_PREFIX}"
) -> TableCheckResult:
    """Check that each table matching ``pattern`` has enough rows and its family's schema, ignoring column order.

    The result fails if any table fails or if no table matches. Raises if a table's family is unknown.
    """
    schemas = {
        n: dataset.layout(dataset.family_of(n).name)
        for n in tables.tables()
        if re.search(pattern, n)
    }
    report_rows = []
    for name, n_rows in tables.count_rows(list(schemas)).items():
        schema_diff = compare_schemas(tables.read(name).schema, schemas[name])
        mismatched_columns = map(
            ",".join, (schema_diff.missing, schema_diff.extra, schema_diff.retyped)
        )
        report_rows.append(
            (name, n_rows, *mismatched_columns, n_rows > MIN_ROWS and schema_diff.same)
        )
    return TableCheckResult(
        create_small_df(tables.spark, report_rows, _CHECK_REPORT_SCHEMA),
        bool(report_rows) and all(row[-1] for row in report_rows),
    )


def read_mock_tables(tables: Tables, dataset: Dataset) -> list[Records]:
    """Read all mock tables in ``tables``, under the names of their corresponding source tables."""
    years_by_family: dict[str, dict[str, str]] = {}
    for name in tables.tables():
        if name.startswith(MOCK_PREFIX):
            years_by_family.setdefault(dataset.family_of(name).name, {})[name] = (
                name.removeprefix(MOCK_PREFIX).partition("_")[2]
            )
    if not years_by_family:
        raise MissingTableError(f"there is no mock table in {tables}")
    return [
        mock
        for family, years in years_by_family.items()
        for mock in combine_yearly_tables(tables, dataset, family, years)
    ]


def check_rows(mocks: Sequence[Records], dataset: Dataset) -> TableCheckResult:
    """Check every row's identifiers, derived columns and date order, and that no two tables share a patient."""
    return TableCheckResult.of(check_mock_rules(mocks, dataset.mock_specs()))


def check_against_profile(
    mocks: Sequence[Records],
    store: ProfileStore,
    dataset: Dataset,
    max_records: int | None = None,
) -> TableCheckResult:
    """Check that sampled fields and per-patient record counts match the profile. A table with no profile fails."""
    return TableCheckResult.of(
        compute_profile_deviation(mocks, store.read(), dataset.mock_specs(max_records))
    )
