"""Dataset definitions: families of yearly tables that share a patient key and one set of column specs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DataType, StructField, StructType

from tablemimic.errors import UnknownName
from tablemimic.functions.sql import Sql
from tablemimic.operators.reshape import require_columns
from tablemimic.operators.review import ReviewRules
from tablemimic.schema import DERIVED, ID, UNPROFILED_TYPES
from tablemimic.sources.small import collect_bounded
from tablemimic.specs import DisclosurePolicy, MockSpec, Records, TableSpec

MOCK_PREFIX = "mock_"


@dataclass(frozen=True)
class TableFamily:
    """Yearly tables that share a schema.

    Each table is named after the two calendar years its financial year spans. ``years`` holds the start years of
    the expected tables.
    """

    name: str
    record_key: str
    years: range
    derivations: Sequence[Mapping[str, Sql]] = ()
    ascending: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.name.isalnum():
            raise ValueError(
                "a family's name may have only letters and digits, as table names are split after it"
            )

    @property
    def yearly_tables(self) -> dict[str, str]:
        """Expected table names, keyed by year code."""
        year_codes = (f"{year % 100:02d}{(year + 1) % 100:02d}" for year in self.years)
        return {code: f"{self.name}_{code}" for code in year_codes}

    def year_of(self, table_name: str) -> str | None:
        """Return a table's year code, even if outside ``years``, or None if it is not a yearly table of this family."""
        match = re.fullmatch(f"{self.name}_([0-9]{{4}})", table_name)
        return match[1] if match else None


class Dataset:
    """A set of table families and their column specs.

    ``field_specs`` has one row per column name, with the ``field_name``, its Spark ``data_type``, its ``value_type``
    (empty for categorical) and, for identifiers, an ``id_pattern``. ``<family>_pos`` is the column's position in
    that family's schema, or 0 if the family does not have the column.
    """

    def __init__(
        self,
        families: Sequence[TableFamily],
        entity_key: str,
        year_column: str,
        field_specs: DataFrame,
    ) -> None:
        self.families = list(families)
        self.entity_key = entity_key
        self.year_column = year_column
        position_columns = [f"{family.name}_pos" for family in families]
        require_columns(
            field_specs,
            ["field_name", "data_type", "value_type", "id_pattern", *position_columns],
        )
        self._fields = collect_bounded("field specs", field_specs)

    def family(self, name: str) -> TableFamily:
        for family in self.families:
            if family.name == name:
                return family
        raise UnknownName(
            f"unknown family {name!r}; choose from {', '.join(f.name for f in self.families)}"
        )

    def family_of(self, table_name: str) -> TableFamily:
        """Look up a table's family by the part of its name before the first underscore, ignoring any mock prefix."""
        return self.family(table_name.removeprefix(MOCK_PREFIX).partition("_")[0])

    @property
    def mock_table_pattern(self) -> str:
        return f"{MOCK_PREFIX}({'|'.join(re.escape(family.name) for family in self.families)})_[0-9]{{4}}"

    @property
    def unprofiled_fields(self) -> list[str]:
        return [
            row.field_name for row in self._fields if row.value_type in UNPROFILED_TYPES
        ]

    def layout(self, family: str) -> StructType:
        """Return the output schema of a family's tables."""
        return StructType(
            [
                StructField(row.field_name, _parse_data_type(row.data_type))
                for row in self._columns(family)
            ]
        )

    def table_spec(self, family: str) -> TableSpec:
        value_types = {row.field_name: row.value_type for row in self._fields}
        return TableSpec(
            self.family(family).record_key, self.entity_key, value_types=value_types
        )

    def mock_spec(self, family: str, max_records: int | None = None) -> MockSpec:
        id_patterns = {
            row.field_name: row.id_pattern
            for row in self._columns(family)
            if row.value_type == ID
        }
        return MockSpec(
            layout=self.layout(family),
            entity_ids={
                name: pattern
                for name, pattern in id_patterns.items()
                if name == self.entity_key
            },
            record_ids={
                name: pattern
                for name, pattern in id_patterns.items()
                if name != self.entity_key
            },
            derivations=self.family(family).derivations,
            derived=[
                row.field_name
                for row in self._columns(family)
                if row.value_type == DERIVED
            ],
            max_records=max_records,
            ascending=self.family(family).ascending,
        )

    def mock_specs(self, max_records: int | None = None) -> dict[str, MockSpec]:
        return {
            family.name: self.mock_spec(family.name, max_records)
            for family in self.families
        }

    def review_rules(
        self, policy: DisclosurePolicy = DisclosurePolicy()
    ) -> ReviewRules:
        """Build the review rules for this dataset's key columns, also banning all other identifier columns."""
        key_columns = [
            self.entity_key,
            *(family.record_key for family in self.families),
        ]
        return ReviewRules.for_profile(
            policy,
            key_columns,
            [row.field_name for row in self._fields if row.value_type == ID],
        )

    def records(
        self, family: str, df: DataFrame, year_tag_column: str | None = None
    ) -> Records:
        """Wrap a family's rows as ``Records``, split into yearly tables by the dataset's year column.

        If ``year_tag_column`` is given, split by that added column instead and exclude it from profiling.
        """
        spec = self.table_spec(family)
        if year_tag_column:
            return Records(
                df,
                family,
                replace(spec, exclude=[year_tag_column]),
                split_by=year_tag_column,
            )
        return Records(df, family, spec, split_by=self.year_column)

    def _columns(self, family: str) -> list[Row]:
        position_column = f"{self.family(family).name}_pos"
        return sorted(
            (row for row in self._fields if row[position_column] > 0),
            key=lambda row: row[position_column],
        )


@cache
def _parse_data_type(name: str) -> DataType:
    return DataType.fromDDL(name)
