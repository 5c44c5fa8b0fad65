"""Specifications for table profiling and mock data generation."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, NullType, StructField, StructType

from tablemimic.errors import SchemaMismatch, UnknownName
from tablemimic.functions.parsing import ISO_DATE
from tablemimic.functions.sql import Sql, ident, literal
from tablemimic.schema import CATEGORICAL, COLUMN_TYPES, UNPROFILED_TYPES


@dataclass(frozen=True)
class DisclosurePolicy:
    """Suppress counts below ``min_frequency``, then round the rest half-up to a multiple of ``rounding``."""

    min_frequency: int = 5
    rounding: int = 5

    def __post_init__(self) -> None:
        if self.min_frequency < 0 or self.rounding < 1:
            raise ValueError(
                "min_frequency must not be negative, and rounding must be at least 1"
            )

    def keeps(self, count: Sql) -> Sql:
        """Return a SQL predicate that is true if a raw count may be published."""
        return f"({count} >= {self.min_frequency})"

    def rounded(self, count: Sql) -> Sql:
        """Return a SQL expression that rounds a raw count, using integer arithmetic so that ties are exact."""
        return f"((2 * {count} + {self.rounding}) div {2 * self.rounding} * {self.rounding})"

    def as_published(self) -> DisclosurePolicy:
        """Return the policy for validating published weights, which may have been rounded below ``min_frequency``."""
        rounded_min = (
            (2 * self.min_frequency + self.rounding)
            // (2 * self.rounding)
            * self.rounding
        )
        return DisclosurePolicy(min(self.min_frequency, rounded_min), self.rounding)


@dataclass(frozen=True)
class TableSpec:
    """Profiling configuration for a table's columns.

    ``record_key`` identifies a row and ``entity_key`` the entity it belongs to, such as a person. Keys are only
    counted; their values are not profiled. A column without an entry in ``value_types`` is categorical.
    A non-empty ``include`` restricts the profile to those columns, and ``exclude`` takes precedence over it.
    ``date_formats`` are used to parse string columns that are declared as dates.
    """

    record_key: str | None = None
    entity_key: str | None = None
    other_foreign_keys: Sequence[str] = ()
    value_types: Mapping[str, str] = field(default_factory=dict)
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()
    date_formats: Sequence[str] = (ISO_DATE,)

    def __post_init__(self) -> None:
        if unknown := sorted(
            {
                kind
                for kind in self.value_types.values()
                if kind and kind not in COLUMN_TYPES
            }
        ):
            raise UnknownName(
                f"unknown value types {', '.join(unknown)}; choose from {', '.join(COLUMN_TYPES)}"
            )

    @property
    def foreign_keys(self) -> list[str]:
        return [key for key in (self.entity_key, *self.other_foreign_keys) if key]

    @property
    def keys(self) -> list[str]:
        return [key for key in (self.record_key, *self.foreign_keys) if key]

    def value_type(self, column: str) -> str:
        return self.value_types.get(column) or CATEGORICAL

    def is_profiled(self, column: str) -> bool:
        """Return whether the column's values may appear in a profile."""
        if (
            column in self.keys
            or column in self.exclude
            or self.value_type(column) in UNPROFILED_TYPES
        ):
            return False
        return not self.include or column in self.include


@dataclass(frozen=True)
class Records:
    """A source DataFrame to profile, with its table name and spec.

    With ``split_by``, each value of that column is treated as a separate table named ``<name>_<value>``. All of
    these tables are profiled in a single scan.
    """

    rows: DataFrame
    name: str
    spec: TableSpec = TableSpec()
    split_by: str | None = None

    def __post_init__(self) -> None:
        missing_columns = sorted(
            {*self.spec.keys, *self.spec.include, *self.spec.exclude}
            - set(self.rows.columns)
        )
        if missing_columns:
            raise UnknownName(
                f"the spec names columns that the table lacks: {', '.join(missing_columns)}"
            )

    @property
    def table_key(self) -> Sql:
        """A SQL expression that identifies a row's table; cheaper to group by than the table name."""
        return ident(self.split_by) if self.split_by else "''"

    @property
    def table_name(self) -> Sql:
        """A SQL expression for the name of the table that a row belongs to."""
        return self.name_from(self.table_key)

    def name_from(self, table_key: Sql) -> Sql:
        return (
            f"concat({literal(self.name + '_')}, {table_key})"
            if self.split_by
            else literal(self.name)
        )

    def fields(self, *value_types: str) -> list[StructField]:
        """Return the profiled columns of the given value types, or of all types if none is given."""
        profiled_fields = [
            column
            for column in self.rows.schema
            if self.spec.is_profiled(column.name)
            and (not value_types or self.spec.value_type(column.name) in value_types)
        ]
        nested = [
            column.name
            for column in profiled_fields
            if not isinstance(column.dataType, (AtomicType, NullType))
        ]
        if nested:
            raise SchemaMismatch(
                f"flatten or exclude nested columns before profiling: {', '.join(nested)}"
            )
        return profiled_fields


@dataclass(frozen=True)
class MockSpec:
    """Configuration for building a mock table from sampled values.

    ``entity_ids`` and ``record_ids`` map identifier columns to the regular expressions they must match; the
    former are generated per entity, the latter per record. Each mapping in ``derivations`` is applied as one step
    and can reference the results of earlier steps. It may rearrange sampled columns or populate the ``derived``
    columns, which are not sampled. ``ascending`` lists the column groups that the derivations sort within each
    row, for use by validation checks. The result is cast to the ``layout`` schema.

    The number of records per entity is sampled from the profile's histogram and capped at ``max_records`` if set.
    If the profile has histograms for several foreign keys, ``entity_key`` selects one. For a table without
    entities, set ``one_record_each`` instead.
    """

    layout: StructType
    entity_ids: Mapping[str, str] = field(default_factory=dict)
    record_ids: Mapping[str, str] = field(default_factory=dict)
    derivations: Sequence[Mapping[str, Sql]] = ()
    derived: Collection[str] = ()
    max_records: int | None = None
    entity_key: str | None = None
    one_record_each: bool = False
    ascending: Mapping[str, Sequence[str]] = field(default_factory=dict)
