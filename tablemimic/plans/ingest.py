"""Split source extracts into yearly tables, and audit them for missing tables and invalid keys before profiling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.dataset import Dataset
from tablemimic.functions.sql import as_agg_columns, ident, literal
from tablemimic.operators.reshape import union_all
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.sources.area import Area
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.sources.tables import Tables
from tablemimic.specs import TableSpec

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, present boolean, n_rows bigint, n_fields int, n_patients bigint,"
    " null_patient_rows bigint, null_key_rows bigint, repeated_keys bigint"
)


def store_yearly_tables(source: Tables, target: Area, dataset: Dataset) -> list[str]:
    """Write one table per year for each family in ``source``, reading each source table once."""

    def split_by_year(family: str) -> list[str]:
        records = dataset.records(family, source.read(family))
        return target.replace_each(
            records.rows.dropna(subset=[dataset.year_column]), records.table_name
        )

    source_families = [
        family.name for family in dataset.families if source.exists(family.name)
    ]
    return [
        name
        for names in run_in_parallel(
            target.spark, source_families, split_by_year
        ).values()
        for name in names
    ]


def read_for_profiling(tables: Tables, name: str, spec: TableSpec) -> DataFrame:
    """Read a table's keys and the columns that may be profiled, and add a ``table_name`` column."""
    df = tables.read(name)
    selected_columns = [
        column
        for column in df.columns
        if spec.is_profiled(column) or column in spec.keys
    ]
    return df.selectExpr(
        f"{literal(name)} AS table_name", *map(ident, selected_columns)
    )


def audit_yearly_tables(tables: Tables, dataset: Dataset) -> DataFrame:
    """Return one row per expected table: whether it has rows, its size, and its null and duplicate key counts."""
    existing_tables = set(tables.tables())
    expected_tables = []
    field_counts = {}
    key_dfs = []
    for family in dataset.families:
        spec = dataset.table_spec(family.name)
        for name in sorted(
            set(filter(family.year_of, existing_tables))
            - set(family.yearly_tables.values())
        ):
            log.warning(
                "%s is not among the expected tables; it is profiled, but not audited",
                name,
            )
        for name in family.yearly_tables.values():
            expected_tables.append(name)
            if name in existing_tables:
                df = read_for_profiling(tables, name, spec)
                field_counts[name] = sum(map(spec.is_profiled, df.columns[1:]))
                patient_key = F.col(spec.entity_key).cast("string")
                record_key = F.col(spec.record_key).cast("string")
                key_dfs.append(
                    df.select(
                        "table_name",
                        patient_key.alias("patient"),
                        record_key.alias("key"),
                    )
                )

    stats_by_table = (
        {
            row.table_name: row
            for row in collect_bounded(
                "tables", _count_key_violations(union_all(key_dfs))
            )
        }
        if key_dfs
        else {}
    )
    if missing_tables := [
        name for name in expected_tables if name not in stats_by_table
    ]:
        log.info(
            "%d of %d yearly tables are absent: %s",
            len(missing_tables),
            len(expected_tables),
            ", ".join(missing_tables),
        )

    def build_report_row(name: str) -> tuple:
        if name not in stats_by_table:
            return (name, False, *[None] * 6)
        _, n_rows, *key_stats = stats_by_table[name]
        return (name, True, n_rows, field_counts[name], *key_stats)

    return create_small_df(
        tables.spark, map(build_report_row, expected_tables), _REPORT_SCHEMA
    )


def _count_key_violations(keys_df: DataFrame) -> DataFrame:
    unpivoted_keys = keys_df.selectExpr(
        "table_name", "stack(2, true, patient, false, key) AS (is_patient, value)"
    )
    return (
        unpivoted_keys.groupBy("table_name", "is_patient", "value")
        .count()
        .groupBy("table_name")
        .agg(
            *as_agg_columns(
                n_rows="sum(if(is_patient, count, 0))",
                n_patients="count_if(is_patient AND value IS NOT NULL)",
                null_patient_rows="sum(if(is_patient AND value IS NULL, count, 0))",
                null_key_rows="sum(if(NOT is_patient AND value IS NULL, count, 0))",
                repeated_keys="count_if(NOT is_patient AND value IS NOT NULL AND count > 1)",
            )
        )
    )
