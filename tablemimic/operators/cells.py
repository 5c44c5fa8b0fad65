"""Unpivot and count a table's cells, storing each in the slot (typed value column) for its declared value type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField

from tablemimic.errors import UnknownName
from tablemimic.functions.parsing import (
    ISO_DATE,
    TEMPORAL_TYPES,
    convert_type,
    to_date,
    to_number,
)
from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    ident,
    is_in,
    literal,
    passthrough_exprs,
)
from tablemimic.operators.reshape import SLOTS, build_slot_columns, stack, union_all
from tablemimic.schema import (
    COLUMN_TYPES,
    CONTINUOUS,
    VALUE_COLUMN_BY_TYPE,
    ENTITY_TYPES,
    FIELD_KEYS,
)
from tablemimic.sources.small import create_small_df
from tablemimic.specs import Records

_COUNTS_SCHEMA = (
    "table_name string, field_name string, value_type string,"
    " value_string string, value_numeric double, value_date date, n bigint"
)


def unpivot_cells(records: Records, value_type: str) -> DataFrame:
    """Unpivot the columns of ``value_type`` into one row per record and column. At least one such column must exist.

    Each row contains the table name, field name, value type, the record's ``entity``, and the value in its type's slot.
    """
    if value_type in ENTITY_TYPES and not records.spec.entity_key:
        raise UnknownName(f"a table with {value_type} columns must name its entity key")
    entity_expr = (
        ident(records.spec.entity_key) if records.spec.entity_key else "string(NULL)"
    )
    id_exprs = {"table_name": records.table_name, "entity": entity_expr}
    return _add_cell_metadata(
        stack(records.rows, id_exprs, build_slot_expressions(records, value_type)),
        value_type,
        "entity",
    )


def normalize_value_slots(
    long_df: DataFrame,
    entity_key: str | None,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> DataFrame:
    """Move each value in a long-format table to the slot for its ``value_type``, matching ``unpivot_cells`` output.

    Long format does not record whether a number was an integer, so whole numbers become strings without a decimal part.
    """
    integer_string = (
        "if(value_numeric % 1 = 0, string(try_cast(value_numeric AS bigint)), NULL)"
    )
    conversions = {
        "value_string": f"coalesce(value_string, {integer_string}, string(value_numeric), string(value_date))",
        "value_numeric": f"coalesce(value_numeric, {to_number('value_string')})",
        "value_date": f"coalesce(value_date, {to_date(f'coalesce(value_string, {integer_string})', date_formats)})",
    }
    slot_exprs = {
        slot: f"if({is_in('value_type', (value_type for value_type in COLUMN_TYPES if _get_value_slot(value_type) == slot))}, {expr}, NULL)"
        for slot, expr in conversions.items()
    }
    entity_expr = ident(entity_key) if entity_key else "string(NULL)"
    return long_df.selectExpr(
        *FIELD_KEYS, *as_select_exprs(slot_exprs | {"entity": entity_expr})
    )


def unpivot_continuous_cells(records: Records) -> DataFrame:
    """Unpivot the continuous columns.

    Unless the records are split into multiple tables, add one null row per field so an empty table is still profiled.
    """
    cells_df = unpivot_cells(records, CONTINUOUS).select(*FIELD_KEYS, "value_numeric")
    if records.split_by:
        return cells_df
    null_rows = [
        (records.name, column.name, CONTINUOUS, None)
        for column in records.fields(CONTINUOUS)
    ]
    schema = (
        "table_name string, field_name string, value_type string, value_numeric double"
    )
    return cells_df.unionByName(
        create_small_df(cells_df.sparkSession, null_rows, schema)
    )


def count_values(
    records: Records,
    value_types: Sequence[str] = tuple(VALUE_COLUMN_BY_TYPE),
    with_entity_bits: bool = False,
) -> DataFrame:
    """Return the raw count ``n`` of each value in each column of the given types. These counts are not safe to release.

    ``with_entity_bits`` adds ``entity_bits``, a bitmask of which of 64 hash buckets contain an entity with that value.
    """
    id_exprs = {"table_key": records.table_key}
    agg_exprs = {"n": "count(*)"}
    if with_entity_bits:
        id_exprs["bit"] = f"shiftleft(1L, hash({ident(records.spec.entity_key)}))"
        agg_exprs["entity_bits"] = "bit_or(bit)"

    def count_cells(cells_df: DataFrame) -> DataFrame:
        aggs = as_agg_columns(**agg_exprs, table_name=records.name_from("table_key"))
        return cells_df.groupBy("table_key", "field_no", "value").agg(*aggs)

    count_dfs = [
        _add_cell_metadata(
            stack(records.rows, id_exprs, value_exprs, count_cells),
            value_type,
            *agg_exprs,
        )
        for value_type in value_types
        if (value_exprs := build_slot_expressions(records, value_type))
    ]
    return (
        union_all(count_dfs)
        if count_dfs
        else create_empty_counts(records.rows.sparkSession)
    )


def create_empty_counts(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, [], _COUNTS_SCHEMA)


def _get_value_slot(value_type: str) -> str:
    return (
        "value_numeric"
        if value_type == CONTINUOUS
        else VALUE_COLUMN_BY_TYPE.get(value_type, "value_string")
    )


def build_slot_expressions(records: Records, value_type: str) -> dict[str, Sql]:
    """Build expressions that cast each column of ``value_type`` to its slot's data type, regardless of source type."""

    def cast_to_slot(column: StructField) -> Sql:
        name = ident(column.name)
        slot = _get_value_slot(value_type)
        if slot == "value_numeric":
            return convert_type(name, column.dataType, DoubleType())
        if slot == "value_date" and not isinstance(column.dataType, TEMPORAL_TYPES):
            return to_date(f"string({name})", records.spec.date_formats)
        return f"CAST({name} AS {SLOTS[slot]})"

    return {column.name: cast_to_slot(column) for column in records.fields(value_type)}


def _add_cell_metadata(
    stacked_df: DataFrame, value_type: str, *extra_cols: str
) -> DataFrame:
    metadata_exprs = {
        **passthrough_exprs(["table_name", "field_name"]),
        "value_type": literal(value_type),
    }
    return stacked_df.selectExpr(
        *as_select_exprs(
            metadata_exprs | build_slot_columns(_get_value_slot(value_type), "value")
        ),
        *extra_cols,
    )
