"""Read profiles stored in the legacy schema, which nests everything under ``metadata``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablemimic.functions.sql import as_agg_columns, as_select_exprs, literal
from tablemimic.operators.conform import as_profile
from tablemimic.schema import (
    CATEGORICAL,
    CONTINUOUS,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
)

# The legacy schema had no value type for entity dates; this was the only such field.
ENTITY_DATE_FIELD = "mydob"

# Source expressions for each flat column, with paths relative to ``metadata``. The first non-null value is used.
_LEGACY_COLUMN_SOURCES = {
    "value_type": (
        f"CASE summary.categorical.value_type WHEN 'FLAT' THEN {literal(CATEGORICAL)}"
        f" WHEN 'NESTED' THEN {literal(DEMOGRAPHIC_CATEGORICAL)} END",
        f"if(field_name = {literal(ENTITY_DATE_FIELD)}, {literal(DEMOGRAPHIC_DATE)}, NULL)",
        "summary.value_type",
        "value_type",
    ),
    "value_string": (
        "field_type",
        "summary.categorical.flat.value",
        "summary.date.format",
    ),
    "value_numeric": ("double(summary.discrete.value)", "double(relationship.mapping)"),
    "value_date": ("summary.date.value",),
    "value_string_array": (
        "summary.categorical.nested.value.value",
        "summary.date.noise.replacement",
    ),
    "weight_array": (
        "summary.categorical.nested.value.weight",
        "summary.date.noise.weight",
    ),
    "weight": (
        "summary.categorical.flat.weight",
        "summary.categorical.nested.weight",
        "summary.date.weight",
        "summary.discrete.weight",
        "relationship.frequency",
    ),
}


def is_legacy_schema(schema: StructType) -> bool:
    return any(
        column.name.lower() == "metadata" and isinstance(column.dataType, StructType)
        for column in schema
    )


def flatten_legacy_profile(nested: DataFrame) -> DataFrame:
    """Convert a legacy profile to the flat schema and deduplicate its rows.

    A continuous field's rows, one per percentile, become one row with a sorted array. Entity dates hold their
    format in place of a value, as they did in the legacy schema; re-profile those fields before sampling.
    """
    df = nested.select("table_name", "field_name", "metadata.*")
    is_continuous = f"summary.value_type <=> {literal(CONTINUOUS)}"
    # Duplicates are counted before the shuffle and expanded again only within each field's array.
    value_counts = (
        df.where(is_continuous)
        .groupBy("table_name", "field_name", "summary.continuous.value")
        .count()
    )
    sorted_counts = (
        "sort_array(collect_list(if(value IS NULL, NULL, struct(value, count))))"
    )
    sorted_values = f"flatten(transform({sorted_counts}, point -> array_repeat(point.value, int(point.count))))"
    aggs = as_agg_columns(
        value_type=literal(CONTINUOUS), value_numeric_array=sorted_values
    )
    continuous = value_counts.groupBy("table_name", "field_name").agg(*aggs)
    columns = {
        name: f"coalesce({', '.join(paths)})"
        for name, paths in _LEGACY_COLUMN_SOURCES.items()
    }
    non_continuous = df.where(f"NOT {is_continuous}").selectExpr(
        "table_name", "field_name", *as_select_exprs(columns)
    )
    return as_profile(non_continuous.distinct()).unionByName(as_profile(continuous))
