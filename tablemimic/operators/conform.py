"""Conform a DataFrame to a target schema."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tablemimic.errors import SchemaMismatch
from tablemimic.functions.parsing import convert_type
from tablemimic.functions.sql import Sql, as_select_exprs, ident, labels_where
from tablemimic.layouts import compare_schemas
from tablemimic.schema import PROFILE_COLUMNS, PROFILE_SCHEMA

log = logging.getLogger(__name__)


def conform(
    df: DataFrame,
    target_schema: StructType,
    strict: bool = False,
    keep: Sequence[str] = (),
    expect_missing: Collection[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, followed by the target schema's columns in order and cast to its types.

    Other columns are dropped. A column missing from ``df`` is filled with nulls, with a warning unless it is listed
    in ``expect_missing``. In ``strict`` mode, a missing non-nullable column raises ``SchemaMismatch``.
    """
    source_fields = _match_source_fields(df.schema, target_schema)
    missing_fields = [
        field for field in target_schema if field.name not in source_fields
    ]
    missing_required = [field.name for field in missing_fields if not field.nullable]
    if strict and missing_required:
        raise SchemaMismatch(
            f"required columns are missing: {', '.join(missing_required)}"
        )
    missing_unexpected = [
        field.name for field in missing_fields if field.name not in expect_missing
    ]
    if missing_unexpected:
        log.warning(
            "filling missing columns with nulls: %s", ", ".join(missing_unexpected)
        )
    if (
        df.columns == [*keep, *target_schema.names]
        and not compare_schemas(df.schema, target_schema).retyped
    ):
        return df
    return df.selectExpr(
        *map(ident, keep),
        *as_select_exprs(_build_cast_expressions(df.schema, target_schema)),
    )


def as_profile(summary: DataFrame) -> DataFrame:
    """Conform a summary to the profile schema, filling missing columns with nulls."""
    return conform(summary, PROFILE_SCHEMA, expect_missing=PROFILE_COLUMNS)


def conform_with_cast_errors(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Like ``conform``, but add the ``original`` row and ``bad_fields``, which lists the columns that failed to cast."""
    cast_df = df.selectExpr(
        *as_select_exprs(_build_cast_expressions(df.schema, target_schema)),
        "struct(*) AS original",
    )
    failure_conditions = {
        name: f"{ident(name)} IS NULL AND original.{ident(source.name)} IS NOT NULL"
        for name, source in sorted(
            _match_source_fields(df.schema, target_schema).items()
        )
    }
    return cast_df.selectExpr(
        "*", f"array_join({labels_where(failure_conditions)}, ',') AS bad_fields"
    )


def _match_source_fields(
    source_schema: StructType, target_schema: StructType
) -> dict[str, StructField]:
    """Map each target column name to its source field, if any. Matching is case-insensitive, as in Spark."""
    fields_by_name = {field.name.lower(): field for field in source_schema}
    return {
        name: fields_by_name[name.lower()]
        for name in target_schema.names
        if name.lower() in fields_by_name
    }


def _build_cast_expressions(
    source_schema: StructType, target_schema: StructType
) -> dict[str, Sql]:
    source_fields = _match_source_fields(source_schema, target_schema)
    return {
        target.name: (
            convert_type(ident(source.name), source.dataType, target.dataType)
            if (source := source_fields.get(target.name))
            else f"CAST(NULL AS {target.dataType.simpleString()})"
        )
        for target in target_schema
    }
