"""Infer the value types used to profile the columns of an undocumented table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructField

from tablemimic.functions.draws import DEFAULT_SEED
from tablemimic.functions.parsing import (
    COMMON_DATE_FORMATS,
    TEMPORAL_TYPES,
    has_fraction,
    is_number,
    to_date,
    to_number,
)
from tablemimic.functions.sql import Sql, as_agg_columns, ident, is_in, literal
from tablemimic.operators.reshape import stack, union_all
from tablemimic.schema import CATEGORICAL, CONTINUOUS, DATE
from tablemimic.sources.small import collect_bounded, create_small_df

# A numeric column with more distinct values than this is treated as continuous rather than categorical.
MAX_CODES = 100

_ESTIMATE_ERROR = 0.03
_BUCKETS_PER_CODE = 40
_IS_DATE: Sql = "stored_as_date OR n_dates > 0 AS is_date"
_IS_TEXT: Sql = "n_text > 0 AS is_text"


def inspect_dates(
    df: DataFrame, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Return ``n_dates`` and ``is_date`` per column, as in ``inspect_columns``, without scanning numeric columns."""
    non_numeric_cols = [
        column for column in df.schema if not isinstance(column.dataType, NumericType)
    ]
    stats_df = _count_matches_per_column(df, non_numeric_cols, date_formats, "n_dates")
    return _fill_missing_column_stats(df.schema, stats_df).selectExpr(
        "field_name", "n_dates", _IS_DATE
    )


def inspect_text(df: DataFrame) -> DataFrame:
    """Return ``n_values``, ``n_text`` and ``is_text`` per column, as in ``inspect_columns``."""
    stats_df = _count_matches_per_column(df, df.schema, (), "n_values", "n_text")
    return _fill_missing_column_stats(df.schema, stats_df).selectExpr(
        "field_name", "n_values", "n_text", _IS_TEXT
    )


def inspect_columns(
    df: DataFrame,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
    max_codes: int = MAX_CODES,
) -> DataFrame:
    """Return one row per column with its statistics and inferred ``value_type``.

    * ``is_date``: the column has a temporal type, or any of its strings parses as a date (counted in ``n_dates``).
    * ``is_text``: any of its strings is non-numeric (counted in ``n_text``).
    * ``is_continuous``: it ``has_fraction``, or has more than ``max_codes`` distinct values (``many_values``).

    The first matching rule makes the column date, categorical or continuous, respectively. The default is categorical.

    Values are aggregated into a fixed number of hash buckets, so shuffle size does not grow with cardinality. Only
    columns where hash collisions leave ``many_values`` ambiguous are rescanned for an exact distinct count.
    """

    def compute_stats(sql_type: str, fields: dict[str, Sql]) -> DataFrame:
        predicates = _build_type_predicates(sql_type, date_formats)
        bucket = F.expr(f"pmod(xxhash64(value), {_BUCKETS_PER_CODE * (max_codes + 1)})")
        hash_expr = "nvl2(value, xxhash64(value), NULL)"
        bucket_aggs = as_agg_columns(
            **_build_count_expressions(predicates),
            shared=f"min({hash_expr}) < max({hash_expr})",
        )
        min_distinct = "count_if(n_values > 0) + count_if(shared)"
        field_aggs = as_agg_columns(
            **{name: f"sum({name})" for name in predicates},
            at_least=min_distinct,
            shared="bool_or(shared)",
        )
        return stack(
            df,
            {},
            fields,
            lambda cells_df: cells_df.groupBy("field_no", bucket)
            .agg(*bucket_aggs)
            .groupBy("field_no")
            .agg(*field_aggs),
        )

    stats_df = union_all(
        compute_stats(sql_type, fields)
        for sql_type, fields in _group_by_common_type(df.schema).items()
    )
    stats_rows = collect_bounded("columns", stats_df)
    high_cardinality_cols = [
        row.field_name for row in stats_rows if row.at_least > max_codes
    ]
    ambiguous_cols = [
        df.schema[row.field_name]
        for row in stats_rows
        if row.shared and row.at_least <= max_codes
    ]
    high_cardinality_cols += [
        name
        for name, n_distinct in _count_distinct(df, ambiguous_cols)
        if n_distinct > max_codes
    ]
    return _fill_missing_column_stats(
        df.schema, create_small_df(df.sparkSession, stats_rows, stats_df.schema)
    ).selectExpr(
        "* EXCEPT (stored_as_date, n_fractions, at_least, shared)",
        "n_fractions > 0 AS has_fraction",
        _IS_DATE,
        _IS_TEXT,
        f"{is_in('field_name', high_cardinality_cols)} AS many_values",
        "has_fraction OR many_values AS is_continuous",
        f"CASE WHEN is_date THEN {literal(DATE)} WHEN is_continuous AND NOT is_text THEN {literal(CONTINUOUS)}"
        f" ELSE {literal(CATEGORICAL)} END AS value_type",
    )


def _count_matches_per_column(
    df: DataFrame,
    columns: Iterable[StructField],
    date_formats: Sequence[str],
    *metrics: str,
) -> DataFrame:
    """Count the requested ``_build_type_predicates`` metrics per column. Each task shuffles one row per column."""

    def count_matches(sql_type: str, fields: dict[str, Sql]) -> DataFrame:
        aggs = as_agg_columns(
            **_build_count_expressions(_build_type_predicates(sql_type, date_formats))
        )
        counts_df = stack(
            df, {}, fields, lambda cells_df: cells_df.groupBy("field_no").agg(*aggs)
        )
        return counts_df.select("field_name", *metrics)

    empty_df = create_small_df(
        df.sparkSession,
        [],
        ", ".join(["field_name string", *(f"{name} bigint" for name in metrics)]),
    )
    return union_all(
        [
            empty_df,
            *(
                count_matches(sql_type, fields)
                for sql_type, fields in _group_by_common_type(columns).items()
            ),
        ]
    )


def _build_count_expressions(predicates: dict[str, Sql]) -> dict[str, Sql]:
    return {name: f"count_if({predicate})" for name, predicate in predicates.items()}


def _count_distinct(
    df: DataFrame, columns: Sequence[StructField]
) -> list[tuple[str, int]]:
    def count_per_field(cells_df: DataFrame) -> DataFrame:
        return (
            cells_df.distinct()
            .groupBy("field_no")
            .agg(*as_agg_columns(n="count(value)"))
        )

    count_dfs = [
        stack(df, {}, fields, count_per_field)
        for fields in _group_by_common_type(columns).values()
    ]
    return (
        collect_bounded("columns", union_all(count_dfs).select("field_name", "n"))
        if count_dfs
        else []
    )


def inspect_numbers(df: DataFrame, max_codes: int = MAX_CODES) -> DataFrame:
    """Infer ``is_continuous`` for each numeric column, approximating ``n_distinct`` to avoid shuffling values."""
    numeric_cols = [
        column for column in df.schema if isinstance(column.dataType, NumericType)
    ]
    if not numeric_cols:
        raise ValueError("the table has no numeric column")
    aggs = as_agg_columns(
        n_distinct=f"approx_count_distinct(value, {_ESTIMATE_ERROR})",
        has_fraction=f"bool_or({has_fraction('value')})",
    )
    stats_df = union_all(
        stack(df, {}, fields, lambda cells_df: cells_df.groupBy("field_no").agg(*aggs))
        for fields in _group_by_common_type(numeric_cols).values()
    )
    is_continuous = f"has_fraction OR n_distinct > {max_codes} AS is_continuous"
    return _fill_missing_column_stats(numeric_cols, stats_df).selectExpr(
        "* EXCEPT (stored_as_date)", is_continuous
    )


def inspect_sample(
    df: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED, **options
) -> DataFrame:
    """Run ``inspect_columns`` on a random sample.

    ``n_rows`` reports the sample size. Rare dates, text or fractional values may be missed.
    """
    return inspect_columns(df.sample(fraction=float(fraction), seed=seed), **options)


def collect_value_types(inspection_df: DataFrame) -> dict[str, str]:
    """Collect inspection results into the ``value_types`` mapping for a ``TableSpec``."""
    return dict(
        collect_bounded("columns", inspection_df.select("field_name", "value_type"))
    )


def _fill_missing_column_stats(
    columns: Iterable[StructField], stats_df: DataFrame
) -> DataFrame:
    """Return one row of statistics per column, filling in zero or false where missing, e.g. for an empty table."""
    column_rows = [
        (column.name, isinstance(column.dataType, TEMPORAL_TYPES)) for column in columns
    ]
    columns_df = create_small_df(
        stats_df.sparkSession, column_rows, "field_name string, stored_as_date boolean"
    )
    return (
        columns_df.join(F.broadcast(stats_df), "field_name", "left")
        .fillna(0)
        .fillna(False)
    )


def _group_by_common_type(columns: Iterable[StructField]) -> dict[str, dict[str, Sql]]:
    fields_by_type: dict[str, dict[str, Sql]] = {}
    for column in columns:
        sql_type = _get_widened_type(column)
        fields_by_type.setdefault(sql_type, {})[
            column.name
        ] = f"CAST({ident(column.name)} AS {sql_type})"
    return fields_by_type


def _get_widened_type(column: StructField) -> str:
    """Return a common SQL type that the column can be cast to without collapsing distinct values."""
    if isinstance(column.dataType, (DecimalType, *TEMPORAL_TYPES)):
        return column.dataType.simpleString()
    if isinstance(column.dataType, NumericType):
        return "bigint" if isinstance(column.dataType, IntegralType) else "double"
    return "string"


def _build_type_predicates(
    sql_type: str, date_formats: Sequence[str]
) -> dict[str, Sql]:
    """Map each metric to a predicate that checks whether a ``value`` of ``sql_type`` counts toward it."""
    predicates = {"n_rows": "true", "n_values": "value IS NOT NULL"}
    predicates |= dict.fromkeys(["n_dates", "n_text", "n_fractions"], "false")
    if sql_type == "string":
        # Checking for a decimal point or a negative exponent is much cheaper than parsing the number.
        may_have_fraction = "(contains(value, '.') OR contains(value, '-'))"
        return predicates | {
            "n_dates": f"{to_date('value', date_formats)} IS NOT NULL",
            "n_text": f"NOT {is_number('value')}",
            "n_fractions": f"{may_have_fraction} AND {has_fraction(to_number('value'))}",
        }
    if sql_type.startswith(("date", "timestamp")):
        return predicates | {"n_dates": "value IS NOT NULL"}
    return predicates | {"n_fractions": has_fraction("value")}
