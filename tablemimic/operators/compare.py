"""Compare two tables, or two columns of one table. All comparisons are null-safe and treat NaN as equal to NaN."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, NumericType

from tablemimic.errors import SchemaMismatch
from tablemimic.functions.sql import Sql, as_agg_columns, ident, literal
from tablemimic.layouts import compare_schemas, is_same_type
from tablemimic.operators.reshape import require_columns
from tablemimic.operators.skew import number_rows
from tablemimic.sources.scratch import materialize

FIRST_ONLY = "first_only"
SECOND_ONLY = "second_only"
DIFFERS = "differs"


@dataclass(frozen=True)
class Comparison:
    """Result of a comparison: either the differing rows or the ``type_mismatch`` that prevented comparing them."""

    rows: DataFrame | None = None
    type_mismatch: str = ""

    @property
    def differences(self) -> DataFrame:
        if self.rows is None:
            raise SchemaMismatch(f"rows cannot be compared: {self.type_mismatch}")
        return self.rows

    def agrees(self) -> bool:
        """Return whether the types match and no rows differ."""
        return self.rows is not None and self.rows.isEmpty()


def diff_tables(
    first_df: DataFrame, second_df: DataFrame, check_nullability: bool = False
) -> Comparison:
    """Find the distinct rows present in only one table, labeled by ``side``. Row order and duplicates are ignored.

    A single aggregation computes both directions and deduplicates rows before the shuffle.
    """
    schema_diff = compare_schemas(second_df.schema, first_df.schema, check_nullability)
    if not schema_diff.same:
        return Comparison(type_mismatch=schema_diff.describe())
    columns = [ident(name) for name in first_df.columns]
    side_expr = f"if(_sides = 1, {literal(FIRST_ONLY)}, {literal(SECOND_ONLY)}) AS side"
    return Comparison(
        _symmetric_difference(first_df, second_df).selectExpr(side_expr, *columns)
    )


def diff_subset(
    first_df: DataFrame, second_df: DataFrame, check_nullability: bool = False
) -> Comparison:
    """Check that ``first_df`` is a subset of ``second_df``, reporting the distinct rows missing from ``second_df``."""
    schema_diff = compare_schemas(second_df.schema, first_df.schema, check_nullability)
    if not schema_diff.same:
        return Comparison(type_mismatch=schema_diff.describe())
    return Comparison(
        _symmetric_difference(first_df, second_df).where("_sides = 1").drop("_sides")
    )


def _symmetric_difference(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    union_df = first_df.selectExpr("*", "1 AS _sides").unionByName(
        second_df.selectExpr("*", "2 AS _sides")
    )
    return (
        union_df.groupBy(*map(ident, first_df.columns))
        .agg(*as_agg_columns(_sides="bit_or(_sides)"))
        .where("_sides < 3")
    )


def diff_columns(
    df: DataFrame, first_col: str, second_col: str, check_nullability: bool = False
) -> Comparison:
    """Find the rows where two columns differ."""
    if mismatch := _describe_type_mismatch(
        df, first_col, second_col, check_nullability
    ):
        return Comparison(type_mismatch=mismatch)
    return Comparison(df.where(f"NOT {ident(first_col)} <=> {ident(second_col)}"))


def diff_columns_approx(
    df: DataFrame,
    first_col: str,
    second_col: str,
    tolerance: float,
    check_nullability: bool = False,
) -> Comparison:
    """Find the rows where two numeric columns differ by more than ``tolerance``, relative to ``first_col``."""
    if mismatch := _describe_type_mismatch(
        df, first_col, second_col, check_nullability
    ):
        return Comparison(type_mismatch=mismatch)
    if not isinstance(df.schema[first_col].dataType, NumericType):
        return Comparison(type_mismatch=f"{first_col} and {second_col} are not numeric")
    first_expr = f"double({ident(first_col)})"
    second_expr = f"double({ident(second_col)})"
    relative_diff = f"try_divide(abs({first_expr} - {second_expr}), abs({first_expr})) AS relative_difference"
    return Comparison(
        df.where(
            _exceeds_tolerance(ident(first_col), ident(second_col), tolerance)
        ).selectExpr("*", relative_diff)
    )


def _describe_type_mismatch(
    df: DataFrame, first_col: str, second_col: str, check_nullability: bool
) -> str:
    first_field, second_field = require_columns(df, [first_col, second_col])
    return (
        ""
        if is_same_type(first_field, second_field, check_nullability)
        else f"{first_col} and {second_col} have different types"
    )


def _exceeds_tolerance(first: Sql, second: Sql, tolerance: float) -> Sql:
    """Build a predicate for values outside the relative tolerance. Null, NaN and infinities match only themselves."""
    if tolerance < 0:
        raise ValueError("a tolerance cannot be negative")
    magnitude = f"abs(double({first}))"
    abs_diff = f"abs(double({first}) - double({second}))"
    is_close = (
        f"{magnitude} < double('inf') AND {abs_diff} <= {literal(float(tolerance))} * {magnitude}"
        if tolerance
        else "false"
    )
    return f"NOT ({first} <=> {second} OR coalesce({is_close}, false))"


def diff_tables_approx(
    first_df: DataFrame,
    second_df: DataFrame,
    tolerance: float,
    check_nullability: bool = False,
) -> Comparison:
    """Compare tables without a join key, allowing a relative ``tolerance`` on float, double and decimal columns.

    Rows without an exact match are grouped by all other columns, sorted within each side and paired by
    position (``pair_no``). The result contains the unpaired rows and the differing pairs, with their ``status`` and
    each fractional column as ``first_<name>`` and ``second_<name>``.
    """
    schema_diff = compare_schemas(second_df.schema, first_df.schema, check_nullability)
    if not schema_diff.same:
        return Comparison(type_mismatch=schema_diff.describe())
    approx_cols = [
        field.name
        for field in first_df.schema
        if isinstance(field.dataType, FractionalType)
    ]
    exact_cols = [name for name in first_df.columns if name not in approx_cols]

    unmatched_df = materialize(_symmetric_difference(first_df, second_df), "unshared")
    numbered_df = number_rows(
        unmatched_df, [*exact_cols, "_sides"], approx_cols or ["_sides"], "pair_no"
    )
    pivot_exprs = {
        f"{side}_{name}": f"max(if(_sides = {flag}, {ident(name)}, NULL))"
        for side, flag in (("first", 1), ("second", 2))
        for name in approx_cols
    }
    status_expr = f"CASE bit_or(_sides) WHEN 1 THEN '{FIRST_ONLY}' WHEN 2 THEN '{SECOND_ONLY}' ELSE '{DIFFERS}' END"
    pairs_df = numbered_df.groupBy(*map(ident, exact_cols), "pair_no").agg(
        *as_agg_columns(status=status_expr, **pivot_exprs)
    )
    diff_conditions = (
        _exceeds_tolerance(ident(f"first_{name}"), ident(f"second_{name}"), tolerance)
        for name in approx_cols
    )
    return Comparison(
        pairs_df.where(" OR ".join([f"status <> '{DIFFERS}'", *diff_conditions]))
    )
