"""Derive columns from other columns so that independently sampled records are internally consistent."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemimic.functions.ages import (
    parse_birth_month,
    encode_age,
    decode_age,
    fractional_age,
)
from tablemimic.functions.codes import count_codes, concat_codes, slot_column_names
from tablemimic.functions.sql import Sql, as_agg_columns, array_of, as_columns, ident
from tablemimic.operators.conform import conform
from tablemimic.operators.reshape import require_columns
from tablemimic.operators.skew import join_lookup
from tablemimic.specs import MockSpec

log = logging.getLogger(__name__)

SHORT_CODE_LENGTH = 3


def derive_ages(
    date_col: str, birth_month_col: str, coded: str, fractional: str
) -> dict[str, Sql]:
    """Derive the coded and fractional age as of ``date_col``, measured from the first day of the birth month."""
    age_in_days = (
        f"datediff({ident(date_col)}, {parse_birth_month(ident(birth_month_col))})"
    )
    return {coded: encode_age(age_in_days), fractional: fractional_age(age_in_days)}


def derive_age_in_years(coded: str, fractional: str) -> dict[str, Sql]:
    return {fractional: decode_age(ident(coded))}


def derive_short_codes(
    source_prefix: str, target_prefix: str, slots: int, length: int = SHORT_CODE_LENGTH
) -> dict[str, Sql]:
    """Derive ``<target_prefix>_nn`` by truncating the code in ``<source_prefix>_nn`` to its broader category."""
    column_pairs = zip(
        slot_column_names(source_prefix, slots), slot_column_names(target_prefix, slots)
    )
    return {
        short_col: f"substr({ident(full_col)}, 1, {length})"
        for full_col, short_col in column_pairs
    }


def derive_code_summaries(prefix: str, slots: int) -> dict[str, Sql]:
    """Derive short codes, concatenated short and full codes, and a code count from the ``<prefix>_4_nn`` columns."""
    full_codes = [ident(name) for name in slot_column_names(f"{prefix}_4", slots)]
    short_codes = derive_short_codes(f"{prefix}_4", f"{prefix}_3", slots)
    return {
        **short_codes,
        f"{prefix}_3_concat": concat_codes(list(short_codes.values())),
        f"{prefix}_4_concat": concat_codes(full_codes),
        f"{prefix}_count": count_codes(full_codes),
    }


def sort_across_columns(columns: Sequence[str]) -> dict[str, Sql]:
    """Sort each row's values across ``columns``, nulls last. The expressions must be applied in a single projection."""
    # A descending sort puts nulls last, so read the non-null values in reverse to get ascending order.
    sorted_desc = f"sort_array({array_of(map(ident, columns))}, false)"
    non_null_count = " + ".join(f"int({ident(name)} IS NOT NULL)" for name in columns)
    return {
        name: f"get({sorted_desc}, {non_null_count} - {index + 1})"
        for index, name in enumerate(columns)
    }


def apply_derivations(df: DataFrame, *stages: Mapping[str, Sql | Column]) -> DataFrame:
    """Apply each stage as a single projection. Later stages can reference the results of earlier ones."""
    for stage in stages:
        df = df.withColumns(as_columns(stage))
    return df


@dataclass(frozen=True)
class DerivationResult:
    """The derived rows, plus a ``(column name, reason)`` pair for each skipped derivation."""

    rows: DataFrame
    skipped: list[tuple[str, str]]


def derive_in_order(
    df: DataFrame, derivations: Iterable[tuple[str, Sql | Column]]
) -> DerivationResult:
    """Add or replace columns sequentially. Derivations that raise ``AnalysisException`` are reported and skipped."""
    skipped = []
    for name, expression in derivations:
        try:
            df = apply_derivations(df, {name: expression})
        except AnalysisException as error:
            reason = str(error).splitlines()[0]
            log.warning("skipping the derivation of %s: %s", name, reason)
            skipped.append((name, reason))
    return DerivationResult(df, skipped)


def finish(
    df: DataFrame, spec: MockSpec, keep: Sequence[str] = (), warn: bool = True
) -> DataFrame:
    """Conform ``df`` to the spec's schema and compute its derived columns. The ``keep`` columns come first."""
    conformed_df = conform(
        df,
        spec.layout,
        keep=keep,
        expect_missing=spec.derived if warn else spec.layout.names,
    )
    return conform(
        apply_derivations(conformed_df, *spec.derivations), spec.layout, keep=keep
    )


def propagate_first_values(
    df: DataFrame,
    entity_keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Copy values from each entity's first record to all its records; ``columns`` maps target to source.

    Records are ordered ascending with nulls last. Those with a null in ``entity_keys`` keep their own values.
    Aggregating and joining back, rather than using a window, lets a heavily skewed key span many tasks.
    """
    require_columns(df, [*entity_keys, *order_by, *columns.values()])
    sort_keys = [
        expr for name in order_by for expr in (f"{ident(name)} IS NULL", ident(name))
    ]
    value_exprs = ", ".join(
        f"{ident(source)} AS {ident(target)}" for target, source in columns.items()
    )
    first_expr = (
        f"min(struct({', '.join(sort_keys)}, struct({value_exprs}) AS _values))._values"
    )
    first_values_df = (
        df.dropna(subset=list(map(ident, entity_keys)))
        .groupBy(*map(ident, entity_keys))
        .agg(*as_agg_columns(_first=first_expr))
    )
    propagated_cols = {
        target: F.expr(f"if(_first IS NULL, {ident(source)}, _first.{ident(target)})")
        for target, source in columns.items()
    }
    joined_df = join_lookup(df, first_values_df, entity_keys).select(
        *map(ident, df.columns), "_first"
    )
    return joined_df.withColumns(propagated_cols).drop("_first")
