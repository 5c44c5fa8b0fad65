"""Default summary functions for each value type. Callers can override any of them with a custom ``Summary``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tablemimic.functions.sql import as_agg_columns
from tablemimic.operators.disclosure import apply_policy
from tablemimic.operators.percentiles import approximate_percentiles, exact_percentiles
from tablemimic.operators.reshape import SLOTS
from tablemimic.operators.skew import join_lookup
from tablemimic.schema import (
    CONTINUOUS,
    VALUE_COLUMN_BY_TYPE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    FIELD_KEYS,
)
from tablemimic.sources.scratch import materialize
from tablemimic.specs import DisclosurePolicy

Summary = Callable[[DataFrame, DisclosurePolicy], DataFrame]
"""Aggregates the ``unpivot_cells`` output for one value type into rows with a subset of the profile's columns."""

# A mixture with more values than this is collected only if it may be common enough to be published.
LONG_MIX = 10_000


def summarise_counts(cells: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Count the records per value, treating null as a regular value."""
    return apply_policy(
        cells.groupBy(*FIELD_KEYS, *SLOTS).agg(*as_agg_columns(n="count(*)")), policy
    )


def summarise_percentiles(cells: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Compute approximate percentiles per field. They are actual source values; the policy does not apply to them."""
    return _percentile_rows(cells, approximate_percentiles)


def summarise_exact_percentiles(
    cells: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Like ``summarise_percentiles``, but independent of partitioning, at the cost of a second pass."""
    return _percentile_rows(cells, exact_percentiles)


def _percentile_rows(
    cells: DataFrame, method: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    percentiles = method(
        cells.selectExpr(*FIELD_KEYS, "value_numeric AS value"), FIELD_KEYS
    )
    return percentiles.withColumnRenamed("percentiles", "value_numeric_array")


def summarise_entity_mixes(cells: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Count the entities per mixture of values and proportions, so mock data can reproduce real inconsistencies.

    Rows are pre-aggregated by value, so an entity with millions of records contributes only its distinct codes.
    """
    counts = materialize(_count_entity_values(cells), "entity_values")
    if counts.selectExpr("approx_count_distinct(value_string)").first()[0] > LONG_MIX:
        counts = _drop_long_rare_mixtures(counts, policy)
    mixtures = counts.groupBy(*FIELD_KEYS, "entity")
    mixtures = mixtures.agg(
        *as_agg_columns(
            mix="sort_array(collect_list(struct(value_string, n)))", total="sum(n)"
        )
    )
    proportions = mixtures.selectExpr(
        *FIELD_KEYS,
        "mix.value_string AS value_string_array",
        "transform(mix.n, n -> ((20 * n + total) div (2 * total)) / 10D) AS weight_array",
    )
    return apply_policy(
        proportions.groupBy(*proportions.columns).agg(*as_agg_columns(n="count(*)")),
        policy,
    )


def _drop_long_rare_mixtures(counts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Drop high-cardinality entities whose mixture the policy is guaranteed to suppress.

    In a free-text column, a catch-all entity can have more distinct values than one task can collect. Equal mixtures
    have equal fingerprints, so an entity whose fingerprint is too rare can be dropped without changing the result.
    """
    keyed_counts = counts.selectExpr(
        "*", f"struct({', '.join(FIELD_KEYS)}, entity) AS owner"
    )
    aggregates = as_agg_columns(
        n_values="count(*)",
        fingerprint="bit_xor(xxhash64(table_name, field_name, value_string))",
    )
    long_mixtures = materialize(
        keyed_counts.groupBy("owner").agg(*aggregates).where(f"n_values > {LONG_MIX}"),
        "mixes",
    )
    rare_fingerprints = (
        long_mixtures.groupBy("fingerprint")
        .count()
        .where(f"NOT {policy.keeps('count')}")
    )
    return join_lookup(
        keyed_counts,
        long_mixtures.join(rare_fingerprints, "fingerprint", "left_semi").select(
            "owner"
        ),
        ["owner"],
        "left_anti",
    )


def summarise_entity_modes(cells: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Count the entities per modal value, with the mean proportion of their records matching it in ``value_numeric``.

    Ties are broken by the smallest value, with nulls last.
    """
    mode_expr = (
        "min(struct(-n AS fewer, value_string IS NULL AS unknown, value_string))"
    )
    modes = (
        _count_entity_values(cells)
        .groupBy(*FIELD_KEYS, "entity")
        .agg(*as_agg_columns(top=mode_expr, total="sum(n)"))
    )
    proportions = modes.selectExpr(
        *FIELD_KEYS, "top.value_string", "-top.fewer / total AS share"
    )
    counts = proportions.groupBy(*FIELD_KEYS, "value_string").agg(
        *as_agg_columns(n="count(*)", value_numeric="avg(share)")
    )
    return apply_policy(counts, policy)


def _count_entity_values(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*FIELD_KEYS, "entity", "value_string").agg(
        *as_agg_columns(n="count(*)")
    )


STANDARD_SUMMARIES: Mapping[str, Summary] = {
    **dict.fromkeys(VALUE_COLUMN_BY_TYPE, summarise_counts),
    CONTINUOUS: summarise_percentiles,
    DEMOGRAPHIC_CATEGORICAL: summarise_entity_mixes,
    DEMOGRAPHIC_DATE: summarise_entity_modes,
}
REPEATABLE_SUMMARIES: Mapping[str, Summary] = {
    **STANDARD_SUMMARIES,
    CONTINUOUS: summarise_exact_percentiles,
}
