"""Fidelity and disclosure risk metrics for mock data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame

from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    array_of,
    ident,
    literal,
    full_match,
    passthrough_exprs,
)
from tablemimic.operators.reshape import require_columns, stack, union_all
from tablemimic.operators.skew import join_lookup
from tablemimic.schema import CATEGORICAL
from tablemimic.sources.scratch import materialize
from tablemimic.specs import DisclosurePolicy

_FIELD = ["table_name", "field_name"]


def _category_weights(
    profile: DataFrame, first_weight: Sql, second_weight: Sql
) -> DataFrame:
    categories = profile.where(f"value_type = {literal(CATEGORICAL)} AND weight > 0")
    return categories.selectExpr(
        *_FIELD,
        "value_string AS value",
        f"{first_weight} AS first",
        f"{second_weight} AS second",
    )


def compute_profile_drift(old_profile: DataFrame, new_profile: DataFrame) -> DataFrame:
    """Count added, removed and retained values per categorical field, and measure its distribution drift."""
    aggregations = as_agg_columns(
        values_added="count_if(first = 0)",
        values_removed="count_if(second = 0)",
        values_kept="count_if(first > 0 AND second > 0)",
    )
    weights = _category_weights(old_profile, "weight", "0D").union(
        _category_weights(new_profile, "0D", "weight")
    )
    return compare_distributions(weights, _FIELD, aggregations)


def compute_mock_fidelity(
    real: DataFrame,
    mock: DataFrame,
    by: str,
    columns: Sequence[str],
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Compare each column's values, cast to strings, within each ``by`` group present in both tables.

    ``unsupported_rows`` counts mock rows whose value is too rare in the real data to be released under ``policy``.
    """

    def count_field_values(
        df: DataFrame, first_count: Sql, second_count: Sql
    ) -> DataFrame:
        require_columns(df, [by, *columns])
        string_exprs = {name: f"string({ident(name)})" for name in columns}
        aggregations = as_agg_columns(first=first_count, second=second_count)
        return stack(
            df,
            passthrough_exprs([by]),
            string_exprs,
            lambda cells: cells.groupBy(by, "field_no", "value").agg(*aggregations),
        )

    aggregations = as_agg_columns(
        real_values="count_if(first > 0)",
        mock_values="count_if(second > 0)",
        unsupported_rows=f"sum(if({policy.keeps('first')}, 0, second))",
    )
    counts = union_all(
        [
            count_field_values(real, "count(*)", "0L"),
            count_field_values(mock, "0L", "count(*)"),
        ]
    )
    return compare_distributions(counts, [by, "field_name"], aggregations).where(
        "real_values > 0 AND mock_values > 0"
    )


def compare_distributions(
    weights: DataFrame, keys: Sequence[str], aggregations: Sequence[Column]
) -> DataFrame:
    """Aggregate the ``first`` and ``second`` weights of each ``value`` and add their total variation ``distance``.

    The distance ranges from 0 for identical distributions to 1 for disjoint ones, and is null if either is empty.
    """
    sums = as_agg_columns(first="sum(first)", second="sum(second)")
    value_weights = materialize(
        weights.groupBy(*keys, "value").agg(*sums).drop("value"), "distributions"
    )
    totals = value_weights.groupBy(*keys).agg(
        *as_agg_columns(first_total="sum(first)", second_total="sum(second)")
    )
    distance = "sum(abs(try_divide(first, first_total) - try_divide(second, second_total))) / 2"
    weights_with_totals = join_lookup(
        value_weights, materialize(totals, "totals"), keys
    )
    return weights_with_totals.groupBy(*keys).agg(
        *aggregations, *as_agg_columns(distance=distance)
    )


def count_mock_leaks(
    mock: DataFrame,
    real: DataFrame,
    related: Sequence[DataFrame],
    by: str,
    entity_key: str,
    entity_pattern: str,
    record_key: str,
    quasi_identifiers: Sequence[str],
) -> DataFrame:
    """Count the mock rows in each ``by`` group that could identify a real person. Nulls never match.

    * ``malformed_ids``: the entity key does not match the synthetic ID format, ``entity_pattern``.
    * ``real_patients``: the entity key occurs in ``real`` or in any ``related`` table.
    * ``real_keys``: the record key occurs in ``real``.
    * ``unique_matches``: the ``quasi_identifiers`` match exactly one row of ``real``.

    Both sides of each join are pre-aggregated by key to avoid skew.
    """
    is_well_formed = f"coalesce({full_match(ident(entity_key), entity_pattern)}, false)"
    real_entities = union_all(
        table.select(entity_key) for table in (real, *related)
    ).distinct()
    unique_combinations = (
        real.groupBy(*quasi_identifiers).count().where("count = 1").drop("count")
    )
    lookups = {
        "real_patients": real_entities,
        "real_keys": real.select(record_key).distinct(),
        "unique_matches": unique_combinations,
    }
    zero_counts = dict.fromkeys(["n_rows", "malformed_ids", *lookups], "0L")

    def count_matches(metric: str) -> DataFrame:
        join_keys = lookups[metric].columns
        matched = (
            mock.groupBy(by, *join_keys)
            .count()
            .join(lookups[metric], join_keys, "left_semi")
        )
        return matched.selectExpr(
            ident(by), *as_select_exprs(zero_counts | {metric: "count"})
        )

    row_metrics = zero_counts | {
        "n_rows": "1L",
        "malformed_ids": f"bigint(NOT {is_well_formed})",
    }
    counts = union_all(
        [
            mock.selectExpr(ident(by), *as_select_exprs(row_metrics)),
            *map(count_matches, lookups),
        ]
    )
    return counts.groupBy(by).agg(
        *as_agg_columns(**{metric: f"sum({metric})" for metric in zero_counts})
    )


def compute_field_association(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute chi-square and Cramer's V (``association``) for each pair of ``columns`` within each ``by`` group.

    Null is treated as a category. Unobserved combinations are accounted for in a single sum rather than enumerated.
    """
    require_columns(df, [*by, *columns])
    if len(set(columns)) < 2:
        raise ValueError("an association needs at least two columns")
    pair_keys = [*by, "field_a", "field_b"]

    def build_field_sql(side: str, name: str) -> Sql:
        return f"{literal(name)} AS field_{side}, struct(string({ident(name)}) AS value) AS value_{side}"

    # Pre-aggregate duplicate rows before exploding into column pairs. Wrapping values in structs makes joins null-safe.
    row_counts = df.groupBy(*by, *map(ident, columns)).agg(
        *as_agg_columns(_rows="count(*)")
    )
    pairs = array_of(
        f"struct({build_field_sql('a', a)}, {build_field_sql('b', b)})"
        for a, b in combinations(sorted(set(columns)), 2)
    )
    observed = row_counts.selectExpr(*by, "_rows", f"inline({pairs})").groupBy(
        *pair_keys, "value_a", "value_b"
    )
    cells = contingency_table = materialize(
        observed.agg(*as_agg_columns(n="sum(_rows)")), "contingency"
    )
    for side, other in (("a", "b"), ("b", "a")):
        marginals = as_agg_columns(
            **{f"n_{side}": "sum(n)", f"first_{other}": f"min(value_{other})"}
        )
        cells = join_lookup(
            cells,
            contingency_table.groupBy(*pair_keys, f"value_{side}").agg(*marginals),
            [*pair_keys, f"value_{side}"],
        )

    summary = cells.groupBy(*pair_keys).agg(
        *as_agg_columns(
            n_rows="sum(n)",
            values_a="count_if(value_b = first_b)",
            values_b="count_if(value_a = first_a)",
            fit="sum((n / n_a) * (n / n_b))",
        )
    )
    min_dof = "(least(values_a, values_b) - 1)"
    return summary.selectExpr(
        "* EXCEPT (fit)",
        f"if({min_dof} = 0, 0D, n_rows * greatest(fit - 1, 0D)) AS chi_square",
        f"sqrt(try_divide(chi_square, double(n_rows) * {min_dof})) AS association",
    )
