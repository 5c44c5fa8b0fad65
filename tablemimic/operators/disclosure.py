"""Apply a disclosure policy to raw counts, and measure its information loss and residual disclosure risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    array_of,
    literal,
)
from tablemimic.operators.cells import (
    unpivot_cells,
    unpivot_continuous_cells,
    count_values,
)
from tablemimic.operators.reshape import SLOTS, union_all
from tablemimic.operators.skew import join_lookup
from tablemimic.schema import CONTINUOUS, VALUE_COLUMN_BY_TYPE, FIELD_KEYS
from tablemimic.sources.scratch import materialize
from tablemimic.specs import DisclosurePolicy, Records


def apply_policy(counts_df: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Replace the raw count ``n`` with a publishable ``weight`` by suppressing low counts, then rounding the rest."""
    return counts_df.where(policy.keeps("n")).selectExpr(
        "* EXCEPT (n)", f"double({policy.rounded('n')}) AS weight"
    )


def compare_policies(
    counts_df: DataFrame, policies: Sequence[DisclosurePolicy]
) -> DataFrame:
    """Measure each policy's information loss per field, in one aggregation over the raw counts from ``count_values``."""

    def build_metrics_struct(policy: DisclosurePolicy) -> Sql:
        meets_threshold = policy.keeps("n")
        metrics = {
            "min_frequency": literal(policy.min_frequency),
            "rounding": literal(policy.rounding),
            "values_kept": f"count_if({meets_threshold})",
            "values_dropped": f"count_if(NOT {meets_threshold})",
            "rows_dropped": f"sum(if({meets_threshold}, 0, n))",
            "total_weight": f"sum(if({meets_threshold}, {policy.rounded('n')}, 0))",
        }
        return f"struct({', '.join(as_select_exprs(metrics))})"

    policy_metrics = F.expr(
        f"{array_of(map(build_metrics_struct, policies))} AS outcomes"
    )
    field_metrics_df = counts_df.groupBy("table_name", "field_name").agg(policy_metrics)
    return field_metrics_df.selectExpr("table_name", "field_name", "inline(outcomes)")


def exposed_percentiles(
    records: Records,
    profile_df: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Find the profile's percentile values that occur in fewer records than the policy's minimum frequency.

    Percentiles are actual source values and have no weight, so this risk cannot be detected from the profile alone.
    """
    percentiles_df = profile_df.where(F.col("value_type") == CONTINUOUS).selectExpr(
        "table_name", "field_name", "explode(value_numeric_array) AS value_numeric"
    )
    percentiles_df = materialize(percentiles_df.distinct(), "percentiles")
    matched_df = join_lookup(
        unpivot_continuous_cells(records),
        percentiles_df,
        percentiles_df.columns,
        "inner",
    )
    counts_df = matched_df.groupBy(*percentiles_df.columns).agg(
        *as_agg_columns(n_records="count(*)")
    )
    return counts_df.where(f"NOT {policy.keeps('n_records')}")


def exposed_values(
    records: Records, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Find the values that meet the policy's threshold by record count but not by distinct entity count.

    Rows with a null entity count as one entity. While counting values, each entity sets one bit in a 64-bit mask,
    giving a lower bound on distinct entities. Only values whose bound is too low are shuffled for an exact count.
    """
    value_keys = [*FIELD_KEYS, *SLOTS]
    hash_expr = f"xxhash64({', '.join(value_keys)}) AS fingerprint"
    counts_df = count_values(records, with_entity_bits=True)
    candidates_df = counts_df.where(
        f"{policy.keeps('n')} AND NOT {policy.keeps('bit_count(entity_bits)')}"
    )
    candidate_hashes_df = materialize(candidates_df.selectExpr(hash_expr), "suspects")
    cells_df = union_all(
        unpivot_cells(records, value_type)
        for value_type in VALUE_COLUMN_BY_TYPE
        if records.fields(value_type)
    )
    matched_df = join_lookup(
        cells_df.selectExpr("*", hash_expr),
        candidate_hashes_df,
        ["fingerprint"],
        "left_semi",
    )
    agg_cols = as_agg_columns(n_records="sum(count)", n_entities="count(*)")
    totals_df = (
        matched_df.groupBy(*value_keys, "entity")
        .count()
        .groupBy(*value_keys)
        .agg(*agg_cols)
    )
    exposed_df = totals_df.where(
        f"{policy.keeps('n_records')} AND NOT {policy.keeps('n_entities')}"
    )
    return exposed_df.selectExpr(
        *value_keys,
        f"double({policy.rounded('n_records')}) AS weight",
        "n_records",
        "n_entities",
    )
