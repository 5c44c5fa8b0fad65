"""Report which mock columns a profile can populate, before generating any data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablemimic.functions.sql import as_agg_columns, literal
from tablemimic.operators.outcomes import (
    FAMILY,
    get_sampling_options,
    get_continuous_intervals,
    describe_layout_columns,
    enumerate_discrete_outcomes,
)
from tablemimic.specs import MockSpec

DRAWN = "drawn"
SAMPLED = "nothing_to_draw"

NO_DISTRIBUTION = ["table_name", "field_name"]


def profile_coverage(profile_df: DataFrame, specs: Mapping[str, MockSpec]) -> DataFrame:
    """Return one row per profiled table and column in its family's schema. ``specs`` is keyed by family.

    ``source`` says how the column would be populated; ``nothing_to_draw`` means it would be all null. For a sampled
    column of any value type, ``lost_share`` is the fraction of samples that would not fit its type and become null.
    """
    options_df = get_sampling_options(profile_df, specs)
    outcome_dfs = (
        enumerate_discrete_outcomes(options_df, specs),
        get_continuous_intervals(options_df),
    )
    discrete_df, continuous_df = (
        df.selectExpr(*NO_DISTRIBUTION, "chance * double(lost) AS lost")
        for df in outcome_dfs
    )
    loss_df = (
        discrete_df.union(continuous_df)
        .groupBy(*NO_DISTRIBUTION)
        .agg(*as_agg_columns(lost_share="round(sum(lost), 12)"))
    )

    tables_df = profile_df.selectExpr("table_name", FAMILY).distinct()
    report_df = tables_df.join(
        describe_layout_columns(profile_df.sparkSession, specs), "family"
    ).join(loss_df, NO_DISTRIBUTION, "left")
    source_expr = f"coalesce(fixed_source, if(lost_share IS NULL, {literal(SAMPLED)}, {literal(DRAWN)})) AS source"
    return report_df.selectExpr(
        *NO_DISTRIBUTION, "data_type", source_expr, "lost_share"
    )
