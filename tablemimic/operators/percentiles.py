"""Compute percentiles 2 to 99 of the ``value`` column per group. Results are observed values, never interpolated.

Nulls are ignored. An all-null group still gets every percentile, each with a null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablemimic.functions.sql import Sql, as_agg_columns, array_of
from tablemimic.operators.skew import (
    join_lookup,
    with_running_totals,
    with_windowed_running_totals,
)
from tablemimic.schema import PERCENTILES
from tablemimic.sources.scratch import materialize

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Log-scale buckets (bands), ordered by value and 0.2% wide at any magnitude. NaN goes in the last band.
_BAND: Sql = (
    "CASE WHEN isnan(value) THEN 1000000 WHEN value = 0 THEN 0"
    " ELSE int(signum(value) * 512 * (750 + least(ln(abs(value)), 750))) END"
)
_BYTES_PER_BAND = 200


def approximate_percentiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with a ``percentiles`` array, computed in a single pass to within 0.1% rank error."""
    fractions = array_of(f"{percentile / 100}D" for percentile in PERCENTILES)
    approx_expr = f"percentile_approx(value, {fractions}, {SKETCH_ACCURACY})"
    null_array = f"array_repeat(double(NULL), {len(PERCENTILES)})"
    return values.groupBy(*keys).agg(
        *as_agg_columns(
            percentiles=f"coalesce({approx_expr}, {null_array})",
            n_values="count(value)",
        )
    )


def exact_percentiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``approximate_percentiles``, but percentile p is exactly the value at rank ``ceil(p * n / 100)``.

    A first pass counts values per band to find the band containing each percentile. Only values in those bands
    are then shuffled and ranked, skipping any band with a single distinct value.
    """
    banded = values.selectExpr(*keys, "value", f"{_BAND} AS band")
    band_stats = banded.groupBy(*keys, "band").agg(
        *as_agg_columns(n="count(value)", low="min(value)", high="max(value)")
    )
    # The number of bands is bounded by the range of a double, regardless of the row count.
    ranked_bands = with_windowed_running_totals(band_stats, keys, ["band"], {"n": "n"})
    target_bands = materialize(
        ranked_bands.where(
            f"{_percentiles_between('before_n', 'running_n')} IS NOT NULL"
        ),
        "bands",
    )
    percentile_rows = _match_percentile_ranks(
        target_bands.where("low <=> high").withColumnRenamed("low", "value"),
        keys,
        "before_n",
        "running_n",
    )

    multi_value_bands = target_bands.where("low <> high")
    n_bands, max_band_size = multi_value_bands.selectExpr("count(*)", "max(n)").first()
    if n_bands:
        group_keys = [*keys, "band", "before_n", "total_n"]
        band_values = join_lookup(
            banded,
            multi_value_bands.select(*group_keys),
            [*keys, "band"],
            "inner",
            n_bands * _BYTES_PER_BAND,
        )
        counts = band_values.groupBy(*group_keys, "value").count()
        ranked = with_running_totals(
            counts,
            group_keys,
            ["value"],
            {"inside": "count"},
            largest_group=max_band_size,
        )
        percentile_rows = percentile_rows.union(
            _match_percentile_ranks(
                ranked, keys, "before_n + before_inside", "before_n + running_inside"
            )
        )
    return _aggregate_percentiles(percentile_rows, keys)


def _match_percentile_ranks(
    ranked: DataFrame, keys: Sequence[str], lower_rank: Sql, upper_rank: Sql
) -> DataFrame:
    """Return one row per percentile that falls in a value's rank range, ``(lower_rank, upper_rank]``."""
    percentile_expr = (
        f"explode({_percentiles_between(lower_rank, upper_rank)}) AS percentile"
    )
    return ranked.selectExpr(*keys, percentile_expr, "value", "total_n")


def _aggregate_percentiles(
    percentile_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sorted_values = "sort_array(collect_list(struct(percentile, value))).value"
    return percentile_rows.groupBy(*keys).agg(
        *as_agg_columns(percentiles=sorted_values, n_values="max(total_n)")
    )


def _percentiles_between(lower_rank: Sql, upper_rank: Sql) -> Sql:
    """Build SQL for the percentiles ranked in ``(lower_rank, upper_rank]`` among ``total_n`` values, or null if none."""
    first = f"greatest({PERCENTILES[0]}, 100 * ({lower_rank}) div total_n + 1)"
    last = f"least({PERCENTILES[-1]}, 100 * ({upper_rank}) div total_n)"
    all_percentiles = f"sequence({PERCENTILES[0]}L, {PERCENTILES[-1]}L)"
    return f"CASE WHEN total_n = 0 THEN {all_percentiles} WHEN {first} <= {last} THEN sequence({first}, {last}) END"


def explode_percentiles(df: DataFrame, array_column: str = "percentiles") -> DataFrame:
    """Explode an array of percentiles into rows with ``percentile`` and ``value`` columns."""
    exploded = df.selectExpr(
        f"* EXCEPT ({array_column})",
        f"posexplode_outer({array_column}) AS (_place, value)",
    )
    return exploded.selectExpr(
        "* EXCEPT (_place, value)", f"_place + {PERCENTILES[0]} AS percentile", "value"
    )
