"""Build sampling distributions from a profile, and the random number generators used to sample them.

Every value type is normalized to weighted outcomes per field, so one sampling method handles all of them.
The long- and wide-format generators share this module, and therefore produce the same values for a given seed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.functions.draws import (
    RowRandom,
    rescale_outside_bin,
    cumulative_weights,
    width_outside_bin,
)
from tablemimic.functions.patterns import generate_matching_text
from tablemimic.functions.sql import (
    Sql,
    as_select_exprs,
    is_in,
    literal,
    passthrough_exprs,
)
from tablemimic.operators import skew
from tablemimic.operators.bins import (
    BinLookup,
    BinSizeEstimate,
    estimate_bin_size,
    build_weight_bins,
)
from tablemimic.operators.reshape import SLOTS, union_all
from tablemimic.operators.spine import ROW_NO
from tablemimic.schema import (
    CONTINUOUS,
    VALUE_COLUMN_BY_TYPE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    FIELD_KEYS,
    ID,
    RELATIONSHIP,
)

# Internal value type for the incorrect dates that can be recorded instead of an entity's true date.
MISTAKEN_DATE = "MISTAKEN_DATE"
# Placeholder field name for a table's histogram of records per entity.
RECORD_COUNT = ""

SAMPLED_TYPES = (
    *VALUE_COLUMN_BY_TYPE,
    CONTINUOUS,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    RELATIONSHIP,
)

# The columns that describe an outcome, and their data types.
OUTCOME_COLUMNS = {
    **SLOTS,
    "gap_end": "double",
    "value_string_array": "array<string>",
    "weight_array": "array<double>",
}

# The outcome columns copied unchanged from the profile, by value type.
_PASSTHROUGH_COLUMNS = {
    **dict.fromkeys(VALUE_COLUMN_BY_TYPE, tuple(SLOTS)),
    DEMOGRAPHIC_CATEGORICAL: ("value_string_array", "weight_array"),
    DEMOGRAPHIC_DATE: ("value_string", "value_numeric"),
    RELATIONSHIP: ("value_numeric",),
}


def get_weighted_outcomes(
    profile_df: DataFrame, value_types: Collection[str] = SAMPLED_TYPES
) -> DataFrame:
    """Return the weighted outcomes for each field of the given value types."""
    outcome_dfs = []
    if weighted_types := [
        value_type for value_type in value_types if value_type in _PASSTHROUGH_COLUMNS
    ]:
        types_by_col = {
            name: [t for t in weighted_types if name in _PASSTHROUGH_COLUMNS[t]]
            for name in OUTCOME_COLUMNS
        }
        value_exprs = {
            name: f"if({is_in('value_type', types)}, {name}, NULL)"
            for name, types in types_by_col.items()
            if types
        }
        field_name = f"if(value_type = {literal(RELATIONSHIP)}, {literal(RECORD_COUNT)}, field_name)"
        outcome_dfs.append(
            _select_outcome_columns(
                profile_df.where(is_in("value_type", weighted_types)),
                field_name=field_name,
                **value_exprs,
            )
        )
    if CONTINUOUS in value_types:
        outcome_dfs.append(
            _build_percentile_intervals(_filter_by_value_type(profile_df, CONTINUOUS))
        )
    if DEMOGRAPHIC_DATE in value_types:
        dates_df = _filter_by_value_type(profile_df, DEMOGRAPHIC_DATE).where(
            "value_string IS NOT NULL"
        )
        outcome_dfs.append(
            _select_outcome_columns(
                dates_df, value_type=literal(MISTAKEN_DATE), value_string="value_string"
            )
        )
    return union_all(outcome_dfs)


def _filter_by_value_type(df: DataFrame, value_type: str) -> DataFrame:
    return df.where(f"value_type = {literal(value_type)}")


def _select_outcome_columns(rows: DataFrame, **overrides: Sql) -> DataFrame:
    null_defaults = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in OUTCOME_COLUMNS.items()
    }
    return rows.selectExpr(
        *as_select_exprs(
            {**passthrough_exprs([*FIELD_KEYS, "weight"]), **null_defaults, **overrides}
        )
    )


def _build_percentile_intervals(continuous_df: DataFrame) -> DataFrame:
    """Build equally weighted intervals between adjacent percentiles, from ``value_numeric`` to ``gap_end``."""
    percentiles_df = continuous_df.selectExpr(
        *FIELD_KEYS,
        "value_numeric_array",
        "posexplode(value_numeric_array) AS (at, start)",
    )
    intervals_df = _select_outcome_columns(
        percentiles_df,
        value_numeric="start",
        gap_end="get(value_numeric_array, at + 1)",
        weight="1D",
    )
    return intervals_df.where("value_numeric IS NOT NULL AND gap_end IS NOT NULL")


def build_bin_lookup(
    outcomes_df: DataFrame, has_dates: bool = False, size: BinSizeEstimate | None = None
) -> BinLookup:
    """Build a bin lookup from the output of ``get_weighted_outcomes``, with the columns later sampling steps need.

    Category mixtures get cumulative weights in ``share_totals``. With ``has_dates``, each entity date gets the bounds
    of its ``MISTAKEN_DATE`` bin, ``own_lower`` and ``own_upper``, so that date errors can exclude the true date.
    """
    size = size or estimate_bin_size(outcomes_df, FIELD_KEYS, list(OUTCOME_COLUMNS))
    bins_df = build_weight_bins(
        outcomes_df, FIELD_KEYS, list(OUTCOME_COLUMNS), largest_group=size.largest_group
    )
    weights_expr = "slice(weight_array, 1, array_size(value_string_array))"
    bins_df = bins_df.withColumn(
        "share_totals", F.expr(cumulative_weights(weights_expr))
    )
    if has_dates:
        date_bounds_df = _filter_by_value_type(bins_df, MISTAKEN_DATE).selectExpr(
            "table_name",
            "field_name",
            f"{literal(DEMOGRAPHIC_DATE)} AS value_type",
            "value_string",
            "bin_lower AS own_lower",
            "bin_upper AS own_upper",
        )
        join_hint = "broadcast" if size.bytes <= skew.BROADCAST_BYTES else "merge"
        bins_df = bins_df.join(
            date_bounds_df.hint(join_hint), [*FIELD_KEYS, "value_string"], "left"
        )
    return BinLookup(bins_df, FIELD_KEYS, size)


def clamp_record_count(sampled_count: Sql, max_records: int | None = None) -> Sql:
    """Convert a sampled record count to a non-negative int, capped at ``max_records`` if given."""
    count_expr = f"greatest(nanvl({sampled_count}, 0D), 0D)"
    if max_records is None:
        return f"coalesce(try_cast({count_expr} AS int), raise_error('a record count is beyond an int; set max_records'))"
    return f"int(least({count_expr}, {max_records}D))"


def create_entity_rng(
    keys: Sequence[str], seed: int, table_name: Sql, field_name: Sql, value_type: Sql
) -> RowRandom:
    """Create an RNG for one field that yields the same draws for all records of an entity."""
    return RowRandom.keyed_on(keys, seed).named_by(table_name, field_name, value_type)


def per_record(rng: RowRandom) -> RowRandom:
    """Derive an RNG with independent draws per record from an entity-level RNG."""
    return rng.per(ROW_NO)


def draw_date_error(rng: RowRandom, own_lower: Sql, own_upper: Sql) -> Sql:
    """Build the random draw that selects a date other than the entity's true date."""
    draw = per_record(rng).named("mistake").uniform()
    return f"if({width_outside_bin(own_lower, own_upper)} > 0, {rescale_outside_bin(draw, own_lower, own_upper)}, {draw})"


def has_date_error(
    rng: RowRandom, incidence: Sql, own_lower: Sql, own_upper: Sql
) -> Sql:
    """Build a predicate for records that get an incorrect date. Never true if the true date is null or the only date."""
    is_error = f"{per_record(rng).uniform()} >= coalesce({incidence}, 0D)"
    return f"({ROW_NO} > 0 AND {width_outside_bin(own_lower, own_upper)} > 0 AND {is_error})"


def build_id_expressions(
    patterns: Mapping[str, str], keys: Sequence[str], table_name: Sql, seed: int
) -> dict[str, Sql]:
    """Build synthetic IDs that match ``patterns`` and are constant per ``keys``. IDs are random, so short ones can collide."""
    return {
        name: generate_matching_text(
            create_entity_rng(keys, seed, table_name, literal(name), literal(ID)),
            pattern,
        )
        for name, pattern in patterns.items()
    }
