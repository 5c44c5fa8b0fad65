"""Sample from a profile in long format: one row per entity and field, for any number of tables at once.

``entities_df`` has ``table_name`` and ``entity_no``; see ``spine.explode_entities``. The profile's contents need not
be known in advance and are never collected to the driver. Use ``generate`` for complete wide-format tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.functions.draws import (
    DEFAULT_SEED,
    RowRandom,
    weighted_choice,
    interpolate_between,
)
from tablemimic.functions.sql import Sql, as_select_exprs, passthrough_exprs
from tablemimic.operators.bins import BinLookup
from tablemimic.operators.distributions import (
    MISTAKEN_DATE,
    get_weighted_outcomes,
    build_bin_lookup,
    create_entity_rng,
    build_id_expressions,
    has_date_error,
    draw_date_error,
    per_record,
    clamp_record_count,
)
from tablemimic.operators.reshape import SLOTS, melt
from tablemimic.operators.skew import join_lookup
from tablemimic.operators.spine import ENTITY_NO, ROW_NO, explode_records
from tablemimic.schema import (
    CATEGORICAL,
    CONTINUOUS,
    VALUE_COLUMN_BY_TYPE,
    DEMOGRAPHIC_CATEGORICAL,
    DEMOGRAPHIC_DATE,
    FIELD_KEYS,
    RELATIONSHIP,
)
from tablemimic.specs import MockSpec

_ENTITY_RNG = RowRandom((ENTITY_NO,), salt="_field_salt")


def _field_salt(seed: int) -> dict[str, Sql]:
    return {_ENTITY_RNG.salt: create_entity_rng([ENTITY_NO], seed, *FIELD_KEYS).salt}


def _sample_per_field(
    entities_df: DataFrame,
    lookup: BinLookup,
    outputs: Mapping[str, Sql],
    seed: int,
    on: Sequence[str] = ("table_name",),
) -> DataFrame:
    """Return one row per entity and field of its table, with the ``outputs`` of the sampled bin."""
    return lookup.look_up(
        lookup.for_each_group(entities_df, on, per_group=_field_salt(seed)),
        _ENTITY_RNG.uniform(),
        outputs,
    )


def look_up_categories(df: DataFrame, profile_df: DataFrame, draw: Sql) -> DataFrame:
    """Look up the ``value_string`` whose bin contains ``draw``, for each row and categorical field of its ``table_name``.

    Lets callers supply their own random numbers from 0 to 1, for example to reproduce another system's sample.
    """
    categories_df = profile_df.where(F.col("value_type") == CATEGORICAL)
    lookup = BinLookup.of(categories_df, ["table_name", "field_name"], ["value_string"])
    return lookup.look_up(
        lookup.for_each_group(df, ["table_name"]),
        draw,
        passthrough_exprs(["value_string"]),
    )


def sample_weighted_values(
    entities_df: DataFrame, profile_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a categorical, discrete or date value per entity and field, in proportion to the weights.

    Null is sampled like any other value. A field without a positive weight produces no rows.
    """
    lookup = build_bin_lookup(get_weighted_outcomes(profile_df, VALUE_COLUMN_BY_TYPE))
    return _sample_per_field(entities_df, lookup, passthrough_exprs(SLOTS), seed).drop(
        _ENTITY_RNG.salt
    )


def sample_continuous_values(
    entities_df: DataFrame, profile_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a ``value`` per entity and continuous field, uniformly within a uniformly chosen percentile interval.

    The value is null if the field has no intervals.
    """
    continuous_df = profile_df.where(F.col("value_type") == CONTINUOUS)
    fields_df = continuous_df.selectExpr(
        *FIELD_KEYS, *as_select_exprs(_field_salt(seed))
    ).distinct()
    lookup = build_bin_lookup(get_weighted_outcomes(profile_df, [CONTINUOUS]))
    cells_df = lookup.for_each_group(
        join_lookup(entities_df, fields_df, ["table_name"], "inner"), FIELD_KEYS, "left"
    )
    intervals_df = lookup.look_up(
        cells_df, _ENTITY_RNG.uniform(), {"_start": "value_numeric", "_end": "gap_end"}
    )
    value_expr = interpolate_between(
        "_start", "_end", _ENTITY_RNG.named("point").uniform()
    )
    return intervals_df.selectExpr(
        f"* EXCEPT (_start, _end, {_ENTITY_RNG.salt})", f"{value_expr} AS value"
    )


def generate_entity_records(
    entities_df: DataFrame,
    profile_df: DataFrame,
    max_records: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Explode each entity into records, with the count sampled from its table's histogram and capped at ``max_records``."""
    outcomes_df = get_weighted_outcomes(profile_df, [RELATIONSHIP])
    count_expr = clamp_record_count("value_numeric", max_records)
    counts_df = _sample_per_field(
        entities_df, build_bin_lookup(outcomes_df), {"_records": count_expr}, seed
    )
    max_count = (
        max_records
        or outcomes_df.where("weight > 0").selectExpr(f"max({count_expr})").first()[0]
        or 0
    )
    return explode_records(counts_df, "_records", max_count).drop(
        "field_name", "value_type", "_records", _ENTITY_RNG.salt
    )


def sample_entity_categories(
    entities_df: DataFrame,
    profile_df: DataFrame,
    n_records: int | Sql,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a category mixture per entity and field, then a ``value_string`` from it for each of ``n_records``."""
    lookup = build_bin_lookup(
        get_weighted_outcomes(profile_df, [DEMOGRAPHIC_CATEGORICAL])
    )
    mixtures_df = _sample_per_field(
        entities_df,
        lookup,
        passthrough_exprs(["value_string_array", "weight_array", "share_totals"]),
        seed,
    )
    value_expr = weighted_choice(
        "value_string_array", "share_totals", per_record(_ENTITY_RNG).uniform()
    )
    records_df = explode_records(mixtures_df, n_records)
    return records_df.selectExpr(
        f"* EXCEPT (share_totals, {_ENTITY_RNG.salt})", f"{value_expr} AS value_string"
    )


def sample_entity_dates(
    entities_df: DataFrame,
    profile_df: DataFrame,
    n_records: int | Sql,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a ``true_value`` and ``incidence`` per entity and field, then a ``value_string`` for each of ``n_records``.

    The first record always has the true date. Each later record has it with probability ``incidence``, and otherwise
    gets one of the field's other dates, sampled by weight.
    """
    lookup = build_bin_lookup(
        get_weighted_outcomes(profile_df, [DEMOGRAPHIC_DATE]), has_dates=True
    )
    bound_cols = ("own_lower", "own_upper")
    true_date_exprs = {
        "true_value": "value_string",
        "incidence": "coalesce(value_numeric, 0D)",
        **passthrough_exprs(bound_cols),
    }
    date_entities_df = entities_df.withColumn("value_type", F.lit(DEMOGRAPHIC_DATE))
    true_dates_df = _sample_per_field(
        date_entities_df, lookup, true_date_exprs, seed, on=["table_name", "value_type"]
    )
    error_groups_df = lookup.for_each_group(
        true_dates_df.withColumn("value_type", F.lit(MISTAKEN_DATE)), FIELD_KEYS, "left"
    )
    records_df = explode_records(error_groups_df, n_records)
    candidates_df = lookup.look_up(
        records_df,
        draw_date_error(_ENTITY_RNG, *bound_cols),
        {"_mistake": "value_string"},
    )
    value_expr = f"if({has_date_error(_ENTITY_RNG, 'incidence', *bound_cols)}, _mistake, true_value) AS value_string"
    return candidates_df.selectExpr("*", value_expr).drop(
        "value_type", "_mistake", _ENTITY_RNG.salt, *bound_cols
    )


def draw_ids(
    entities_df: DataFrame,
    spec: MockSpec,
    n_records: int | Sql,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate an ``id_value`` for each of an entity's ``n_records`` and each ID column in the spec."""
    entity_id_exprs = build_id_expressions(
        spec.entity_ids, [ENTITY_NO], "table_name", seed
    )
    record_id_exprs = build_id_expressions(
        spec.record_ids, [ENTITY_NO, ROW_NO], "table_name", seed
    )
    records_df = explode_records(
        entities_df.selectExpr("*", *as_select_exprs(entity_id_exprs)), n_records
    ).selectExpr("*", *as_select_exprs(record_id_exprs))
    return melt(
        records_df,
        [*entity_id_exprs, *record_id_exprs],
        [*entities_df.columns, ROW_NO],
        value="id_value",
    )
