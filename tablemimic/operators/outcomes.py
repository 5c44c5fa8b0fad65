"""Compute the probability of each value sampled from a profile, after casting to its mock column's type."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tablemimic.functions.parsing import TEMPORAL_TYPES, convert_type
from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    is_in,
    literal,
)
from tablemimic.operators.bins import HAS_VALID_WEIGHT
from tablemimic.operators.distributions import MISTAKEN_DATE, get_weighted_outcomes
from tablemimic.operators.skew import join_lookup
from tablemimic.schema import (
    CONTINUOUS,
    VALUE_COLUMN_BY_TYPE,
    ENTITY_TYPES,
    FIELD_KEYS,
    PROFILE_SCHEMA,
)
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import create_small_df
from tablemimic.specs import MockSpec

SYNTHETIC = "invented"
DERIVED = "derived"

FAMILY: Sql = "substring_index(table_name, '_', 1) AS family"

_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}
_LAYOUT_COLUMNS_SCHEMA = (
    "family string, field_name string, data_type string, fixed_source string,"
    " lowest double, highest double, unit double, truncates boolean"
)


def describe_layout_columns(
    spark: SparkSession, specs: Mapping[str, MockSpec]
) -> DataFrame:
    """Return one row of metadata per table family and column, with a broadcast hint.

    ``fixed_source`` is null for sampled columns. ``lowest``, ``highest`` and ``unit`` give the column's numeric range
    and step size, and ``truncates`` indicates whether values are truncated or rounded.
    """
    rows = [
        (
            family,
            field.name,
            field.dataType.simpleString(),
            _get_fixed_source(field.name, spec),
            *_get_type_range(field.dataType),
        )
        for family, spec in specs.items()
        for field in spec.layout
    ]
    return F.broadcast(create_small_df(spark, rows, _LAYOUT_COLUMNS_SCHEMA))


def get_sampling_options(
    profile: DataFrame, specs: Mapping[str, MockSpec]
) -> DataFrame:
    """Return each column's sampling options with their probability (``chance``) and ``describe_layout_columns`` metadata.

    Mixtures also have ``shares``, the proportions of their values, which sum to 1 or are null.
    """
    sampled_columns = describe_layout_columns(profile.sparkSession, specs).where(
        "fixed_source IS NULL"
    )
    options = get_weighted_outcomes(profile).where(
        f"{HAS_VALID_WEIGHT} AND value_type <> {literal(MISTAKEN_DATE)}"
    )
    options = options.selectExpr("*", FAMILY).join(
        sampled_columns, ["family", "field_name"]
    )
    totals = options.groupBy(*FIELD_KEYS).agg(*as_agg_columns(total="sum(weight)"))
    # If a field was profiled under several value types, generation uses the one that sorts last.
    selected_totals = totals.groupBy("table_name", "field_name").agg(
        *as_agg_columns(way="max(struct(value_type, total))")
    )
    selected_totals = materialize(
        selected_totals.select("table_name", "field_name", "way.*"), "totals"
    )
    valid_weights = "transform(slice(weight_array, 1, size(value_string_array)), s -> if(s > 0 AND s < double('inf'), s, 0D))"
    shares = f"aggregate({valid_weights}, 0D, (a, s) -> a + s, sum -> if(sum > 0, transform({valid_weights}, s -> s / sum), NULL))"
    probability_exprs = {
        "chance": "weight / total",
        "shares": f"if(size(value_string_array) > 0, {shares}, NULL)",
    }
    return materialize(
        join_lookup(options, selected_totals, FIELD_KEYS, "inner").selectExpr(
            "*", *as_select_exprs(probability_exprs)
        ),
        "options",
    )


def enumerate_discrete_outcomes(
    options: DataFrame, specs: Mapping[str, MockSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each stored ``value`` of the non-continuous fields as a string, with its ``chance`` and ``lost`` flag.

    A value that does not fit its column type is stored as null and flagged ``lost``. Values are not deduplicated.
    ``keep`` lists additional columns of ``options`` to pass through.
    """
    mixture_expr = "transform(shares, (share, at) -> struct(value_string_array[at] AS text, share AS share))"
    components = options.where(f"value_type <> {literal(CONTINUOUS)}").selectExpr(
        "* EXCEPT (value_string)",
        f"inline(coalesce({mixture_expr}, array(struct(value_string AS text, 1D AS share)))) AS (value_string, share)",
    )
    data_types = {
        column.dataType.simpleString(): column.dataType
        for spec in specs.values()
        for column in spec.layout
    }
    slot_by_type = VALUE_COLUMN_BY_TYPE | dict.fromkeys(ENTITY_TYPES, "value_string")
    slot_conditions = {
        slot: is_in(
            "value_type",
            (
                value_type
                for value_type in slot_by_type
                if slot_by_type[value_type] == slot
            ),
        )
        for slot in slot_by_type.values()
    }
    when_clauses = " ".join(
        f"WHEN {condition} AND data_type = {literal(type_name)}"
        f" THEN {to_canonical_string(convert_type(slot, PROFILE_SCHEMA[slot].dataType, target_type), target_type)}"
        for slot, condition in slot_conditions.items()
        for type_name, target_type in data_types.items()
    )
    has_source_value = " OR ".join(
        f"({condition} AND {slot} IS NOT NULL)"
        for slot, condition in slot_conditions.items()
    )
    outcome_exprs = {
        "value": f"CASE {when_clauses} END",
        "lost": f"value IS NULL AND ({has_source_value})",
        "chance": "chance * share",
    }
    return components.selectExpr(*FIELD_KEYS, *keep, *as_select_exprs(outcome_exprs))


def get_continuous_intervals(options: DataFrame) -> DataFrame:
    """Return continuous options as intervals from ``low`` to ``high``, with the out-of-range fraction as ``lost``."""
    bounds = {
        "low": "least(value_numeric, gap_end)",
        "high": "greatest(value_numeric, gap_end)",
    }
    intervals = options.where(f"value_type = {literal(CONTINUOUS)}").selectExpr(
        "*", *as_select_exprs(bounds)
    )
    return intervals.selectExpr(
        "*", f"1 - {interval_probability('low', 'high', 'lowest', 'highest')} AS lost"
    )


def interval_probability(
    low: Sql, high: Sql, lower_bound: Sql, upper_bound: Sql
) -> Sql:
    """Build SQL for ``P(lower_bound < X <= upper_bound)``, where X is uniform between ``low`` and ``high``."""
    overlap = f"greatest(least({high}, {upper_bound}) - greatest({low}, {lower_bound}), 0D) / ({high} - {low})"
    return f"if({high} > {low}, {overlap}, double({lower_bound} < {low} AND {low} <= {upper_bound}))"


def to_canonical_string(value: Sql, data_type: DataType) -> Sql:
    """Cast a value to a string so that equal values, such as 0.0 and -0.0, have the same representation."""
    return (
        f"string({value} + 0D)"
        if data_type.simpleString() in ("float", "double")
        else f"string({value})"
    )


def _get_fixed_source(name: str, spec: MockSpec) -> str | None:
    if name in spec.entity_ids or name in spec.record_ids:
        return SYNTHETIC
    return DERIVED if name in spec.derived else None


def _get_type_range(data_type: DataType) -> tuple[float, float, float, bool]:
    if bits := _INTEGER_BITS.get(data_type.simpleString()):
        return -(2.0**bits) - 1, math.nextafter(2.0**bits, 0), 1.0, True
    if isinstance(data_type, DecimalType):
        unit = 10.0**-data_type.scale
        limit = 10.0 ** (data_type.precision - data_type.scale) - unit / 2
        return -limit, limit, unit, False
    return (
        (0.0, 0.0, 0.0, False)
        if isinstance(data_type, TEMPORAL_TYPES)
        else (-math.inf, math.inf, 0.0, False)
    )
