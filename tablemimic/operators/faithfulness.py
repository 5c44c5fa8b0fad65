"""Validate stored mock tables against their profile. No real records are needed, so this can run outside the secure area.

Every test compares expected outcome probabilities with observed frequencies:

* ``values``: a field's stored values, or narrow buckets of them if it is continuous. A field missing from the profile
  must be null. Columns that were sorted after sampling are pooled and tested as one field.
* ``consistency``: whether two records of one entity agree on a demographic field.
* ``records``: the number of records per entity.

Demographic fields are sampled per entity, so each entity has a total weight of 1 in those tests, split among its records.
The probabilities of a demographic date account for date errors, given the table's observed record counts per entity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    count_below,
    ident,
    is_in,
    literal,
)
from tablemimic.operators.bins import HAS_VALID_WEIGHT
from tablemimic.operators.distributions import clamp_record_count
from tablemimic.operators.outcomes import (
    FAMILY,
    to_canonical_string,
    get_sampling_options,
    get_continuous_intervals,
    describe_layout_columns,
    enumerate_discrete_outcomes,
    interval_probability,
)
from tablemimic.operators.quality import compare_distributions
from tablemimic.operators.reshape import stack, union_all
from tablemimic.operators.skew import join_lookup
from tablemimic.schema import CONTINUOUS, DEMOGRAPHIC_DATE, ENTITY_TYPES, RELATIONSHIP
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.specs import MockSpec, Records

# The probability that a correctly sampled field fails a test.
FALSE_POSITIVE_RATE = 1e-9

_FIELD = ["table_name", "field_name"]
_TEST_KEYS = [*_FIELD, "aspect"]


def compute_profile_deviation(
    mocks: Sequence[Records], profile: DataFrame, specs: Mapping[str, MockSpec]
) -> DataFrame:
    """Return one test result per table, field and ``aspect``; ``specs`` is keyed by family.

    A test has ``passed`` if none of its ``n_draws`` are ``foreign_draws`` (outcomes the profile cannot produce) and
    the total variation ``distance`` is within sampling error. The ``allowed_distance`` is a bound on the expected
    distance of a correct sample of that size, plus McDiarmid's margin for ``FALSE_POSITIVE_RATE``.
    """
    options = get_sampling_options(profile, specs)
    buckets = materialize(
        _build_bucket_boundaries(get_continuous_intervals(options)), "ranges"
    )
    typed_fields = options.where(
        is_in("value_type", [CONTINUOUS, *ENTITY_TYPES])
    ).select("field_name", "value_type")
    value_types = dict(sorted(collect_bounded("fields", typed_fields.distinct())))
    count_dfs = (
        df
        for mock in mocks
        for df in _count_observed_outcomes(
            mock, specs[mock.name.partition("_")[0]], value_types, buckets
        )
    )
    observed = materialize(union_all(count_dfs), "drawn")

    expected = _compute_expected_probabilities(
        profile, options, buckets, _compute_non_first_record_shares(observed), specs
    )
    weights = expected.selectExpr("*", "n AS first", "0D AS second").union(
        observed.selectExpr("*", "0D", "n")
    )
    prob = "coalesce(try_divide(first, first_total), 0D)"
    noise_bound = f"sum(sqrt({prob} * (1 - {prob}))) / 2 + {math.sqrt(-math.log(FALSE_POSITIVE_RATE) / 2)}D"
    aggs = as_agg_columns(
        n_draws="bigint(round(sum(second)))",
        foreign_draws="sum(if(first > 0, 0D, second))",
        noise=f"try_divide({noise_bound}, sqrt(sum(second)))",
    )
    compared = compare_distributions(
        _pool_sorted_columns(weights, specs), _TEST_KEYS, aggs
    ).where("n_draws > 0")
    return compared.selectExpr(
        *_TEST_KEYS,
        "n_draws",
        "foreign_draws",
        "coalesce(distance, 1D) AS distance",
        "noise AS allowed_distance",
        "foreign_draws = 0 AND distance <= allowed_distance AS passed",
    )


def _select_outcomes(
    df: DataFrame,
    aspect: str,
    weight: Sql,
    value: Sql = "value",
    field_name: Sql = "field_name",
) -> DataFrame:
    columns = {
        "field_name": field_name,
        "aspect": literal(aspect),
        "value": f"string({value})",
        "n": f"double({weight})",
    }
    return df.selectExpr("table_name", *as_select_exprs(columns))


def _build_consistency_outcomes(
    df: DataFrame, weight: Sql, agreement_prob: Sql
) -> DataFrame:
    stack_expr = f"stack(2, true, {agreement_prob}, false, greatest(1 - {agreement_prob}, 0D)) AS (agree, share)"
    return _select_outcomes(
        df.selectExpr("*", stack_expr), "consistency", f"{weight} * share", "agree"
    )


def _build_bucket_boundaries(intervals: DataFrame) -> DataFrame:
    """Return each continuous field's intervals (``gaps``) and ascending bucket boundaries (``cuts``).

    Boundaries are placed so that rounding or truncating a value for storage never changes its bucket.
    """
    step = "greatest(unit, 1e-6 * abs(edge), 1e-12)"
    boundary = (
        "CASE WHEN truncates THEN if(edge > -1, greatest(edge - edge % 1, 0D) + 0.999999D, edge - edge % 1)"
        f" WHEN unit >= {step} THEN (rint(edge / unit) + 0.499999D) * unit ELSE edge + {step} END"
    )
    outer_lower_edge = f"transform(array(min(low)), edge -> edge - 2 * {step})"
    inner_lower_edge = f"transform(array(min(low)), edge -> edge - {step})"
    edges = f"concat({outer_lower_edge}, {inner_lower_edge}, flatten(collect_set(array(low, (low + high) / 2, high))))"
    fields = intervals.groupBy(*_FIELD, "lowest", "highest", "unit", "truncates").agg(
        *as_agg_columns(
            gaps="collect_list(struct(low, high, chance))",
            lost="sum(chance * lost)",
            edges=edges,
        )
    )
    return fields.selectExpr(
        "* EXCEPT (edges)",
        f"array_sort(array_distinct(transform(edges, edge -> {boundary}))) AS cuts",
    )


def _compute_expected_probabilities(
    profile: DataFrame,
    options: DataFrame,
    buckets: DataFrame,
    table_shares: DataFrame,
    specs: Mapping[str, MockSpec],
) -> DataFrame:
    overlap = interval_probability(
        "g.low", "g.high", "greatest(get(cuts, at - 1), lowest)", "least(cut, highest)"
    )
    bucket_probs = f"transform(cuts, (cut, at) -> aggregate(gaps, 0D, (total, g) -> total + g.chance * {overlap}))"
    columns = describe_layout_columns(profile.sparkSession, specs).where(
        "fixed_source IS NULL"
    )
    profiled = options.select(*_FIELD).distinct()
    unprofiled = (
        table_shares.selectExpr("table_name", FAMILY)
        .join(columns, "family")
        .join(profiled, _FIELD, "left_anti")
    )
    histograms = profile.where(
        f"value_type = {literal(RELATIONSHIP)} AND {HAS_VALID_WEIGHT}"
    ).selectExpr("*", FAMILY)
    capped_counts = {
        literal(family): clamp_record_count("value_numeric", spec.max_records)
        for family, spec in specs.items()
    }
    when_clauses = " ".join(
        f"WHEN {family} THEN {count}" for family, count in capped_counts.items()
    )
    record_counts = histograms.selectExpr(
        "*", f"CASE family {when_clauses} END AS value"
    ).where("value > 0")
    agreement_prob = "coalesce(aggregate(shares, 0D, (total, s) -> total + s * s), 1D)"
    is_date = F.col("value_type") == DEMOGRAPHIC_DATE
    date_options = options.where(is_date)
    other_options = options.where(~is_date)
    return union_all(
        [
            _select_outcomes(
                enumerate_discrete_outcomes(other_options, specs), "values", "chance"
            ),
            _select_outcomes(
                buckets.selectExpr(
                    *_FIELD, f"posexplode({bucket_probs}) AS (value, chance)"
                ),
                "values",
                "chance",
            ),
            _select_outcomes(buckets, "values", "lost", "NULL"),
            _select_outcomes(unprofiled, "values", "1", "NULL"),
            _build_consistency_outcomes(
                other_options.where(is_in("value_type", ENTITY_TYPES)),
                "chance",
                agreement_prob,
            ),
            *_compute_date_probabilities(date_options, table_shares, specs),
            _select_outcomes(record_counts, "records", "weight", field_name="''"),
        ]
    )


def _compute_non_first_record_shares(observed: DataFrame) -> DataFrame:
    """Return, per table, the mean fraction of an entity's records and record pairs that exclude its first record."""
    record_counts = observed.selectExpr(
        "table_name", "n", "if(aspect = 'records', double(value), NULL) AS records"
    )
    later_records = (
        "sum(n * (records - 1) / records) / sum(n) FILTER (WHERE records > 0)"
    )
    later_pairs = "sum(n * (records - 2) / records) FILTER (WHERE records > 1) / sum(n) FILTER (WHERE records > 1)"
    aggs = as_agg_columns(
        later_records=f"coalesce({later_records}, 0D)",
        later_pairs=f"coalesce({later_pairs}, 0D)",
    )
    return record_counts.groupBy("table_name").agg(*aggs)


def _compute_date_probabilities(
    date_options: DataFrame, table_shares: DataFrame, specs: Mapping[str, MockSpec]
) -> list[DataFrame]:
    """Return each demographic date's value distribution and the probability that two records of an entity agree.

    The first record has the true date. A later one may contain an error: another non-null date, sampled by weight.
    Different dates can be stored as the same value, so not every error is observable.
    """
    outcomes = enumerate_discrete_outcomes(
        date_options, specs, keep=["value_string", "value_numeric"]
    )
    non_null_prob = "if(value_string IS NULL, 0D, chance) AS known"
    outcomes = outcomes.selectExpr(
        "*", non_null_prob, "struct(value_string) AS date", "struct(value) AS stored"
    )
    outcomes = materialize(outcomes, "dates")
    by_date = outcomes.groupBy(*_FIELD, "stored", "date").agg(
        *as_agg_columns(own="sum(known)")
    )
    by_value = by_date.groupBy(*_FIELD, "stored").agg(*as_agg_columns(alike="sum(own)"))
    by_field = by_value.groupBy(*_FIELD).agg(
        *as_agg_columns(total="sum(alike)", squares="sum(alike * alike)")
    )
    joined = outcomes.join(by_date, [*_FIELD, "stored", "date"]).join(
        by_value, [*_FIELD, "stored"]
    )
    error_prob = "1 - least(greatest(coalesce(value_numeric, 0D), 0D), 1D)"
    # A later record takes each alternative date with probability ``rate`` times that date's own probability.
    rate = f"if(known > 0 AND total > own, ({error_prob}) / (total - own), 0D) AS rate"
    joined = materialize(
        joined.join(by_field, _FIELD)
        .join(table_shares, "table_name")
        .selectExpr("*", rate),
        "slips",
    )

    mean_rates = joined.groupBy(*_FIELD).agg(
        *as_agg_columns(mean_rate="sum(chance * rate)")
    )
    value_prob = "chance + later_records * (known * mean_rate - chance * rate * total)"
    first_agreement = "(1 - rate * (total - alike))"
    later_agreement = f"({first_agreement} * {first_agreement} + rate * rate * (squares - alike * alike))"
    agreement_prob = f"greatest({first_agreement} + later_pairs * ({later_agreement} - {first_agreement}), 0D)"
    return [
        _select_outcomes(joined.join(mean_rates, _FIELD), "values", value_prob),
        _build_consistency_outcomes(joined, "chance", agreement_prob),
    ]


def _count_observed_outcomes(
    mock: Records, spec: MockSpec, value_types: Mapping[str, str], buckets: DataFrame
) -> Iterator[DataFrame]:
    entity_keys = {"table_name": mock.table_name, "entity": ident(mock.spec.entity_key)}
    entities = (
        mock.rows.selectExpr(*as_select_exprs(entity_keys))
        .where("entity IS NOT NULL")
        .groupBy(*entity_keys)
        .count()
    )
    histogram = entities.groupBy("table_name", "count").agg(
        *as_agg_columns(n="count(*)")
    )
    yield _select_outcomes(histogram, "records", "n", "count", field_name="''")

    sampled_columns = set(spec.layout.names) - {
        *spec.entity_ids,
        *spec.record_ids,
        *spec.derived,
    }
    string_exprs = {
        c.name: to_canonical_string(ident(c.name), c.dataType)
        for c in mock.rows.schema
        if c.name in sampled_columns
    }
    discrete, continuous, demographic = (
        {
            name: expr
            for name, expr in string_exprs.items()
            if value_types.get(name) in type_group
        }
        for type_group in ([None], [CONTINUOUS], ENTITY_TYPES)
    )
    if discrete:
        id_columns, aggs = {"table_key": mock.table_key}, as_agg_columns(
            n="count(*)", table_name=mock.name_from("table_key")
        )
        counts = stack(
            mock.rows,
            id_columns,
            discrete,
            lambda df: df.groupBy(*df.columns).agg(*aggs),
        )
        yield _select_outcomes(counts, "values", "n")
    if continuous:
        bucketed = _bucketize(
            stack(mock.rows, {"table_name": mock.table_name}, continuous), buckets
        )
        yield _select_outcomes(
            bucketed.groupBy(*_FIELD, "value").count(), "values", "count"
        )
    if demographic:
        counts = stack(
            mock.rows,
            entity_keys,
            demographic,
            lambda df: df.groupBy(*df.columns).count(),
        )
        counts = materialize(
            counts.withColumn("entity", F.struct("entity")), "entity_values"
        )
        aggs = as_agg_columns(
            records="sum(count)", agreeing="sum(count * (count - 1D))"
        )
        totals = counts.groupBy(*_FIELD, "entity").agg(*aggs)
        shares = _select_outcomes(
            counts.join(totals, [*_FIELD, "entity"]), "values", "count / records"
        )
        consistency = _build_consistency_outcomes(
            totals.where("records > 1"), "1", "(agreeing / (records * (records - 1D)))"
        )
        yield shares.union(consistency).groupBy(*_TEST_KEYS, "value").agg(
            *as_agg_columns(n="sum(n)")
        )


def _bucketize(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replace each numeric value with its bucket index: the number of its field's boundaries below it."""
    bucket_index = count_below(
        "cuts", "number", buckets.selectExpr("max(size(cuts))").first()[0] or 0
    )
    numeric_df = df.selectExpr("*", "try_cast(value AS double) AS number")
    joined = join_lookup(numeric_df, buckets.select(*_FIELD, "cuts"), _FIELD)
    return joined.selectExpr(
        *_FIELD,
        f"if(cuts IS NULL OR number IS NULL, value, string({bucket_index})) AS value",
    )


def _pool_sorted_columns(
    weights: DataFrame, specs: Mapping[str, MockSpec]
) -> DataFrame:
    """Pool columns that are sorted within each row under their group name, weighted so that each row counts once."""
    members = [
        (family, column, name, len(columns))
        for family, spec in specs.items()
        for name, columns in spec.ascending.items()
        for column in columns
    ]
    pools = create_small_df(
        weights.sparkSession,
        members,
        "family string, field_name string, pool string, size int",
    )
    pooled = weights.selectExpr("*", FAMILY).join(
        F.broadcast(pools), ["family", "field_name"], "left"
    )
    observed_weight = F.expr("second / coalesce(size, 1)")
    return pooled.withColumns(
        {"field_name": F.coalesce("pool", "field_name"), "second": observed_weight}
    )
