"""Tests for cumulative weight bins and for bin lookup using joins and constant arrays."""

import random
from bisect import bisect_right
from itertools import accumulate
from math import inf, nan, nextafter

import pytest
from pyspark.sql.types import StringType

from tablemimic.operators.bins import BinLookup, build_weight_bins
from tablemimic.operators.sampler import DrawSpec, Sampler
from tests.support import assert_rows_equal, get_executed_plan, make_profile, table

_rng = random.Random(4)
WEIGHTS = {
    "single": [7.0],
    "even": [5.0] * 64,
    "long_tail": sorted(5.0 * (1 + int(_rng.paretovariate(0.6))) for _ in range(400)),
    "one_giant": [1.0] * 50 + [1e15],
    "fractions": sorted(_rng.randrange(1, 1000) / 1024 for _ in range(30)),
    "beyond_any_grid": [2.0**-900, 2.0**-899, 2.0**-898, 1.0, 1.0],
}


def test_bins_are_contiguous_and_ordered_by_weight_then_value(spark, any_size):
    rows = [
        ("b", 1.0),
        ("b", 1.0),
        ("a", 2.0),
        (None, 2.0),
        ("c", 4.0),
        ("d", 0.0),
        ("e", -1.0),
        ("f", None),
    ]
    weights = table(
        spark, "v string, weight double", [*rows, ("g", nan), ("h", inf)]
    ).selectExpr("'f' AS field", "*")
    bins = build_weight_bins(weights, ["field"], ["v"], with_ties=True)
    assert_rows_equal(
        bins.select(
            "v",
            "weight",
            "total_weight",
            "running_weight",
            "tied_weight",
            "bin_lower",
            "bin_upper",
        ),
        [
            (None, 2, 10, 2, 6, 0, 0.2),
            ("a", 2, 10, 4, 6, 0.2, 0.4),
            ("b", 2, 10, 6, 6, 0.4, 0.6),
            ("c", 4, 10, 10, 10, 0.6, 1),
        ],
    )


@pytest.fixture
def profile(spark):
    rows = [
        {"field_name": name, "value_string": f"{index:04d}", "weight": weight}
        for name, weights in WEIGHTS.items()
        for index, weight in enumerate(weights)
    ]
    return make_profile(spark, rows)


def get_bin_edges(name: str) -> list[float]:
    running_totals = list(accumulate(WEIGHTS[name]))
    return [total / running_totals[-1] for total in running_totals]


def get_expected_value(name: str, draw: float) -> str:
    return f"{bisect_right(get_bin_edges(name), draw):04d}"


DRAWS = sorted(
    {0.0, *(_rng.random() for _ in range(300))}
    | {
        draw
        for name in WEIGHTS
        for edge in get_bin_edges(name)
        for draw in (nextafter(edge, 0), edge)
        if draw < 1
    }
)


def test_join_lookup_matches_each_draw_to_its_bin(spark, profile, any_size):
    lookup = BinLookup.of(profile, ["table_name", "field_name"], ["value_string"])
    draws_df = table(spark, "u double", [*DRAWS, 1.0, -0.5, nan, None]).selectExpr(
        "'t' AS table_name", "u"
    )
    result_df = lookup.look_up(
        lookup.for_each_group(draws_df, ["table_name"]), "u", {"value": "value_string"}
    )
    expected = [
        (name, draw, get_expected_value(name, draw))
        for name in WEIGHTS
        for draw in DRAWS
    ]
    out_of_range = [
        (name, draw, None) for name in WEIGHTS for draw in (1.0, -0.5, nan, None)
    ]
    assert "NestedLoop" not in get_executed_plan(result_df)
    assert sorted(
        map(repr, map(tuple, result_df.select("field_name", "u", "value").collect()))
    ) == sorted(map(repr, expected + out_of_range))


def test_constant_arrays_and_joins_select_the_same_bins(spark, profile, any_size):
    specs = [
        DrawSpec((name, "CATEGORICAL"), "u", {name: "value_string"}) for name in WEIGHTS
    ]
    sampler = Sampler(profile, "t", dict.fromkeys(WEIGHTS, StringType()))
    sampled_df = sampler.draw(table(spark, "u double", DRAWS).repartition(2), specs)
    assert get_executed_plan(sampled_df).count("LeftOuter") == (
        1 if any_size == "fits" else len(WEIGHTS)
    )
    expected = [
        (draw, *(get_expected_value(name, draw) for name in WEIGHTS)) for draw in DRAWS
    ]
    assert sorted(map(tuple, sampled_df.select("u", *WEIGHTS).collect())) == expected
