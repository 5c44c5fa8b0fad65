"""Profiling tests on small tables whose summaries can be verified by hand."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tablemimic import PROFILE_SCHEMA, DisclosurePolicy, Records, TableSpec
from tablemimic.errors import SchemaMismatch, UnknownName
from tablemimic.operators import relationships
from tablemimic.operators.cells import count_values
from tablemimic.operators.coarsen import coarsen_rare_codes
from tablemimic.operators.disclosure import compare_policies, exposed_percentiles
from tablemimic.operators.percentiles import approximate_percentiles, exact_percentiles
from tablemimic.operators.profile import profile_cells, profile_fields, profile_records
from tablemimic.operators.relationships import (
    build_record_count_histogram,
    count_records_per_parent,
)
from tablemimic.operators.reshape import attach_value_types, to_long
from tablemimic.operators.summaries import REPEATABLE_SUMMARIES
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    count_shuffled_records,
    table,
)

NO_SUPPRESSION_POLICY = DisclosurePolicy(1, 1)


def expand_counts(counts: dict) -> list:
    return [value for value, count in counts.items() for _ in range(count)]


def build_profile(spark, schema, rows, policy=DisclosurePolicy(), **spec):
    return profile_records(
        Records(table(spark, schema, rows), "t", TableSpec(**spec)), policy
    )


def test_rare_values_are_suppressed_before_counts_are_rounded(spark):
    values = expand_counts({"a": 7, "b": 8, "c": 9, "d": 10, "e": 13, "f": 16})
    result = build_profile(spark, "x string", values, DisclosurePolicy(10, 5))
    assert result.schema.simpleString() == PROFILE_SCHEMA.simpleString()
    assert collect_sorted_rows(result, "value_string", "weight") == [
        ("d", 10),
        ("e", 15),
        ("f", 15),
    ]


def test_counts_round_half_up_and_can_round_to_zero(spark):
    result = build_profile(
        spark,
        "x string",
        expand_counts({"a": 4, "b": 5, "c": 25}),
        DisclosurePolicy(1, 10),
    )
    assert collect_sorted_rows(result, "value_string", "weight") == [
        ("a", 0),
        ("b", 10),
        ("c", 30),
    ]


def test_strings_are_compared_exactly_and_nulls_are_counted(spark):
    counts = {None: 1, "null": 2, "": 3, " ": 4, "a": 5, "A": 6, "á": 7}
    assert (
        dict(
            collect_sorted_rows(
                build_profile(
                    spark, "x string", expand_counts(counts), NO_SUPPRESSION_POLICY
                ),
                "value_string",
                "weight",
            )
        )
        == counts
    )


def test_values_are_stored_in_column_for_declared_type(spark):
    rows = [
        (7, "2020-01-02", datetime(2020, 1, 2, 23, 59), Decimal("0.1"), -0.0),
        (7, "2020-02-30", datetime(2020, 1, 2, 0, 0), None, 0.0),
        (None, "2020-01-02", None, Decimal("0.1"), math.nan),
    ]
    schema = (
        "code int, text string, time timestamp_ntz, part decimal(16,15), level double"
    )
    value_types = {
        "text": "DATE",
        "time": "DATE",
        "part": "DISCRETE",
        "level": "DISCRETE",
    }
    result = build_profile(
        spark, schema, rows, NO_SUPPRESSION_POLICY, value_types=value_types
    )
    day = date(2020, 1, 2)
    assert_rows_equal(
        result.select(
            "field_name", "value_string", "value_numeric", "value_date", "weight"
        ),
        [
            ("code", "7", None, None, 2.0),
            ("text", None, None, day, 2.0),
            ("time", None, None, day, 2.0),
        ]
        + [
            ("part", None, 0.1, None, 2.0),
            ("level", None, 0.0, None, 2.0),
            ("level", None, math.nan, None, 1.0),
        ]
        + [(name, None, None, None, 1.0) for name in ("code", "text", "time", "part")],
    )


def test_profile_omits_values_of_keys_identifiers_and_excluded_columns(spark):
    schema = "k int, e int, a int, b int, c int, i int, d int"
    rows = [(n, 1, 1, 1, 1, 1, 1) for n in range(9)]
    base_spec = {
        "record_key": "k",
        "entity_key": "e",
        "value_types": {"i": "ID", "d": "DERIVED"},
    }

    def get_profiled_fields(**filters):
        return collect_sorted_rows(
            build_profile(spark, schema, rows, **base_spec, **filters),
            "field_name",
            "value_type",
        )

    assert get_profiled_fields(exclude=["b"]) == [
        ("a", "CATEGORICAL"),
        ("c", "CATEGORICAL"),
        ("k", "RELATIONSHIP"),
    ]
    assert get_profiled_fields(include=["a", "b", "e", "i"], exclude=["b"]) == [
        ("a", "CATEGORICAL"),
        ("k", "RELATIONSHIP"),
    ]


def test_invalid_specs_are_rejected(spark):
    with pytest.raises(UnknownName, match="secret"):
        build_profile(spark, "secrets string", [], exclude=["secret"])
    with pytest.raises(UnknownName, match="DATES"):
        TableSpec(value_types={"x": "DATES"})
    with pytest.raises(UnknownName, match="entity key"):
        build_profile(
            spark, "sex string", [], value_types={"sex": "DEMOGRAPHIC_CATEGORICAL"}
        )
    with pytest.raises(SchemaMismatch, match="nested"):
        build_profile(spark, "x array<int>", [])


def test_wide_table_is_fully_profiled_across_multiple_scans(spark):
    wide_df = spark.range(6).selectExpr(
        *(f"string({n}) AS c{n}" for n in range(70)), "'x' AS `table_name`"
    )
    result = profile_fields(Records(wide_df, "t"), NO_SUPPRESSION_POLICY)
    expected = [("t", f"c{n}", str(n), 6.0) for n in range(70)] + [
        ("t", "table_name", "x", 6.0)
    ]
    assert_rows_equal(
        result.select("table_name", "field_name", "value_string", "weight"), expected
    )


def entities(*groups):
    """Build (entity ID, value) rows from groups given as (number of entities, value counts per entity)."""
    return [
        (f"{group_idx}-{entity_idx}", value)
        for group_idx, (n_entities, counts) in enumerate(groups)
        for entity_idx in range(n_entities)
        for value in expand_counts(counts)
    ]


def build_entity_profile(spark, rows, value_type, policy):
    result = build_profile(
        spark,
        "e string, x string",
        rows,
        policy,
        entity_key="e",
        value_types={"x": value_type},
    )
    return result.where("field_name = 'x'")


def test_entities_are_counted_by_value_distribution(spark, any_size):
    rows = entities(
        (12, {"x": 3, "y": 3}),
        (6, {"x": 15}),
        (4, {"x": 1, "z": 3}),
        (13, {"x": 3, None: 1}),
        (5, {"null": 30, "a": 1}),
    )
    distributions = build_entity_profile(
        spark, rows, "DEMOGRAPHIC_CATEGORICAL", DisclosurePolicy()
    )
    assert_rows_equal(
        distributions.select("value_string_array", "weight_array", "weight"),
        [
            (["x", "y"], [0.5, 0.5], 10),
            (["x"], [1.0], 5),
            ([None, "x"], [0.3, 0.8], 15),
            (["a", "null"], [0, 1], 5),
        ],
    )


def test_null_entity_keys_are_grouped_as_one_entity(spark, any_size):
    distributions = build_entity_profile(
        spark,
        [(None, "a"), (None, "b")],
        "DEMOGRAPHIC_CATEGORICAL",
        NO_SUPPRESSION_POLICY,
    )
    assert collect_sorted_rows(distributions, "value_string_array", "weight") == [
        (["a", "b"], 1)
    ]


def test_entities_are_counted_by_most_frequent_value(spark):
    rows = entities(
        (1, {"a": 3, "b": 1}),
        (1, {"a": 1}),
        (1, {"d": 1, "c": 1, None: 1}),
        (1, {None: 3, "a": 2}),
    )
    modes = build_entity_profile(
        spark, rows, "DEMOGRAPHIC_DATE", NO_SUPPRESSION_POLICY
    ).select("value_string", "value_numeric", "weight")
    assert_rows_equal(modes, [("a", 0.875, 2.0), ("c", 1 / 3, 1.0), (None, 0.6, 1.0)])


@pytest.mark.parametrize("exact", [True, False])
def test_records_per_parent_ignores_duplicates_and_null_keys(spark, exact):
    key_pairs = [
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (4, "c"),
        (5, "c"),
        (None, "d"),
        (6, None),
        (7, "e"),
    ]
    records = Records(
        table(spark, "k int, e string", key_pairs), "t", TableSpec("k", "e")
    )
    histogram = build_record_count_histogram(
        count_records_per_parent(records, "e", exact)
    )
    assert collect_sorted_rows(histogram, "n_records", "weight") == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize(
    ("parent", "record"),
    [
        ("nullif(n, 7)", "nullif(id % 11, 3)"),
        ("repeat(' ', n)", "if(n % 2 = 0, NULL, string(id % 5))"),
        (
            "if(n = 7, double('NaN'), n * if(id < 5, -0D, 1D))",
            "array(0D, -0D, double('NaN'), NULL, 1D)[id % 5]",
        ),
        ("collate(if(id < 5, 'A', 'a') || n, 'UTF8_LCASE')", "id"),
        ("int(NULL)", "id"),
    ],
)
def test_records_per_parent_matches_count_distinct_on_skewed_data(
    spark, parent, record
):
    base_df = spark.range(0, 900, 1, 4).selectExpr(
        "id", "int(if(id % 3 = 0, 0, id % 97)) AS n"
    )
    df = base_df.selectExpr(
        "nullif(id % 2, 1) AS year", f"{parent} AS e", f"{record} AS k"
    )
    for input_df in (df.union(df), df.limit(0)):
        named_df = input_df.selectExpr("concat('t_', year) AS name", "e", "k")
        expected = spark.sql(
            "SELECT name, e, count(DISTINCT k) FROM {t} WHERE e IS NOT NULL GROUP BY ALL",
            t=named_df,
        )
        assert_rows_equal(
            count_records_per_parent(
                Records(input_df, "t", TableSpec("k", "e"), split_by="year"), "e"
            ),
            expected,
        )


def test_records_with_unskewed_parent_keys_are_shuffled_once(spark):
    df = spark.range(0, 40_000, 1, 4).selectExpr("xxhash64(id) AS k", "id % 10000 AS e")
    records = Records(df, "t", TableSpec("k", "e"))
    assert (
        count_shuffled_records(
            spark,
            lambda: build_record_count_histogram(
                count_records_per_parent(records, "e")
            ).collect(),
        )
        < 44_000
    )


def test_sort_partitions_exclude_hot_keys_and_are_balanced(spark, monkeypatch):
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id AS k", "if(id % 5 = 0, -1, id % 10000) AS e"
    )
    count_sorted = relationships._count_sorted
    partition_sizes = Counter()

    def count_sorted_spy(*args):
        counts = count_sorted(*args)
        for partition_id, n_records in counts.selectExpr(
            "spark_partition_id()", "n_records"
        ).collect():
            partition_sizes[partition_id] += n_records
        return counts

    monkeypatch.setattr(relationships, "TASK_ROWS", 1_000)
    monkeypatch.setattr(relationships, "_count_sorted", count_sorted_spy)
    histogram = build_record_count_histogram(
        count_records_per_parent(Records(df, "t", TableSpec("k", "e")), "e")
    )
    assert collect_sorted_rows(histogram, "n_records", "weight") == [
        (4, 8_000),
        (8_000, 1),
    ]
    assert partition_sizes.total() == 32_000 and max(partition_sizes.values()) < 1_500


def test_profile_has_one_histogram_per_foreign_key(spark):
    schema = "k int, e int, f int"
    rows = [(1, 1, 1), (2, 1, 2)]
    result = build_profile(
        spark, schema, rows, record_key="k", entity_key="e", other_foreign_keys=["f"]
    )
    assert collect_sorted_rows(
        result, "field_name", "value_string", "value_numeric", "weight"
    ) == [
        ("k", "e", 2, 1),
        ("k", "f", 1, 2),
    ]
    assert build_profile(spark, schema, rows, record_key="k").isEmpty()


def test_continuous_column_without_values_has_null_percentiles(spark):
    for rows in ([], [None]):
        result = build_profile(spark, "x double", rows, value_types={"x": "CONTINUOUS"})
        assert collect_sorted_rows(result, "value_numeric_array", "weight") == [
            ([None] * 98, None)
        ]


def test_low_count_percentile_values_are_flagged_as_disclosive(spark):
    df = table(spark, "x int", expand_counts({1: 90, 2: 5, 300: 4, 9_000: 1, None: 3}))
    records = Records(df, "t", TableSpec(value_types={"x": "CONTINUOUS"}))
    profile_df = profile_fields(records, summaries=REPEATABLE_SUMMARIES)
    assert collect_sorted_rows(exposed_percentiles(records, profile_df)) == [
        ("t", "x", 300, 4)
    ]


def test_long_and_wide_inputs_produce_same_profile(spark):
    fields = {
        "integer_category": ("id % 3 * 201804", "CATEGORICAL"),
        "fraction_category": ("id % 2 + 0.5D", ""),
        "date_category": ("DATE'2020-01-02'", "CATEGORICAL"),
        "text_date": ("concat('2020-02-', 28 + id % 3)", "DATE"),
        "text_number": ("if(id < 9, 'none', string(id % 7))", "DISCRETE"),
        "text_measure": ("string(id * 1.5D)", "CONTINUOUS"),
        "mix": ("id % 3", "DEMOGRAPHIC_CATEGORICAL"),
        "birth": ("string(id % 5)", "DEMOGRAPHIC_DATE"),
        "key": ("id", "ID"),
    }
    value_types = {name: value_type for name, (_, value_type) in fields.items()}
    wide_df = spark.range(300).selectExpr(
        "id % 40 AS e", *(f"{expr} AS {name}" for name, (expr, _) in fields.items())
    )
    types_df = table(spark, "field_name string, value_type string", value_types.items())
    long_df = attach_value_types(
        to_long(Records(wide_df, "t"), keep=["e"]).drop("value_type"), types_df
    )
    records = Records(wide_df, "t", TableSpec(entity_key="e", value_types=value_types))
    summaries = REPEATABLE_SUMMARIES
    assert_rows_equal(
        profile_cells(long_df, NO_SUPPRESSION_POLICY, summaries, entity_key="e"),
        profile_fields(records, NO_SUPPRESSION_POLICY, summaries),
    )
    with pytest.raises(UnknownName, match="entity key"):
        profile_cells(long_df)


def test_policy_comparison_includes_policies_that_suppress_all_values(spark):
    counts = count_values(
        Records(
            table(spark, "x string", expand_counts({"a": 2, "b": 8, None: 50})), "t"
        )
    )
    policies = [
        DisclosurePolicy(1, 5),
        DisclosurePolicy(10, 100),
        DisclosurePolicy(100, 1),
    ]
    costs = compare_policies(counts, policies).drop("table_name", "field_name")
    assert_rows_equal(
        costs, [(1, 5, 3, 0, 0, 60), (10, 100, 1, 2, 10, 100), (100, 1, 0, 3, 60, 0)]
    )


def test_exact_percentiles_match_sort_based_reference(spark, any_size):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1000) for _ in range(1500)],
        "narrow": [1e9 + rng.random() for _ in range(700)],
        "repeats": [float(rng.choice([0, 0, 0, 1, 2])) for _ in range(333)],
        "extremes": [
            -math.inf,
            -1e308,
            -5e-324,
            0.0,
            5e-324,
            1.0,
            1e308,
            math.inf,
            math.nan,
        ],
        "single": [3.0],
        "empty": [],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]

    def compute_reference_percentiles(values):
        sorted_values = sorted(values, key=lambda value: (math.isnan(value), value))
        return [
            sorted_values[-(-p * len(values) // 100) - 1] if values else None
            for p in range(2, 100)
        ]

    expected = [
        (name, compute_reference_percentiles(values), len(values))
        for name, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(table(spark, "g string, value double", rows), ["g"]), expected
    )


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    n = 200_003
    stack_args = f"'shuffled', id * 7919 % {n} + 1D, 'sorted', id + 1D, 'few', if(id < 7, id + 1D, NULL), 'none', NULL"
    ranks_df = spark.range(0, n, 1, 7).selectExpr(
        f"stack(4, {stack_args}) AS (g, value)"
    )
    results = {row.g: row for row in approximate_percentiles(ranks_df, ["g"]).collect()}
    assert {name: row.n_values for name, row in results.items()} == {
        "shuffled": n,
        "sorted": n,
        "few": 7,
        "none": 0,
    }
    assert results.pop("none").percentiles == [None] * 98
    for _, percentiles, size in results.values():
        exact_ranks = (percentile * size / 100 for percentile in range(2, 100))
        assert all(
            abs(rank - exact) <= size / 1000 + 1
            for rank, exact in zip(percentiles, exact_ranks, strict=True)
        )


def reference_coarsening(counts: dict[str, int]) -> list[tuple]:
    row_counts = Counter(counts)
    distinct_counts = Counter(dict.fromkeys(counts, 1))
    for length in range(max(map(len, counts)), 0, -1):
        for code in [
            code for code in row_counts if len(code) == length and row_counts[code] < 5
        ]:
            row_counts[code[:-1]] += row_counts.pop(code)
            distinct_counts[code[:-1]] += distinct_counts.pop(code)
    return [
        (code, float((n + 2) // 5 * 5), distinct_counts[code])
        for code, n in row_counts.items()
        if n >= 5
    ]


def test_coarsening_across_range_partitions_matches_iterative_reference(
    spark, without_coalescing
):
    rng = random.Random(3)

    def generate_code_counts(n, prefix=""):
        suffixes = (
            "".join(rng.choices("ab￿😀", k=rng.randint(0, 7))) for _ in range(n)
        )
        return {
            prefix + suffix: rng.choice([1, 1, 1, 2, 4, 5, 9]) for suffix in suffixes
        }

    fields = {
        "many": generate_code_counts(900),
        "long": generate_code_counts(200, "x" * 3000),
        "lost": {"a": 2, "b": 2},
        "pooled": {"a": 3, "b": 2},
    }
    rows = [
        ("t", name, code, n)
        for name, counts in fields.items()
        for code, n in (*counts.items(), (None, 3))
    ]
    counts_df = table(
        spark,
        "table_name string, field_name string, value_string string, n bigint",
        rows,
    )
    expected = [
        (name, *row)
        for name, counts in fields.items()
        for row in reference_coarsening(counts)
    ]
    assert_rows_equal(
        coarsen_rare_codes(counts_df).select(
            "field_name", "code", "weight", "n_values"
        ),
        expected,
    )
