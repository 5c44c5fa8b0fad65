"""Generated mock values match the profile, in both long format and wide tables."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date
from math import floor

import pytest
from pyspark.sql.types import StructType

from tablemimic import MockSpec
from tablemimic.operators import draw_long, sampler, skew
from tablemimic.operators.generate import MockTable
from tablemimic.operators.spine import explode_entities, sum_requested_sizes
from tests.support import (
    assert_matches_distribution,
    assert_rows_equal,
    assert_uniform,
    failing,
    compute_joint_weights,
    get_executed_plan,
    make_profile,
    collect_sorted_rows,
    table,
)

CODE_WEIGHTS = {"x": 1, "y": 2, None: 3}
DATE_WEIGHTS = {date(1800, 1, 1): 3, date(2022, 1, 2): 1}
RECORD_COUNT_WEIGHTS = {0: 2, 1: 4, 2: 2, 3: 1, 6: 1}
CATEGORY_SHARES = {"a": 2 / 5, "b": 3 / 5, "c": 1, None: 1 + 1, "e": 3}
BIRTH_DATE_PROFILE = {
    "early": (1, 0.5),
    "middle": (2, 1.0),
    "late": (3, None),
    None: (2, 0.0),
}


def rows(field_name, value_type, value_col, weighted_values):
    return [
        {"field_name": field_name, "value_type": value_type, value_col: v, "weight": w}
        for v, w in weighted_values
    ]


def mix(values, shares, weight):
    field_metadata = {"field_name": "mix", "value_type": "DEMOGRAPHIC_CATEGORICAL"}
    return field_metadata | {
        "value_string_array": values,
        "weight_array": shares,
        "weight": weight,
    }


@pytest.fixture(scope="module")
def profile(spark):
    count_weights = [(None, 1), (-2, 1), (1, 4), (2.9, 2), (3, 1), (26_000, 1), (5, 0)]
    return make_profile(
        spark,
        [
            *rows(
                "code",
                "CATEGORICAL",
                "value_string",
                [("x", 1), ("y", 1), ("y", 1), (None, 3), ("z", 0), ("w", None)],
            ),
            *rows("number", "CATEGORICAL", "value_string", [("007", 1), ("junk", 1)]),
            *rows("day", "DATE", "value_date", DATE_WEIGHTS.items()),
            *rows("level", "DISCRETE", "value_numeric", [(1.5, 1), (2, -1)]),
            *rows("unweighted", "CATEGORICAL", "value_string", [("a", 0)]),
            *rows(
                "size",
                "CONTINUOUS",
                "value_numeric_array",
                [([0, 1, 1, 3], None), ([None, 10, 11, None, 99], None)],
            ),
            *rows(
                "no_gap", "CONTINUOUS", "value_numeric_array", [([None, 1, None], None)]
            ),
            *rows("key", "RELATIONSHIP", "value_numeric", count_weights),
            mix(["a", "never", "b"], [0.2, 0.0, 0.3, 0.5], 1),
            mix(["c", None], [0.5, 0.5], 2),
            mix(["e", "unshared"], [1.0], 3),
            mix(["nothing"], None, 1),
            *(
                {
                    "field_name": "birth",
                    "value_type": "DEMOGRAPHIC_DATE",
                    "value_string": value,
                }
                | {"weight": weight, "value_numeric": incidence}
                for value, (weight, incidence) in BIRTH_DATE_PROFILE.items()
            ),
            *rows("only_birth", "DEMOGRAPHIC_DATE", "value_string", [("same", 1)]),
            {
                "table_name": "other",
                "field_name": "code",
                "value_string": "elsewhere",
                "weight": 9,
            },
        ],
    )


@pytest.fixture(scope="module")
def spec():
    schema_ddl = "person string, key bigint, code string, number int, day date, level double, unweighted string"
    schema_ddl += ", size double, no_gap int, mix string, birth string, only_birth string, doubled int"
    return lambda: MockSpec(
        StructType.fromDDL(schema_ddl),
        entity_ids={"person": "P[a-z]{20}"},
        record_ids={"key": "[0-9]{12}"},
        derivations=[{"doubled": "2 * number"}],
        derived=["doubled"],
        max_records=6,
    )


def entities(spark, num_entities=12_000):
    return explode_entities(
        table(
            spark, "table_name string, n int", [("t", num_entities), ("unprofiled", 5)]
        ),
        "n",
    )


def collect_column(df, col_name):
    return df.select(col_name).toArrow()[0].to_pylist()


def assert_size_distribution(values):
    assert_matches_distribution(
        ("one" if v == 1 else floor(v) for v in values),
        {0: 1, "one": 1, 1: 0.5, 2: 0.5, 10: 1},
    )


def assert_birth_date_distribution(pairs):
    """Check the distribution of (true, recorded) birth dates. ``pairs`` must exclude each entity's first record."""
    expected = {
        "early": {"early": 5, "middle": 2, "late": 3},
        "middle": {"middle": 1},
        "late": {"early": 1, "middle": 2},
        None: {None: 1},
    }
    for birth_date, weights in expected.items():
        assert_matches_distribution(
            (recorded for true_value, recorded in pairs if true_value == birth_date),
            weights,
        )


def test_large_request_is_numbered_across_balanced_partitions(spark):
    requests_df = table(
        spark,
        "table_name string, n_patients int",
        [("a", 90_000), ("a", 1), ("a", -5), ("b", 3), ("c", 0)],
    )
    entities_df = explode_entities(
        sum_requested_sizes(requests_df), "n_patients", values_each=5_000
    )
    assert_rows_equal(
        entities_df, [("a", n) for n in range(90_001)] + [("b", n) for n in range(3)]
    )
    assert (
        max(
            Counter(
                collect_column(
                    entities_df.selectExpr("spark_partition_id() AS task"), "task"
                )
            ).values()
        )
        < 20_000
    )


def test_weighted_values_are_streamed_one_entity_at_a_time(spark):
    fields = [
        {"field_name": f"f{n}", "value_string": "x", "weight": 1} for n in range(20)
    ]
    entities_df = explode_entities(
        table(spark, "table_name string, n int", [("t", 10_000)]), "n"
    )
    sampled_df = draw_long.sample_weighted_values(
        entities_df, make_profile(spark, fields)
    )
    indexed_df = sampled_df.selectExpr(
        "*", "monotonically_increasing_id() AS drawn_before"
    )
    assert (
        failing(indexed_df, f"drawn_before >= {len(fields)}").first().value_string
        == "x"
    )
    assert sampled_df.count() == 10_000 * len(fields)


def test_sampled_values_match_weights_and_are_independent(spark, profile):
    sampled_rows = (
        draw_long.sample_weighted_values(entities(spark), profile)
        .orderBy("entity_no")
        .collect()
    )
    rows_by_field = {
        name: [row for row in sampled_rows if row.field_name == name]
        for name in {row.field_name for row in sampled_rows}
    }
    assert {
        name: len(field_rows) for name, field_rows in rows_by_field.items()
    } == dict.fromkeys(["code", "number", "day", "level"], 12_000)
    assert_matches_distribution(
        (
            (a.value_string, b.value_date)
            for a, b in zip(rows_by_field["code"], rows_by_field["day"])
        ),
        compute_joint_weights(CODE_WEIGHTS, DATE_WEIGHTS),
    )
    assert {row.value_numeric for row in rows_by_field["level"]} == {1.5}


def test_continuous_values_are_uniform_within_pooled_quantile_intervals(spark, profile):
    sampled_df = draw_long.sample_continuous_values(entities(spark), profile)
    assert_size_distribution(
        collect_column(sampled_df.where("field_name = 'size'"), "value")
    )
    assert (
        collect_column(sampled_df.where("field_name = 'no_gap'"), "value")
        == [None] * 12_000
    )


def test_record_counts_match_histogram_up_to_max_records(spark, profile):
    records = draw_long.generate_entity_records(
        entities(spark), profile, max_records=6
    ).collect()
    counts = Counter(row.entity_no for row in records)
    assert_matches_distribution(
        (counts[n] for n in range(12_000)), RECORD_COUNT_WEIGHTS
    )
    assert_rows_equal(
        records,
        [("t", entity, n) for entity, count in counts.items() for n in range(count)],
    )


@pytest.mark.parametrize(
    ("count", "cap", "expected"),
    [
        (250.0, None, 250),
        (26_000.0, None, 26_000),
        (1e300, 10_000, 10_000),
        (float("nan"), None, 0),
    ],
)
def test_generates_exact_record_count_for_entity(spark, count, cap, expected):
    histogram_df = make_profile(
        spark, rows("key", "RELATIONSHIP", "value_numeric", [(count, 1)])
    )
    assert (
        draw_long.generate_entity_records(entities(spark, 1), histogram_df, cap).count()
        == expected
    )


def test_excessive_uncapped_count_raises_error_suggesting_max_records(spark):
    histogram_df = make_profile(
        spark, rows("key", "RELATIONSHIP", "value_numeric", [(1e300, 1)])
    )
    with pytest.raises(Exception, match="set max_records"):
        draw_long.generate_entity_records(entities(spark, 1), histogram_df).count()


def test_records_sample_from_per_entity_category_distribution(spark, profile):
    sampled_df = draw_long.sample_entity_categories(
        entities(spark), profile, n_records=2
    )
    assert (
        sampled_df.select("entity_no", "value_string_array").distinct().count()
        == 12_000
    )
    assert_matches_distribution(
        collect_column(sampled_df.where("row_no = 1"), "value_string"), CATEGORY_SHARES
    )
    categories = collect_column(
        sampled_df.where("value_string_array[0] = 'a'").orderBy("entity_no", "row_no"),
        "value_string",
    )
    assert_matches_distribution(
        zip(categories[::2], categories[1::2]),
        compute_joint_weights({"a": 2, "b": 3}, {"a": 2, "b": 3}),
    )


def test_date_error_rate_matches_profile(spark, profile, any_size):
    sampled_rows = draw_long.sample_entity_dates(
        entities(spark, 6_000), profile, n_records=3
    ).collect()
    assert len(sampled_rows) == 6_000 * 3 * 2
    assert {
        row.value_string for row in sampled_rows if row.field_name == "only_birth"
    } == {"same"}
    birth_rows = [row for row in sampled_rows if row.field_name == "birth"]
    first_record_weights = {
        (value, value, incidence or 0): weight
        for value, (weight, incidence) in BIRTH_DATE_PROFILE.items()
    }
    assert_matches_distribution(
        (
            (row.true_value, row.value_string, row.incidence)
            for row in birth_rows
            if row.row_no == 0
        ),
        first_record_weights,
    )
    assert_birth_date_distribution(
        [(row.true_value, row.value_string) for row in birth_rows if row.row_no > 0]
    )


def test_ids_are_constant_per_entity_or_unique_per_record(spark, spec):
    ids_df = draw_long.draw_ids(entities(spark, 3_000), spec(), n_records=2)
    person_rows = collect_sorted_rows(
        ids_df.where("field_name = 'person'")
        .select("table_name", "entity_no", "id_value")
        .distinct()
    )
    assert (
        len(person_rows) == len({person_id for _, _, person_id in person_rows}) == 3_005
    )
    keys = collect_column(ids_df.where("field_name = 'key'"), "id_value")
    assert len(set(keys)) == 6_010
    for pos in range(12):
        assert_uniform((key[pos] for key in keys), "0123456789")


def test_generated_table_matches_profile(spark, profile, spec, caplog):
    mock_df = MockTable(profile, "t", spec()).generate(12_000)
    assert (
        mock_df.drop("entity_no", "row_no").schema.simpleString()
        == spec().layout.simpleString()
    )
    assert "unweighted, no_gap" in caplog.text
    records = mock_df.collect()
    counts = Counter(row.entity_no for row in records)
    first_records = {row.entity_no: row for row in records if not row.row_no}

    assert_matches_distribution(
        (counts[n] for n in range(12_000)), RECORD_COUNT_WEIGHTS
    )
    assert_matches_distribution(
        ((row.code, row.day) for row in records),
        compute_joint_weights(CODE_WEIGHTS, DATE_WEIGHTS),
    )
    assert_uniform(
        ((row.number, row.doubled) for row in records), [(7, 14), (None, None)]
    )
    assert {
        (row.level, row.unweighted, row.no_gap, row.only_birth) for row in records
    } == {(1.5, None, None, "same")}
    assert_size_distribution(row.size for row in records)
    assert_matches_distribution(
        (row.mix for row in first_records.values()), CATEGORY_SHARES
    )
    assert_birth_date_distribution(
        [
            (first_records[row.entity_no].birth, row.birth)
            for row in records
            if row.row_no
        ]
    )
    assert all(
        row.person == first_records[row.entity_no].person
        and re.fullmatch("P[a-z]{20}", row.person)
        for row in records
    )
    assert len({row.person for row in records}) == len(counts) and len(
        {row.key for row in records}
    ) == len(records)


def test_values_round_trip_across_data_types(spark, any_size):
    values_by_type = {
        "boolean": "true",
        "tinyint": "-7",
        "float": "0.1",
        "decimal(16,15)": "0.000000010000001",
        "timestamp": "2020-03-29 01:30:00.000001",
        "timestamp_ntz": "1800-01-01 23:59:59",
        "binary": "é",
    }
    profile_rows = [
        {"field_name": dtype, "value_string": text, "weight": 1}
        for dtype in values_by_type
        for text in (values_by_type[dtype], None)
    ]
    schema = StructType.fromDDL(
        ", ".join(f"`{dtype}` {dtype}" for dtype in values_by_type)
    )
    mock_df = MockTable(
        make_profile(spark, profile_rows), "t", MockSpec(schema, one_record_each=True)
    ).generate(50)
    expected_df = spark.range(1).selectExpr(
        *(f"CAST('{text}' AS {dtype})" for dtype, text in values_by_type.items())
    )
    assert_rows_equal(
        mock_df.selectExpr(*(f"max(`{dtype}`)" for dtype in values_by_type)),
        expected_df,
    )


def test_generation_plan_has_no_shuffle_join_or_python_udf(profile, spec):
    assert not re.search(
        "Exchange|Join|Python",
        get_executed_plan(MockTable(profile, "t", spec()).generate(10**9)),
    )


def test_rows_depend_on_seed_but_not_partitioning_or_join_strategy(
    spark, profile, spec, monkeypatch
):
    expected = collect_sorted_rows(MockTable(profile, "t", spec()).generate(300))
    assert (
        collect_sorted_rows(MockTable(profile, "t", spec(), seed=1).generate(300))
        != expected
    )
    repartitioned_df = spark.range(300).toDF("entity_no").repartition(5)
    assert (
        collect_sorted_rows(
            MockTable(profile.repartition(3), "t", spec()).records_of(repartitioned_df)
        )
        == expected
    )

    monkeypatch.setattr(sampler, "CONSTANT_BYTES", 500)
    monkeypatch.setattr(sampler, "TOTAL_BROADCAST_BYTES", 4_000)
    monkeypatch.setattr(skew, "TASK_ROWS", 3)
    mixed_joins_df = MockTable(profile, "t", spec()).generate(300)
    assert "BroadcastHashJoin" in get_executed_plan(
        mixed_joins_df
    ) and "SortMergeJoin" in get_executed_plan(mixed_joins_df)
    assert collect_sorted_rows(mixed_joins_df) == expected


def test_wide_and_long_generation_agree_on_records_and_identifiers(
    spark, profile, spec
):
    wide_df = MockTable(profile, "t", spec()).generate(500)
    entities_df = entities(spark, 500).where("table_name = 't'")
    assert_rows_equal(
        wide_df.select("entity_no", "row_no"),
        draw_long.generate_entity_records(entities_df, profile, 6).drop("table_name"),
    )
    person_ids_df = draw_long.draw_ids(entities_df, spec(), 1).where(
        "field_name = 'person'"
    )
    assert set(collect_column(wide_df, "person")) <= set(
        collect_column(person_ids_df, "id_value")
    )


def test_table_without_record_count_histogram_is_empty_with_expected_columns(
    profile, spec, caplog
):
    for name in ("unprofiled", "other"):
        mock_df = MockTable(profile, name, spec()).generate(10)
        assert mock_df.count() == 0 and mock_df.columns[2:] == spec().layout.names
    assert "unprofiled" in caplog.text


def test_one_record_each_generates_requested_row_count(profile, spec):
    mock_df = MockTable(
        profile, "other", replace(spec(), one_record_each=True)
    ).generate(10)
    assert collect_column(mock_df, "code") == ["elsewhere"] * 10


def test_entity_key_selects_record_count_histogram(spark):
    histograms = [
        {
            "value_type": "RELATIONSHIP",
            "value_string": key,
            "value_numeric": count,
            "weight": 1,
        }
        for key, count in (("customer", 2), ("shop", 50))
    ]
    spec = MockSpec(StructType.fromDDL("f string"), entity_key="customer")
    assert (
        MockTable(make_profile(spark, histograms), "t", spec).generate(10).count() == 20
    )
