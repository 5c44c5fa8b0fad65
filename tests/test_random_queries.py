"""Test randomized and approximate queries against exact results computed by DuckDB."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tablemimic.queries import (
    classification,
    classification_sql,
    derivations_sql,
    fills,
    generation,
    profiling,
    profiling_sql,
    quality,
    sampling,
    streams,
)
from tests.support import (
    assert_matches_distribution,
    assert_matches_sql,
    assert_count_within_tolerance,
    assert_rows_equal,
    assert_uniform,
    duck,
    compute_joint_weights,
)

REQUESTED_PATIENT_COUNTS = "(SELECT table_name, sum(greatest(n_patients, 0))::BIGINT AS n FROM mock_requests GROUP BY 1)"


@pytest.fixture
def ask(dirty_dir):
    """Return a DuckDB SQL runner that registers keyword DataFrames as views, which persist across calls."""

    def run_query(sql: str, **views) -> list[tuple]:
        for name, df in views.items():
            duck(dirty_dir).register(name, df.toArrow())
        return duck(dirty_dir).sql(sql).fetchall()

    return run_query


def assert_percentiles(percentile_values, sorted_values):
    assert len(percentile_values) == 98
    if not sorted_values:
        assert set(percentile_values) == {None}
        return
    assert percentile_values == sorted(percentile_values)
    for percentile, value in enumerate(percentile_values, 2):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        target_rank = percentile * len(sorted_values) / 100
        assert (
            min_rank <= max_rank
            and max(min_rank - target_rank, target_rank - max_rank)
            <= len(sorted_values) / 1000 + 1
        )


def assert_sample_matches_weights(ask, sample_sql: str, weights_sql: str, **views):
    """Assert that sampled value counts match each field's weights within tolerance.

    Both queries must return table_name, field_name and value; ``weights_sql`` must also return weight.
    """
    counts = ask(
        f"""WITH seen AS (SELECT table_name, field_name, [value] AS boxed, count(*) AS n FROM ({sample_sql}) GROUP BY ALL),
            given AS (SELECT table_name, field_name, [value] AS boxed, sum(weight) AS w FROM ({weights_sql})
                      WHERE weight > 0 GROUP BY ALL)
            SELECT coalesce(n, 0), w / sum(w) OVER field * sum(n) OVER field
            FROM seen FULL JOIN given USING (table_name, field_name, boxed)
            WINDOW field AS (PARTITION BY table_name, field_name)
            QUALIFY sum(n) OVER field > 0 AND (sum(w) OVER field > 0 OR boxed[1] IS NOT NULL)""",
        **views,
    )
    assert counts
    for count, expected in counts:
        assert expected is not None
        assert_count_within_tolerance(count, expected)


def test_profile_dataset(spark, dirty_dir, ask):
    profile = profiling.profile_dataset(spark, dirty_dir)
    assert_matches_sql(
        profile.where("value_type <> 'CONTINUOUS'"),
        dirty_dir,
        profiling_sql.COUNTED_DATASET_PROFILE,
    )
    percentiles = {
        row[:2]: row.value_numeric_array
        for row in profile.where("value_type = 'CONTINUOUS'").collect()
    }
    for *field_key, sorted_values in ask(profiling_sql.SORTED_CONTINUOUS_VALUES):
        assert_percentiles(percentiles.pop(tuple(field_key)), sorted_values)
    assert not percentiles


def test_profile_table(spark, dirty_dir, ask):
    profile = profiling.profile_table(spark, dirty_dir)
    assert_matches_sql(
        profile.where("value_type <> 'CONTINUOUS'"),
        dirty_dir,
        profiling_sql.COUNTED_ORDERS_PROFILE,
    )
    [continuous] = profile.where("value_type = 'CONTINUOUS'").collect()
    prices = ask(
        "SELECT o_totalprice FROM orders WHERE o_totalprice IS NOT NULL ORDER BY 1"
    )
    assert_percentiles(continuous.value_numeric_array, [price for (price,) in prices])


def test_profile_percentiles_approx(spark, dirty_dir, ask):
    fields = ask(
        f"""SELECT points, sorted FROM ({profiling_sql.SORTED_CONTINUOUS_VALUES}) FULL JOIN (
            SELECT table_name, field_name, list(value ORDER BY percentile) AS points FROM result
            WHERE percentile BETWEEN 2 AND 99 GROUP BY ALL) USING (table_name, field_name)""",
        result=profiling.profile_percentiles_approx(spark, dirty_dir),
    )
    for percentile_values, sorted_values in fields:
        assert_percentiles(percentile_values, sorted_values)


def test_profile_relationships_approx(spark, dirty_dir, ask):
    def expand_histogram(histogram):
        return sorted(
            (name, key, n)
            for name, key, n, weight in histogram
            for _ in range(int(weight))
        )

    estimates = expand_histogram(
        profiling.profile_relationships_approx(spark, dirty_dir).collect()
    )
    for (*actual_key, estimate), (*expected_key, exact) in zip(
        estimates, expand_histogram(ask(profiling_sql.RECORDS_PER_PATIENT)), strict=True
    ):
        assert (
            actual_key == expected_key
            and abs(estimate - exact) <= 2 + exact / 4
            and (estimate == 0) == (exact == 0)
        )


def test_detect_continuous_columns(spark, dirty_dir, ask):
    stats_sql = f"({classification_sql.column_stats_sql('admitted', 'emergency')}) WHERE column_type NOT IN ('VARCHAR', 'DATE')"
    expected = ask(
        f"SELECT source_table, field_name, n_distinct, has_fraction FROM {stats_sql} ORDER BY 1, 2"
    )
    result = sorted(
        classification.detect_continuous_columns(spark, dirty_dir).collect()
    )
    for row, (*column_key, n_distinct, has_fraction) in zip(
        result, expected, strict=True
    ):
        assert [*row[:2], row.has_fraction] == [*column_key, has_fraction]
        assert abs(row.n_distinct - n_distinct) <= n_distinct / 10
        assert row.is_continuous == (has_fraction or n_distinct > 100)


def test_classify_columns_sampled(spark, dirty_dir, ask):
    flags_sql = "n_dates > 0, n_text > 0, has_fraction, n_distinct > 100"
    full_scan_stats = ask(
        f"SELECT field_name, {flags_sql} FROM ({classification_sql.column_stats_sql('outpatient_extract')}) ORDER BY 1"
    )
    result = sorted(classification.classify_columns_sampled(spark, dirty_dir).collect())
    for row, (name, *exact_flags) in zip(result, full_scan_stats, strict=True):
        assert row.field_name == name and all(
            exact or not sampled for sampled, exact in zip(row[2:6], exact_flags)
        )
    [sample_size] = {row.sample_rows for row in result}
    assert_count_within_tolerance(
        sample_size, ask("SELECT count(*) / 100 FROM outpatient_extract")[0][0]
    )
    assert {row.field_name: row.value_type for row in result}.items() >= {
        ("apptdate", "DATE"),
        ("tariff", "CONTINUOUS"),
    }


def assert_one_row_per_patient_and_field(ask, condition: str, records: int = 1):
    fields_sql = f"SELECT DISTINCT table_name, field_name FROM released_profile WHERE {condition}"
    assert_rows_equal(
        ask(
            """SELECT table_name, field_name, count(*), count(DISTINCT patient_no), max(patient_no)
               FROM result GROUP BY 1, 2"""
        ),
        ask(
            f"SELECT table_name, field_name, n * {records}, n, n - 1 FROM ({fields_sql}) JOIN {REQUESTED_PATIENT_COUNTS} USING (table_name)"
        ),
    )


def test_generate_weighted_values(spark, dirty_dir, ask):
    select_values = "SELECT *, (value_string, value_numeric, value_date) AS value FROM"
    result = sampling.generate_weighted_values(spark, dirty_dir)
    assert_sample_matches_weights(
        ask,
        f"{select_values} result",
        f"{select_values} released_profile",
        result=result,
    )
    assert_one_row_per_patient_and_field(
        ask, "value_type IN ('CATEGORICAL', 'DISCRETE', 'DATE') AND weight > 0"
    )


def test_generate_continuous(spark, dirty_dir, ask):
    fields = ask(
        """SELECT drawn, arrays FROM (SELECT table_name, field_name, list(value) AS drawn FROM result GROUP BY ALL)
           JOIN (SELECT table_name, field_name, list(coalesce(value_numeric_array, [])) AS arrays FROM released_profile
                 GROUP BY ALL) USING (table_name, field_name)""",
        result=sampling.generate_continuous(spark, dirty_dir),
    )
    assert_one_row_per_patient_and_field(ask, "value_type = 'CONTINUOUS'")
    for samples, percentile_arrays in fields:
        bins = [
            bounds
            for edges in percentile_arrays
            for bounds in zip(edges, edges[1:])
            if None not in bounds
        ]
        assert (None in samples) == (not bins)
        for midpoint in {(low + high) / 2 for low, high in bins}:
            bin_cdfs = [
                (
                    1
                    if high <= midpoint
                    else 0 if low >= midpoint else (midpoint - low) / (high - low)
                )
                for low, high in bins
            ]
            assert_count_within_tolerance(
                sum(value <= midpoint for value in samples),
                len(samples) * sum(bin_cdfs) / len(bins),
            )


def assert_record_counts(ask, family: str = ""):
    counts_sql = f"""
        SELECT table_name, '' AS field_name, count(row_no) AS value, coalesce(max(row_no) + 1, 0) AS numbered
        FROM (SELECT table_name, unnest(range(n)) AS patient_no FROM {REQUESTED_PATIENT_COUNTS}
              WHERE table_name LIKE '{family}%' AND table_name IN (SELECT table_name FROM released_profile))
        FULL JOIN result USING (table_name, patient_no) GROUP BY table_name, patient_no"""
    histogram_sql = """
        SELECT table_name, '' AS field_name, least(greatest(value_numeric, 0), 10000)::BIGINT AS value, weight
        FROM released_profile WHERE value_type = 'RELATIONSHIP'"""
    assert_sample_matches_weights(ask, counts_sql, histogram_sql)
    assert ask(f"SELECT * FROM ({counts_sql}) WHERE value <> numbered") == []


def test_generate_patient_rows(spark, dirty_dir, ask):
    ask("SELECT 1", result=sampling.generate_patient_rows(spark, dirty_dir))
    assert_record_counts(ask)


def test_generate_patient_categories(spark, dirty_dir, ask):
    select_distributions = "SELECT *, (value_string_array, weight_array) AS value FROM"
    result = sampling.generate_patient_categories(spark, dirty_dir)
    assert_sample_matches_weights(
        ask,
        f"{select_distributions} result WHERE row_no = 0",
        f"{select_distributions} released_profile",
        result=result,
    )
    assert_one_row_per_patient_and_field(
        ask, "value_type = 'DEMOGRAPHIC_CATEGORICAL' AND weight > 0", records=10
    )
    select_group_keys = (
        "SELECT '' AS table_name, (value_string_array, weight_array) AS field_name"
    )
    weights_sql = f"{select_group_keys}, unnest(value_string_array) AS value, unnest(weight_array) AS weight FROM released_profile"
    assert_sample_matches_weights(
        ask, f"{select_group_keys}, value_string AS value FROM result", weights_sql
    )


def test_generate_patient_birth_months(spark, dirty_dir, ask):
    true_values_sql = (
        "SELECT *, (true_value, incidence) AS value FROM result WHERE row_no = 0"
    )
    weights_sql = "SELECT *, (value_string, coalesce(value_numeric, 0)) AS value FROM released_profile"
    assert_sample_matches_weights(
        ask,
        true_values_sql,
        weights_sql,
        result=sampling.generate_patient_birth_months(spark, dirty_dir),
    )
    assert_one_row_per_patient_and_field(
        ask, "value_type = 'DEMOGRAPHIC_DATE' AND weight > 0", records=10
    )
    mismatches_sql = """
        SELECT row_no > 0 AND true_value IS NOT NULL, count(*) FILTER (value_string IS DISTINCT FROM true_value),
        sum(1 - incidence) FROM result GROUP BY 1 ORDER BY 1"""
    (_, ineligible_mismatches, _), (_, eligible_mismatches, expected) = ask(
        mismatches_sql
    )
    assert ineligible_mismatches == 0
    assert_count_within_tolerance(eligible_mismatches, expected)


def test_generate_ids(spark, dirty_dir, ask):
    actual = ask(
        """SELECT table_name, field_name, count(*) FILTER (regexp_full_match(id_value, id_pattern)),
           count(DISTINCT id_value) FROM result JOIN field_specs USING (field_name) GROUP BY 1, 2""",
        result=sampling.generate_ids(spark, dirty_dir),
    )
    expected_sql = f"""
        SELECT table_name, field_name, 3 * n, CASE field_name WHEN 'pseudo_id' THEN n ELSE 3 * n END
        FROM {REQUESTED_PATIENT_COUNTS} JOIN (UNPIVOT field_specs ON COLUMNS('_pos') INTO NAME family VALUE place)
            ON family = split_part(table_name, '_', 1) || '_pos'
        WHERE value_type = 'ID' AND place > 0"""
    assert_rows_equal(actual, ask(expected_sql))
    assert (
        ask(
            "SELECT id_value FROM result GROUP BY 1 HAVING count(DISTINCT table_name) > 1"
        )
        == []
    )


def assert_finalized_records(ask, result, patient_key: str, weighted_fields: list[str]):
    [(ids_well_formed, ids_one_to_one)] = ask(
        f"""SELECT bool_and(regexp_full_match(pseudo_id, 'TEST[0-9a-zA-Z]{{28}}')),
            count(DISTINCT pseudo_id) = count(DISTINCT ({patient_key}))
                AND count(DISTINCT pseudo_id) = count(DISTINCT (pseudo_id, {patient_key})) FROM result""",
        result=result,
    )
    assert ids_well_formed and ids_one_to_one
    sample_sql = " UNION ALL ".join(
        f"SELECT table_name, '{c}' AS field_name, {c}::VARCHAR AS value FROM result"
        for c in weighted_fields
    )
    value_expr = "coalesce(value_string, value_numeric::BIGINT::VARCHAR, value_date::VARCHAR) AS value"
    assert_sample_matches_weights(
        ask, sample_sql, f"SELECT *, {value_expr} FROM released_profile"
    )


EMERGENCY_WEIGHTED_FIELDS = [
    "aearrivalmode",
    "arrivalage",
    "arrivaldate",
    "suslddate_his",
    "rank_order",
    "lsoa11",
    "treat3_01",
]
EMERGENCY_DERIVED = f"""(diag2_01, treat2_01, arrivalage_calc) IS NOT DISTINCT FROM
    (left(diag3_01, 3), left(treat3_01, 3), {derivations_sql.decode_age_sql("arrivalage")})"""
CODES_DERIVED = """diag_3_01 IS NOT DISTINCT FROM left(diag_4_01, 3)
    AND starts_with(diag_4_concat, rtrim(coalesce(diag_4_01, ''), ','))"""
DATES_ORDERED = """[elecdate, admidate, epistart, epiend, disdate] IS NOT DISTINCT FROM
    list_sort([elecdate, admidate, epistart, epiend, disdate], 'ASC', 'NULLS LAST')"""


@pytest.mark.parametrize(
    ("family", "weighted", "derived"),
    [
        ("admitted", ["epiorder", "diag_4_01"], f"{CODES_DERIVED} AND {DATES_ORDERED}"),
        (
            "outpatient",
            ["apptage", "apptdate", "reqdate", "lsoa11", "diag_4_01"],
            CODES_DERIVED,
        ),
        ("emergency", EMERGENCY_WEIGHTED_FIELDS, EMERGENCY_DERIVED),
    ],
    ids=["admitted", "outpatient", "emergency"],
)
def test_generate_family(spark, dirty_dir, ask, family, weighted, derived):
    result = getattr(generation, f"generate_{family}")(spark, dirty_dir)
    assert_finalized_records(ask, result, "table_name, patient_no", weighted)
    assert_record_counts(ask, family)
    assert ask(f"SELECT * FROM result WHERE ({derived}) IS NOT TRUE") == []


def test_stream_generate_requests(spark, dirty_dir, ask):
    result = streams.stream_generate_requests(spark, dirty_dir)
    assert_finalized_records(
        ask, result, "request_id, patient_no", EMERGENCY_WEIGHTED_FIELDS
    )
    matches_request = "r.table_name = o.table_name AND patient_no < n_patients"
    join_sql = "result r LEFT JOIN mock_requests o USING (request_id)"
    assert (
        ask(
            f"SELECT * FROM {join_sql} WHERE ({matches_request} AND {EMERGENCY_DERIVED}) IS NOT TRUE"
        )
        == []
    )
    assert_rows_equal(
        ask("SELECT DISTINCT request_id FROM result"),
        ask(
            "SELECT request_id FROM mock_requests WHERE starts_with(table_name, 'emergency_') AND n_patients > 0"
        ),
    )


def test_generate_dataset(spark, dirty_dir, ask):
    expected = ask(
        f"""SELECT table_name, 'mock_' || table_name, n, table_name IN (SELECT table_name FROM released_profile),
                CASE table_name[1] WHEN 'a' THEN 193 WHEN 'o' THEN 157 ELSE 165 END,
                count(DISTINCT patient_no), count(row_no)
            FROM {REQUESTED_PATIENT_COUNTS} LEFT JOIN result USING (table_name) GROUP BY table_name, n""",
        result=sampling.generate_patient_rows(spark, dirty_dir),
    )
    assert_rows_equal(generation.generate_dataset(spark, dirty_dir), expected)


def test_mock_any_table(spark, dirty_dir, ask):
    mock_rows = generation.mock_any_table(spark, dirty_dir).collect()

    def get_weights(value_expr: str) -> dict:
        return dict(
            ask(
                f"SELECT {value_expr}, round(count(*) / 5) FROM orders GROUP BY 1 HAVING count(*) >= 5"
            )
        )

    pairs = ((row.o_orderstatus, row.o_orderpriority) for row in mock_rows)
    assert_matches_distribution(
        pairs,
        compute_joint_weights(
            get_weights("o_orderstatus"), get_weights("o_orderpriority")
        ),
    )
    assert_matches_distribution(
        (row.o_orderdate for row in mock_rows), get_weights("o_orderdate::DATE")
    )
    real_counts = [
        n
        for (n,) in ask(
            "SELECT count(*) FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey"
        )
    ]
    mock_counts = Counter(row.customer_no for row in mock_rows)
    assert sorted(mock_counts) == list(range(len(real_counts)))
    assert_matches_distribution(mock_counts.values(), Counter(real_counts))
    [(quantiles,)] = ask(
        "SELECT quantile_disc(o_totalprice, [0.0199, 0.25, 0.5, 0.9901]) FROM orders"
    )
    assert_matches_distribution(
        (bisect_right(quantiles, row.o_totalprice) for row in mock_rows),
        {1: 23, 2: 25, 3: 49},
    )


def test_fills_return_one_row_per_key_with_valid_values(spark, dirty_dir, ask):
    keys = ask("SELECT DISTINCT attendkey FROM outpatient WHERE attendkey IS NOT NULL")
    columns = {}
    for query in (
        fills.fill_weighted,
        fills.fill_uniform,
        fills.fill_string,
        fills.fill_pattern,
    ):
        columns |= query(spark, dirty_dir).toArrow().to_pydict()
        assert_rows_equal(zip(columns["attendkey"]), keys)
    weights = compute_joint_weights(
        {"routine": 3, "soon": 2, "urgent": 1}, {1: 9, 0: 1}
    )
    assert_matches_distribution(
        zip(columns["mock_priority"], columns["mock_attended"]), weights
    )
    assert_uniform(
        zip(columns["mock_mainspef"]),
        ask("SELECT DISTINCT mainspef FROM outpatient WHERE mainspef NOTNULL"),
    )
    patterns = fills.TEXT_PATTERNS | {
        "ahead_code": "foobar",
        "eight_digits": r"\d{8}",
        "custom_code": "[acgt]{12}",
    }
    assert all(
        re.fullmatch(pattern, text)
        for name, pattern in patterns.items()
        for text in columns[name]
    )


def test_fill_integer(spark, dirty_dir, ask):
    rows = fills.fill_integer(spark, dirty_dir).collect()
    assert_rows_equal(
        (row[:2] for row in rows),
        ask("SELECT epikey, max(epidur) FROM admitted WHERE epikey NOTNULL GROUP BY 1"),
    )
    assert_uniform((row.shift_days for row in rows), range(-3, 4))
    for max_duration in {row.max_epidur for row in rows}:
        valid_days = (
            [None]
            if max_duration is None or max_duration < 0
            else range(max_duration + 1)
        )
        assert all(
            row.event_day in valid_days
            for row in rows
            if row.max_epidur == max_duration
        )


def test_model_transfer_check_matches_row_level_gradient_descent(spark, dirty_dir, ask):
    def load_features_and_labels(source: str) -> tuple[np.ndarray, np.ndarray]:
        flags = (
            "true",
            "aearrivalmode = '1'",
            "aedepttype = '01'",
            "sex = '2'",
            "depdur > 240",
            "aeattenddisp = '01'",
        )
        columns = ", ".join(f"({flag}) IS TRUE" for flag in flags)
        rows = np.array(
            ask(
                f"SELECT {columns} FROM (FROM {source}) WHERE aeattenddisp IS NOT NULL"
            ),
            float,
        )
        return rows[:, :-1], rows[:, -1]

    test_x, test_y = load_features_and_labels("emergency WHERE fyear = '2021'")

    def log_loss(probability) -> float:
        return -np.mean(
            test_y * np.log(probability) + (1 - test_y) * np.log(1 - probability)
        )

    report = {
        row.trained_on: row[1:]
        for row in quality.model_transfer_check(spark, dirty_dir).collect()
    }
    for name, source in (
        ("real", "emergency WHERE fyear <> '2021'"),
        ("mock", "mock_emergency"),
    ):
        (x, y), weights = load_features_and_labels(source), np.zeros(5)
        for _ in range(20_000):
            weights -= x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(
                y
            ) + 0.001 * weights * [0, 1, 1, 1, 1]
        expected = (
            len(y),
            len(test_y),
            log_loss(1 / (1 + np.exp(-test_x @ weights))),
            log_loss(y.mean()),
        )
        assert report[name] == pytest.approx(expected, rel=1e-8)


def test_real_or_mock_detector_meets_baseline_auc_on_holdout_year(spark, data_dir):
    rows = quality.real_or_mock_detector(spark, data_dir).collect()

    def compute_auc(score_fn) -> float:
        real, mock = (
            sorted(score_fn(row) for row in rows if row.is_mock == label)
            for label in (False, True)
        )
        return sum(bisect_left(real, s) + bisect_right(real, s) for s in mock) / (
            2 * len(real) * len(mock)
        )

    union_sql = "SELECT false, aekey FROM emergency WHERE fyear = '1920' UNION ALL SELECT true, aekey FROM mock_emergency"
    assert_rows_equal(
        (row[:2] for row in rows),
        duck(data_dir).sql(f"{union_sql} WHERE fyear = '1920'").fetchall(),
    )
    assert all(0 <= row.score <= 1 and math.isfinite(row.score) for row in rows)
    assert (
        compute_auc(lambda row: row.score)
        >= compute_auc(lambda row: row.resgor != row.gortreat)
        > 0.7
    )
