"""Tests for the disclosure checks. All names, numbers and addresses are fictitious."""

import math
from datetime import date

import pytest

from tablemimic.errors import DisclosureRisk, SchemaMismatch
from tablemimic.operators import review
from tablemimic.plans.review import Review, review_profile, review_store
from tablemimic.sources.profile_store import ProfileStore
from tests.support import assert_rows_equal, make_profile, collect_sorted_rows, table

HEALTH_NUMBER = "9990000018"


def make_rare_value_profile(spark, *values, **overrides):
    return make_profile(
        spark, [{"value_string": value, "weight": 5} | overrides for value in values]
    )


def test_flags_below_threshold_and_unrounded_weights(spark):
    weights = [4, 7, 12.5, 0, -5, math.nan, math.inf, 15, 5, None]
    profile = make_profile(
        spark,
        [
            *({"weight": weight} for weight in weights),
            {"value_type": "RELATIONSHIP", "weight": 1},
        ],
    )
    assert_rows_equal(
        review.check_disclosure_controls(profile).select(
            "weight", "below_threshold", "not_rounded"
        ),
        [(4.0, True, True), (0.0, True, False), (-5.0, True, False)]
        + [(weight, False, True) for weight in (7.0, 12.5, math.nan, math.inf)],
    )


def test_banned_fields_are_reported_without_their_values(spark):
    profile = make_rare_value_profile(spark, "a", "a", field_name="mpsid").union(
        make_rare_value_profile(spark, "b", field_name="lopatid", weight=None)
    )
    findings = review.check_banned_fields(
        profile.union(make_rare_value_profile(spark, "c", field_name="MPSID"))
    )
    assert collect_sorted_rows(findings) == [
        ("t", "lopatid", 1, None),
        ("t", "mpsid", 2, 10),
    ]


def test_key_fields_are_allowed_only_in_relationship_rows_without_payload(spark):
    relationship_row = {
        "field_name": "epikey",
        "value_type": "RELATIONSHIP",
        "value_string": "pseudo_id",
    }
    rows = [
        relationship_row,
        relationship_row | {"value_string": None},
        relationship_row | {"value_string": "P1", "weight_array": []},
        {"field_name": "aekey"},
    ]
    findings = review.check_key_fields(make_profile(spark, rows))
    assert_rows_equal(
        findings.select("value_string", "finding"),
        [("P1", "extra_payload"), ("P1", "unknown_key"), (None, "key_values")],
    )


def test_health_numbers_are_recognised_by_their_check_digit(spark):
    numbers = [str(9_990_000_000 + n) for n in range(400)]

    def has_valid_check_digit(number):
        check_digit = (
            11
            - sum(int(d) * weight for d, weight in zip(number, range(10, 1, -1))) % 11
        )
        return check_digit != 10 and check_digit % 11 == int(number[9])

    malformed_numbers = [
        f" {HEALTH_NUMBER}",
        f"{HEALTH_NUMBER}\n",
        "999 000 0018",
        HEALTH_NUMBER[1:],
        "abcdefghij",
    ]
    findings = review.scan_health_numbers(
        make_rare_value_profile(spark, *numbers, *numbers, *malformed_numbers)
    )
    assert collect_sorted_rows(findings, "value") == [
        (number,) for number in numbers if has_valid_check_digit(number)
    ]


def test_scans_only_rare_values_and_falls_back_to_array_when_string_is_null(spark):
    rows = [
        {
            "field_name": "in_array",
            "value_string_array": [None, HEALTH_NUMBER],
            "weight": 99,
        },
        {
            "field_name": "hidden",
            "value_string": "x",
            "value_string_array": [HEALTH_NUMBER],
            "weight": 5,
        },
        {"field_name": "common", "value_string": HEALTH_NUMBER, "weight": 100},
        {"field_name": "unweighted", "value_string": HEALTH_NUMBER},
    ]
    assert collect_sorted_rows(
        review.scan_health_numbers(make_profile(spark, rows)), "field_name"
    ) == [("in_array",)]


def test_scan_contact_details_ignores_whitespace(spark):
    contacts_by_kind = {
        "email": ["jo.bloggs@mail.example", "write to jo @ mail . example"],
        "postcode": ["ZZ9 9ZZ", "zz99zz", "lives at Z1A\t1AA"],
        "phone": [
            "07700900123",
            "+447700900123",
            "07 700 900 123",
            "(020) 7946 0000 #123",
        ],
    }
    non_matches = [
        "jo@mail",
        "a@b.c.d.e",
        "Z99ZZ",
        "0770090012",
        "077009001234",
        "call 07700900123",
    ]
    profile = make_rare_value_profile(
        spark,
        *non_matches,
        *(value for values in contacts_by_kind.values() for value in values),
    )
    findings = review.scan_contact_details(
        profile.union(make_rare_value_profile(spark, "ZZ9 9ZY", field_name="gpprac"))
    )
    assert_rows_equal(
        findings.select("kind", "value"),
        [
            (kind, value)
            for kind, values in contacts_by_kind.items()
            for value in values
        ],
    )


def test_scan_words_matches_six_or_more_ascii_letters(spark):
    findings = review.scan_words(
        make_rare_value_profile(
            spark, "ABCdef", "ghiJK", "abcdef\n", " abcdef", "abcdéf", "abc-def"
        )
    )
    assert collect_sorted_rows(findings, "value") == [("ABCdef",)]


def test_internal_whitespace_is_reported_in_ascending_weight_order(spark):
    profile = make_rare_value_profile(spark, " two words ", weight=20).union(
        make_rare_value_profile(spark, "\tindent", "  padded\t\n", "no\xa0break")
    )
    findings = review.scan_whitespace(profile).select("trimmed", "no_spaces").collect()
    assert list(map(tuple, findings)) == [
        ("\tindent", "indent"),
        ("two words", "twowords"),
    ]


def test_rare_values_of_every_type_are_cast_to_string(spark):
    values = [{"value_numeric": number} for number in (1234.0, 1e7, 0.0001, 1.5)]
    values += [
        {"value_date": date(2020, 1, 2), "value_string_array": array}
        for array in ([], ["😀" * 6, None, "😀" * 5])
    ]
    findings = review.find_rare_values(
        make_profile(spark, [value | {"weight": 5} for value in [*values, {}]])
    )
    expected_strings = ["1234.0", "1.0E-4", "2020-01-02", "2020-01-02", "😀" * 6]
    assert_rows_equal(
        findings.select("value", "value_length"),
        [(text, len(text)) for text in expected_strings],
    )


def test_length_outliers_rank_first(spark, any_size):
    report = review.length_outliers(
        make_rare_value_profile(spark, "a" * 6, "b" * 7, "c" * 30).union(
            make_rare_value_profile(spark, "d" * 8, weight=1)
        )
    ).collect()
    assert [(row.value[0], row.distance) for row in report] == [
        ("c", 23),
        ("d", 1),
        ("a", 1),
        ("b", 0),
    ]
    assert {
        (row.min_length, row.median_length, row.mean_length, row.max_length)
        for row in report
    } == {(6, 7, 12.75, 30)}


def test_cardinality_report_ranks_likely_identifiers_first(spark, any_size):
    weights_by_field = {
        "unweighted": [None],
        "code": [500, 50],
        "id_b": [5, 5, 5],
        "id_a": [10, None],
    }
    rows = [
        {"field_name": name, "weight": weight}
        for name, weights in weights_by_field.items()
        for weight in weights
    ]
    report = review.cardinality_report(
        make_profile(spark, [*rows, {"value_type": "RELATIONSHIP", "weight": 1}])
    )
    assert list(map(tuple, report.drop("table_name", "value_type").collect())) == [
        ("id_a", 2, 1, 10, 5, 1),
        ("id_b", 3, 3, 15, 5, 2),
        ("code", 2, 1, 550, 275, 3),
        ("unweighted", 1, None, None, None, 4),
    ]


def test_review_outcome_is_first_failed_check(spark):
    cases = {
        "check_disclosure_controls": {"field_name": "mpsid", "weight": 4},
        "check_banned_fields": {"field_name": "mpsid", "value_string": HEALTH_NUMBER},
        "check_key_fields": {"field_name": "epikey"},
        "scan_health_numbers": {"value_string_array": ["ZZ9 9ZZ", HEALTH_NUMBER]},
        "scan_contact_details": {"value_string_array": [None, "ZZ9 9ZZ"]},
        "passed": {"value_string": "Bloggs"},
    }
    profile = make_profile(
        spark,
        [{"table_name": outcome, "weight": 5} | row for outcome, row in cases.items()],
    )
    assert_rows_equal(
        review.with_review_outcome(profile).select("table_name", "outcome"),
        [(name, name) for name in cases],
    )


def test_filter_matches_returns_first_non_empty_match(spark):
    notes_df = table(spark, "note string", ["ab 123 45", "none", "", None])
    assert collect_sorted_rows(review.filter_matches(notes_df, "note", "[0-9]*")) == [
        ("ab 123 45", "123")
    ]


def test_review_profile_runs_all_checks_per_table(spark, new_area):
    profile = make_rare_value_profile(
        spark, HEALTH_NUMBER, weight=3, table_name="risky"
    ).union(make_rare_value_profile(spark, "Bloggs", table_name="fine"))
    result = review_profile(profile, new_area())
    assert not result.passed() and result.summary.count() == 14
    assert collect_sorted_rows(result.summary.where("n_findings > 0")) == [
        ("fine", "scan_words", False, 1, True),
        ("risky", "check_disclosure_controls", True, 1, False),
        ("risky", "scan_health_numbers", True, 1, False),
    ]
    assert collect_sorted_rows(result.reports.read("scan_health_numbers"), "value") == [
        (HEALTH_NUMBER,)
    ]
    assert result.reports.count_rows(["length_outliers", "cardinality_report"]) == {
        "length_outliers": 2,
        "cardinality_report": 2,
    }


def test_review_profile_rejects_schema_mismatch(spark, new_area):
    with pytest.raises(SchemaMismatch, match="weight"):
        review_profile(make_rare_value_profile(spark, "a").drop("weight"), new_area())


def test_store_requires_passing_review_of_current_contents(spark, new_area):
    store = ProfileStore(new_area())
    reports = new_area("reports")
    store.replace(make_rare_value_profile(spark, "a"))
    with pytest.raises(DisclosureRisk, match="not been reviewed"):
        Review(reports).require_clears(store)
    review_store(store, reports).require_clears(store)
    store.append(make_rare_value_profile(spark, HEALTH_NUMBER))
    with pytest.raises(DisclosureRisk, match="not been reviewed"):
        Review(reports).require_clears(store)
    with pytest.raises(DisclosureRisk, match="blocking"):
        review_store(store, reports).require_clears(store)
