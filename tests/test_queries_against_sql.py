"""Check that each query with an exact result matches an independent DuckDB SQL reference in schema and rows."""

import pytest

from tablemimic.queries import (
    classification,
    classification_sql,
    comparison,
    comparison_sql,
    derivations,
    derivations_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    reshaping,
    reshaping_sql,
    review,
    review_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
)
from tablemimic.sources.profile_store import ProfileStore
from tests.support import assert_matches_sql, assert_rows_equal, duck, get_executed_plan

EXPECTED = {
    profiling.ingest_yearly_tables: profiling_sql.YEARLY_TABLE_AUDIT,
    profiling.profile_categorical: profiling_sql.CATEGORY_WEIGHTS,
    profiling.profile_discrete: profiling_sql.DISCRETE_WEIGHTS,
    profiling.profile_dates: profiling_sql.DATE_WEIGHTS,
    profiling.profile_percentiles_exact: profiling_sql.LINE_ITEM_PERCENTILES,
    profiling.profile_patient_categories: profiling_sql.PATIENT_CATEGORY_DISTRIBUTIONS,
    profiling.profile_patient_birth_months: profiling_sql.PATIENT_BIRTH_MONTHS,
    profiling.profile_relationships: profiling_sql.RECORDS_PER_PATIENT,
    profiling.profile_custom_summary: profiling_sql.PATIENTS_PER_MONTH,
    profiling.profile_long_cells: profiling_sql.ADMITTED_FIELD_PROFILE,
    profiling.compare_disclosure_policies: profiling_sql.POLICY_COSTS,
    profiling.coarsen_rare_codes: profiling_sql.COARSENED_CODES,
    classification.detect_date_columns: classification_sql.DATE_COLUMNS,
    classification.detect_text_columns: classification_sql.TEXT_COLUMNS,
    classification.classify_columns: classification_sql.COLUMN_TYPES,
    classification.classify_and_profile: classification_sql.INFERRED_PROFILE,
    reshaping.conform_extract: reshaping_sql.CONFORMED_EXTRACT,
    reshaping.records_to_long: reshaping_sql.ADMITTED_CELLS,
    reshaping.melt_columns: reshaping_sql.MELTED_EPISODES,
    reshaping.pivot_fields: reshaping_sql.DIAGNOSIS_WEIGHTS_BY_SLOT,
    reshaping.lookup_parent_fields: reshaping_sql.LINE_ITEMS_WITH_PARENTS,
    sampling.weight_bins: sampling_sql.WEIGHT_BINS,
    sampling.entity_spine: sampling_sql.NUMBERED_PATIENTS,
    derivations.derive_ages: derivations_sql.AGES_AT_ADMISSION,
    derivations.order_episode_dates: derivations_sql.ORDERED_EPISODE_DATES,
    derivations.carry_patient_values: derivations_sql.FIRST_PATIENT_VALUES,
    derivations.derive_columns_in_order: derivations_sql.WAITING_TIMES,
    derivations.postprocess_admitted: derivations_sql.FINALIZED_EPISODES,
    derivations.postprocess_outpatient: derivations_sql.FINALIZED_APPOINTMENTS,
    derivations.postprocess_emergency: derivations_sql.FINALIZED_VISITS,
    review.review_profile: review_sql.REVIEW_SUMMARY,
    review.check_disclosure_controls: review_sql.DISCLOSURE_CONTROL_VIOLATIONS,
    review.check_banned_fields: review_sql.BANNED_FIELDS,
    review.check_key_fields: review_sql.KEY_FINDINGS,
    review.cardinality_report: review_sql.FIELD_CARDINALITIES,
    review.rare_values: review_sql.RARE_VALUES,
    review.length_outliers: review_sql.LENGTH_OUTLIERS,
    review.scan_health_numbers: review_sql.HEALTH_NUMBERS,
    review.scan_contact_details: review_sql.CONTACT_DETAILS,
    review.scan_words: review_sql.RARE_WORDS,
    review.scan_whitespace: review_sql.INNER_WHITE_SPACE,
    review.exposed_values: review_sql.EXPOSED_VALUES,
    review.profile_coverage: review_sql.PROFILE_COVERAGE,
    review.filter_pattern_matches: review_sql.SUSPICIOUS_NOTES,
    comparison.diff_tables: comparison_sql.UNSHARED_PROFILE_ROWS,
    comparison.diff_subset: comparison_sql.UNREVIEWED_VALUES,
    comparison.diff_tables_approx: comparison_sql.PROFILE_ROWS_BEYOND_TOLERANCE,
    comparison.diff_columns: comparison_sql.DIFFERING_WAITS,
    comparison.diff_columns_approx: comparison_sql.DIFFERING_STAYS,
    comparison.profile_drift: comparison_sql.PROFILE_DRIFT,
    quality.check_mock_rules: derivations_sql.MOCK_RULE_VIOLATIONS,
    quality.mock_fidelity: quality_sql.MOCK_FIDELITY,
    quality.mock_leak_check: quality_sql.MOCK_LEAKS,
    quality.field_association: quality_sql.FIELD_ASSOCIATION,
    streams.stream_profile_counts: streams_sql.APPOINTMENT_VALUE_WEIGHTS,
    streams.stream_profile_relationships: streams_sql.APPOINTMENTS_PER_PATIENT,
    streams.stream_review_findings: streams_sql.SCREENING_OUTCOMES,
    streams.stream_conform_extract: streams_sql.TYPED_APPOINTMENTS,
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_slow_operators(spark, dirty_dir, query):
    result = query(spark, dirty_dir)
    plan = get_executed_plan(result)
    assert not [
        op
        for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if op in plan
    ]
    assert_matches_sql(result, dirty_dir, EXPECTED[query])


def test_all_disclosive_percentiles_in_stored_profile_are_reported(
    spark, dirty_dir, new_area, monkeypatch
):
    store = ProfileStore(new_area())
    monkeypatch.setattr(ProfileStore, "scratch", lambda *_: store)
    disclosive_rows = review.exposed_percentiles(spark, dirty_dir).collect()
    stored_percentiles = set(
        store.read()
        .selectExpr("table_name", "field_name", "explode(value_numeric_array)")
        .collect()
    )
    rare_values = duck(dirty_dir).sql(review_sql.RARE_CONTINUOUS_VALUES).fetchall()
    assert_rows_equal(
        disclosive_rows, [row for row in rare_values if row[:3] in stored_percentiles]
    )
    assert {row.table_name.partition("_")[0] for row in disclosive_rows} == {
        "admitted",
        "outpatient",
        "emergency",
    }
