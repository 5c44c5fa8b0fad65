"""Disclosure review queries for the draft profile: the full review and each individual check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemimic.operators import coverage, disclosure
from tablemimic.operators import review as checks
from tablemimic.operators.reshape import union_all
from tablemimic.plans import profiling, review
from tablemimic.queries.inputs import Inputs
from tablemimic.sources.area import Area
from tablemimic.sources.profile_store import ProfileStore

# Matches six or more consecutive digits, or the domain part of an email address.
SUSPICIOUS_NOTE = "[0-9]{6,}|@[a-z]+"


def _read_draft_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("draft_profile")


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all review checks, write their reports, and return a summary of which tables passed."""
    return review.review_profile(
        _read_draft_profile(spark, data_dir), Area.scratch(spark, "review")
    ).summary


def check_disclosure_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose weight is under 5 or not a multiple of 5."""
    return checks.check_disclosure_controls(_read_draft_profile(spark, data_dir))


def check_banned_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifier fields that should not have been profiled."""
    return checks.check_banned_fields(_read_draft_profile(spark, data_dir))


def check_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiled key values and malformed relationship rows."""
    return checks.check_key_fields(_read_draft_profile(spark, data_dir))


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fields by records per distinct value to highlight likely identifiers."""
    return checks.cardinality_report(_read_draft_profile(spark, data_dir))


def rare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare values that are long enough to identify an individual."""
    return checks.find_rare_values(_read_draft_profile(spark, data_dir))


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rare value by how far its length is from the median for its field's rare values."""
    return checks.length_outliers(_read_draft_profile(spark, data_dir))


def scan_health_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare values that are valid health numbers."""
    return checks.scan_health_numbers(_read_draft_profile(spark, data_dir))


def scan_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare values that look like email addresses, postcodes or phone numbers."""
    return checks.scan_contact_details(_read_draft_profile(spark, data_dir))


def scan_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare alphabetic values, which might be names."""
    return checks.scan_words(_read_draft_profile(spark, data_dir))


def scan_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare values with internal whitespace, which might be free text."""
    return checks.scan_whitespace(_read_draft_profile(spark, data_dir))


def exposed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile of all three families and find percentile values that occur in fewer than five records."""
    inputs = Inputs(spark, data_dir)
    store = ProfileStore.scratch(spark, "draft")
    profiling.profile_dataset(inputs, store, inputs.dataset)
    return union_all(
        disclosure.exposed_percentiles(records, store.read())
        for records in inputs.all_records()
    )


def exposed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in all three families that are published despite belonging to fewer than five patients."""
    disclosive_df = union_all(
        map(disclosure.exposed_values, Inputs(spark, data_dir).all_records())
    )
    return disclosive_df.withColumnRenamed("n_entities", "n_patients")


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each mock column would be populated if the draft profile were released unchanged."""
    return coverage.profile_coverage(
        _read_draft_profile(spark, data_dir),
        Inputs(spark, data_dir).dataset.mock_specs(),
    )


def filter_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointment notes that contain a long number or part of an email address."""
    notes_df = (
        Inputs(spark, data_dir).read("outpatient_extract").select("attendkey", "notes")
    )
    return checks.filter_matches(notes_df, "notes", SUSPICIOUS_NOTE)
