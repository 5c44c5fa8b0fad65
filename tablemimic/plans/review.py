"""Stage 2: run the disclosure checks on a draft profile ahead of manual sign-off."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemimic.errors import DisclosureRisk
from tablemimic.functions.sql import as_agg_columns, array_of, literal
from tablemimic.operators.reshape import union_all
from tablemimic.operators.review import (
    CHECKLIST,
    ReviewRules,
    cardinality_report,
    length_outliers,
)
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.sources.profile_store import ProfileStore, validate_profile_schema
from tablemimic.sources.tables import Tables

SUMMARY_TABLE = "review_summary"


@dataclass(frozen=True)
class Review:
    """The result of a completed review.

    ``reports`` holds a findings table named after each check, the length outlier and cardinality reports, and the
    summary.
    """

    reports: Tables

    @property
    def summary(self) -> DataFrame:
        """One row per table and check, with the number of findings and whether the table can be signed off."""
        return self.reports.read(SUMMARY_TABLE)

    def passed(self) -> bool:
        return self.summary.where("NOT table_passed").isEmpty()

    def require_clears(self, store: ProfileStore) -> None:
        """Raise unless this review passed and matches the store's current fingerprint."""
        if self.reports.made_from(SUMMARY_TABLE) != store.fingerprint():
            raise DisclosureRisk(
                f"the store {store.name} has not been reviewed in its present state"
            )
        if not self.passed():
            raise DisclosureRisk(
                f"the profile has blocking findings; see {self.reports}"
            )


def review_profile(
    profile_df: DataFrame,
    reports: Tables,
    rules: ReviewRules = ReviewRules(),
    fingerprint: str = "",
) -> Review:
    """Run every check on the full profile, even if some report findings. The findings are as sensitive as the draft."""
    profile_df = validate_profile_schema(profile_df)
    report_fns = {
        fn.__name__: fn
        for fn in (length_outliers, cardinality_report, *(c.find for c in CHECKLIST))
    }
    run_in_parallel(
        profile_df.sparkSession,
        report_fns,
        lambda name: reports.replace(name, report_fns[name](profile_df, rules)),
    )
    reports.replace(
        SUMMARY_TABLE, _build_summary(profile_df, reports), made_from=fingerprint
    )
    return Review(reports)


def review_store(
    store: ProfileStore, reports: Tables, rules: ReviewRules = ReviewRules()
) -> Review:
    """Review a stored profile and record its fingerprint, so that the result cannot be reused for a later draft."""
    fingerprint = store.fingerprint()
    return review_profile(store.read(), reports, rules, fingerprint)


def _build_summary(profile_df: DataFrame, reports: Tables) -> DataFrame:
    findings_dfs = (
        reports.read(check.name).selectExpr(
            "table_name", f"{literal(check.name)} AS name"
        )
        for check in CHECKLIST
    )
    # Include the profile rows in the union so that tables with no findings also appear in the summary.
    tagged_df = union_all(
        [profile_df.selectExpr("table_name", "'' AS name"), *findings_dfs]
    )
    count_columns = as_agg_columns(
        **{check.name: f"count_if(name = {literal(check.name)})" for check in CHECKLIST}
    )
    check_structs = array_of(
        f"struct({literal(check.name)} AS check_name, {literal(check.blocking)} AS blocking, {check.name} AS n_findings)"
        for check in CHECKLIST
    )
    passed_expr = " AND ".join(
        f"{check.name} = 0" for check in CHECKLIST if check.blocking
    )
    counts_df = tagged_df.groupBy("table_name").agg(*count_columns)
    return counts_df.selectExpr(
        "table_name", f"inline({check_structs})", f"{passed_expr} AS table_passed"
    )
