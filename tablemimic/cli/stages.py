"""Commands for the pipeline stages, from ingesting source records to publishing mock tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablemimic.cli.command import (
    DATASET_OPTIONS,
    FAILED,
    MAX_RECORDS_OPTION,
    POLICY_OPTIONS,
    RULE_OPTIONS,
    SEED_OPTION,
    STORE_OPTION,
    Arguments,
    Outcome,
    command,
    names,
    optional_option,
    required_option,
)
from tablemimic.errors import Refused
from tablemimic.operators.disclosure import exposed_percentiles, exposed_values
from tablemimic.operators.reshape import union_all
from tablemimic.operators.summaries import REPEATABLE_SUMMARIES, STANDARD_SUMMARIES
from tablemimic.plans import deployment, generation, publishing
from tablemimic.plans.end_to_end import STAGES, FamilyPipeline
from tablemimic.plans.ingest import audit_yearly_tables, store_yearly_tables
from tablemimic.plans.profiling import find_records, profile_dataset
from tablemimic.plans.release import ReleaseForm, release_profile
from tablemimic.plans.review import Review, review_store
from tablemimic.schema import CONTINUOUS, VALUE_COLUMN_BY_TYPE
from tablemimic.sources.profile_store import ProfileStore

_SIGN_OFF_FIELDS = {
    "safety_dt": "the time now in UTC, typed by hand as 'yyyy-MM-dd HH:mm'",
    "reviewer_name": "who went through the checklist",
    "reviewer_email": "their email address",
    "reviewed_date": "when, as yyyy-MM-dd",
    "approver_name": "who signed the profile off",
    "approver_email": "their email address",
    "approved_date": "when, as yyyy-MM-dd",
}
_SOURCE_OPTION = required_option("--source", "AREA", "where the real records are")
_FAMILIES_OPTION = names("--families", "only these families")


def _to_flag(field: str) -> str:
    return "--" + field.replace("_", "-")


def _build_request(args: Arguments, source: str, target: str, table: str) -> DataFrame:
    sign_off = {field: getattr(args.given, field) for field in _SIGN_OFF_FIELDS}
    form = ReleaseForm(
        source_database_name=source,
        target_database_name=target,
        table_name=table,
        **sign_off,
    )
    return form.as_request(args.spark)


@command(
    *DATASET_OPTIONS,
    _SOURCE_OPTION,
    required_option("--target", "AREA", "where the yearly tables go"),
)
def ingest(args: Arguments) -> Outcome:
    """Split source data into yearly tables, and report missing tables and key violations."""
    target = args.area(args.given.target)
    store_yearly_tables(args.tables(args.given.source), target, args.dataset)
    return Outcome(report=audit_yearly_tables(target, args.dataset))


@command(
    *DATASET_OPTIONS,
    _SOURCE_OPTION,
    STORE_OPTION,
    _FAMILIES_OPTION,
    *POLICY_OPTIONS,
    optional_option(
        "--exact-percentiles",
        "spend a second pass on repeatable percentiles",
        action="store_true",
    ),
)
def profile(args: Arguments) -> None:
    """Profile every yearly table and overwrite the profile store."""
    summaries = (
        REPEATABLE_SUMMARIES if args.given.exact_percentiles else STANDARD_SUMMARIES
    )
    source = args.tables(args.given.source)
    profile_dataset(
        source, args.store, args.dataset, args.given.families, args.policy, summaries
    )


@command(
    STORE_OPTION,
    required_option(
        "--reports", "AREA", "where the findings go; as sensitive as the draft"
    ),
    *RULE_OPTIONS,
)
def review(args: Arguments) -> Outcome:
    """Run the disclosure checks on a draft profile; fails on any blocking finding."""
    result = review_store(args.store, args.tables(args.given.reports), args.rules)
    return Outcome.verdict(
        result.passed(), "the profile has blocking findings", result.summary
    )


@command(
    *DATASET_OPTIONS,
    _SOURCE_OPTION,
    STORE_OPTION,
    required_option("--reports", "AREA", "for the findings, which are real values"),
    *POLICY_OPTIONS,
)
def exposure(args: Arguments) -> Outcome:
    """Report values that a draft profile would disclose even though few records or patients have them."""
    source = args.tables(args.given.source)
    reports = args.tables(args.given.reports)
    profile_df = args.store.read()
    record_sets = [
        records
        for family in args.dataset.families
        for records in find_records(source, args.dataset, family.name)
    ]
    findings = {
        "exposed_percentiles": [
            exposed_percentiles(r, profile_df, args.policy)
            for r in record_sets
            if r.fields(CONTINUOUS)
        ],
        "exposed_values": [
            exposed_values(r, args.policy)
            for r in record_sets
            if r.fields(*VALUE_COLUMN_BY_TYPE)
        ],
    }
    report_names = [name for name, dfs in findings.items() if dfs]
    for name in report_names:
        reports.replace(name, union_all(findings[name]))
    return Outcome(
        message=", ".join(
            f"{n_rows} {name}"
            for name, n_rows in reports.count_rows(report_names).items()
        )
    )


@command(
    STORE_OPTION,
    required_option(
        "--target", "AREA", "the open area, whose store of the same name must exist"
    ),
    required_option("--audit", "AREA", "where the audit log is kept"),
    required_option(
        "--reports",
        "AREA",
        "where a passed review of the store, as it is now, has left its findings",
    ),
    *(
        required_option(_to_flag(field), "TEXT", help_text)
        for field, help_text in _SIGN_OFF_FIELDS.items()
    ),
)
def release(args: Arguments) -> None:
    """Copy an approved profile to the open store, and record the approval in the audit log."""
    source, options = args.store, args.given
    request_df = _build_request(args, str(source.area), options.target, source.name)
    target = ProfileStore(args.tables(options.target), source.name)
    release_profile(
        request_df,
        source,
        target,
        args.tables(options.audit),
        Review(args.tables(options.reports)),
    )


@command(
    *DATASET_OPTIONS,
    STORE_OPTION,
    required_option("--target", "AREA", "where the mock tables go"),
    _FAMILIES_OPTION,
    optional_option(
        "--patients", "this many patients for every table of the profile", type=int
    ),
    optional_option(
        "--requests",
        "or a table of orders, with table_name and n_patients",
        metavar="AREA/TABLE",
    ),
    SEED_OPTION,
    MAX_RECORDS_OPTION,
    optional_option(
        "--afresh",
        "also rewrite tables that are already complete for these inputs",
        action="store_true",
    ),
)
def generate(args: Arguments) -> Outcome:
    """Generate mock tables from a released profile."""
    options = args.given
    target = args.tables(args.given.target)
    resume = not args.given.afresh
    if (options.patients is None) == (options.requests is None):
        raise Refused("give either --patients or --requests")
    if options.requests:
        requests_df = args.read(options.requests)
    else:
        requests_df = (
            args.store.read()
            .selectExpr("table_name", f"{options.patients} AS n_patients")
            .distinct()
        )
    patient_counts = generation.sum_requested_patients(
        generation.filter_by_families(requests_df, args.dataset, options.families)
    )
    generation.generate_tables(
        patient_counts,
        args.store,
        target,
        args.dataset,
        options.seed,
        resume,
        options.max_records,
    )
    return Outcome(
        report=generation.build_generation_report(
            patient_counts, args.store, target, args.dataset
        )
    )


@command(
    *DATASET_OPTIONS,
    required_option("--source", "AREA", "where the mock tables are"),
    required_option("--users", "AREA", "the users' area"),
    names("--include", "only these tables"),
    names("--exclude", "never these tables"),
)
def publish(args: Arguments) -> Outcome:
    """Copy mock tables to the user-facing area."""
    options = args.given
    table_filter = publishing.TableFilter(
        args.dataset.mock_table_pattern, options.include, options.exclude
    )
    return Outcome(
        report=publishing.publish_tables(
            args.tables(options.source), args.outlet(options.users), table_filter
        )
    )


@command(
    *DATASET_OPTIONS,
    required_option("--area", "AREA", "where the mock tables are"),
    optional_option(
        "--store",
        "also check that their values follow this profile",
        metavar="AREA/TABLE",
    ),
    MAX_RECORDS_OPTION,
)
def check(args: Arguments) -> Outcome:
    """Validate the size and schema of every mock table, then the identifiers and derived columns of every row."""
    options = args.given
    tables = args.tables(args.given.area)
    table_checks = publishing.check_tables(tables, args.dataset)
    if not table_checks.passed:
        return Outcome(
            FAILED, "a mock table has failed, or there is none", table_checks.report
        )
    mock_tables = publishing.read_mock_tables(tables, args.dataset)
    if not (row_checks := publishing.check_rows(mock_tables, args.dataset)).passed:
        return Outcome(
            FAILED, "some rows break a rule", row_checks.report.where("NOT passed")
        )
    if options.store:
        profile_checks = publishing.check_against_profile(
            mock_tables, args.store, args.dataset, options.max_records
        )
        if not profile_checks.passed:
            return Outcome(
                FAILED,
                "some fields do not follow the profile",
                profile_checks.report.where("NOT passed"),
            )
    return Outcome(report=table_checks.report)


@command(
    *DATASET_OPTIONS,
    required_option("--family", "NAME", "the family to process"),
    _SOURCE_OPTION,
    required_option(
        "--secure", "AREA", "for the draft profile, its review and the audit log"
    ),
    required_option("--open", "AREA", "for the released profile and the mock tables"),
    required_option("--users", "AREA", "the users' area"),
    optional_option(
        "--first", "the stage to start with", choices=STAGES, default=STAGES[0]
    ),
    optional_option(
        "--last", "the stage to end with", choices=STAGES, default=STAGES[-1]
    ),
    *POLICY_OPTIONS,
    SEED_OPTION,
    MAX_RECORDS_OPTION,
    *(
        optional_option(_to_flag(field), help_text, metavar="TEXT")
        for field, help_text in _SIGN_OFF_FIELDS.items()
    ),
)
def run(args: Arguments) -> Outcome:
    """Run some or all stages for one table family. The release stage requires the sign-off options."""
    options = args.given
    areas = (
        *map(args.tables, (options.source, options.secure, options.open)),
        args.outlet(options.users),
    )
    pipeline = FamilyPipeline(
        args.dataset,
        options.family,
        *areas,
        args.policy,
        options.seed,
        options.max_records,
    )
    request_df = _build_request(
        args, options.secure, options.open, pipeline.released.name
    )
    passed = pipeline.run(request_df, options.first, options.last)
    report_df = (
        pipeline.report()
        if (options.first, options.last) == (STAGES[0], STAGES[-1])
        else None
    )
    return Outcome.verdict(
        passed, "the review or the final check did not pass", report_df
    )


@command(
    *DATASET_OPTIONS,
    required_option("--secure", "AREA", "holds the signed-off table 'profile'"),
    required_option(
        "--open", "AREA", "holds the released table 'profile' and the mock tables"
    ),
    required_option("--admin", "AREA", "for the audit log"),
    required_option("--users", "AREA", "the users' area"),
    optional_option("--requests", "the release forms", metavar="AREA/TABLE"),
    names("--stages", f"only some of: {', '.join(deployment.STAGES)}"),
    *POLICY_OPTIONS,
)
def deploy(args: Arguments) -> Outcome:
    """Upgrade the open profile store, release the profile to it, then migrate and publish the mock tables."""
    options = args.given
    areas = (
        *map(args.tables, (options.secure, options.open, options.admin)),
        args.outlet(options.users),
    )
    rollout = deployment.Deployment(args.dataset, *areas, args.policy)
    rollout.run(
        args.read(options.requests) if options.requests else None,
        options.stages or deployment.STAGES,
    )
    return Outcome(report=rollout.inventory())
