"""Commands for individual tables and for store maintenance."""

from __future__ import annotations

import json
from dataclasses import replace

from tablemimic.cli.command import (
    DATASET_OPTIONS,
    MAX_RECORDS_OPTION,
    POLICY_OPTIONS,
    SEED_OPTION,
    SKIPPED,
    STORE_OPTION,
    SUCCESS,
    Arguments,
    Outcome,
    assignments,
    command,
    names,
    optional_option,
    required_option,
)
from tablemimic.errors import Refused
from tablemimic.functions.parsing import COMMON_DATE_FORMATS
from tablemimic.operators import compare
from tablemimic.operators.classify import (
    inspect_columns,
    inspect_sample,
    collect_value_types,
)
from tablemimic.operators.coverage import SAMPLED, profile_coverage
from tablemimic.operators.profile import profile_records
from tablemimic.plans import linked, maintenance
from tablemimic.plans.look_alike import generate_mock_rows, with_synthetic_keys
from tablemimic.sources.files import Location
from tablemimic.sources.small import create_small_df
from tablemimic.specs import Records, TableSpec

_MIGRATION_REPORT_SCHEMA = "table_name string, action string, leftovers array<string>"
_TABLE_OPTION = required_option("--table", "AREA/TABLE", "the table to read")
_TABLE_SPEC_OPTIONS = (
    _TABLE_OPTION,
    optional_option("--record-key", "the column that identifies a row"),
    optional_option(
        "--entity-key", "the foreign key of the person or thing that a row belongs to"
    ),
    names("--foreign-keys", "any further foreign keys"),
    optional_option(
        "--types",
        "declared value types",
        metavar="COLUMN=TYPE,...",
        type=assignments,
        default={},
    ),
    optional_option(
        "--infer-types",
        "infer undeclared types instead of taking them as categorical",
        action="store_true",
    ),
    names("--include", "profile only these columns"),
    names("--exclude", "never profile these columns"),
)


def _records(args: Arguments) -> Records:
    options = args.given
    tables, name = args.table(options.table)
    df = tables.read(name)
    spec = TableSpec(
        options.record_key,
        options.entity_key,
        options.foreign_keys,
        options.types,
        options.include,
        options.exclude,
    )
    untyped_columns = [
        column
        for column in df.columns
        if spec.is_profiled(column) and column not in options.types
    ]
    if options.infer_types and untyped_columns:
        inferred_types = collect_value_types(
            inspect_columns(df.select(*untyped_columns))
        )
        spec = replace(
            spec,
            value_types=inferred_types | options.types,
            date_formats=COMMON_DATE_FORMATS,
        )
    return Records(df, name, spec)


def _action_to_result(action: str) -> Outcome:
    return Outcome(SKIPPED if action == maintenance.SKIPPED else SUCCESS, action)


@command(
    _TABLE_OPTION,
    optional_option("--sample", "look at only this fraction of the rows", type=float),
)
def classify(args: Arguments) -> Outcome:
    """Infer a profile type for each column of a table."""
    df = args.read(args.given.table)
    fraction = args.given.sample
    return Outcome(
        report=inspect_sample(df, fraction) if fraction else inspect_columns(df)
    )


@command(*_TABLE_SPEC_OPTIONS, STORE_OPTION, *POLICY_OPTIONS)
def profile_table(args: Arguments) -> None:
    """Profile any table and write the result to a store, leaving other tables' profiles unchanged."""
    records = _records(args)
    args.store.put(records.name, profile_records(records, args.policy))


@command(
    *_TABLE_SPEC_OPTIONS,
    STORE_OPTION,
    required_option("--output", "AREA/TABLE", "where the look-alike goes"),
    optional_option(
        "--entities",
        "how many entities to draw; by default as many as the table has",
        type=int,
    ),
    *POLICY_OPTIONS,
    SEED_OPTION,
    MAX_RECORDS_OPTION,
)
def mock_table(args: Arguments) -> None:
    """Profile any table and write an anonymized mock table with the full source schema and synthetic keys."""
    options, records = args.given, _records(args)
    mock_df = generate_mock_rows(
        records,
        args.store,
        options.entities,
        args.policy,
        options.seed,
        options.max_records,
    )
    args.write(options.output, with_synthetic_keys(mock_df, records, options.seed))


@command(
    required_option(
        "--tables",
        "FILE",
        "a JSON list of tables: name, primary_key, parent, foreign_key and identifiers",
    ),
    optional_option(
        "--source",
        "where the real tables are; without it, the stored profile is used",
        metavar="AREA",
    ),
    STORE_OPTION,
    required_option("--target", "AREA", "where the look-alikes go"),
    optional_option(
        "--scale",
        "how many times the real number of rows to draw",
        type=float,
        default=1.0,
    ),
    *POLICY_OPTIONS,
    SEED_OPTION,
)
def mock_linked(args: Arguments) -> None:
    """Profile related tables and write mock tables whose synthetic keys preserve referential integrity."""
    options = args.given
    if options.source and str(args.tables(options.source)).rstrip("/") == str(
        args.tables(options.target)
    ).rstrip("/"):
        raise Refused(
            "the look-alikes would replace the real tables; choose another target"
        )
    tables = [
        linked.LinkedTable(**entry)
        for entry in json.loads(Location(args.spark, options.tables).read_text())
    ]
    if options.source:
        linked.profile_linked_tables(
            args.tables(options.source), tables, args.store, args.policy
        )
    linked.mock_linked_tables(
        args.store,
        tables,
        args.outlet(options.target),
        options.scale,
        args.policy,
        options.seed,
    )


@command(
    required_option("--first", "AREA/TABLE", "one table"),
    required_option("--second", "AREA/TABLE", "the other"),
    optional_option(
        "--tolerance", "allow this relative difference in float columns", type=float
    ),
    optional_option(
        "--subset",
        "only require that the first is contained in the second",
        action="store_true",
    ),
    optional_option(
        "--output", "where to store the differing rows", metavar="AREA/TABLE"
    ),
)
def diff(args: Arguments) -> Outcome:
    """Compare two tables, ignoring order and duplicates; fails if they differ."""
    options = args.given
    first_df = args.read(options.first)
    second_df = args.read(options.second)
    if options.subset:
        comparison = compare.diff_subset(first_df, second_df)
    elif options.tolerance is None:
        comparison = compare.diff_tables(first_df, second_df)
    else:
        comparison = compare.diff_tables_approx(first_df, second_df, options.tolerance)
    if options.output and not comparison.type_mismatch:
        args.write(options.output, comparison.differences)
        comparison = compare.Comparison(args.read(options.output))
    return Outcome.verdict(
        comparison.agrees(),
        comparison.type_mismatch or "the tables have differing rows",
    )


@command(
    STORE_OPTION,
    optional_option(
        "--replace", "empty a store that already exists", action="store_true"
    ),
)
def init_store(args: Arguments) -> Outcome:
    """Create a profile store, or migrate an existing one to the current schema."""
    return _action_to_result(
        maintenance.init_profile_store(args.store, args.given.replace)
    )


@command(STORE_OPTION)
def upgrade_store(args: Arguments) -> Outcome:
    """Migrate a profile store from the legacy nested schema, keeping a backup."""
    return _action_to_result(maintenance.upgrade_profile_store(args.store))


@command(
    STORE_OPTION,
    required_option("--profile", "AREA/TABLE", "the newly profiled tables"),
)
def merge_store(args: Arguments) -> None:
    """Upsert table profiles into a profile store."""
    args.store.merge(args.read(args.given.profile))


@command(STORE_OPTION)
def compact_store(args: Arguments) -> Outcome:
    """Compact the small files in a profile store."""
    store = args.store
    store.compact()
    return Outcome(
        message=f"no longer needed: {', '.join(store.area.prune(store.name)) or 'nothing'}"
    )


@command(*DATASET_OPTIONS, STORE_OPTION)
def coverage(args: Arguments) -> Outcome:
    """List the mock columns that a profile would leave fully or partially null."""
    report_df = profile_coverage(args.store.read(), args.dataset.mock_specs())
    return Outcome(
        report=report_df.where(
            (report_df.source == SAMPLED) | (report_df.lost_share > 0)
        )
    )


@command(
    *DATASET_OPTIONS, required_option("--area", "AREA", "where the mock tables are")
)
def migrate(args: Arguments) -> Outcome:
    """Rewrite mock tables with an outdated schema, and list the old versions that are no longer needed."""
    tables = args.tables(args.given.area)
    actions = maintenance.migrate_mock_tables(tables, args.dataset)
    status = SUCCESS if maintenance.MIGRATED in actions.values() else SKIPPED
    report_rows = [
        (name, action, tables.prune(name)) for name, action in actions.items()
    ]
    return Outcome(
        status,
        report=create_small_df(args.spark, report_rows, _MIGRATION_REPORT_SCHEMA),
    )
