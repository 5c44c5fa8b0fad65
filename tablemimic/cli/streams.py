"""Structured Streaming commands that process incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tablemimic.cli.command import (
    DATASET_OPTIONS,
    MAX_RECORDS_OPTION,
    POLICY_OPTIONS,
    RULE_OPTIONS,
    SEED_OPTION,
    STORE_OPTION,
    Arguments,
    command,
    names,
    optional_option,
    required_option,
)
from tablemimic.schema import PROFILE_SCHEMA
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.specs import Records
from tablemimic.streaming import profiles, screening
from tablemimic.streaming.requests import REQUEST_SCHEMA, serve_requests
from tablemimic.streaming.runner import StreamConfig, read_file_stream, await_queries

_STREAM_OPTIONS = (
    required_option("--inbox", "FOLDER", "where the files arrive"),
    required_option(
        "--checkpoint", "FOLDER", "this job's progress; as sensitive as its input"
    ),
    optional_option(
        "--every",
        "keep running at this interval, such as '5 minutes', instead of stopping when caught up",
    ),
    optional_option("--files-per-batch", "the most files to take at once", type=int),
)
_FAMILY_OPTION = required_option("--family", "NAME", "the family whose records arrive")
_OUTPUT_OPTION = required_option(
    "--output", "AREA/TABLE", "where good rows go; the others go to TABLE_quarantine"
)


def _read_input_stream(args: Arguments, schema: StructType | str) -> DataFrame:
    reader_options = (
        {"maxFilesPerTrigger": str(args.given.files_per_batch)}
        if args.given.files_per_batch
        else {}
    )
    return read_file_stream(args.spark, args.given.inbox, schema, **reader_options)


def _read_record_stream(args: Arguments) -> Records:
    family = args.given.family
    return args.dataset.records(
        family, _read_input_stream(args, args.dataset.layout(family))
    )


def _open_profile_store(args: Arguments) -> ProfileStore:
    return ProfileStore(*args.area_table(args.given.store))


def _build_schedule(args: Arguments) -> StreamConfig:
    return StreamConfig(args.given.checkpoint, args.given.every)


@command(
    *DATASET_OPTIONS, _FAMILY_OPTION, *_STREAM_OPTIONS, STORE_OPTION, *POLICY_OPTIONS
)
def stream_counts(args: Arguments) -> None:
    """Update the value counts in a profile store from a stream of records."""
    await_queries(
        profiles.stream_value_counts(
            _read_record_stream(args),
            _open_profile_store(args),
            _build_schedule(args),
            args.policy,
        )
    )


@command(*DATASET_OPTIONS, _FAMILY_OPTION, *_STREAM_OPTIONS, STORE_OPTION)
def stream_relationships(args: Arguments) -> None:
    """Update the stored records-per-patient histogram from a stream of records."""
    await_queries(
        profiles.stream_relationships(
            _read_record_stream(args), _open_profile_store(args), _build_schedule(args)
        )
    )


@command(*_STREAM_OPTIONS, _OUTPUT_OPTION, *RULE_OPTIONS)
def stream_review(args: Arguments) -> None:
    """Validate incoming profile rows, and quarantine those that violate a blocking rule."""
    profile_df = _read_input_stream(args, PROFILE_SCHEMA)
    output = args.area_table(args.given.output)
    await_queries(
        screening.screen_profile_rows(
            profile_df, *output, _build_schedule(args), args.rules
        )
    )


@command(*DATASET_OPTIONS, _FAMILY_OPTION, *_STREAM_OPTIONS, _OUTPUT_OPTION)
def stream_conform(args: Arguments) -> None:
    """Cast incoming all-string records to the family's schema, and quarantine those that would lose a value."""
    schema = args.dataset.layout(args.given.family)
    output = args.area_table(args.given.output)
    raw_df = _read_input_stream(
        args, StructType([StructField(name, StringType()) for name in schema.names])
    )
    await_queries(
        screening.cast_text_records(raw_df, schema, *output, _build_schedule(args))
    )


@command(
    *DATASET_OPTIONS,
    *_STREAM_OPTIONS,
    STORE_OPTION,
    required_option("--target", "AREA", "where the mock tables grow"),
    names("--families", "serve only these families"),
    SEED_OPTION,
    MAX_RECORDS_OPTION,
)
def stream_requests(args: Arguments) -> None:
    """Generate mock patients from a stream of requests."""
    options = args.given
    requests_df = _read_input_stream(args, REQUEST_SCHEMA)
    target = args.area(options.target)
    generation_args = (options.families, options.seed, options.max_records)
    await_queries(
        serve_requests(
            requests_df,
            args.store,
            target,
            args.dataset,
            _build_schedule(args),
            *generation_args,
        )
    )
