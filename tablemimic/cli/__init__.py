"""Command-line interface. Run with ``python -m tablemimic <command> ...`` or through ``spark-submit``.

Every command prints one JSON object with its ``status`` (success, skipped or failed) and a ``message``. If it
produces a report, the output includes the row count (``report_lines``) and the first rows; ``--report-table`` writes
the full report. The exit code is 1 on failure so that a scheduler can detect it.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablemimic.cli import stages, streams, tools
from tablemimic.cli.command import FAILED, Arguments, Command, Outcome
from tablemimic.errors import Refused
from tablemimic.session import build_session
from tablemimic.sources.scratch import clear_scratch, materialize

log = logging.getLogger(__name__)

MAX_PRINTED_LINES = 500

COMMANDS = [
    item
    for module in (stages, tools, streams)
    for item in vars(module).values()
    if isinstance(item, Command)
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablemimic", description="Make anonymous look-alikes of sensitive tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(command=command)
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.add_argument(
            "--report-table",
            metavar="AREA/TABLE",
            help="where to store the whole report",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A caller-provided session and its scratch space are not cleaned up."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablemimic").setLevel(logging.INFO)
    session = spark or build_session()
    row_count, preview_rows = 0, []
    try:
        context = Arguments(session, args)
        result = args.command.run(context) or Outcome()
        if result.report is not None:
            report_df = materialize(result.report, "report")
            if args.report_table:
                context.write(args.report_table, report_df)
            row_count = report_df.count()
            preview_rows = [
                row.asDict()
                for row in report_df.orderBy(*report_df.columns).take(MAX_PRINTED_LINES)
            ]
    except Refused as abort_error:
        result = Outcome(FAILED, str(abort_error))
    except Exception as error:
        log.exception("%s failed", args.command.name)
        result = Outcome(
            FAILED, f"{type(error).__name__}: {str(error).strip().partition('\n')[0]}"
        )
    finally:
        if spark is None:
            clear_scratch(session)
    summary = {
        "command": args.command.name,
        "status": result.status,
        "message": result.message,
    }
    print(
        json.dumps(
            summary | {"report_lines": row_count, "report": preview_rows}, default=str
        )
    )
    return int(result.status == FAILED)
