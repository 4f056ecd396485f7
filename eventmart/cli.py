"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Results go to standard output and log messages to standard error. A failed job exits with status 1.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart import commands
from eventmart.catalog import QUERIES
from eventmart.logs import configure_logging
from eventmart.session import start_session
from eventmart.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_FOLDER_OPTIONS = {
    "warehouse": "root folder of the warehouse",
    "landing": "folder where senders drop their files",
    "processed": "folder that staged files are moved to",
    "feed": "Parquet folder of raw lines: record_id, file_name, arrived_at, payload",
    "data": "a warehouse, or a folder with one <table>.parquet per table",
    "folder": "folder of the JSON files under review",
}


def main(argv: list[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    configure_logging(options.log_dir)
    spark = start_session(options.master, dict(options.conf))
    try:
        run(spark, options)
    except Exception:
        log.exception("The command '%s' failed", options.command_name)
        return 1
    finally:
        spark.stop()
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command in the given Spark session, and print or write its result."""
    with scratch_scope(spark):
        result = options.command(spark, options)
        if not isinstance(result, DataFrame):
            if result is not None:
                print(json.dumps(result, default=str))
        elif options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="eventmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting as NAME=VALUE",
    )
    parser.add_argument(
        "--log-dir", help="local folder for rotating debug and error logs"
    )
    subparsers = parser.add_subparsers(
        dest="command_name", required=True, metavar="COMMAND"
    )

    def add_subcommand(
        name: str, command: Callable, *folder_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in folder_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_OPTIONS[option]
            )
        return subparser

    for add_commands in (
        _add_load_commands,
        _add_stream_commands,
        _add_maintenance_commands,
        _add_report_commands,
    ):
        add_commands(add_subcommand)
    return parser


def _add_load_commands(add: Callable[..., ArgumentParser]) -> None:
    daily_parser = add("daily", commands.run_daily, "warehouse", "landing", "processed")
    daily_parser.add_argument(
        "--retries", type=int, default=1, help="further tries of a failed task"
    )

    extract_parser = add(
        "extract", commands.run_extract, "warehouse", "landing", "processed"
    )
    extract_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse files with any record of an unexpected shape",
    )
    lines_parser = add(
        "extract-lines", commands.run_line_extract, "warehouse", "landing", "processed"
    )
    for parser in (daily_parser, extract_parser, lines_parser):
        _add_extract_options(parser)

    mode_group = add(
        "load-marts", commands.load_marts, "warehouse"
    ).add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="hold back each whole day that has an over-long value",
    )
    mode_group.add_argument(
        "--distinct", action="store_true", help="make each event a fact only once"
    )
    mode_group.add_argument(
        "--fail-on-null-keys",
        action="store_true",
        help="fail, not warn, if a fact has a null key",
    )

    backfill_parser = add("backfill", commands.backfill_star, "warehouse", "feed")
    backfill_parser.add_argument(
        "--by-day",
        action="store_true",
        help="commit each arrival day alone; can be resumed",
    )
    add("adopt", commands.adopt_tables, "warehouse", "data")

    publish_parser = add("publish", commands.publish, "warehouse")
    credential_vars = " and ".join(commands.CREDENTIAL_ENV_VARS.values())
    publish_parser.add_argument(
        "--url",
        required=True,
        help=f"JDBC URL; the login is read from {credential_vars}",
    )
    publish_parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="tasks that write to one table at once",
    )


def _add_stream_commands(add: Callable[..., ArgumentParser]) -> None:
    files_parser = add("stream-files", commands.stream_files, "warehouse", "landing")
    files_parser.add_argument("--processed", help=_FOLDER_OPTIONS["processed"])
    _add_extract_options(files_parser)
    feed_parser = add("stream-feed", commands.stream_feed, "warehouse", "feed")
    feed_parser.add_argument("--into", choices=commands.FEED_TARGETS, default="marts")
    feed_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="the feed folder holds line-delimited JSON files",
    )
    for parser in (files_parser, feed_parser):
        parser.add_argument(
            "--every",
            help="keep running at this interval, such as '5 minutes'; else stop when done",
        )


def _add_maintenance_commands(add: Callable[..., ArgumentParser]) -> None:
    export_parser = add(
        "export-rejects", commands.export_rejects, "warehouse", "folder"
    )
    export_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="leave out what was rejected before this UTC time",
    )
    replay_parser = add(
        "replay-rejects", commands.replay_rejects, "warehouse", "folder"
    )
    replay_parser.add_argument(
        "--error-files",
        action="store_true",
        help="the folder holds JSON arrays of records",
    )
    _add_time_format_option(
        add("recover-timestamps", commands.recover_timestamps, "warehouse")
    )
    purge_parser = add("purge-staging", commands.purge_staging, "warehouse")
    purge_parser.add_argument(
        "--days",
        type=int,
        default=30,
        help="keep what was staged this long before the latest load",
    )
    erase_parser = add("erase-users", commands.erase_users, "warehouse")
    erase_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="keep users with an event since",
    )
    add("merge-locations", commands.merge_locations, "warehouse")
    add("remove-duplicates", commands.remove_duplicates, "warehouse")
    add("compact", commands.compact, "warehouse")


def _add_report_commands(add: Callable[..., ArgumentParser]) -> None:
    check_parser = add("check", commands.check_constraints, "warehouse")
    check_parser.add_argument(
        "--fail",
        action="store_true",
        help="exit with status 1 if a constraint is broken",
    )
    history_parser = add("history", commands.show_history, "warehouse")
    query_parser = add("query", commands.run_query, "data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="for a forecast: learn from the facts before",
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {_get_docstring_summary(function)}"
        for name, function in QUERIES.items()
    )
    sql_parser = add("sql", commands.run_sql, "warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--version", type=int, help="read the state after this commit, not the latest"
    )
    for parser in (check_parser, history_parser, query_parser, sql_parser):
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--show", type=int, default=30, help="rows to print if there is no --output"
        )


def _add_extract_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--errors", help="folder in which to leave the incomplete records for review"
    )
    _add_time_format_option(parser)


def _add_time_format_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time-form",
        action="append",
        default=[],
        help="a further timestamp form, like %%Y/%%m/%%d",
    )


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
