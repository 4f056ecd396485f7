"""CLI command handlers. The first line of each docstring is used as the command's help text.

A handler takes the Spark session and parsed options, and returns a DataFrame or a value to print as JSON.
"""

from __future__ import annotations

import os
from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventmart import views
from eventmart.catalog import QUERIES
from eventmart.maintenance import compaction, facts, locations, rejects, retention
from eventmart.model import RAW_LOGS, STAGING, STAR_TABLES
from eventmart.plans import (
    adoption,
    backfill,
    daily,
    extract,
    marts,
    relational,
    strict_marts,
)
from eventmart.quality import constraints
from eventmart.session import settings_applied
from eventmart.sources.database import Database
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming import live_tables, loads, runner

# Database credentials are read from environment variables to keep them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "EVENTMART_DB_USER", "password": "EVENTMART_DB_PASSWORD"}

FEED_TARGETS = ("marts", live_tables.DISTINCT_EVENTS.name, *live_tables.SUMMARIES)


def run_daily(spark: SparkSession, options: Namespace) -> dict:
    """Stage the landed JSON array files, then load all pending rows into the star schema."""
    storage_args = _get_warehouse(spark, options), options.landing, options.processed
    return daily.run_daily_load(
        *storage_args, options.retries, **_get_extract_options(options)
    )


def run_extract(spark: SparkSession, options: Namespace) -> dict:
    """Stage the landed JSON array files and archive them."""
    storage_args = _get_warehouse(spark, options), options.landing, options.processed
    return extract.run_extract(
        *storage_args, strict=options.strict, **_get_extract_options(options)
    )


def run_line_extract(spark: SparkSession, options: Namespace) -> dict:
    """Stage the landed line-delimited JSON files and archive them."""
    storage_args = _get_warehouse(spark, options), options.landing, options.processed
    return extract.run_line_extract(*storage_args, **_get_extract_options(options))


def load_marts(spark: SparkSession, options: Namespace) -> dict | list:
    """Load the pending staging rows into the star schema."""
    warehouse = _get_warehouse(spark, options)
    if options.strict:
        return [
            asdict(outcome) for outcome in strict_marts.load_marts_strictly(warehouse)
        ]
    if options.distinct:
        return {"new_facts": marts.load_distinct_events(warehouse).count()}
    return marts.load_marts(warehouse, options.fail_on_null_keys)


def backfill_star(spark: SparkSession, options: Namespace) -> dict | list:
    """Backfill the star schema from a Parquet table of raw log lines."""
    warehouse = _get_warehouse(spark, options)
    raw_logs = spark.read.load(options.feed, "parquet", RAW_LOGS.ddl)
    if options.by_day:
        return [asdict(load) for load in backfill.load_backlog(warehouse, raw_logs)]
    return backfill.build_star(warehouse, raw_logs)


def adopt_tables(spark: SparkSession, options: Namespace) -> dict:
    """Initialize a warehouse from CSV or Parquet exports of an existing staging table and star schema."""
    return {
        "adopted": adoption.import_tables(_get_warehouse(spark, options), options.data)
    }


def stream_files(spark: SparkSession, options: Namespace) -> None:
    """Stage JSON array files as they land."""
    settings = {"processed_dir": options.processed, **_get_extract_options(options)}
    loads.stage_landed_files(
        _get_warehouse(spark, options), options.landing, options.every, **settings
    ).awaitTermination()


def stream_feed(spark: SparkSession, options: Namespace) -> None:
    """Stream raw log lines from a folder into the star schema or a live table."""
    with settings_applied(spark, runner.file_stream_settings(spark)):
        raw_logs = (runner.read_line_feed if options.json_lines else runner.read_feed)(
            spark, options.feed
        )
        _start_feed(
            _get_warehouse(spark, options), raw_logs, options.into, options.every
        ).awaitTermination()


def check_constraints(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check all constraints on the staging and star schema tables."""
    snapshot = _get_warehouse(spark, options).snapshot()
    tables = {table: snapshot.read(table) for table in (STAGING, *STAR_TABLES)}
    report = constraints.check_rules(
        tables, constraints.staging_rules() + constraints.star_rules(*STAR_TABLES)
    )
    return constraints.require_passed(report) if options.fail else report


def show_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the commits with their counters, newest first."""
    return _get_warehouse(spark, options).history().orderBy("version", ascending=False)


def export_rejects(spark: SparkSession, options: Namespace) -> dict:
    """Write the quarantined records to JSON files for review."""
    exported = rejects.export_rejects(
        _get_warehouse(spark, options), options.folder, options.since
    )
    return {"exported_rows": exported.count()}


def replay_rejects(spark: SparkSession, options: Namespace) -> dict:
    """Stage the reviewed rejects that now pass validation."""
    warehouse = _get_warehouse(spark, options)
    (rejects.take_error_files if options.error_files else rejects.submit_corrections)(
        warehouse, options.folder
    )
    return dict(rejects.replay_rejects(warehouse).groupBy("outcome").count().collect())


def recover_timestamps(spark: SparkSession, options: Namespace) -> dict:
    """Stage the quarantined records that can be parsed with additional timestamp formats."""
    outcomes = rejects.recover_timestamps(
        _get_warehouse(spark, options), tuple(options.time_form)
    )
    return dict(outcomes.groupBy("outcome").count().collect())


def purge_staging(spark: SparkSession, options: Namespace) -> dict:
    """Delete old processed rows from staging, and list the superseded folders to remove."""
    result = retention.purge_staging(_get_warehouse(spark, options), options.days)
    return {
        "purged_rows": result.report.groupBy().sum("purged_rows").first()[0] or 0,
        "remove": result.folders_to_remove,
    }


def erase_users(spark: SparkSession, options: Namespace) -> dict:
    """Erase users who have been inactive since a cutoff, and list the superseded folders to remove."""
    result = retention.erase_users_idle_since(
        _get_warehouse(spark, options), options.cutoff, views.DERIVED_TABLES
    )
    return {"erased_users": result.report.count(), "remove": result.folders_to_remove}


def merge_locations(spark: SparkSession, options: Namespace) -> dict:
    """Merge the facts loaded since the last merge into the user location history."""
    return {"new_sightings": locations.merge_new_facts(_get_warehouse(spark, options))}


def remove_duplicates(spark: SparkSession, options: Namespace) -> dict:
    """Deduplicate the fact table, keeping the first fact for each event."""
    return {
        "kept_facts": facts.remove_duplicates(_get_warehouse(spark, options)).count()
    }


def compact(spark: SparkSession, options: Namespace) -> list:
    """Compact the small data folders created by frequent loads."""
    return [
        asdict(result)
        for result in compaction.compact(
            _get_warehouse(spark, options), views.LOADED_TABLES
        )
    ]


def publish(spark: SparkSession, options: Namespace) -> dict:
    """Append newly staged rows to a relational database and load its star schema in one transaction."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(spark, options.url, credentials, options.connections)
    return relational.publish(_get_warehouse(spark, options).snapshot(), database)


def run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, or dry-run a job in a sandbox, without modifying the data."""
    query_kwargs = {"cutoff": options.cutoff} if options.cutoff else {}
    return QUERIES[options.name](spark, options.data, **query_kwargs)


def run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the warehouse's tables."""
    views.register_views(_get_warehouse(spark, options).snapshot(options.version))
    return spark.sql(options.statement)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _get_extract_options(options: Namespace) -> dict:
    return {"errors_dir": options.errors, "time_forms": tuple(options.time_form)}


def _start_feed(
    warehouse: Warehouse, raw_logs: DataFrame, target: str, trigger_interval: str | None
) -> StreamingQuery:
    if target == "marts":
        return loads.load_feed(warehouse, raw_logs, trigger_interval)
    if target == live_tables.DISTINCT_EVENTS.name:
        return live_tables.start_deduplication_stream(
            warehouse, raw_logs, trigger_interval
        )
    return live_tables.start_summary_stream(
        warehouse, raw_logs, live_tables.SUMMARIES[target], trigger_interval
    )
