"""Maintenance jobs exposed as query functions that take ``(spark, data_dir)``.

Each runs the real job in a sandbox seeded from the tables in ``data_dir``, which are never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import clock, limits
from eventmart.maintenance import (
    compaction,
    facts,
    locations,
    rejects,
    retention,
    summaries,
    users,
)
from eventmart.model import (
    BULK_FILES,
    DIM_ACTIONS,
    DIM_USERS,
    ERROR_RECORDS,
    EVENT_COLUMNS,
    FACT_COLUMNS,
    FACTS,
    LAKE_ACTIONS,
    LAKE_FACTS,
    LAKE_USERS,
    LANDING_FILES,
    QUARANTINE,
    RAW_LOGS,
    STAGING,
    STAR_TABLES,
)
from eventmart.operators import records
from eventmart.operators.frames import from_reports
from eventmart.operators.skew import lookup, spread
from eventmart.plans.backfill import load_backlog
from eventmart.plans.staging import day_predicate, read_pending
from eventmart.sources import replay
from eventmart.sources.datasets import (
    create_empty_sandbox,
    open_snapshot,
    read_table,
    read_tables,
    create_sandbox,
)
from eventmart.sources.scratch import scratch_path

# Timestamp formats that some producers use but that are not parsed by default.
EXTRA_TIMESTAMP_FORMATS = (
    "%Y-%m-%dT%H:%M[:%S[.%f]]%z",
    "%Y-%m-%d %H:%M[:%S[.%f]]%z",
    "%-m/%-d/%Y",
    "%Y/%m/%d[ %H:%M:%S]",
)


def remove_duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fact table, keeping the first fact of each event that was loaded more than once."""
    return facts.remove_duplicates(create_sandbox(spark, data_dir, FACTS)).select(
        *FACT_COLUMNS, "copies_removed"
    )


def replay_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate all rejected records, stage the corrected ones, and return the outcome for each record."""
    return rejects.replay_rejects(create_sandbox(spark, data_dir, ERROR_RECORDS))


def partition_facts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the facts by event date and return statistics for each partition."""
    warehouse = create_empty_sandbox(spark)
    facts.store_by_day(warehouse, read_table(spark, data_dir, FACTS))
    return (
        warehouse.read(facts.FACTS_BY_DAY)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("user_key").alias("users"),
            F.min("fact_key").alias("min_fact_key"),
            F.max("fact_key").alias("max_fact_key"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def compact_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw logs day by day, and return each table's folder counts before and after compaction."""
    warehouse = create_empty_sandbox(spark)
    load_backlog(warehouse, spread(read_table(spark, data_dir, RAW_LOGS)))
    results = compaction.compact(
        warehouse, (STAGING, QUARANTINE, DIM_USERS, DIM_ACTIONS, FACTS)
    )
    return from_reports(spark, results, compaction.Compacted)


def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily fact counts per action, before and after merging in the pending rows."""
    source = open_snapshot(spark, data_dir, FACTS, DIM_ACTIONS, STAGING)
    warehouse = create_empty_sandbox(spark)
    counts = summaries.DAILY_ACTION_COUNTS
    facts_with_actions = lookup(
        source.read(FACTS).select("event_timestamp", "action_key"),
        source.read(DIM_ACTIONS),
        ["action_key"],
    )
    summaries.merge_once(warehouse, counts, facts_with_actions, "facts")
    counts_before = summaries.read_summary(warehouse.snapshot(), counts)
    summaries.merge_once(
        warehouse,
        counts,
        read_pending(source).filter(limits.within_limits()),
        "pending",
    )
    return summaries.diff_action_counts(
        counts_before, summaries.read_summary(warehouse.snapshot(), counts)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, week and month from stored daily sketches."""
    warehouse = create_empty_sandbox(spark)
    sketches = summaries.DAILY_USER_SKETCHES
    summaries.merge_once(
        warehouse, sketches, read_table(spark, data_dir, FACTS), "facts"
    )
    return summaries.estimate_active_users(
        summaries.read_summary(warehouse.snapshot(), sketches)
    )


def sync_lake_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the data lake copy of the facts with the mart and return the changes applied."""
    return facts.sync_copy(
        create_sandbox(spark, data_dir, LAKE_FACTS),
        read_table(spark, data_dir, FACTS),
        LAKE_FACTS,
    )


def publish_checked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the lake facts, then read each back as 'published' or with the constraint it violates."""
    warehouse = create_empty_sandbox(spark)
    facts.publish_checked(
        warehouse, *read_tables(spark, data_dir, LAKE_FACTS, LAKE_USERS, LAKE_ACTIONS)
    )
    snapshot = warehouse.snapshot()
    published = snapshot.read(facts.PUBLISHED_FACTS).withColumn(
        "verdict", F.lit("published")
    )
    return published.union(snapshot.read(facts.WITHHELD_FACTS))


def merge_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each lake user's keys into one, and report the retired keys and reassigned facts."""
    return users.merge_user_keys(
        create_sandbox(spark, data_dir, LAKE_USERS, LAKE_FACTS), LAKE_USERS, LAKE_FACTS
    )


def connected_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the lake users into connected components linked by shared keys."""
    return users.find_connected_users(read_table(spark, data_dir, LAKE_USERS))


def purge_loaded_staging(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Purge loaded staging rows past retention. Report, per ingestion run, the deletions and why other rows remain."""
    return retention.purge_staging(
        create_sandbox(spark, data_dir, STAGING, *STAR_TABLES, copy=[STAGING]),
        retention_days,
    ).report


def erase_dormant_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 8)
) -> DataFrame:
    """Erase users who have been inactive since ``cutoff``, and return them with their row counts per table."""
    tables = (DIM_USERS, FACTS, STAGING, ERROR_RECORDS)
    result = retention.erase_users_idle_since(
        create_sandbox(spark, data_dir, *tables, copy=tables), cutoff
    )
    return result.report.drop("quarantined_erased")


def user_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 user location history, built from the facts and then updated with the pending rows."""
    source = open_snapshot(spark, data_dir, FACTS, DIM_USERS, STAGING)
    warehouse = create_empty_sandbox(spark)
    locations.merge_locations(
        warehouse, lookup(source.read(FACTS), source.read(DIM_USERS), ["user_key"])
    )
    locations.merge_locations(
        warehouse, read_pending(source).filter(limits.within_limits())
    )
    return warehouse.read(locations.LOCATION_HISTORY).select(*locations.VERSION_COLUMNS)
