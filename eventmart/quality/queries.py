"""Data quality checks and profiles exposed as read-only queries with the signature ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.model import (
    DIM_ACTIONS,
    DIM_USERS,
    ERROR_RECORDS,
    FACTS,
    LAKE_ACTIONS,
    LAKE_FACTS,
    LAKE_USERS,
    LANDING_FILES,
    RAW_LOGS,
    STAGING,
)
from eventmart.operators.frames import union_all
from eventmart.operators.skew import spread
from eventmart.plans.staging import read_all_pending
from eventmart.quality import anomalies, constraints, feed, staging_reports
from eventmart.sources.datasets import open_snapshot, read_table, read_tables

_LAKE_TABLES = (LAKE_USERS, LAKE_ACTIONS, LAKE_FACTS)


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed file's total, valid and rejected lines, with rejections broken down by reason."""
    return feed.counters_by_file(spread(read_table(spark, data_dir, RAW_LOGS)))


def unknown_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys in the feed that are not in the schema, and when they appeared."""
    return feed.find_unknown_keys(spread(read_table(spark, data_dir, RAW_LOGS)))


def field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each known field's JSON types per day to reveal coerced or lost values."""
    return feed.profile_field_types(spread(read_table(spark, data_dir, RAW_LOGS)))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file duplicates the content of an earlier file."""
    return feed.rank_duplicate_files(read_table(spark, data_dir, LANDING_FILES))


def review_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored rejected records by problem and device to identify faulty clients."""
    return feed.rejects_by_problem(spread(read_table(spark, data_dir, ERROR_RECORDS)))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per ingestion run that are processed, pending or stuck with a null ``is_processed``."""
    return staging_reports.backlog_by_run(read_table(spark, data_dir, STAGING))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how late events arrive in staging and how many past event dates each load affects."""
    return staging_reports.lateness_by_load_date(read_table(spark, data_dir, STAGING))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from event time to staging for each device."""
    return staging_reports.delay_quantiles(read_table(spark, data_dir, STAGING))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter user IDs (at least 0.1% of staged rows), which skew loads and reports."""
    return staging_reports.find_heavy_hitter_users(read_table(spark, data_dir, STAGING))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging's string columns for missing values, padding, length and skew."""
    return staging_reports.text_column_profile(read_table(spark, data_dir, STAGING))


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ingestion runs that staged the same events."""
    return staging_reports.find_overlapping_runs(read_table(spark, data_dir, STAGING))


def reconcile_staging_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were lost, duplicated or modified between processed staging rows and the fact table."""
    tables = read_tables(spark, data_dir, STAGING, FACTS, DIM_USERS, DIM_ACTIONS)
    return staging_reports.find_unreconciled_events(*tables)


def dq_null_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null timestamps and keys in the fact table and its data lake copy, with a pass or warning for each."""
    tables = (FACTS, LAKE_FACTS)
    fact_dfs = read_tables(spark, data_dir, *tables)
    return union_all(
        constraints.null_key_report(table.name, df)
        for table, df in zip(tables, fact_dfs)
    )


def dq_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the data lake fact table that have no matching dimension row."""
    users_df, actions_df, facts_df = read_tables(spark, data_dir, *_LAKE_TABLES)
    orphan_user_keys_df = constraints.find_orphan_keys(facts_df, users_df, "user_key")
    return orphan_user_keys_df.union(
        constraints.find_orphan_keys(facts_df, actions_df, "action_key")
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and business keys in the data lake tables."""
    tables = dict(zip(_LAKE_TABLES, read_tables(spark, data_dir, *_LAKE_TABLES)))
    return union_all(
        constraints.duplicate_value_report(
            rule.table.name, tables[rule.table], rule.column
        )
        for rule in constraints.star_rules(*_LAKE_TABLES)
        if rule.name == "unique"
    )


def dq_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending values that exceed the length limit of their mart column."""
    pending_df = read_all_pending(open_snapshot(spark, data_dir, STAGING))
    return constraints.find_overlong_values(
        pending_df, "user_id", "event_timestamp", "load_ts"
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of every declared constraint on staging and the data lake tables."""
    checked_tables = (STAGING, *_LAKE_TABLES)
    tables = dict(zip(checked_tables, read_tables(spark, data_dir, *checked_tables)))
    return constraints.check_rules(
        tables, constraints.staging_rules() + constraints.star_rules(*_LAKE_TABLES)
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an action's volume is more than double or less than half its mean over the preceding week."""
    return anomalies.detect_volume_anomalies(
        *read_tables(spark, data_dir, FACTS, DIM_ACTIONS)
    )


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with event rates too high for one person, such as crawlers and shared IDs."""
    return anomalies.detect_bursts(*read_tables(spark, data_dir, FACTS, DIM_USERS))
