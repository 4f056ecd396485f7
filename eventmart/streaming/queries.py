"""The streaming jobs exposed as query functions that take ``(spark, data_dir)``.

Each replays all captured input in ``data_dir`` into a sandbox in batches. The stream runs to completion
after each batch, so every batch after the first is processed by restarting from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventmart.maintenance.summaries import Summary, read_summary
from eventmart.model import EVENT_COLUMNS, LANDING_FILES, RAW_LOGS, STAGING, STAR_TABLES
from eventmart.operators.skew import spread
from eventmart.plans.marts import read_new_facts
from eventmart.sources import replay
from eventmart.sources.datasets import create_empty_sandbox, read_table, create_sandbox
from eventmart.sources.scratch import scratch_path
from eventmart.streaming import live_tables, loads, runner

_REPLAY_BATCH_COUNT = 3


def stream_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files and return the staging table, with each valid record ingested exactly once."""
    warehouse = create_empty_sandbox(spark)
    landing_dir = scratch_path(spark, "landing")
    for batch_df in replay.split_by_arrival_time(
        read_table(spark, data_dir, LANDING_FILES), _REPLAY_BATCH_COUNT
    ):
        replay.land_files(batch_df, landing_dir)
        loads.stage_landed_files(warehouse, landing_dir).awaitTermination()
    return warehouse.read(STAGING).select(*replay.landed_element(), *EVENT_COLUMNS)


def stream_raw_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into the existing star schema exactly once and return the new facts."""
    warehouse = create_sandbox(spark, data_dir, *STAR_TABLES)
    initial_snapshot = warehouse.snapshot()
    _replay_feed(spark, data_dir, lambda lines: loads.load_feed(warehouse, lines))
    new_facts_df = read_new_facts(warehouse.snapshot(), initial_snapshot)
    return new_facts_df.select(
        "record_id",
        "fact_key",
        "user_key",
        "action_key",
        *EVENT_COLUMNS,
        "new_user",
        "new_action",
    )


def stream_hourly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per action and event-time hour, updated as late records arrive."""
    return _run_summary_stream(spark, data_dir, live_tables.HOURLY_ACTIONS)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, extended and merged when late records fill an inactivity gap."""
    return _run_summary_stream(spark, data_dir, live_tables.USER_SESSIONS)


def stream_user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest action, device and location. Late records never overwrite newer values."""
    return _run_summary_stream(spark, data_dir, live_tables.USER_LAST_SEEN).drop(
        "last_record_id"
    )


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct events in the streamed raw lines, regardless of how often or how late they are resent."""
    warehouse = create_empty_sandbox(spark)
    _replay_feed(
        spark,
        data_dir,
        lambda lines: live_tables.start_deduplication_stream(warehouse, lines),
    )
    return warehouse.read(live_tables.DISTINCT_EVENTS).select(*EVENT_COLUMNS)


def _run_summary_stream(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    warehouse = create_empty_sandbox(spark)
    _replay_feed(
        spark,
        data_dir,
        lambda lines: live_tables.start_summary_stream(warehouse, lines, summary),
    )
    return read_summary(warehouse.snapshot(), summary)


def _replay_feed(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    feed_dir = scratch_path(spark, "feed")
    for batch_df in replay.split_by_arrival_time(
        read_table(spark, data_dir, RAW_LOGS), _REPLAY_BATCH_COUNT
    ):
        spread(batch_df).write.mode("append").parquet(feed_dir)
        start(runner.read_feed(spark, feed_dir)).awaitTermination()
