"""Streams across stops, restarts and repeated batches. All input is made up for the tests."""

import itertools
import time
from dataclasses import dataclass, field

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from eventmart.maintenance.summaries import read_summary
from eventmart.model import DIM_USERS, FACTS, QUARANTINE, RAW_LOGS, STAGING, STAR_TABLES
from eventmart.sources.datasets import create_sandbox
from eventmart.sources.warehouse import Load
from eventmart.streaming import live_tables, loads, runner
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_input_df,
    make_json_line,
    make_record,
    append_rows,
    values,
)


@dataclass
class Feed:
    spark: SparkSession
    folder: str
    numbers: itertools.count = field(default_factory=itertools.count)

    def send(self, *payloads: str) -> DataFrame:
        """Append the payloads, if any, as one Parquet file and return a streaming DataFrame over the feed."""
        if payloads:
            rows = [
                (next(self.numbers), "a.jsonl", timestamp_at(), payload)
                for payload in payloads
            ]
            make_input_df(self.spark, RAW_LOGS, rows).coalesce(1).write.mode(
                "append"
            ).parquet(self.folder)
        return runner.read_feed(self.spark, self.folder)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, str(tmp_path / "feed"))


def make_json_line_at(minutes: float, **overrides) -> str:
    return make_json_line(
        timestamp=timestamp_at(minutes=minutes).isoformat(), **overrides
    )


def test_landed_files_are_staged_in_batches_exactly_once(warehouse, landing):
    def stage_and_get_version():
        loads.stage_landed_files(
            warehouse, str(landing.path), max_bytes_per_batch=1
        ).awaitTermination()
        return warehouse.snapshot().version

    assert stage_and_get_version() == 0
    landing.deliver("a b+%20.json", [make_record(user_id="ann"), {}])
    landing.deliver("cut.json", "[{")
    assert stage_and_get_version() == 2
    landing.deliver("later/c.json", [make_record(user_id="bob")])
    assert stage_and_get_version() == stage_and_get_version() == 3
    assert values(warehouse.read(STAGING), "user_id") == ["ann", "bob"]
    assert values(warehouse.read(QUARANTINE), "status") == ["bad_file", "missing"]


def test_empty_files_and_reused_paths_are_processed_once_across_restarts(
    warehouse, landing
):
    landing.deliver("failed upload.json", "")
    for user_ids in (["ann"], ["bob", "cy"], None):
        if user_ids:
            landing.deliver(
                "raw_logs.json", [make_record(user_id=user_id) for user_id in user_ids]
            )
        loads.stage_landed_files(warehouse, str(landing.path)).awaitTermination()
    assert values(warehouse.read(STAGING), "user_id") == ["ann", "bob", "cy"]
    assert_same_rows(
        warehouse.read(QUARANTINE).select("status", "payload"), [("bad_file", "")]
    )


def test_running_file_stream_detects_new_file(warehouse, landing):
    landing_dir, processed_dir = landing.folders
    query = loads.stage_landed_files(
        warehouse, landing_dir, "200 milliseconds", processed_dir=processed_dir
    )
    try:
        landing.deliver(".upload", [make_record()]).rename(landing.path / "a.json")
        deadline = time.monotonic() + 120
        while landing.waiting() and query.isActive and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert values(warehouse.read(STAGING), "user_id") == ["ann"]


def test_deduplication_reads_only_date_partitions_in_batch(warehouse, feed, tmp_path):
    live_tables.start_deduplication_stream(
        warehouse, feed.send(make_json_line_at(0), make_json_line_at(-1))
    ).awaitTermination()
    [previous_day_file] = tmp_path.glob(
        "*/distinct_events/*/event_date=2024-03-09/*.parquet"
    )
    previous_day_file.write_bytes(b"damaged on purpose")
    live_tables.start_deduplication_stream(
        warehouse, feed.send(make_json_line_at(0), make_json_line_at(1))
    ).awaitTermination()
    assert (
        warehouse.snapshot()
        .read_partitions(live_tables.DISTINCT_EVENTS, ["2024-03-10"])
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before its commit", "after its commit"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    warehouse, feed, monkeypatch, committed
):
    append_rows(warehouse, dim_users=[(70, "ann")])
    loads.load_feed(
        warehouse, feed.send(make_json_line(user_id="bob"))
    ).awaitTermination()
    original_commit = Load.commit

    def failing_commit(load, **counts):
        if committed:
            original_commit(load, **counts)
        raise OSError("made up for the test")

    payloads = [
        make_json_line(user_id=user_id) for user_id in ("ann", "bob", "x" * 51, None)
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Load, "commit", failing_commit)
        loads.load_feed(warehouse, feed.send(*payloads)).awaitTermination()
    assert warehouse.read(FACTS).count() == (3 if committed else 1)

    loads.load_feed(warehouse, feed.send()).awaitTermination()
    (ann_key, _), (bob_key, _) = warehouse.read(DIM_USERS).orderBy("user_id").collect()
    assert ann_key == 70 < bob_key
    assert_same_rows(
        warehouse.read(FACTS).select("record_id", "user_key"),
        [(0, bob_key), (1, ann_key), (2, bob_key)],
    )
    assert len(set(values(warehouse.read(FACTS), "fact_key"))) == 3
    assert values(warehouse.read(QUARANTINE), "status") == ["missing", "too_long"]


def test_sandbox_stream_does_not_inherit_progress_from_source_warehouse(
    spark, warehouse, feed
):
    loads.load_feed(warehouse, feed.send(make_json_line())).awaitTermination()
    sandbox = create_sandbox(spark, warehouse.root, *STAR_TABLES)
    loads.load_feed(sandbox, feed.send()).awaitTermination()
    assert len(set(values(sandbox.read(FACTS), "fact_key"))) == 2


def test_events_are_deduplicated_regardless_of_format_or_arrival_time(warehouse, feed):
    original_event = make_json_line(timestamp="2024-01-02T15:04:00", metadata=None)
    reformatted_duplicate = make_json_line(
        timestamp="01/02/2024 3:04 PM", metadata={}, extra=1
    )
    distinct_event = make_json_line(
        timestamp="2024-01-02T15:04:00", metadata={"device": ""}
    )
    for batch in (
        [original_event, original_event],
        [make_json_line(timestamp="2034-01-01")],
        [reformatted_duplicate, distinct_event],
    ):
        live_tables.start_deduplication_stream(
            warehouse, feed.send(*batch)
        ).awaitTermination()
    assert values(warehouse.read(live_tables.DISTINCT_EVENTS), "device") == [
        None,
        "",
        "web",
    ]


def test_running_stream_ingests_new_files_and_compacts_output(
    warehouse, feed, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    query = live_tables.start_deduplication_stream(
        warehouse, feed.send(), every="100 milliseconds"
    )
    try:
        for minute in (1, 2):
            feed.send(make_json_line_at(minute))
            query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(live_tables.DISTINCT_EVENTS).count() == 2
    assert len(warehouse.snapshot().folders_of(live_tables.DISTINCT_EVENTS)) == 1


def test_stream_with_stale_checkpoint_fails_instead_of_skipping_input(warehouse, feed):
    load = warehouse.begin("an earlier stream")
    load.cursors["stream.distinct_events"] = 5
    load.commit()
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, the warehouse at 5"
    ):
        live_tables.start_deduplication_stream(
            warehouse, feed.send(make_json_line())
        ).awaitTermination()


def update_and_read_summary(warehouse, summary, raw_logs_df) -> DataFrame:
    live_tables.start_summary_stream(warehouse, raw_logs_df, summary).awaitTermination()
    return read_summary(warehouse.snapshot(), summary)


def test_late_event_merges_two_sessions(warehouse, feed):
    assert (
        update_and_read_summary(
            warehouse,
            live_tables.USER_SESSIONS,
            feed.send(make_json_line_at(-30), make_json_line_at(30)),
        ).count()
        == 2
    )
    sessions_df = update_and_read_summary(
        warehouse, live_tables.USER_SESSIONS, feed.send(make_json_line_at(0))
    )
    assert_same_rows(
        sessions_df, [("ann", timestamp_at(minutes=-30), timestamp_at(minutes=30), 3)]
    )


def test_late_event_updates_hourly_count_by_event_time(warehouse, feed):
    update_and_read_summary(
        warehouse,
        live_tables.HOURLY_ACTIONS,
        feed.send(make_json_line_at(120), make_json_line_at(600_000)),
    )
    hourly_counts_df = update_and_read_summary(
        warehouse, live_tables.HOURLY_ACTIONS, feed.send(make_json_line_at(179))
    )
    assert_same_rows(
        hourly_counts_df,
        [(timestamp_at(hours=2), "click", 2), (timestamp_at(hours=10_000), "click", 1)],
    )


def test_late_event_does_not_overwrite_latest_user_state(warehouse, feed):
    update_and_read_summary(
        warehouse,
        live_tables.USER_LAST_SEEN,
        feed.send(
            make_json_line_at(9),
            make_json_line_at(9, action_type="last", metadata=None),
        ),
    )
    last_seen_df = update_and_read_summary(
        warehouse, live_tables.USER_LAST_SEEN, feed.send(make_json_line_at(1))
    )
    assert_same_rows(
        last_seen_df,
        [
            (
                "ann",
                3,
                timestamp_at(minutes=1),
                timestamp_at(minutes=9),
                1,
                "last",
                None,
                None,
            )
        ],
    )
