"""Tables updated from the feed: hourly counts, distinct events, sessions and each user's latest state.

Late records must never be dropped, so there is no watermark and Spark's state store could never evict
state: it would grow into a second copy of the result on the executors' disks. The stored tables
serve as the streaming state instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions import clock
from eventmart.maintenance.summaries import Summary, merge, week_range
from eventmart.model import EVENT_COLUMNS, Table
from eventmart.operators import records, sessions
from eventmart.operators.skew import prefilter_by_keys
from eventmart.sources.scratch import materialize_measured
from eventmart.sources.warehouse import Load, Warehouse
from eventmart.streaming import runner

DISTINCT_EVENTS = Table(
    "distinct_events",
    {**EVENT_COLUMNS, "event_digest": "binary", "event_date": "date"},
    partition_by="event_date",
    cluster_by="event_timestamp",
)
_USER_BUCKET_EXPR = "pmod(xxhash64(user_id), 16)"


def start_summary_stream(
    warehouse: Warehouse, lines: DataFrame, summary: Summary, every: str | None = None
) -> StreamingQuery:
    """Incrementally update one of this module's summaries from a stream of raw lines."""
    sink = runner.Sink(
        summary.table.name, lambda load, events: merge(load, summary, events)
    )
    return runner.start(warehouse, sink, records.select_valid_events(lines), every)


def start_deduplication_stream(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events from a stream of raw lines into ``distinct_events``, however late duplicates arrive."""
    sink = runner.Sink(DISTINCT_EVENTS.name, _append_new_events, (DISTINCT_EVENTS,))
    return runner.start(warehouse, sink, records.select_valid_events(lines), every)


def _append_new_events(load: Load, events: DataFrame) -> dict[str, int]:
    """Append events that are not yet stored, reading only the digests in the batch's date partitions."""
    string_columns = [F.col(name).cast("string") for name in EVENT_COLUMNS]
    digest = F.unhex(F.sha2(F.to_json(F.array(*string_columns)), 256)).alias(
        "event_digest"
    )
    hashed_df = events.select(*EVENT_COLUMNS, clock.event_date(), digest)
    event_dates = F.collect_set(F.col("event_date").cast("string"))
    batch_df, observed_metrics = materialize_measured(
        hashed_df.distinct(), "batch", days=event_dates
    )
    stored_digests_df = load.read_partitions(
        DISTINCT_EVENTS, observed_metrics["days"]
    ).select("event_digest")
    candidate_digests_df = prefilter_by_keys(
        stored_digests_df, batch_df, "event_digest"
    )
    new_events_df = batch_df.join(candidate_digests_df, "event_digest", "left_anti")
    return {"new_events": load.append(DISTINCT_EVENTS, new_events_df).metrics["rows"]}


def _count_by_hour(events: DataFrame) -> DataFrame:
    hour = clock.hour_start("event_timestamp").alias("hour_start")
    return events.groupBy(hour, "action_type").agg(F.count("*").alias("events"))


def _add_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "action_type").agg(
        F.sum("events").alias("events")
    )


HOURLY_ACTIONS = Summary(
    "hourly_actions",
    {"hour_start": "timestamp_ntz", "action_type": "string", "events": "bigint"},
    _count_by_hour,
    _add_hourly_counts,
    week_range("hour_start"),
)


def _build_user_states(events: DataFrame) -> DataFrame:
    return _merge_user_states(
        events.selectExpr(
            "user_id",
            "1L AS events",
            "event_timestamp AS first_seen",
            "event_timestamp AS last_seen",
            "record_id AS last_record_id",
            "action_type AS last_action",
            "device AS last_device",
            "location AS last_location",
        )
    )


def _merge_user_states(states: DataFrame) -> DataFrame:
    last_event = F.struct(
        "last_seen", "last_record_id", "last_action", "last_device", "last_location"
    )
    merged_df = states.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max(last_event).alias("latest"),
    )
    return merged_df.select("user_id", "events", "first_seen", "latest.*")


USER_LAST_SEEN = Summary(
    "user_last_seen",
    {
        "user_id": "string",
        "events": "bigint",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "last_record_id": "bigint",
        "last_action": "string",
        "last_device": "string",
        "last_location": "string",
    },
    _build_user_states,
    _merge_user_states,
    (_USER_BUCKET_EXPR, _USER_BUCKET_EXPR),
)


def _sessionize_events(events: DataFrame) -> DataFrame:
    return _merge_sessions(sessions.to_spans(events, "user_id"))


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return sessions.merge_spans(spans, "user_id").drop("session_no")


USER_SESSIONS = Summary(
    "user_sessions",
    {
        "user_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "events": "bigint",
    },
    _sessionize_events,
    _merge_sessions,
    week_range(
        "session_start",
        f"session_end + INTERVAL {sessions.SESSION_GAP_MICROS} MICROSECONDS",
    ),
)

SUMMARIES = {
    summary.table.name: summary
    for summary in (HOURLY_ACTIONS, USER_LAST_SEEN, USER_SESSIONS)
}
