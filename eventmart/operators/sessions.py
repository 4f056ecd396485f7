"""Sessionization: a user's session ends after more than 30 minutes of inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.operators.skew import with_previous

SESSION_GAP_MICROS = 30 * 60 * clock.MICROS_PER_SECOND


def to_spans(events: DataFrame, user_col: str, *measures: Column) -> DataFrame:
    """Aggregate events into one span per user and half hour: ``session_start``, ``session_end``, ``events``.

    A gap within a half-hour bucket cannot end a session, so session boundaries are preserved. This is a
    plain aggregation that reduces even the most active user to at most 48 rows per day.
    """
    micros = clock.to_micros(F.col("event_timestamp"))
    half_hour = (micros - F.pmod(micros, F.lit(SESSION_GAP_MICROS))).alias("half_hour")
    spans = events.groupBy(user_col, half_hour).agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count("*").alias("events"),
        *measures,
    )
    return spans.drop("half_hour")


def merge_spans(spans: DataFrame, user_col: str, *measures: Column) -> DataFrame:
    """Merge each user's spans, which may overlap, into sessions with a 1-based ``session_no``."""
    return _group_by_session(spans, user_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        *measures,
    )


def with_previous_action(facts: DataFrame, action_col: str = "action_key") -> DataFrame:
    """Add ``previous_<action_col>`` and ``gap_micros`` from the previous fact; both are null at session start.

    Each user's facts are ordered by ``event_timestamp``, then ``fact_key``.
    """
    order_by = ["event_timestamp", "fact_key"]
    projected = facts.select("user_key", *order_by, action_col)
    lagged = with_previous(
        projected, ["user_key"], order_by, ["event_timestamp", action_col]
    )
    gap = clock.micros_between(
        F.col("previous.event_timestamp"), F.col("event_timestamp")
    )
    in_session = gap <= SESSION_GAP_MICROS
    return lagged.select(
        *projected.columns,
        F.when(in_session, F.col("previous")[action_col]).alias(
            f"previous_{action_col}"
        ),
        F.when(in_session, gap).alias("gap_micros"),
    )


def _group_by_session(spans: DataFrame, user_col: str) -> GroupedData:
    user_window = Window.partitionBy(user_col).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        clock.micros_between(max_previous_end, F.col("session_start"))
        <= SESSION_GAP_MICROS
    )
    flagged = spans.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("opens").over(user_window)).groupBy(
        user_col, "session_no"
    )
