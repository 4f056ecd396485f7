"""Arithmetic on wall-clock times (``timestamp_ntz``) that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert through the session time zone, which shifts
timestamps near a daylight saving transition.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, used as the load timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(_EPOCH))


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def event_date() -> Column:
    """Return the date of ``event_timestamp``, aliased as ``event_date``."""
    return day_of("event_timestamp").alias("event_date")


def hour_start(column: str) -> Column:
    return F.timestamp_add("HOUR", F.hour(column), day_of(column).cast("timestamp_ntz"))


def week_start(column: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return F.trunc(day_of(column), "week")


def month_start(column: str) -> Column:
    return F.trunc(day_of(column), "month")
