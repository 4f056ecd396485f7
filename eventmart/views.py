"""Expose the warehouse tables as temporary views for Spark SQL."""

from __future__ import annotations

from eventmart.maintenance import facts, locations, summaries
from eventmart.model import (
    DELIVERY_LOG,
    ERROR_RECORDS,
    HELD_BACK,
    QUARANTINE,
    STAGING,
    STAR_TABLES,
)
from eventmart.sources.warehouse import Snapshot
from eventmart.streaming import live_tables

LOADED_TABLES = (
    STAGING,
    HELD_BACK,
    QUARANTINE,
    DELIVERY_LOG,
    ERROR_RECORDS,
    *STAR_TABLES,
    live_tables.DISTINCT_EVENTS,
)
_DERIVED_FACT_TABLES = (facts.FACTS_BY_DAY, facts.PUBLISHED_FACTS, facts.WITHHELD_FACTS)
_SUMMARIES = (
    summaries.DAILY_ACTION_COUNTS,
    summaries.DAILY_USER_SKETCHES,
    *live_tables.SUMMARIES.values(),
)
DERIVED_TABLES = (
    *_DERIVED_FACT_TABLES,
    *(summary.table for summary in _SUMMARIES),
    live_tables.DISTINCT_EVENTS,
    locations.LOCATION_OBSERVATIONS,
    locations.LOCATION_HISTORY,
)


def register_views(snapshot: Snapshot) -> None:
    """Register each table as a temporary view with the same name. All views read the same snapshot."""
    for table in (*LOADED_TABLES, *_DERIVED_FACT_TABLES, locations.LOCATION_HISTORY):
        snapshot.read(table).createOrReplaceTempView(table.name)
    for summary in _SUMMARIES:
        summaries.read_summary(snapshot, summary).createOrReplaceTempView(
            summary.table.name
        )
