"""Load a backlog with one commit per day, without running separate Spark jobs for each day.

Each dimension member is assigned to the day it first appears, computed in a single aggregation. This lets
the members and facts of many days be written in one pass, with one folder and key range per day.
Committing the days in order then only requires ledger entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import periods
from eventmart.model import EVENT_COLUMNS, FACTS, Table
from eventmart.operators import keys, star
from eventmart.plans import key_cursors
from eventmart.plans.dimensions import ReferencedMembers, find_referenced_members
from eventmart.session import run_concurrently
from eventmart.sources.scratch import scratch_scope
from eventmart.sources.warehouse import Folder, Load, conform_to_schema

# A failure loses at most one pass of work.
_DAYS_PER_PASS = 31


@dataclass(frozen=True)
class _UncommittedDailyWrites:
    """Per-day folders and row counts for data that is written but not yet committed to a table."""

    table: Table
    folders: dict[date, Folder]
    rows: dict[date, int]


def add_events_by_day(
    load: Load, events: DataFrame, days: list[date]
) -> Iterator[tuple[date, dict[str, int]]]:
    """Add dimension members and facts for the events whose ``load_date`` is in ``days``, oldest first.

    Yields each day and its counters so that the caller can commit it.
    """
    days = sorted(days)
    for offset in range(0, len(days), _DAYS_PER_PASS):
        pass_days = days[offset : offset + _DAYS_PER_PASS]
        writes = _write_pass(
            load, events.filter(F.col("load_date").isin(pass_days)), pass_days
        )
        for day in pass_days:
            for write in writes.values():
                if day in write.folders:
                    load.attach(write.table, [write.folders[day]])
            yield day, {counter: write.rows[day] for counter, write in writes.items()}


def _write_pass(
    load: Load, events: DataFrame, days: list[date]
) -> dict[str, _UncommittedDailyWrites]:
    day_index = F.array_position(F.lit(days), F.col("load_date")) - 1

    def write_new_members(members: ReferencedMembers) -> _UncommittedDailyWrites:
        table = members.dimension.table
        key = members.dimension.key
        keyed_members = keys.offset_keys_by_batch(
            members.unseen, key, members.unseen_count, day_index
        )
        return _write_days(load, table, keyed_members, key, days)

    with scratch_scope(load.spark):
        users, actions = find_referenced_members(load, events, earliest=("load_date",))
        new_users, new_actions = run_concurrently(
            load.spark,
            partial(write_new_members, users),
            partial(write_new_members, actions),
        )
        keyed_events = star.with_surrogate_keys(
            events.select(*EVENT_COLUMNS, "record_id", "load_date"),
            users.stored(load, list(new_users.folders.values())),
            actions.stored(load, list(new_actions.folders.values())),
        )
        facts = keys.number_rows_in_batches(
            keyed_events, "fact_key", load.cursors["fact_key"], day_index
        )
        new_facts = _write_days(load, FACTS, facts, "fact_key", days)
    return {"new_users": new_users, "new_actions": new_actions, "new_facts": new_facts}


def _write_days(
    load: Load, table: Table, rows: DataFrame, key: str, days: list[date]
) -> _UncommittedDailyWrites:
    rows = conform_to_schema(rows, {**table.columns, "load_date": "date"})
    metric_exprs = key_cursors.range_metrics(key)
    metric_exprs |= {
        day.isoformat(): F.count_if(F.col("load_date") == day) for day in days
    }
    if table.cluster_by:
        rows = rows.sortWithinPartitions("load_date", table.cluster_by)
        for day in days:
            metric_exprs[f"dates {day}"] = periods.collect_distinct_dates(
                f"if(load_date = '{day}', {table.cluster_by}, NULL)"
            )
    paths, metrics = load.warehouse.write_split(
        table.name, rows, ["load_date"], **metric_exprs
    )
    key_cursors.advance(load, key, metrics)

    def build_folder(day: str, path: str) -> Folder:
        return Folder(
            path,
            periods=(
                periods.from_dates(metrics[f"dates {day}"])
                if table.cluster_by
                else None
            ),
        )

    folders = {
        date.fromisoformat(day): build_folder(day, path)
        for (day,), path in paths.items()
    }
    return _UncommittedDailyWrites(
        table, folders, {day: metrics[day.isoformat()] for day in days}
    )
