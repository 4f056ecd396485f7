"""Incrementally maintained summary tables. Merge cost scales with the size of the load, not the full history.

A summary is partitioned by week or by a hash bucket of its key. A merge combines the new rows with the affected
partitions and overwrites them, so the stored table always has exactly one row per aggregation key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock, periods
from eventmart.model import Table
from eventmart.sources.scratch import materialize_measured, scratch_scope
from eventmart.sources.warehouse import Load, Snapshot, Warehouse

# 2^14 registers: 8 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class Summary:
    """An aggregate table with an associative and commutative merge.

    ``summarize`` aggregates input rows into summary rows. ``combine`` merges summary rows that describe the same
    group. ``extent`` holds SQL expressions for the first and last week or bucket that a row belongs to. Rows are
    merged only if their extents overlap. Each extent is one partition, identified by the ``extent`` column.
    """

    name: str
    columns: dict[str, str]
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    extent: tuple[str, str]

    @cached_property
    def table(self) -> Table:
        return Table(
            self.name, {**self.columns, "extent": "string"}, partition_by="extent"
        )


def week_range(start: str, end: str | None = None) -> tuple[str, str]:
    """Return the SQL extent from the week of ``start`` to the week of ``end``, which defaults to ``start``."""
    return f"trunc(date({start}), 'week')", f"trunc(date({end or start}), 'week')"


def read_summary(snapshot: Snapshot, summary: Summary) -> DataFrame:
    """Read the full summary table without its partition column."""
    return snapshot.read(summary.table).drop("extent")


def merge(load: Load, summary: Summary, df: DataFrame) -> dict[str, int]:
    """Upsert the summary of ``df`` into the stored table, as part of a load."""
    extent = F.concat_ws("_", *map(F.expr, summary.extent))
    stored_folders = load.folders_of(summary.table)
    with scratch_scope(load.spark):
        merged = summary.summarize(df)
        if stored_folders:
            updates, metrics = materialize_measured(
                merged, "summary", extents=F.collect_set(extent)
            )
            affected_extents = [name.split("_") for name in metrics["extents"]]
            affected_folders = [
                folder
                for folder in stored_folders
                if periods.has_overlap([folder.partition.split("_")], affected_extents)
            ]
            merged = summary.combine(
                load.read_folders(summary.table, affected_folders)
                .drop("extent")
                .unionByName(updates)
            )
            load.detach(summary.table, affected_folders)
        return {
            "written_rows": load.append(
                summary.table, merged.withColumn("extent", extent)
            ).metrics["rows"]
        }


def merge_once(
    warehouse: Warehouse, summary: Summary, df: DataFrame, load_name: str
) -> bool:
    """Idempotently merge a named load into a summary and commit. Returns False if the name was already merged."""
    load = warehouse.begin(f"merge_{summary.table.name}")
    cursor = f"{summary.table.name}.merged"
    merged_loads = load.cursors.get(cursor, [])
    if load_name in merged_loads:
        return False
    counts = merge(load, summary, df)
    load.cursors[cursor] = [*merged_loads, load_name]
    load.commit(**counts)
    return True


def _count_actions(events: DataFrame) -> DataFrame:
    return events.groupBy(clock.event_date(), "action_type").agg(
        F.count("*").alias("events")
    )


def _add_action_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_date", "action_type").agg(
        F.sum("events").alias("events")
    )


def _build_user_sketches(facts: DataFrame) -> DataFrame:
    sketch = F.hll_sketch_agg("user_key", _SKETCH_BITS)
    return facts.groupBy(clock.event_date()).agg(
        F.count("*").alias("events"), sketch.alias("users")
    )


def _union_sketches(days: DataFrame) -> DataFrame:
    return days.groupBy("event_date").agg(
        F.sum("events").alias("events"), F.hll_union_agg("users").alias("users")
    )


# Event counts per day and action type, from rows with ``event_timestamp`` and ``action_type``.
DAILY_ACTION_COUNTS = Summary(
    "daily_action_counts",
    {"event_date": "date", "action_type": "string", "events": "bigint"},
    _count_actions,
    _add_action_counts,
    week_range("event_date"),
)

# Daily event counts and HyperLogLog sketches of distinct users, built from facts.
DAILY_USER_SKETCHES = Summary(
    "daily_user_sketches",
    {"event_date": "date", "events": "bigint", "users": "binary"},
    _build_user_sketches,
    _union_sketches,
    week_range("event_date"),
)


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and approximate distinct users per day, week and month."""
    period_starts = {
        "day": F.col("event_date"),
        "week": clock.week_start("event_date"),
        "month": clock.month_start("event_date"),
    }
    period_sketches = daily_sketches.withColumns(period_starts).unpivot(
        ["events", "users"], list(period_starts), "grain", "period_start"
    )
    return period_sketches.groupBy("grain", "period_start").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def diff_action_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each row of the daily action counts as 'inserted', 'updated' or 'unchanged' by a merge."""
    join_keys = ["event_date", "action_type"]
    joined = after.join(
        before.select(*join_keys, F.col("events").alias("events_before")),
        join_keys,
        "left",
    )
    events_before = F.coalesce("events_before", F.lit(0))
    events_added = F.col("events") - events_before
    change_kind = (
        F.when(events_before == 0, "inserted")
        .when(events_added == 0, "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        *join_keys,
        events_before.alias("events_before"),
        events_added.alias("events_added"),
        "events",
        change_kind.alias("change_kind"),
    )
