"""Backfill the star schema directly from raw lines, as a full load or incrementally by arrival date."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock, limits
from eventmart.model import QUARANTINE, STAGING, STAR_TABLES
from eventmart.operators import records
from eventmart.plans import marts, staging
from eventmart.plans.day_batches import add_events_by_day
from eventmart.quality import constraints
from eventmart.session import run_concurrently
from eventmart.sources.warehouse import Load, Warehouse, read_partitioned

log = logging.getLogger(__name__)

_LAST_DAY_CURSOR = "backlog_date"


@dataclass(frozen=True)
class DailyLoad:
    """Row counts for one arrival date's load, and the star schema totals after it."""

    load_date: date
    raw_records: int
    staged_rows: int
    new_users: int
    new_actions: int
    new_facts: int
    total_users: int
    total_actions: int
    total_facts: int


def build_star(warehouse: Warehouse, lines: DataFrame) -> dict[str, int]:
    """Load raw lines into an empty warehouse in one commit. Nothing is committed if a constraint is violated."""
    load = warehouse.begin_first("build_star")
    counts = staging.stage_records(load, records.validate_lines(lines))
    counts.update(marts.prepare_mart_load(load))
    star_tables = {table: load.read(table) for table in STAR_TABLES}
    constraints.require_passed(
        constraints.check_rules(star_tables, constraints.star_rules(*STAR_TABLES))
    )
    load.commit(**counts)
    log.info("Star built: %s", counts)
    return counts


def load_backlog(warehouse: Warehouse, lines: DataFrame) -> list[DailyLoad]:
    """Load lines with one commit per calendar date of ``arrived_at``, oldest first.

    A cursor tracks the last completed day, so rerunning an interrupted call resumes from the next day. Late lines
    for that day or earlier are also loaded, unless their ``record_id`` is already staged or quarantined.
    """
    load = warehouse.begin("backlog_day")
    lines = lines.withColumn("load_date", clock.day_of("arrived_at"))
    if _LAST_DAY_CURSOR in load.cursors:
        lines = _filter_unprocessed_lines(load, lines)
    paths_by_day = _write_by_day(load, lines)
    if not paths_by_day:
        return []

    all_paths = [path for paths in paths_by_day.values() for path in paths.values()]
    routed = read_partitioned(
        load.spark,
        all_paths,
        {**STAGING.columns, "load_date": "date", "table": "string"},
    )
    is_staged = F.col("table") == STAGING.name
    daily_counts, total_users, total_actions, total_facts = run_concurrently(
        load.spark,
        routed.groupBy("load_date")
        .agg(F.count("*"), F.count_if(is_staged), F.count_if(~limits.within_limits()))
        .collect,
        *[load.read(table).count for table in STAR_TABLES],
    )
    input_counts = {
        day: {"raw_records": raw_count, "staged_rows": staged_count}
        for day, raw_count, staged_count, _ in daily_counts
    }
    overlong_counts = {day: count for day, _, _, count in daily_counts}

    daily_loads, base_load_ts = [], load.load_ts
    for day, new_counts in add_events_by_day(
        load, routed.filter(is_staged & limits.within_limits()), list(paths_by_day)
    ):
        staged_folders = staging.attach_routed(load, paths_by_day[day])
        if overlong_counts[day]:
            staging.hold_back_overlong_rows(load, staged_folders)
        load.raise_flag(STAGING, staged_folders, staging.LOADABLE_CONDITION)
        load.cursors[_LAST_DAY_CURSOR] = max(
            day.isoformat(), load.cursors.get(_LAST_DAY_CURSOR, "")
        )
        load.load_ts = base_load_ts + timedelta(
            microseconds=(day - date(1970, 1, 1)).days
        )
        load.commit(**input_counts[day], **new_counts)
        log.info("Loaded %s: %s", day, new_counts)
        total_users = total_users + new_counts["new_users"]
        total_actions = total_actions + new_counts["new_actions"]
        total_facts = total_facts + new_counts["new_facts"]
        daily_loads.append(
            DailyLoad(
                day,
                **input_counts[day],
                **new_counts,
                total_users=total_users,
                total_actions=total_actions,
                total_facts=total_facts,
            )
        )
    return daily_loads


def _filter_unprocessed_lines(load: Load, lines: DataFrame) -> DataFrame:
    is_completed_day = F.col("load_date") <= date.fromisoformat(
        load.cursors[_LAST_DAY_CURSOR]
    )
    old_lines = lines.filter(is_completed_day)
    record_id = F.col("record_id")
    null_id_count, min_id, max_id = old_lines.agg(
        F.count_if(record_id.isNull()), F.min(record_id), F.max(record_id)
    ).first()
    if null_id_count or min_id is not None and staging.DELETED_CURSOR in load.cursors:
        raise ValueError(
            "Lines of days that are done cannot be told from those loaded; pass only later days."
        )
    if min_id is None:
        return lines
    ingested_ids = (
        load.read(STAGING)
        .select(record_id)
        .union(load.read(QUARANTINE).select(record_id))
    )
    late_lines = old_lines.join(
        ingested_ids.filter(record_id.between(min_id, max_id)), "record_id", "left_anti"
    )
    return lines.filter(~is_completed_day).unionByName(late_lines)


def _write_by_day(load: Load, lines: DataFrame) -> dict[date, dict[str, str]]:
    """Parse, validate and write the whole backlog in one pass. Returns the output paths by day and table name.

    Each day gets its own load timestamp, one microsecond after the previous day's.
    """
    load_ts = F.timestamp_add(
        "MICROSECOND",
        F.unix_date("load_date"),
        clock.timestamp_ntz_literal(load.load_ts),
    )
    routed = staging.route_records(
        records.validate_lines(lines), load_ts, load_date="date"
    )
    paths, _ = load.warehouse.write_split("intake", routed, ["load_date", "table"])
    paths_by_day = defaultdict(dict)
    for (day, table), path in paths.items():
        paths_by_day[date.fromisoformat(day)][table] = path
    return paths_by_day
