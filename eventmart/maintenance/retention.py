"""Retention jobs that delete expired, processed staging rows and inactive users. Each job is a single commit.

Superseded folders are released afterwards (see :meth:`Warehouse.release`). Folders written by an earlier run are
reported rather than deleted, and still contain the deleted rows until their owner removes them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock, periods
from eventmart.maintenance import rewrites
from eventmart.model import (
    DIM_ACTIONS,
    DIM_USERS,
    ERROR_RECORDS,
    EVENT_COLUMNS,
    FACTS,
    QUARANTINE,
    STAGING,
    Table,
)
from eventmart.operators import records, star
from eventmart.operators.frames import union_all
from eventmart.operators.skew import lookup, spread
from eventmart.plans import key_cursors, staging
from eventmart.session import run_concurrently
from eventmart.sources.scratch import materialize, materialize_measured, scratch_scope
from eventmart.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

_PURGE_OUTCOME_COLUMNS = (
    "unprocessed_rows",
    "recent_rows",
    "unmatched_rows",
    "purged_rows",
)
_ERASED_COUNT_COLUMNS = {
    DIM_USERS: "members_erased",
    FACTS: "facts_erased",
    STAGING: "staged_erased",
    ERROR_RECORDS: "rejects_erased",
    QUARANTINE: "quarantined_erased",
}


@dataclass(frozen=True)
class DeletionResult:
    """A job's deletion report and the superseded folders that their owner still has to remove."""

    report: DataFrame
    folders_to_remove: list[str]


def purge_staging(warehouse: Warehouse, retention_days: int) -> DeletionResult:
    """Delete processed staging rows loaded more than ``retention_days`` before the latest load.

    Rows whose event is missing from the star schema are retained. Reports the unprocessed, recent, unmatched,
    purged and remaining row counts per ``load_ts``.
    """
    load = warehouse.begin("purge_staging")
    staged = rewrites.read_with_directory(load, STAGING)
    latest_load_ts = staged.agg(F.max("load_ts")).first()[0] or load.load_ts
    is_expired = F.col("load_ts") < clock.timestamp_ntz_literal(
        datetime.combine(latest_load_ts, time()) - timedelta(days=retention_days)
    )
    unmatched_events = _find_unmatched_events(
        load, staged.filter(F.col("is_processed") & is_expired)
    )

    def with_purge_outcome(df: DataFrame) -> DataFrame:
        conditions = (
            ~F.col("is_processed").eqNullSafe(True),
            ~is_expired,
            F.col("is_lost"),
            F.lit(True),
        )
        outcome = F.coalesce(
            *[
                F.when(condition, name)
                for condition, name in zip(conditions, _PURGE_OUTCOME_COLUMNS)
            ]
        )
        return lookup(
            df.withColumn("event", F.struct(*EVENT_COLUMNS)),
            unmatched_events,
            ["event"],
            "left",
        ).withColumn("fate", outcome)

    is_purged = F.col("fate") == "purged_rows"
    outcome_counts, metrics = materialize_measured(
        with_purge_outcome(staged).groupBy("load_ts", "directory", "fate").count(),
        "fates",
        directories=rewrites.collect_directories(is_purged),
        purged=F.sum(F.when(is_purged, F.col("count"))),
    )
    if metrics["purged"]:
        rewrites.rewrite_folders(
            load,
            STAGING,
            metrics["directories"],
            lambda df: with_purge_outcome(df).filter(~is_purged),
        )
        _commit(load, purged_rows=metrics["purged"])

    remaining_counts = (
        load.read(STAGING)
        .groupBy("load_ts", F.lit("remaining_rows").alias("fate"))
        .count()
    )
    by_load = (
        outcome_counts.drop("directory")
        .unionByName(remaining_counts)
        .groupBy("load_ts")
    )
    report = (
        by_load.pivot("fate", [*_PURGE_OUTCOME_COLUMNS, "remaining_rows"])
        .sum("count")
        .fillna(0)
    )
    return DeletionResult(report, _cleanup_superseded_folders(warehouse, [STAGING]))


def erase_users_idle_since(
    warehouse: Warehouse, cutoff: datetime, derived_tables: Iterable[Table] = ()
) -> DeletionResult:
    """Erase users with no events at or after ``cutoff`` and no pending rows. Their surrogate keys are never reused.

    Their rows are deleted atomically from the user dimension, the facts, staging, the error store and the quarantine,
    and the report counts them per ``user_id``. They are also deleted from any ``derived_tables`` with a user id or
    key column. Archived files and exports are not modified.
    """
    load = warehouse.begin("erase_users")
    tables = [
        *_ERASED_COUNT_COLUMNS,
        *(
            t
            for t in derived_tables
            if load.folders_of(t) and t.columns.keys() & DIM_USERS.columns
        ),
    ]
    user_row_counts = materialize(
        _count_user_rows_by_directory(load, tables, cutoff), "holdings"
    )
    source = F.col("source")
    is_dormant = F.bool_or(source.isin(DIM_USERS.name, STAGING.name)) & ~F.bool_or(
        "is_active"
    )
    count_columns = [
        F.sum(F.col("rows") * (source == t.name).cast("int")).alias(name)
        for t, name in _ERASED_COUNT_COLUMNS.items()
    ]
    dormant_users = (
        user_row_counts.groupBy("user_id")
        .agg(is_dormant.alias("is_dormant"), *count_columns)
        .filter("is_dormant")
    )
    report, metrics = materialize_measured(dormant_users.drop("is_dormant"), "erased")
    if metrics["rows"]:
        with scratch_scope(load.spark):
            _delete_users(
                load,
                tables,
                user_row_counts,
                materialize(report.select("user_id"), "erased-ids"),
            )
        _commit(load, erased_users=metrics["rows"])
    return DeletionResult(report, _cleanup_superseded_folders(warehouse, tables))


def _find_unmatched_events(load: Load, expired: DataFrame) -> DataFrame:
    """Return the distinct events with no matching fact, each packed into a struct for null-safe joins."""
    facts = load.read_dates(
        FACTS, expired.agg(periods.collect_distinct_dates("event_timestamp")).first()[0]
    )
    unmatched = star.find_new_events(
        expired,
        star.join_dimensions(facts, load.read(DIM_USERS), load.read(DIM_ACTIONS)),
    )
    return materialize(
        unmatched.select(
            F.struct(*EVENT_COLUMNS).alias("event"), F.lit(True).alias("is_lost")
        ),
        "lost-events",
    )


def _count_user_rows_by_directory(
    load: Load, tables: list[Table], cutoff: datetime
) -> DataFrame:
    """Count ``rows`` per ``user_id``, ``source`` table and ``directory``, and flag groups that make the user active."""
    is_recent = F.col("event_timestamp") >= clock.timestamp_ntz_literal(cutoff)
    active_conditions = {
        FACTS: is_recent,
        STAGING: is_recent | F.col("is_processed").eqNullSafe(False),
    }

    def count_user_rows(table: Table) -> DataFrame:
        df = _with_user_id(rewrites.read_with_directory(load, table))
        row_counts = df.groupBy(
            "user_key" if _has_only_surrogate_key(table) else "user_id", "directory"
        ).agg(
            F.count("*").alias("rows"),
            F.bool_or(active_conditions.get(table, F.lit(False))).alias("is_active"),
        )
        if _has_only_surrogate_key(table):
            row_counts = row_counts.join(load.read(DIM_USERS), "user_key").drop(
                "user_key"
            )
        return row_counts.withColumn("source", F.lit(table.name))

    return union_all(map(count_user_rows, tables))


def _delete_users(
    load: Load, tables: list[Table], user_row_counts: DataFrame, user_ids: DataFrame
) -> None:
    affected_directories = (
        user_row_counts.join(user_ids, "user_id", "left_semi")
        .groupBy("source")
        .agg(rewrites.collect_directories())
    )
    directories_by_table, user_keys, _ = run_concurrently(
        load.spark,
        lambda: dict(affected_directories.collect()),
        partial(
            materialize,
            load.read(DIM_USERS)
            .join(user_ids, "user_id", "left_semi")
            .select("user_key"),
            "erased-keys",
        ),
        partial(key_cursors.remember_highest, load),
    )

    def delete_from(table: Table) -> None:
        erased_users = user_keys if _has_only_surrogate_key(table) else user_ids
        directories = directories_by_table.get(table.name, [])

        def drop_erased_users(df: DataFrame) -> DataFrame:
            return lookup(
                _with_user_id(df), erased_users, erased_users.columns, "left_anti"
            )

        rewrites.rewrite_folders(load, table, directories, drop_erased_users)

    run_concurrently(load.spark, *[partial(delete_from, table) for table in tables])


def _has_only_surrogate_key(table: Table) -> bool:
    return "user_key" in table.columns and "user_id" not in table.columns


def _with_user_id(df: DataFrame) -> DataFrame:
    """Extract ``user_id`` for rejected records, which store it only in their raw payload."""
    if "payload" not in df.columns:
        return df
    return records.flatten(records.parse_lines(spread(df))).select(
        *df.columns, "user_id"
    )


def _commit(load: Load, **counts: int) -> None:
    load.cursors[staging.DELETED_CURSOR] = load.load_ts.isoformat()
    load.commit(**counts)


def _cleanup_superseded_folders(warehouse: Warehouse, tables: list[Table]) -> list[str]:
    folders_to_remove = warehouse.release(tables)
    if folders_to_remove:
        log.warning(
            "%d superseded folders may still hold deleted rows, and have to be removed",
            len(folders_to_remove),
        )
    return folders_to_remove
