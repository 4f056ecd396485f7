"""Append validated records to the staging table and track which rows have been loaded into the marts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock, limits
from eventmart.model import EVENT_COLUMNS, HELD_BACK, QUARANTINE, STAGING
from eventmart.operators import records
from eventmart.sources.warehouse import Folder, Load, Snapshot, conform_to_schema

# Matches pending rows eligible for a mart load. Other rows stay pending without blocking the load.
LOADABLE_CONDITION = limits.within_limits_sql()
# Cursor keys for the held-back row count and the time of the last delete from staging.
HELD_BACK_CURSOR = HELD_BACK.name
DELETED_CURSOR = "staging_deleted_at"


def stage_records(load: Load, validated_df: DataFrame) -> dict[str, int]:
    """Append 'ok' records to staging as pending, and all others to the quarantine, in one pass.

    Returns the run's counters: records read, staged and rejected, plus rejected counts by status.
    """
    is_staged = F.col("table") == STAGING.name
    is_first_part = records.is_first_part()
    paths, metrics = load.warehouse.write_split(
        "intake",
        route_records(validated_df, clock.timestamp_ntz_literal(load.load_ts)),
        ["table"],
        staged_rows=F.count_if(is_staged),
        rejected_rows=F.count_if(~is_staged & is_first_part),
        **{
            status: F.count_if((F.col("status") == status) & is_first_part)
            for status in records.ERROR_REASONS
        },
    )
    attach_routed(load, {table: path for (table,), path in paths.items()})
    del metrics["rows"]
    return {"raw_records": metrics["staged_rows"] + metrics["rejected_rows"], **metrics}


def route_records(
    validated_df: DataFrame, load_ts: Column, **extra_columns: str
) -> DataFrame:
    """Conform each validated record for its target table and store that table's name in ``table``.

    ``extra_columns`` maps the names of additional columns to keep to their types.
    """
    is_valid = F.col("status") == "ok"
    routed_df = validated_df.filter(F.col("status") != "no_records").withColumns(
        {
            "table": F.when(is_valid, STAGING.name).otherwise(QUARANTINE.name),
            **{name: F.when(is_valid, F.col(name)) for name in EVENT_COLUMNS},
            "is_processed": F.lit(False),
            "load_ts": load_ts,
            "payload": F.when(~is_valid, F.col("payload")),
            "error_reason": records.error_reason(F.col("status")),
        }
    )
    return conform_to_schema(
        routed_df,
        {**STAGING.columns, **QUARANTINE.columns, **extra_columns, "table": "string"},
    )


def attach_routed(load: Load, paths_by_table: dict[str, str]) -> list[Folder]:
    """Attach folders of routed records to their target tables and return the new staging folders."""
    folders_by_table = {name: [Folder(path)] for name, path in paths_by_table.items()}
    for table in (STAGING, QUARANTINE):
        load.attach(table, folders_by_table.get(table.name, []))
    return folders_by_table.get(STAGING.name, [])


def list_pending_folders(snapshot: Snapshot) -> list[Folder]:
    """List the staging folders that have not been fully processed by a mart load."""
    return [
        folder
        for folder in snapshot.folders_of(STAGING)
        if LOADABLE_CONDITION not in folder.flagged
    ]


def read_pending(snapshot: Snapshot) -> DataFrame:
    """Read unprocessed rows from pending folders. Cost scales with the backlog, not the size of staging."""
    return snapshot.read_unflagged(STAGING, list_pending_folders(snapshot))


def read_all_pending(snapshot: Snapshot) -> DataFrame:
    """Read all rows with ``is_processed`` false, including held-back rows, without scanning processed folders."""
    return read_pending(snapshot).unionByName(snapshot.read(HELD_BACK))


def mark_processed(load: Load) -> None:
    """Mark the pending rows eligible for a mart load as processed. Rows staged later are not affected."""
    folders = list_pending_folders(load)
    hold_back_overlong_rows(load, folders)
    load.raise_flag(STAGING, folders, LOADABLE_CONDITION)


def hold_back_overlong_rows(load: Load, folders: list[Folder]) -> None:
    """Copy overlong pending rows to the held-back table before their folders are marked fully processed."""
    write_result = load.append(
        HELD_BACK, load.read_unflagged(STAGING, folders).filter(~limits.within_limits())
    )
    load.cursors[HELD_BACK_CURSOR] = (
        load.cursors.get(HELD_BACK_CURSOR, 0) + write_result.metrics["rows"]
    )


def day_predicate(column: str, day: date) -> str:
    """Build a SQL predicate for one calendar day, using a range so that Parquet can skip row groups."""
    return f"{column} >= TIMESTAMP_NTZ '{day}' AND {column} < TIMESTAMP_NTZ '{day + timedelta(days=1)}'"
