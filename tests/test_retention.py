"""Purging staging and erasing users. All users and rejects are made up for the tests."""

import duckdb

from eventmart.maintenance import compaction, facts, locations, retention
from eventmart.model import DIM_USERS, ERROR_RECORDS, FACTS, QUARANTINE, STAGING
from eventmart.plans import daily, marts, staging
from eventmart.sources.warehouse import Warehouse
from eventmart.views import DERIVED_TABLES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_json_line,
    make_record,
    make_staging_row,
    append_rows,
    values,
)


def read_all_parquet_text(folder) -> str:
    """Return the contents of all Parquet files under ``folder`` as text, including files no table references."""
    return repr(
        [duckdb.sql(f"FROM '{file}'").fetchall() for file in folder.rglob("*.parquet")]
    )


def test_purge_deletes_only_expired_loaded_rows(warehouse, tmp_path):
    retained_rows = [
        make_staging_row("lost", flag=True),
        make_staging_row("x" * 51),
        make_staging_row("odd", flag=None),
    ]
    append_rows(warehouse, stg_logs=[make_staging_row(device=None), *retained_rows])
    append_rows(
        warehouse, stg_logs=[make_staging_row("recent", load_ts=timestamp_at(days=1))]
    )
    marts.load_marts(warehouse)
    append_rows(
        warehouse,
        stg_logs=[make_staging_row("new", load_ts=timestamp_at(days=31, hours=23))],
    )
    snapshot_before = warehouse.snapshot()
    result = retention.purge_staging(warehouse, retention_days=30)

    assert (
        result.report.filter("purged_rows > 0").collect()
        == [(timestamp_at(), 2, 0, 1, 1, 3)]
        and result.folders_to_remove == []
    )
    expected_flags = {
        "lost": True,
        "x" * 51: False,
        "odd": None,
        "recent": True,
        "new": False,
    }
    assert_same_rows(
        warehouse.read(STAGING).select("user_id", "is_processed"),
        list(expected_flags.items()),
    )
    assert values(staging.read_pending(warehouse.snapshot()), "user_id") == ["new"]
    assert "ann" not in read_all_parquet_text(tmp_path / "ware house" / STAGING.name)
    assert warehouse.snapshot().folders_of(FACTS) == snapshot_before.folders_of(FACTS)
    retention.purge_staging(warehouse, retention_days=30)
    assert warehouse.latest_version() == snapshot_before.version + 1


def test_purge_lists_folders_from_previous_runs_without_deleting_them(spark, warehouse):
    append_rows(
        warehouse,
        stg_logs=[make_staging_row(), make_staging_row(load_ts=timestamp_at(days=40))],
    )
    marts.load_marts(warehouse)
    snapshot_before = warehouse.snapshot()
    result = retention.purge_staging(
        Warehouse(spark, warehouse.root), retention_days=30
    )
    assert result.folders_to_remove == [
        folder.path for folder in snapshot_before.folders_of(STAGING)
    ]
    assert (snapshot_before.read(STAGING).count(), warehouse.read(STAGING).count()) == (
        2,
        1,
    )


def test_erasure_removes_user_from_all_files_and_keys_are_not_reused(
    warehouse, landing, tmp_path
):
    rejected_rows = [
        (1, timestamp_at(), make_json_line(user_id="sleeper")),
        (2, timestamp_at(), "{"),
    ]
    append_rows(
        warehouse,
        stg_logs=[make_staging_row("ann", time=timestamp_at(days=9))],
        error_records=rejected_rows,
    )
    marts.load_marts(warehouse)
    landing.deliver(
        "a.json",
        [
            make_record(user_id="sleeper"),
            make_record(user_id="sleeper", timestamp="now"),
            {},
        ],
    )
    daily.run_daily_load(warehouse, *landing.folders)
    compaction.compact(warehouse, (STAGING, DIM_USERS, FACTS))
    locations.merge_new_facts(warehouse)
    facts.store_by_day(warehouse, warehouse.read(FACTS))
    append_rows(warehouse, stg_logs=[make_staging_row("waiting")])
    max_user_key = max(values(warehouse.read(DIM_USERS), "user_key"))

    result = retention.erase_users_idle_since(
        warehouse, timestamp_at(days=9), DERIVED_TABLES
    )
    assert result.report.collect() == [("sleeper", 1, 1, 1, 1, 1)]
    assert values(warehouse.read(locations.LOCATION_HISTORY), "user_id") == ["ann"]
    assert "sleeper" not in read_all_parquet_text(tmp_path / "ware house")
    assert [
        warehouse.read(table).count()
        for table in (FACTS, STAGING, ERROR_RECORDS, QUARANTINE)
    ] == [1, 2, 1, 1]
    assert retention.erase_users_idle_since(
        warehouse, timestamp_at(days=9)
    ).report.isEmpty()
    marts.load_marts(warehouse)
    assert (
        warehouse.read(DIM_USERS).filter("user_id = 'waiting'").first().user_key
        > max_user_key
    )
