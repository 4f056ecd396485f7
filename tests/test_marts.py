"""Tests for loading staging data into the star schema."""

import logging

import pytest

from eventmart.model import DIM_ACTIONS, DIM_USERS, FACTS, STAGING, STAR_TABLES, USERS
from eventmart.operators import star
from eventmart.plans import daily, day_batches, marts, staging, strict_marts
from eventmart.quality import constraints
from eventmart.sources.warehouse import ConcurrentLoadError, Load
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_fact_row,
    make_record,
    make_staging_row,
    append_rows,
    values,
)

EXISTING_FACT = make_fact_row(2**40, user=2**35, action=9)


@pytest.fixture
def existing(warehouse):
    """Return a warehouse seeded with one fact and its dimension rows, using keys that require 64 bits."""
    append_rows(
        warehouse,
        dim_users=[(2**35, "ann")],
        dim_actions=[(9, "click")],
        fact_user_actions=[EXISTING_FACT],
    )
    return warehouse


def loaded_users(warehouse) -> list[str]:
    """Validate all star schema constraints and return the user ID of each fact."""
    tables = {table: warehouse.read(table) for table in STAR_TABLES}
    constraints.require_passed(
        constraints.check_rules(tables, constraints.star_rules(*STAR_TABLES))
    )
    return values(
        star.join_dimensions(tables[FACTS], tables[DIM_USERS], tables[DIM_ACTIONS]),
        "user_id",
    )


def read_processed_flags(warehouse) -> dict[str, bool | None]:
    return dict(warehouse.read(STAGING).select("user_id", "is_processed").collect())


def test_loads_only_pending_rows_within_length_limits_including_duplicates(
    existing, caplog
):
    skipped_rows = [
        make_staging_row("done", flag=True),
        make_staging_row("unflagged", flag=None),
        make_staging_row("long", device="d" * 101),
    ]
    append_rows(
        existing,
        stg_logs=[
            make_staging_row("ann"),
            make_staging_row("Ann"),
            make_staging_row("Ann"),
            *skipped_rows,
        ],
    )
    with caplog.at_level(logging.WARNING):
        counts = marts.load_marts(existing)

    assert counts == {
        "new_users": 1,
        "new_actions": 0,
        "new_facts": 3,
        "held_back_rows": 1,
        "null_key_facts": 0,
    }
    assert "1 rows stay pending" in caplog.text
    assert loaded_users(existing) == ["Ann", "Ann", "ann", "ann"]
    assert read_processed_flags(existing) == {
        "ann": True,
        "Ann": True,
        "done": True,
        "unflagged": None,
        "long": False,
    }


def test_load_preserves_existing_keys_and_assigns_higher_keys(existing):
    for batch in range(2):
        append_rows(
            existing,
            stg_logs=[
                make_staging_row(f"user {n + batch * 30}", f"action {n % 3 + batch}")
                for n in range(60)
            ],
        )
        snapshot_before = existing.snapshot()
        marts.load_marts(existing)
        for table in STAR_TABLES:
            key_column = next(iter(table.columns))
            rows_before, rows_after = (
                snapshot.read(table).orderBy(key_column).collect()
                for snapshot in (snapshot_before, existing.snapshot())
            )
            assert rows_after[: len(rows_before)] == rows_before and len(
                rows_after
            ) > len(rows_before)
    assert len(loaded_users(existing)) == 121


def test_load_is_idempotent(existing):
    append_rows(
        existing, stg_logs=[make_staging_row("bob"), make_staging_row("x" * 51)]
    )
    marts.load_marts(existing)
    version = existing.snapshot().version
    assert marts.load_marts(existing) == {"held_back_rows": 1}
    assert marts.load_distinct_events(existing).isEmpty()
    assert strict_marts.load_marts_strictly(existing) == []
    assert existing.snapshot().version == version


def test_uncommitted_load_is_not_visible_and_can_be_retried(existing):
    append_rows(existing, stg_logs=[make_staging_row("bob")])
    marts.prepare_mart_load(existing.begin("stopped"))
    assert (loaded_users(existing), read_processed_flags(existing)) == (
        ["ann"],
        {"bob": False},
    )
    marts.load_marts(existing)
    assert (loaded_users(existing), read_processed_flags(existing)) == (
        ["ann", "bob"],
        {"bob": True},
    )


def test_concurrent_staging_write_fails_commit_and_leaves_rows_pending(existing):
    append_rows(existing, stg_logs=[make_staging_row("bob")])
    load = existing.begin("overtaken")
    marts.prepare_mart_load(load)
    append_rows(existing, stg_logs=[make_staging_row("cy")])
    with pytest.raises(ConcurrentLoadError):
        load.commit()
    assert read_processed_flags(existing) == {"bob": False, "cy": False}


def test_null_keys_warn_unless_fail_on_null_keys_is_set(existing):
    append_rows(
        existing,
        stg_logs=[make_staging_row()],
        fact_user_actions=[make_fact_row(1, user=None)],
    )
    with pytest.raises(constraints.QualityError):
        marts.load_marts(existing, fail_on_null_keys=True)
    assert read_processed_flags(existing) == {"ann": False}
    assert marts.load_marts(existing)["null_key_facts"] == 1


def test_each_load_counts_null_keys_across_entire_fact_table(existing):
    null_key_counts = []
    for fact_rows in ([], [make_fact_row(1, time=None)], []):
        append_rows(
            existing, stg_logs=[make_staging_row()], fact_user_actions=fact_rows
        )
        null_key_counts.append(marts.load_marts(existing)["null_key_facts"])
    assert null_key_counts == [0, 1, 1]


def test_duplicate_dimension_member_does_not_cause_join_fanout(existing):
    append_rows(
        existing, stg_logs=[make_staging_row("bob")], dim_users=[(8, "bob"), (7, "bob")]
    )
    marts.load_marts(existing)
    assert values(existing.read(FACTS), "user_key") == [7, 2**35]


def test_new_dimension_members_do_not_reuse_orphaned_foreign_keys(warehouse):
    append_rows(
        warehouse,
        stg_logs=[make_staging_row()],
        fact_user_actions=[make_fact_row(1, user=500, action=700)],
    )
    marts.load_marts(warehouse)
    assert values(warehouse.read(DIM_USERS), "user_key") > [500]
    assert values(warehouse.read(DIM_ACTIONS), "action_key") > [700]


def test_update_dimension_is_idempotent(existing):
    append_rows(
        existing,
        stg_logs=[
            make_staging_row("ann"),
            make_staging_row("ann "),
            make_staging_row("ann "),
            make_staging_row("x" * 51),
        ],
    )
    assert marts.update_dimension(existing, USERS) == 1
    users_before = existing.read(DIM_USERS).collect()
    assert marts.update_dimension(existing, USERS) == 0
    assert_same_rows(existing.read(DIM_USERS), users_before)


def test_distinct_load_deduplicates_events_and_marks_all_duplicates_processed(existing):
    append_rows(
        existing,
        stg_logs=[
            make_staging_row("ann"),
            *[make_staging_row("bob", device=None)] * 3,
            make_staging_row("bob", device=""),
        ],
    )
    inserted_df = marts.load_distinct_events(existing)
    assert_same_rows(
        inserted_df.select("device", "staged_copies"), [(None, 3), ("", 1)]
    )
    stored_df = existing.read(FACTS).filter(f"fact_key > {EXISTING_FACT[0]}")
    assert_same_rows(
        stored_df.select("fact_key", "device"), inserted_df.select("fact_key", "device")
    )
    assert (loaded_users(existing), read_processed_flags(existing)) == (
        ["ann", "bob", "bob"],
        {"ann": True, "bob": True},
    )


def test_strict_load_commits_per_day_and_leaves_invalid_day_pending(
    existing, monkeypatch
):
    monkeypatch.setattr(day_batches, "_DAYS_PER_PASS", 2)
    users_by_day = {0: ["bob"], 1: ["cy", "x" * 51], 2: ["bob", "dee"]}
    append_rows(
        existing,
        stg_logs=[
            make_staging_row(user, load_ts=timestamp_at(days=day))
            for day in users_by_day
            for user in users_by_day[day]
        ],
    )
    append_rows(
        existing, stg_logs=[make_staging_row("dee", load_ts=timestamp_at(days=3))]
    )
    snapshot_before = existing.snapshot()
    outcomes = strict_marts.load_marts_strictly(existing)

    assert [(outcome.new_users, outcome.total_facts) for outcome in outcomes] == [
        (1, 2),
        (0, 2),
        (1, 4),
        (0, 5),
    ]
    assert read_processed_flags(existing) == {
        "bob": True,
        "cy": False,
        "x" * 51: False,
        "dee": True,
    }
    assert loaded_users(existing) == ["ann", "bob", "bob", "dee", "dee"]
    first_day_snapshot = existing.snapshot(snapshot_before.version + 1)
    assert values(first_day_snapshot.read(DIM_USERS), "user_id") == ["ann", "bob"]
    assert first_day_snapshot.read(STAGING).filter("is_processed").count() == 1

    assert [
        folder.path for folder in staging.list_pending_folders(existing.snapshot())
    ] == [snapshot_before.folders_of(STAGING)[0].path]
    assert [
        outcome.outcome for outcome in strict_marts.load_marts_strictly(existing)
    ] == ["rolled_back"]
    assert marts.load_marts(existing)["new_facts"] == 1


def test_daily_load_retries_each_task_once(existing, landing, monkeypatch):
    failed_jobs, original_commit = set(), Load.commit

    def fail_once_per_job(load, **counts):
        if load.job not in failed_jobs:
            failed_jobs.add(load.job)
            raise OSError("made up for the test")
        original_commit(load, **counts)

    monkeypatch.setattr(Load, "commit", fail_once_per_job)
    landing.deliver("a.json", [make_record(user_id="bob")])
    assert daily.run_daily_load(existing, *landing.folders)["new_facts"] == 1
    assert failed_jobs == {"extract", "mart_load"}
    assert daily.run_daily_load(existing, *landing.folders) == {}
    assert loaded_users(existing) == ["ann", "bob"]
