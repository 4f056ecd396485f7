"""Tests for backfilling the star schema from raw log lines."""

import pytest

from eventmart.model import DIM_USERS, FACTS, QUARANTINE, RAW_LOGS, STAGING, STAR_TABLES
from eventmart.operators import keys
from eventmart.plans import backfill, marts, strict_marts
from eventmart.quality.constraints import QualityError
from eventmart.sources.warehouse import Load
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_input_df,
    make_json_line,
    make_staging_row,
    append_rows,
    values,
)

PAYLOADS_BY_DAY = {
    0: [
        make_json_line(user_id="ann"),
        make_json_line(user_id="ann"),
        make_json_line(user_id="x" * 51),
    ],
    1: [make_json_line(user_id=None)],
    5: [make_json_line(user_id="ann"), make_json_line(user_id="bob"), ""],
}


@pytest.fixture
def lines(spark):
    records = [
        (timestamp_at(days=day), payload)
        for day, payloads in PAYLOADS_BY_DAY.items()
        for payload in payloads
    ]
    return make_input_df(
        spark,
        RAW_LOGS,
        [(record_id, "a.jsonl", *record) for record_id, record in enumerate(records)],
    )


def assert_fully_loaded(warehouse):
    users = dict(warehouse.read(DIM_USERS).collect())
    facts = warehouse.read(FACTS).orderBy("record_id").collect()
    assert [(row.record_id, users[row.user_key]) for row in facts] == [
        (0, "ann"),
        (1, "ann"),
        (4, "ann"),
        (5, "bob"),
    ]
    assert (
        len({row.fact_key for row in facts}) == 4 and len(users) == 2 and min(users) > 0
    )
    assert values(warehouse.read(STAGING).filter("NOT is_processed"), "record_id") == [
        2
    ]
    assert_same_rows(
        warehouse.read(QUARANTINE).select("record_id", "status"),
        [(3, "missing"), (6, "not_object")],
    )
    assert marts.load_marts(warehouse) == {"held_back_rows": 1}


def test_build_star_commits_once_and_requires_empty_warehouse(warehouse, lines):
    backfill.build_star(warehouse, lines)
    assert_fully_loaded(warehouse)
    assert warehouse.snapshot().version == 1
    with pytest.raises(ValueError, match="holds data already"):
        backfill.build_star(warehouse, lines)


def test_build_star_does_not_commit_on_constraint_violation(
    warehouse, lines, monkeypatch
):
    monkeypatch.setattr(
        keys, "number_rows", lambda df, key, above: df.selectExpr("*", f"1 AS {key}")
    )
    with pytest.raises(
        QualityError, match="fact_user_actions.fact_key breaks unique in 4 rows"
    ):
        backfill.build_star(warehouse, lines)
    assert warehouse.snapshot().version == 0


def test_backlog_load_resumes_after_last_committed_day(warehouse, lines, monkeypatch):
    commit = Load.commit
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Load,
            "commit",
            lambda load, **counts: 1 / 0 if load.version else commit(load, **counts),
        )
        backfill.load_backlog(warehouse, lines)
    initial_users = warehouse.read(DIM_USERS).collect()
    assert [row.user_id for row in initial_users] == ["ann"]
    assert warehouse.read(STAGING).count() == 3

    resumed_batches = backfill.load_backlog(warehouse, lines)
    assert [
        (batch.staged_rows, batch.new_users, batch.total_facts)
        for batch in resumed_batches
    ] == [(0, 0, 2), (2, 1, 4)]
    assert (
        warehouse.read(DIM_USERS).filter("user_id = 'ann'").collect() == initial_users
    )
    assert_fully_loaded(warehouse)
    assert backfill.load_backlog(warehouse, lines) == []
    assert warehouse.snapshot().version == 3


def test_late_arriving_records_are_loaded_exactly_once(spark, warehouse, lines):
    backfill.load_backlog(warehouse, lines)
    late_df = make_input_df(
        spark,
        RAW_LOGS,
        [(100, "b.jsonl", timestamp_at(days=1), make_json_line(user_id="cy"))],
    )
    [batch] = backfill.load_backlog(warehouse, lines.union(late_df))
    assert (batch.raw_records, batch.total_facts) == (1, 5)
    assert backfill.load_backlog(warehouse, late_df) == []
    with pytest.raises(ValueError, match="cannot be told from those loaded"):
        backfill.load_backlog(
            warehouse,
            make_input_df(
                spark, RAW_LOGS, [(None, "c.jsonl", timestamp_at(), make_json_line())]
            ),
        )


@pytest.mark.parametrize("loader", ["backlog", "strict"])
def test_daily_batches_have_distinct_load_timestamps_and_increasing_keys(
    spark, warehouse, loader
):
    events = [
        (f"user {n}", f"action {n % 30}", timestamp_at(days=n % 3)) for n in range(90)
    ]
    if loader == "backlog":
        rows = [
            (n, "a", day, make_json_line(user_id=user, action_type=action))
            for n, (user, action, day) in enumerate(events)
        ]
        backfill.load_backlog(
            warehouse, make_input_df(spark, RAW_LOGS, rows).repartition(5)
        )
        assert set(values(warehouse.read(STAGING), "load_ts")) == set(
            values(warehouse.history(), "load_ts")
        )
    else:
        for offset in range(4):
            append_rows(
                warehouse,
                stg_logs=[
                    make_staging_row(user, action, load_ts=day)
                    for user, action, day in events[offset::4]
                ],
            )
        strict_marts.load_marts_strictly(warehouse)
    version = warehouse.latest_version()
    assert len(set(values(warehouse.history(), "load_ts"))) == version
    for table in STAR_TABLES:
        key_column = next(iter(table.columns))
        added_dfs = [
            warehouse.snapshot(n).read_added(table, warehouse.snapshot(n - 1))
            for n in range(version - 2, version + 1)
        ]
        surrogate_keys = [key for df in added_dfs for key in values(df, key_column)]
        assert (
            surrogate_keys == sorted(set(surrogate_keys)) and len(surrogate_keys) >= 30
        )
