"""What the maintenance jobs leave in the stored tables. Rejected records are made up for the tests."""

import json
import random
import re
from datetime import date
from unittest.mock import Mock

import pytest
from eventmart.maintenance import (
    compaction,
    facts,
    locations,
    rejects,
    summaries,
    users,
)
from eventmart.model import (
    DIM_USERS,
    ERROR_RECORDS,
    FACT_COLUMNS,
    FACTS,
    LAKE_ACTIONS,
    LAKE_FACTS,
    LAKE_USERS,
    STAGING,
    STAR_TABLES,
)
from eventmart.operators.frames import from_rows
from eventmart.plans import marts, staging
from eventmart.session import settings_applied
from eventmart.sources import files
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    timestamp_at,
    make_fact_row,
    make_input_df,
    make_json_line,
    physical_plan,
    make_staging_row,
    append_rows,
    values,
)


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "huge"])
def at_any_size(spark, request):
    with settings_applied(spark, request.param):
        yield


def test_deduplication_is_idempotent_and_removed_keys_are_not_reused(warehouse):
    append_rows(
        warehouse,
        fact_user_actions=[
            make_fact_row(9, device=None),
            make_fact_row(2, device=None),
            make_fact_row(3, device=""),
        ],
    )
    assert values(facts.remove_duplicates(warehouse), "copies_removed") == [0, 1]
    assert values(facts.remove_duplicates(warehouse), "copies_removed") == [0, 0]
    assert warehouse.snapshot().version == 2

    append_rows(warehouse, stg_logs=[make_staging_row()])
    marts.load_marts(warehouse)
    first_key, second_key, new_key = values(warehouse.read(FACTS), "fact_key")
    assert (first_key, second_key) == (2, 3) and new_key > 9


def test_deduplication_joins_each_fact_to_full_duplicate_set_once(
    warehouse, as_if_huge, monkeypatch
):
    append_rows(
        warehouse,
        fact_user_actions=[make_fact_row(key, user=key // 2) for key in range(20)],
    )
    append_rows(
        warehouse,
        fact_user_actions=[
            make_fact_row(key, user=key // 2, time=timestamp_at(days=1))
            for key in range(20, 40)
        ],
    )
    lookup_spy = Mock(wraps=facts.lookup)
    monkeypatch.setattr(facts, "lookup", lookup_spy)
    deduplicated_df = facts.remove_duplicates(warehouse)
    assert (
        sum(
            call.args[0].count()
            for call in lookup_spy.call_args_list
            if call.args[1].count() == 20
        )
        == 40
    )
    assert "Exchange" not in physical_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("fact_key", "copies_removed"),
        [(key, 1) for key in range(0, 40, 2)],
    )


def test_deduplication_spans_folders_with_null_safe_equality(warehouse, at_any_size):
    nulls = (None,) * 5
    original_rows = [
        make_fact_row(1),
        make_fact_row(2, device=None),
        make_fact_row(3, device=""),
        (4, *nulls),
    ]
    for batch in (
        original_rows,
        [make_fact_row(5)],
        [make_fact_row(6, device=None)],
        [make_fact_row(7, user=2), make_fact_row(8, user=2)],
        [(9, *nulls)],
    ):
        append_rows(warehouse, fact_user_actions=batch)
    unchanged_folder = warehouse.snapshot().folders_of(FACTS)[0]
    for removed_counts in ([1, 1, 0, 1, 1], [0] * 5):
        expected = [
            (*row, count)
            for row, count in zip(
                [*original_rows, make_fact_row(7, user=2)], removed_counts
            )
        ]
        assert_same_rows(
            facts.remove_duplicates(warehouse).select(*FACT_COLUMNS, "copies_removed"),
            expected,
        )
    assert unchanged_folder in warehouse.snapshot().folders_of(FACTS)
    assert warehouse.read(FACTS).columns == list(FACTS.columns)


def test_deduplicating_folder_again_reports_only_new_duplicates(warehouse, at_any_size):
    append_rows(
        warehouse,
        fact_user_actions=[
            make_fact_row(2),
            make_fact_row(3),
            make_fact_row(4, user=2),
        ],
    )
    facts.remove_duplicates(warehouse)
    append_rows(warehouse, fact_user_actions=[make_fact_row(1, user=2)])
    assert_same_rows(
        facts.remove_duplicates(warehouse).select("fact_key", "copies_removed"),
        [(1, 1), (2, 0)],
    )


def test_duplicates_are_reported_by_key_when_fact_keys_are_repeated_or_null(
    warehouse, at_any_size
):
    append_rows(
        warehouse,
        fact_user_actions=[
            make_fact_row(1),
            make_fact_row(1),
            make_fact_row(2),
            make_fact_row(1, user=2),
            make_fact_row(None),
        ],
    )
    append_rows(
        warehouse,
        fact_user_actions=[
            make_fact_row(3, user=3),
            make_fact_row(3, user=3),
            make_fact_row(None, user=4),
            make_fact_row(None, user=4),
        ],
    )
    deduplicated_df = facts.remove_duplicates(warehouse).select(
        "fact_key", "user_key", "copies_removed"
    )
    assert_same_rows(
        deduplicated_df, [(1, 2, 3), *[(1, 1, 3), (3, 3, 1), (None, 4, 0)] * 2]
    )


def test_store_by_day_overwrites_only_affected_partitions(spark, warehouse):
    facts.store_by_day(
        warehouse,
        make_input_df(
            spark,
            FACTS,
            [make_fact_row(1), make_fact_row(2, time=timestamp_at(days=1))],
        ),
    )
    facts.store_by_day(
        warehouse,
        make_input_df(spark, FACTS, [make_fact_row(3, time=timestamp_at(days=1))]),
    )
    assert values(warehouse.read(facts.FACTS_BY_DAY), "fact_key") == [1, 3]
    partition_df = warehouse.snapshot().read_partitions(
        facts.FACTS_BY_DAY, [date(2024, 3, 11)]
    )
    assert (
        values(partition_df, "fact_key") == [3] and len(partition_df.inputFiles()) == 1
    )


def test_sync_copy_makes_target_match_source(spark, warehouse):
    source_df = make_input_df(
        spark, LAKE_FACTS, [make_fact_row(key) for key in (1, 2, 3, 4)]
    )
    append_rows(
        warehouse,
        lake_facts=[
            make_fact_row(1),
            make_fact_row(2, device=None),
            make_fact_row(3),
            make_fact_row(3),
            make_fact_row(5),
            make_fact_row(None),
            make_fact_row(None),
        ],
    )
    assert facts.sync_copy(warehouse, source_df, LAKE_FACTS).count() == 5
    assert_same_rows(warehouse.read(LAKE_FACTS), source_df)
    assert facts.sync_copy(warehouse, source_df, LAKE_FACTS).isEmpty()


def test_publish_overwrites_previous_output(spark, warehouse):
    dimension_dfs = make_input_df(spark, LAKE_USERS, [(1, "ann")] * 2), make_input_df(
        spark, LAKE_ACTIONS, [(1, None)]
    )
    facts.publish_checked(
        warehouse,
        make_input_df(spark, LAKE_FACTS, [make_fact_row(1), make_fact_row(2, user=7)]),
        *dimension_dfs
    )
    assert values(warehouse.read(facts.WITHHELD_FACTS), "verdict") == ["orphan"]
    facts.publish_checked(
        warehouse,
        make_input_df(spark, LAKE_FACTS, [make_fact_row(1), make_fact_row(2)]),
        *dimension_dfs
    )
    assert values(warehouse.read(facts.PUBLISHED_FACTS), "fact_key") == [1, 2]
    assert warehouse.read(facts.WITHHELD_FACTS).isEmpty()


def test_merge_user_keys_updates_users_and_facts_in_one_commit(warehouse):
    retained_users = [(1, "ann"), (3, "ann"), (3, "bob"), (None, "ann")]
    append_rows(
        warehouse,
        lake_users=[*retained_users, (2, "ann")],
        lake_facts=[make_fact_row(1, user) for user in (1, 2, 2, 3, None)],
    )
    assert_same_rows(
        users.merge_user_keys(warehouse, LAKE_USERS, LAKE_FACTS), [(2, "ann", 1, 2)]
    )
    assert_same_rows(warehouse.read(LAKE_USERS), retained_users)
    assert values(warehouse.read(LAKE_FACTS), "user_key") == [None, 1, 1, 1, 3]
    assert users.merge_user_keys(warehouse, LAKE_USERS, LAKE_FACTS).isEmpty()
    assert warehouse.snapshot().version == 2


def test_replay_stages_corrected_records_once_and_retains_invalid_records(warehouse):
    append_rows(
        warehouse,
        error_records=[
            (error_id, timestamp_at(), payload)
            for error_id, payload in enumerate(
                [make_json_line(), make_json_line(), "{}", "{"]
            )
        ],
    )
    assert values(rejects.replay_rejects(warehouse), "outcome") == [
        "missing",
        "not_object",
        "repeat",
        "staged",
    ]
    assert values(rejects.replay_rejects(warehouse), "outcome") == [
        "missing",
        "not_object",
    ]
    assert values(warehouse.read(ERROR_RECORDS), "error_id") == [2, 3]
    assert values(warehouse.read(STAGING), "is_processed") == [False]


def test_merge_once_is_idempotent_per_load(spark, warehouse):
    summary = summaries.DAILY_ACTION_COUNTS
    events_df = make_input_df(spark, STAGING, [make_staging_row()])
    assert [
        summaries.merge_once(warehouse, summary, events_df, load_name)
        for load_name in "aab"
    ] == [True, False, True]
    assert_same_rows(
        warehouse.read(summary.table).drop("extent"), [(date(2024, 3, 10), "click", 2)]
    )


def test_summary_merge_upserts_only_affected_weeks(spark, warehouse):
    summary = summaries.DAILY_ACTION_COUNTS
    history_df = spark.range(70).selectExpr(
        "'click' AS action_type", "DATE '2024-01-01' + int(id) AS event_timestamp"
    )
    load = warehouse.begin("merges")
    summaries.merge(load, summary, history_df)
    folders_before = set(load.folders_of(summary.table))
    assert [
        summaries.merge(load, summary, history_df.filter("id < 3"))["written_rows"]
        for _ in range(2)
    ] == [7, 7]
    assert len(folders_before & set(load.folders_of(summary.table))) == 9
    assert_same_rows(
        load.read(summary.table).groupBy("events").count(), [(1, 67), (3, 3)]
    )


@pytest.mark.parametrize("job", ["remove_duplicates", "sync_copy", "merge_user_keys"])
def test_repair_rewrites_only_changed_folders(spark, warehouse, tmp_path, job):
    valid_rows = [make_fact_row(1, device="other")]
    append_rows(warehouse, fact_user_actions=valid_rows, dim_users=[(1, "ann")])
    append_rows(
        warehouse,
        fact_user_actions=[make_fact_row(2, user=2), make_fact_row(3, user=2)],
        dim_users=[(2, "ann")],
    )
    run_repair = {
        "remove_duplicates": lambda: facts.remove_duplicates(warehouse),
        "sync_copy": lambda: facts.sync_copy(
            warehouse,
            make_input_df(spark, FACTS, [*valid_rows, make_fact_row(2, user=2)]),
            FACTS,
        ),
        "merge_user_keys": lambda: users.merge_user_keys(warehouse, DIM_USERS, FACTS),
    }[job]
    unchanged_folder, changed_folder = warehouse.snapshot().folders_of(FACTS)
    run_repair()
    assert {unchanged_folder, changed_folder} & set(
        warehouse.snapshot().folders_of(FACTS)
    ) == {unchanged_folder}
    files_before = set(tmp_path.rglob("*"))
    run_repair()
    assert set(tmp_path.rglob("*")) == files_before


def test_late_arriving_observation_splits_location_history_version(warehouse):
    def make_location_fact(key, hour, location):
        return key, 1, 1, timestamp_at(hours=hour), None, location

    append_rows(
        warehouse,
        dim_users=[(1, "ann")],
        fact_user_actions=[
            make_location_fact(1, 1, "B"),
            make_location_fact(2, 5, "B"),
            make_location_fact(3, 9, "C"),
        ],
    )
    assert locations.merge_new_facts(warehouse) == 3
    append_rows(
        warehouse,
        fact_user_actions=[
            make_location_fact(4, 3, ""),
            make_location_fact(5, 9, "B"),
            make_location_fact(6, 7, None),
            make_location_fact(7, 1, "B"),
        ],
    )
    assert [locations.merge_new_facts(warehouse) for _ in range(2)] == [2, 0]
    hour_1, hour_3, hour_5 = (timestamp_at(hours=hour) for hour in (1, 3, 5))
    periods = [
        ("B", hour_1, hour_3, False),
        ("", hour_3, hour_5, False),
        ("B", hour_5, None, True),
    ]
    expected = [
        ("ann", version, *period) for version, period in enumerate(periods, start=1)
    ]
    assert_same_rows(
        warehouse.read(locations.LOCATION_HISTORY).select(*locations.VERSION_COLUMNS),
        expected,
    )


def test_initial_location_history_uses_one_shuffle_and_no_scratch_table(
    spark, warehouse, monkeypatch
):
    write_spy = Mock(wraps=files.write_parquet)
    monkeypatch.setattr(files, "write_parquet", write_spy)
    locations.merge_locations(
        warehouse,
        make_input_df(
            spark, STAGING, [make_staging_row("ann"), make_staging_row("bob")]
        ),
    )
    assert [
        call.args[1].startswith(warehouse.root) for call in write_spy.call_args_list
    ] == [True, True]
    plan = physical_plan(
        locations.build_location_history(
            warehouse.read(locations.LOCATION_OBSERVATIONS)
        )
    )
    assert re.findall(
        r"^\(\d+\) (Scan|\w*Exchange|Sort|\w+Join)\b", plan, re.MULTILINE
    ) == ["Scan", "Exchange", "Sort"]


def build_expected_history(observations: list[tuple]) -> list[tuple]:
    location_by_user_time, changes_by_user = {}, {}
    for user, time, location in sorted(row for row in observations if None not in row):
        location_by_user_time.setdefault((user, time), location)
    for (user, time), location in location_by_user_time.items():
        if user not in changes_by_user or changes_by_user[user][-1][0] != location:
            changes_by_user.setdefault(user, []).append((location, time))
    return [
        (user, version, *change, valid_to, valid_to is None)
        for user, changes in changes_by_user.items()
        for version, (change, (_, valid_to)) in enumerate(
            zip(changes, [*changes[1:], (None, None)]), start=1
        )
    ]


def test_merge_locations_handles_skew_nulls_duplicates_and_empty_input(
    spark, warehouse, at_any_size
):
    rng = random.Random(0)
    user_ids = [*["guest"] * 12, "", None, *"abcdefghij"]
    timestamps = [None, *(timestamp_at(hours=hour) for hour in range(40))]
    location_values = [None, "", "B", "B", "a", "é"]
    initial_rows, late_rows = (
        [
            tuple(map(rng.choice, (user_ids, timestamps, location_values)))
            for _ in range(200)
        ]
        for _ in range(2)
    )
    initial_rows.append(("only first", timestamp_at(), "B"))
    late_rows.append(("only late", timestamp_at(), "B"))
    merged_rows = []
    for rows in ([], initial_rows * 2, late_rows, late_rows):
        new_rows = {row for row in rows if None not in row} - set(merged_rows)
        assert locations.merge_locations(
            warehouse, from_rows(spark, rows, locations.LOCATION_OBSERVATIONS.ddl)
        ) == len(new_rows)
        merged_rows += rows
        assert_same_rows(
            warehouse.read(locations.LOCATION_HISTORY).select(
                *locations.VERSION_COLUMNS
            ),
            build_expected_history(merged_rows),
        )
    assert warehouse.latest_version() == 2


def test_compaction_preserves_rows_and_keeps_pending_rows_separate(warehouse):
    for user in ("ann", "x" * 51):
        append_rows(
            warehouse, stg_logs=[make_staging_row(user), make_staging_row(user[0])]
        )
        marts.load_marts(warehouse)
    for user in ("bob", "cy"):
        append_rows(warehouse, stg_logs=[make_staging_row(user)])
    snapshot_before = warehouse.snapshot()
    results = compaction.compact(warehouse, (STAGING, *STAR_TABLES))

    assert [(result.folders_before, result.folders_after) for result in results] == [
        (4, 2),
        (2, 1),
        (1, 1),
        (2, 1),
    ]
    for table in (STAGING, DIM_USERS, FACTS):
        assert_same_rows(warehouse.read(table), snapshot_before.read(table))
    assert values(staging.read_pending(warehouse.snapshot()), "user_id") == [
        "bob",
        "cy",
    ]
    compaction.compact(warehouse, (STAGING, *STAR_TABLES))
    assert warehouse.snapshot().version == snapshot_before.version + 1


def test_compaction_preserves_partitions_and_skips_large_folders(spark, warehouse):
    load = warehouse.begin("appends")
    for key, day in enumerate([0, 0, 1]):
        facts_df = make_input_df(
            spark, FACTS, [make_fact_row(key, time=timestamp_at(days=day))]
        )
        load.append(
            facts.FACTS_BY_DAY,
            facts_df.selectExpr(*FACT_COLUMNS, "date(event_timestamp) AS event_date"),
        )
    load.commit()
    assert (
        compaction.compact(warehouse, [facts.FACTS_BY_DAY], small_bytes=1)[
            0
        ].rewritten_rows
        == 0
    )
    assert compaction.compact(warehouse, [facts.FACTS_BY_DAY])[0].rewritten_rows == 2
    assert values(
        warehouse.snapshot().read_partitions(facts.FACTS_BY_DAY, ["2024-03-10"]),
        "fact_key",
    ) == [0, 1]
