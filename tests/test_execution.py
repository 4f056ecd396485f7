"""Tests for physical plan properties that matter at scale, and for task retries."""

import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from eventmart.catalog import QUERIES
from eventmart.model import ACTIONS, FACTS, RAW_LOGS, STAGING, USERS
from eventmart.operators import records, skew, star
from eventmart.plans import backfill, marts, staging
from eventmart.session import task_count
from eventmart.sources import arrays
from eventmart.sources.datasets import open_snapshot, read_table
from eventmart.sources.landing import list_landed_files
from eventmart.sources.warehouse import Warehouse
from tests.support import (
    timestamp_at,
    make_fact_row,
    physical_plan,
    make_record,
    make_staging_row,
    append_rows,
)


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_record_validation_parses_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    plan = physical_plan(
        records.select_valid_events(read_table(spark, sample_dir, RAW_LOGS))
    )
    assert set(parse_plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }
    assert "ReadSchema: struct<record_id:bigint,payload:string>" in plan
    first_pass_count, second_pass_count = plan.count(',"#":true}'), plan.count(
        '$1"#$2$3"'
    )
    assert (first_pass_count, second_pass_count) == (1, 1)


def test_array_files_are_opened_only_after_last_shuffle(spark, landing):
    landing.deliver("a.json", [make_record()])
    operators = parse_plan_operators(
        physical_plan(arrays.read_elements(list_landed_files(spark, str(landing.path))))
    )
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("MapInArrow")


def test_large_array_file_records_are_parsed_once(spark, landing, as_if_huge):
    landing.deliver("large.json", [make_record()] * 10)
    plan = physical_plan(
        records.validate_elements(
            arrays.read_elements(list_landed_files(spark, str(landing.path)))
        )
    )
    reader_count = parse_plan_operators(plan).count("MapInArrow")
    assert (
        plan.count("from_json(StructField(user_id")
        == plan.count('$1"#$2$3"')
        == reader_count
    )
    assert "ArrayType(StringType" not in plan


def test_task_count_avoids_tiny_tasks_and_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = [
        task_count(spark, input_size, 10, 100)
        for input_size in (0, 10, 100 * cores, 100 * cores + 1)
    ]
    assert counts == [1, 1, cores, 2 * cores]


def test_mart_load_reads_only_pending_files_with_predicate_pushdown(warehouse):
    append_rows(warehouse, stg_logs=[make_staging_row("ann")])
    marts.load_marts(warehouse)
    processed_files = warehouse.read(STAGING).inputFiles()
    append_rows(warehouse, stg_logs=[make_staging_row("bob")])
    pending_df = staging.read_pending(warehouse.snapshot())
    assert set(pending_df.inputFiles()).isdisjoint(processed_files)
    assert re.search(
        r"PushedFilters: .*Not\(EqualTo\(is_processed,true\)\)",
        physical_plan(pending_df),
    )


@pytest.mark.parametrize(
    "name",
    [
        "upsert_dim_users",
        "upsert_dim_actions",
        "lookup_fact_keys",
        "dq_length_limits",
        "merge_daily_counts",
    ],
)
def test_queries_on_pending_rows_skip_processed_staging_folders(
    spark, warehouse_without_drained_files, name
):
    root, expected = warehouse_without_drained_files
    assert QUERIES[name](spark, root).count() == expected[name]


@pytest.fixture(scope="module")
def warehouse_without_drained_files(spark, tmp_path_factory):
    """Run two loads that each hold back a row, corrupt the processed staging files, then append a pending row."""
    root = tmp_path_factory.mktemp("drained")
    warehouse = Warehouse(spark, str(root))
    for held_back_count, user in enumerate(("ann", "bob"), start=1):
        append_rows(
            warehouse,
            stg_logs=[
                make_staging_row(user),
                make_staging_row(f"{user} too", device="d" * 101),
            ],
        )
        assert marts.load_marts(warehouse)["held_back_rows"] == held_back_count
    for file in root.glob("stg_logs/*/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    append_rows(warehouse, stg_logs=[make_staging_row("cy", "view")])
    expected_counts = {
        "upsert_dim_users": 5,
        "upsert_dim_actions": 2,
        "lookup_fact_keys": 3,
    }
    return str(root), expected_counts | {"dq_length_limits": 2, "merge_daily_counts": 2}


def test_distinct_load_prunes_fact_files_by_date(warehouse, tmp_path):
    append_rows(
        warehouse,
        fact_user_actions=[
            make_fact_row(1, time=timestamp_at(days=-5)),
            make_fact_row(2, time=timestamp_at(days=5)),
        ],
    )
    for file in tmp_path.glob("*/fact_user_actions/*/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    append_rows(
        warehouse,
        dim_users=[(1, "ann")],
        dim_actions=[(1, "click")],
        fact_user_actions=[make_fact_row(3)],
    )
    load = warehouse.begin("keys known")
    load.cursors.update(fact_key=3, user_key=1, action_key=1)
    load.commit()
    append_rows(
        warehouse,
        stg_logs=[make_staging_row(), make_staging_row(time=timestamp_at(days=9))],
    )
    assert marts.load_distinct_events(warehouse).count() == 1


def test_date_filter_on_export_is_pushed_down_to_parquet_scan(spark, sample_dir):
    facts_df = open_snapshot(spark, sample_dir, FACTS).read_dates(
        FACTS, [timestamp_at().date()]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp,2024-03-10",
        physical_plan(facts_df),
    )


def test_constraint_checks_scan_fact_table_twice(spark, sample_dir):
    assert (
        len(
            re.findall(
                r"Location: .*lake_facts",
                physical_plan(QUERIES["dq_summary"](spark, sample_dir)),
            )
        )
        == 2
    )


def test_dimension_key_lookup_scans_events_once(spark, sample_dir):
    dimension_dfs = {
        dimension: read_table(spark, sample_dir, dimension.table)
        for dimension in (USERS, ACTIONS)
    }
    plan = physical_plan(
        star.lookup_member_keys(read_table(spark, sample_dir, STAGING), dimension_dfs)
    )
    assert (
        len(re.findall(r"Location: .*stg_logs", plan))
        == parse_plan_operators(plan).count("Exchange")
        == 1
    )


def test_hot_key_detection_does_not_recompute_joins(
    spark, as_if_huge, sample_dir, monkeypatch
):
    hot_key_spy = Mock(wraps=skew.find_crowds)
    monkeypatch.setattr(skew, "find_crowds", hot_key_spy)
    QUERIES["star_readback"](spark, sample_dir)
    assert [
        "Join" in physical_plan(call.args[0]) for call in hot_key_spy.call_args_list
    ] == [False, False]


def test_small_dimensions_are_broadcast_to_avoid_shuffling_facts(spark, sample_dir):
    operators = parse_plan_operators(
        physical_plan(QUERIES["star_readback"](spark, sample_dir))
    )
    assert operators.count("BroadcastHashJoin") == 2 and "Exchange" not in operators


@pytest.mark.parametrize(
    "name", ["star_readback", "lookup_fact_keys", "reconcile_staging_to_facts"]
)
def test_dimensions_above_threshold_are_not_broadcast(
    spark, as_if_huge, sample_dir, name
):
    assert "BroadcastExchange" not in parse_plan_operators(
        physical_plan(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name", ["daily_kpis", "rolling_active_users", "weekly_cohort_retention"]
)
def test_engagement_reports_prune_unused_columns(spark, sample_dir, name):
    plan = physical_plan(QUERIES[name](spark, sample_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<user_key:bigint,event_timestamp:timestamp_ntz>"
    ]
    assert "SinglePartition" not in plan


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, warehouse, sample_dir
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")

    raw_df = read_table(spark, sample_dir, RAW_LOGS)
    counts = backfill.build_star(
        warehouse, raw_df.repartition(2).mapInArrow(fail_first_attempt, raw_df.schema)
    )
    assert counts["raw_records"] == raw_df.count()
    assert (
        counts["staged_rows"]
        == warehouse.read(STAGING).count()
        == counts["new_facts"] + counts["held_back_rows"]
    )
    fact_counts_df = warehouse.read(FACTS).agg(
        F.count("*"), F.count_distinct("fact_key"), F.count_distinct("record_id")
    )
    assert fact_counts_df.first() == (counts["new_facts"],) * 3
