"""Tests for warehouse commits, snapshots and scratch space."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from eventmart.model import DIM_ACTIONS, DIM_USERS, FACTS
from eventmart.session import run_concurrently
from eventmart.sources import datasets
from eventmart.sources.scratch import materialize, scratch_scope
from eventmart.sources.warehouse import ConcurrentLoadError
from tests.support import (
    assert_same_rows,
    make_fact_row,
    make_input_df,
    append_rows,
    values,
    write_export,
)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert dict(warehouse.read(FACTS).dtypes) == FACTS.columns
    assert warehouse.read(FACTS).isEmpty() and warehouse.history().isEmpty()


def test_load_reads_own_writes_and_commits_atomically(spark, warehouse):
    load = warehouse.begin("both")
    load.append(DIM_USERS, make_input_df(spark, DIM_USERS, [(1, "ann")]))
    load.append(DIM_ACTIONS, make_input_df(spark, DIM_ACTIONS, [(1, "click")]))
    assert (load.read(DIM_USERS).count(), warehouse.read(DIM_USERS).count()) == (1, 0)
    load.commit(members=2)
    assert (warehouse.read(DIM_USERS).count(), warehouse.read(DIM_ACTIONS).count()) == (
        1,
        1,
    )
    assert warehouse.history().select("version", "job", "counts").collect() == [
        (1, "both", {"members": 2})
    ]


def test_replacing_table_preserves_snapshot_isolation(spark, warehouse):
    append_rows(warehouse, dim_users=[(1, "ann")])
    before_replace_df = warehouse.read(DIM_USERS)
    load = warehouse.begin("replace")
    load.replace(DIM_USERS, make_input_df(spark, DIM_USERS, [(2, "bob")]))
    load.commit()
    assert (
        values(before_replace_df, "user_id")
        == values(warehouse.snapshot(1).read(DIM_USERS), "user_id")
        == ["ann"]
    )
    assert values(warehouse.read(DIM_USERS), "user_id") == ["bob"]


def test_second_concurrent_load_fails_to_commit(warehouse):
    first_load = warehouse.begin("first")
    second_load = warehouse.begin("second")
    first_load.commit()
    with pytest.raises(ConcurrentLoadError):
        second_load.commit()
    assert values(warehouse.history(), "job") == ["first"]


def test_latest_version_increments_after_each_commit(warehouse):
    load = warehouse.begin("many")
    for version in range(19):
        assert warehouse.latest_version() == version
        load.commit()


def test_sandbox_is_seeded_from_export_or_warehouse_without_modifying_source(
    spark, warehouse, tmp_path
):
    export_dir = write_export(tmp_path / "export", fact_user_actions=[make_fact_row(1)])
    datasets.seed_warehouse(warehouse, export_dir, FACTS)
    for data_dir in (export_dir, warehouse.root):
        sandbox = datasets.create_sandbox(spark, data_dir, FACTS)
        append_rows(sandbox, fact_user_actions=[make_fact_row(2)])
        assert values(sandbox.read(FACTS), "fact_key") == [1, 2]
        assert_same_rows(
            datasets.read_table(spark, data_dir, FACTS), [(*make_fact_row(1), None)]
        )


def test_scratch_scope_deletes_only_files_materialized_in_scope(spark):
    def create_scratch_file() -> Path:
        return Path(
            unquote(urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path)
        )

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
