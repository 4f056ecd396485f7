"""Read tables from a data directory: either a warehouse or an export with one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventmart.model import HELD_BACK, STAGING, SURROGATE_KEYS, Table
from eventmart.session import run_concurrently
from eventmart.sources.scratch import scratch_path
from eventmart.sources.warehouse import Folder, Snapshot, Warehouse


def open_snapshot(spark: SparkSession, data_dir: str, *tables: Table) -> Snapshot:
    """Return the current snapshot of the given tables in a data directory."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.snapshot()
    if snapshot.version:
        return snapshot
    return Snapshot(
        spark, {t.name: [Folder(f"{warehouse.root}/{t.name}.parquet")] for t in tables}
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot."""
    snapshot = open_snapshot(spark, data_dir, *tables)
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return open_snapshot(spark, data_dir, table).read(table)


def seed_warehouse(
    warehouse: Warehouse, data_dir: str, *tables: Table, copy: Collection[Table] = ()
) -> None:
    """Seed an empty warehouse from existing tables, copying those in ``copy`` and referencing the rest in place."""
    txn = warehouse.begin_first("adopt")
    source = open_snapshot(warehouse.spark, data_dir, *tables)
    dependent_tables = [HELD_BACK] if STAGING in tables and STAGING not in copy else []
    run_concurrently(
        warehouse.spark,
        *[partial(txn.append, table, source.read(table)) for table in copy],
    )
    for table in (*tables, *dependent_tables):
        txn.attach(table, [] if table in copy else source.folders_of(table))
    cursor_keys = (*SURROGATE_KEYS, *(table.name for table in dependent_tables))
    txn.cursors.update(
        {key: source.cursors[key] for key in cursor_keys if key in source.cursors}
    )
    txn.commit()


def create_empty_sandbox(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_sandbox(
    spark: SparkSession, data_dir: str, *tables: Table, copy: Collection[Table] = ()
) -> Warehouse:
    """Create a scratch warehouse seeded from the given tables, so a job can run without modifying the originals."""
    warehouse = create_empty_sandbox(spark)
    seed_warehouse(warehouse, data_dir, *tables, copy=copy)
    return warehouse
