"""Migrate an existing installation by importing exports of its staging and star schema tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.model import (
    EXPORTED_NAMES,
    LINEAGE_COLUMNS,
    STAGING,
    STAR_TABLES,
    SURROGATE_KEYS,
    Table,
)
from eventmart.operators.frames import union_all
from eventmart.session import run_concurrently
from eventmart.sources import files
from eventmart.sources.csv_exports import read_csv
from eventmart.sources.warehouse import (
    Folder,
    Load,
    Snapshot,
    Warehouse,
    conform_to_schema,
)

IMPORTED_TABLES = (STAGING, *STAR_TABLES)

_SOURCE_CURSOR = "adopted_from"


def import_tables(warehouse: Warehouse, export_dir: str) -> bool:
    """Import each table's ``<table>.csv`` or ``<table>.parquet`` into an empty warehouse in a single commit.

    Columns are matched by name, and all keys, flags and values are preserved. Parquet with a matching schema
    is attached in place. Returns False without adding anything if this export has already been imported.
    """
    export_dir = files.qualify_path(warehouse.spark, export_dir)
    if warehouse.snapshot().cursors.get(_SOURCE_CURSOR) == export_dir:
        return False
    load = warehouse.begin_first("adopt")
    run_concurrently(
        load.spark,
        *[partial(_import_table, load, table, export_dir) for table in IMPORTED_TABLES],
    )
    load.cursors[_SOURCE_CURSOR] = export_dir
    load.commit()
    return True


def read_imported_rows(snapshot: Snapshot) -> DataFrame:
    """Return the union of all four tables, tagged with ``table_name``, for reconciliation with the source system."""
    columns = (
        {"table_name": "string"}
        | dict.fromkeys(SURROGATE_KEYS, "bigint")
        | _exported_columns(STAGING)
    )
    tagged_tables = (
        snapshot.read(table).withColumn("table_name", F.lit(table.name))
        for table in IMPORTED_TABLES
    )
    return union_all(conform_to_schema(rows, columns) for rows in tagged_tables)


def _exported_columns(table: Table) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in LINEAGE_COLUMNS
    }


def _import_table(load: Load, table: Table, export_dir: str) -> None:
    parquet_path = f"{export_dir}/{table.name}.parquet"
    is_parquet = files.exists(load.spark, parquet_path)
    source = (
        load.spark.read.parquet(parquet_path)
        if is_parquet
        else read_csv(load.spark, f"{export_dir}/{table.name}.csv")
    )
    renames = {
        source_col: target_col
        for target_col, source_col in EXPORTED_NAMES.items()
        if target_col not in source.columns
    }
    rows = source.withColumnsRenamed(renames)
    required_cols = _exported_columns(table)
    if missing_cols := [name for name in required_cols if name not in rows.columns]:
        raise ValueError(
            f"The export of {table.name} lacks the columns {', '.join(missing_cols)}"
        )
    if is_parquet and required_cols.items() <= dict(source.dtypes).items():
        load.attach(table, [Folder(parquet_path)])
    else:
        load.append(
            table,
            rows.select(
                *[_strictly_cast(name, dtype) for name, dtype in required_cols.items()]
            ),
        )


def _strictly_cast(name: str, dtype: str) -> Column:
    """Cast a column to ``dtype``, failing the import on an invalid value regardless of session settings."""
    value = F.col(name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} is no {dtype}: "), value.cast("string"))
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(dtype), cast_error)
    ).alias(name)
