"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from eventmart import model
from eventmart.model import Table
from eventmart.operators.frames import from_rows
from eventmart.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from eventmart.sources.arrays import CHUNK_BYTES_SETTING
from eventmart.sources.warehouse import Warehouse

INPUT_TABLES = (
    model.LANDING_FILES,
    model.BULK_FILES,
    model.RAW_LOGS,
    model.ERROR_RECORDS,
    model.STAGING,
    model.DIM_USERS,
    model.DIM_ACTIONS,
    model.FACTS,
    model.LAKE_USERS,
    model.LAKE_ACTIONS,
    model.LAKE_FACTS,
)

# Two hours before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10)

# Force large-data plans on small inputs: disable broadcast joins, split hot keys and read files in chunks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_KEY_ROWS_SETTING: "5",
    CHUNK_BYTES_SETTING: "200",
}

_ARROW_TYPES = {
    "bigint": "int64",
    "string": "string",
    "boolean": "bool",
    "timestamp_ntz": "timestamp[us]",
}


@dataclass(frozen=True)
class LandingFolders:
    """Paths of a landing folder and its processed folder. Neither exists initially."""

    path: Path
    processed: Path

    @property
    def folders(self) -> tuple[str, str]:
        return str(self.path), str(self.processed)

    def deliver(self, name: str, content: list | str | bytes) -> Path:
        text = json.dumps(content) if isinstance(content, list) else content
        file = self.path / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode() if isinstance(text, str) else text)
        return file

    def waiting(self) -> set[str]:
        return {
            str(file.relative_to(self.path))
            for file in self.path.rglob("*")
            if file.is_file()
        }


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_record(**overrides) -> dict:
    """Build a valid activity record and apply any field overrides."""
    defaults = {
        "user_id": "ann",
        "action_type": "click",
        "timestamp": "2024-03-10T02:30:00",
    }
    return {**defaults, "metadata": {"device": "web", "location": "Oslo"}, **overrides}


def make_json_line(**overrides) -> str:
    return json.dumps(make_record(**overrides))


def input_columns(table: Table) -> dict[str, str]:
    """Return a table's export columns, excluding the lineage columns added by the pipeline."""
    lineage_columns = (
        model.LINEAGE_COLUMNS if table in (model.STAGING, model.FACTS) else {}
    )
    return {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in lineage_columns
    }


def make_input_df(spark, table: Table, rows: list[tuple]) -> DataFrame:
    return from_rows(spark, rows, model.to_ddl(input_columns(table)))


def make_staging_row(
    user="ann", action="click", time=START, device="web", flag=False, load_ts=START
) -> tuple:
    """Build a staging row. ``flag`` is the value of ``is_processed``."""
    return user, action, time, device, "Oslo", flag, load_ts


def make_fact_row(fact_key, user=1, action=1, time=START, device="web") -> tuple:
    return fact_key, user, action, time, device, "Oslo"


def append_rows(warehouse: Warehouse, **rows_by_table: list[tuple]) -> None:
    """Append rows to warehouse tables in a single commit."""
    load = warehouse.begin("test")
    for table in INPUT_TABLES:
        if table.name in rows_by_table:
            load.append(
                table,
                make_input_df(
                    warehouse.spark, table, rows_by_table.pop(table.name)
                ).coalesce(1),
            )
    assert not rows_by_table
    load.commit()


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Capturing stdout would interleave plans from concurrent threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def write_export(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table to a folder as Parquet. Tables with no rows provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        columns = input_columns(table)
        rows = [
            dict(zip(columns, row, strict=True))
            for row in rows_by_table.pop(table.name, [])
        ]
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table.name}.parquet"
        )
    assert not rows_by_table
    return str(folder)


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return rows as a multiset, converting lists to tuples and rounding floats to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"
