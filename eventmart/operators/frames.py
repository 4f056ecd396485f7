"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, fields
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SQL_TYPES = {"int": "bigint", "str": "string", "date": "date"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, by passing it through a single-row generator.

    Predicate pushdown inlines a projected column's expression into filters, which would re-parse
    each record for every reference. The generator acts as a pushdown barrier.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))


def from_rows(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, such as job counters. Uses Arrow to avoid a Python task."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def from_reports(
    spark: SparkSession, reports: Iterable, report_class: type
) -> DataFrame:
    """Create a DataFrame from job report dataclass instances."""
    ddl = ", ".join(
        f"{field.name} {_SQL_TYPES[field.type]}" for field in fields(report_class)
    )
    return from_rows(spark, map(astuple, reports), ddl)
