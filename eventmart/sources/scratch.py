"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Like Spark's own checkpoints, what is written here outlives any executor. It also outlives the job, because
the DataFrames that a job returns still read from it, unless the job runs within a :func:`scratch_scope`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from eventmart.sources import files

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the current application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark)}/eventmart-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, avoids recomputation downstream and gives the optimizer accurate size statistics.
    """
    return materialize_measured(rows, purpose)[0]


def materialize_measured(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the row count (as ``rows``) and the aggregate ``metrics``."""
    path = scratch_path(rows.sparkSession, purpose)
    stats = files.write_parquet(rows, path, [], **metrics)
    _tables_in_scope.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), stats


def materialize_apart(
    rows: DataFrame, purpose: str, by: str, values: list[str], **metrics: Column
) -> tuple[list[DataFrame], dict[str, Any]]:
    """Like :func:`materialize_measured`, but partition on the ``by`` column.

    Return one DataFrame per partition value in ``values``, each with its own size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, purpose)
    stats = files.write_parquet(rows, path, [by], **metrics)
    _tables_in_scope.get([]).append(path)
    for value in values:
        files.make_folder(spark, f"{path}/{by}={value}")
    return [
        spark.read.schema(rows.drop(by).schema).parquet(f"{path}/{by}={value}")
        for value in values
    ], stats


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables materialized within the block and delete only those on exit."""
    created_paths: list[str] = []
    token = _tables_in_scope.set(created_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in created_paths:
            files.delete(spark, path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventmart-"))
    return sc.getCheckpointDir()
