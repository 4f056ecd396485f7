"""Filesystem utilities that work on any storage backend Spark is configured for."""

from __future__ import annotations

import os
import uuid
from contextlib import suppress
from typing import Any
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as reported by Spark's file sources."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a file or directory. Use only on paths created by the current run."""
    fs, hadoop_path = resolve_hadoop_path(spark, own_path)
    fs.delete(hadoop_path, True)


def list_matches(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> bool:
    """Atomically create a small file via a hidden temporary file. Return False if the target already exists."""
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    # A POSIX rename would overwrite a concurrently created target, whereas a hard link fails.
    # Fall back to rename on mounts that do not support hard links.
    if temp_path.toUri().getScheme() == "file":
        with suppress(OSError):
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            fs.delete(temp_path, False)
            return True
    return not fs.exists(target_path) and fs.rename(temp_path, target_path)


def write_parquet(
    rows: DataFrame, path: str, by: list[str], **metrics: Column
) -> dict[str, Any]:
    """Write Parquet to a new directory, partitioned by the ``by`` columns.

    Return the row count (as ``rows``) and the ``metrics``, both observed during the write.
    """
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    rows.observe(observation, *metric_exprs).write.partitionBy(*by).parquet(path)
    return observation.get


def resolve_arrow_path(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return an Arrow filesystem and path. Unlike their Hadoop equivalents, these can be serialized to Python tasks."""
    scheme, _, uri_path = qualify_path(spark, path).partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), uri_path
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(uri_path, safe='/:@')}"
    )
