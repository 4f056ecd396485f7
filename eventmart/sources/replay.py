"""Replay captured input into landing directories unchanged, so jobs see it as it originally arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.sources.landing import write_deliveries


def land_files(captured_df: DataFrame, landing_dir: str) -> None:
    """Write each captured file to the landing directory, named by ``file_id`` because producers reuse file names."""
    write_deliveries(
        captured_df.select(F.format_string("%d.json", "file_id").alias("name"), "body"),
        landing_dir,
    )


def landed_file_id() -> Column:
    """Extract the ``file_id`` from a ``source_file`` path written by :func:`land_files`."""
    return (
        F.regexp_extract("source_file", r"/(-?\d+)\.json$", 1)
        .cast("bigint")
        .alias("file_id")
    )


def landed_element() -> tuple[Column, Column]:
    """Return the ``file_id`` and ``element_no`` columns.

    A captured body is a single column value, so its element count always fits in a 32-bit integer.
    """
    return landed_file_id(), F.col("element_no").cast("int").alias("element_no")


def split_by_arrival_time(df: DataFrame, num_intervals: int) -> list[DataFrame]:
    """Split captured rows into ``num_intervals`` equal-length ``arrived_at`` intervals, oldest first."""
    min_ts, max_ts = df.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if min_ts is None:
        return [df]
    batches = []
    for i in range(1, num_intervals):
        interval_end = clock.timestamp_ntz_literal(
            min_ts + (max_ts - min_ts) * i / num_intervals
        )
        batches.append(df.filter(F.col("arrived_at") < interval_end))
        df = df.filter(F.col("arrived_at") >= interval_end)
    return [*batches, df]
