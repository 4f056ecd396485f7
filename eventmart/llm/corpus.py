"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.skew import spread
from eventmart.session import settings_applied, shuffle_partitions
from eventmart.sources.scratch import materialize_measured

# Shuffle files are not read again once the table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Minimum partition size, as a fraction of the maximum, when splitting further to increase parallelism.
_MIN_PARTITION_FRACTION = 1 / 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, so losing an executor only causes a retry."""
    return materialize_with_metrics(df, label)[0]


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the row count and the aggregate ``metrics``."""
    with settings_applied(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_measured(df, label, **metrics)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions, and distribute rows across all cores."""
    return spread(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def row_key() -> Column:
    """Build a join key that identifies a document even if its ``doc_id`` is null or shared with a different text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def deterministic_uniform(value: Column | str, seed: int) -> Column:
    """Hash ``value`` and ``seed`` to a pseudo-random number in the open interval (0, 1), stable across retries."""
    return (F.shiftrightunsigned(F.xxhash64(value, F.lit(seed)), 12) + 0.5) / float(
        1 << 52
    )


def numbers(values: Iterable[float]) -> Column:
    """Build an array literal of doubles, such as model weights, in a single JVM call."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def estimate_num_partitions(
    spark: SparkSession, total_size: float, max_partition_size: float
) -> int:
    """Estimate how many hash partitions are needed for each to fit in memory while keeping all task slots busy."""
    min_partitions = total_size / max_partition_size
    return max(
        1,
        math.ceil(min_partitions),
        min(
            shuffle_partitions(spark),
            math.ceil(min_partitions / _MIN_PARTITION_FRACTION),
        ),
    )
