"""Generate unique surrogate keys above a high-water mark, without a global sort or counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.session import shuffle_partitions

_BUCKETS_PER_TASK = 4
_ROW_BITS = 33


def assign_surrogate_keys(
    members: DataFrame, business_key: str, key: str, high_water_mark: int
) -> DataFrame:
    """Assign nearly consecutive surrogate keys to distinct business keys.

    Members are hashed into buckets that are numbered in parallel: bucket ``i`` of ``n`` assigns ``i``,
    ``i + n``, ``i + 2n`` and so on. Distinct values are distributed evenly, so the sequence has few gaps.
    """
    num_buckets = _bucket_count(members.sparkSession)
    bucket = F.pmod(F.xxhash64(business_key), F.lit(num_buckets))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(business_key))
        .cast("bigint")
        - 1
    )
    return members.withColumn(
        key, row_index * num_buckets + bucket + (high_water_mark + 1)
    )


def number_rows(rows: DataFrame, key: str, high_water_mark: int) -> DataFrame:
    """Assign a unique key to each row without a shuffle. Keys are stable only once written.

    Each task uses its own range of 2^33 values, so 64 bits are enough for a billion write tasks.
    """
    return rows.withColumn(key, F.monotonically_increasing_id() + (high_water_mark + 1))


def offset_keys_by_batch(
    keyed_df: DataFrame, key: str, count: int, batch_no: Column
) -> DataFrame:
    """Offset the keys of ``count`` members from :func:`assign_surrogate_keys` so that key ranges increase by batch."""
    return keyed_df.withColumn(
        key,
        F.col(key)
        + batch_no.cast("bigint") * (count * _bucket_count(keyed_df.sparkSession)),
    )


def number_rows_in_batches(
    rows: DataFrame, key: str, high_water_mark: int, batch_no: Column
) -> DataFrame:
    """Assign keys like :func:`number_rows`, with each batch's keys greater than those of earlier batches."""
    max_partitions = max(
        _bucket_count(rows.sparkSession),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    keyed_df = number_rows(rows.coalesce(max_partitions), key, high_water_mark)
    return keyed_df.withColumn(
        key, F.col(key) + batch_no.cast("bigint") * (max_partitions << _ROW_BITS)
    )


def _bucket_count(spark: SparkSession) -> int:
    return shuffle_partitions(spark) * _BUCKETS_PER_TASK
