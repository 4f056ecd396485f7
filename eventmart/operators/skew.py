"""Skew-aware joins and ordered windows that stay parallel when one key has a large share of the rows.

Typical hot keys are the anonymous user, a crawler or a heavily duplicated event. Aggregations tolerate skew
because they partially aggregate before the shuffle, but joins and windows need explicit handling.
Every row is always processed: hot key detection changes the plan, never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.session import shuffle_partitions, task_count
from eventmart.sources.scratch import materialize

# A key with fewer rows than this setting fits in one task and is not hot, regardless of its share.
MIN_HOT_KEY_ROWS_SETTING = "spark.eventmart.skew.minRows"
_MIN_HOT_KEY_ROWS = 10_000
# Expected number of sampled rows for the smallest possible hot key.
_TARGET_SAMPLE_HITS = 100
_SLICES_PER_TASK = 4
# Above this input size per core, Spark already splits a scan into enough partitions.
_REPARTITION_BYTES_PER_TASK = (64 << 10, 2 << 20)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small for Spark to split, to parallelize expensive per-row work."""
    size_bytes = estimated_bytes(rows)
    spark = rows.sparkSession
    if size_bytes >= spark.sparkContext.defaultParallelism * max(
        _REPARTITION_BYTES_PER_TASK
    ):
        return rows
    num_tasks = task_count(spark, size_bytes, *_REPARTITION_BYTES_PER_TASK)
    return rows.repartition(num_tasks) if num_tasks > 1 else rows


def prefilter_by_keys(rows: DataFrame, key_source: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to the keys of ``key_source`` to reduce a later shuffle, if those keys can be broadcast."""
    keys = key_source.select(key)
    if fits_broadcast(rows) or not fits_broadcast(keys):
        return rows
    return rows.join(F.broadcast(keys.distinct()), key, "left_semi")


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than one task's share of rows, and the number of range partitions (``slices``) for those rows."""

    condition: Column
    slices: int

    @classmethod
    def none(cls) -> HotKeys:
        """Return an instance indicating that there are no hot keys."""
        return cls(F.lit(False), 0)


def find_crowds(rows: DataFrame, keys: list[str]) -> HotKeys | None:
    """Detect hot keys by sampling the key columns. The number of hot keys cannot exceed the number of tasks."""
    spark = rows.sparkSession
    num_tasks = shuffle_partitions(spark)
    min_rows = int(spark.conf.get(MIN_HOT_KEY_ROWS_SETTING, str(_MIN_HOT_KEY_ROWS)))
    fraction = min(1.0, _TARGET_SAMPLE_HITS / min_rows)
    key_hash = F.xxhash64(*keys)
    top_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"), F.asc_nulls_first("key_hash"))
        .limit(num_tasks + 1)
    )
    sample_counts = dict(top_keys.collect())
    sample_size = sample_counts.pop(None, 0)
    rows_per_task = max(sample_size / num_tasks, min_rows * fraction)
    hot_key_counts = {
        hash_value: count
        for hash_value, count in sample_counts.items()
        if count > rows_per_task
    }
    if not hot_key_counts:
        return None
    return HotKeys(
        key_hash.isin(*hot_key_counts),
        math.ceil(sum(hot_key_counts.values()) / rows_per_task * _SLICES_PER_TASK),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key (inner, left, left_semi or left_anti).

    The table is broadcast if it is small enough. Otherwise both sides are shuffled: hot keys are salted across
    all tasks and their lookup rows are replicated for each salt. If ``rows`` is the result of earlier joins,
    pass its base table as ``probed`` so that hot key detection does not recompute those joins.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    hot_keys = find_crowds(rows if probed is None else probed, keys)
    if hot_keys is None:
        return rows.join(table, keys, how)
    is_hot_key = hot_keys.condition
    num_salts = shuffle_partitions(rows.sparkSession) * _SLICES_PER_TASK
    # The partition ID distributes even identical rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
    salted = rows.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
    return salted.join(
        table.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how
    ).drop("_salt")


def with_previous(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    value_cols: list[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``value_cols`` from the preceding row with the same key, or null if there is none.

    ``order_by`` must be unique within each key. Pass ``hot_keys``, if already known, to skip detection.
    """
    current = F.struct(*value_cols)
    unskewed, sliced = _split_hot_keys(rows, keys, order_by, hot_keys)
    result = unskewed.withColumn(
        "previous", F.lag(current).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if sliced is None:
        return result
    last_in_slice = F.max_by(current, F.struct(*order_by))
    carryover = F.lag(last_in_slice).over(Window.partitionBy(*keys).orderBy("_slice"))
    slice_lag = F.lag(current).over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    with_carryover = _with_slice_carryover(sliced, keys, slice_lag, carryover)
    return result.unionByName(
        with_carryover.select(
            *rows.columns, F.coalesce("_inside", "_handed").alias("previous")
        )
    )


def with_row_number(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``position``: the 1-based row number within each key. See :func:`with_previous` for the arguments."""
    unskewed, sliced = _split_hot_keys(rows, keys, order_by, hot_keys)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    result = unskewed.withColumn("position", position.cast("bigint"))
    if sliced is None:
        return result
    slice_offset = F.sum(F.count("*")).over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.count("*")
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    with_carryover = _with_slice_carryover(sliced, keys, slice_row_number, slice_offset)
    position = F.col("_handed") + F.col("_inside")
    return result.unionByName(
        with_carryover.select(*rows.columns, position.alias("position"))
    )


def _split_hot_keys(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    known_hot_keys: HotKeys | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unskewed rows and the hot key rows, the latter range-partitioned and labeled with ``_slice``."""
    hot_keys = known_hot_keys or find_crowds(rows, keys)
    if hot_keys is None or not hot_keys.slices:
        return rows, None
    hot_rows = rows.filter(hot_keys.condition).repartitionByRange(
        hot_keys.slices, *keys, *order_by
    )
    # Range boundaries vary between evaluations, so materialize the slices before they are used twice.
    return rows.filter(~hot_keys.condition), materialize(
        hot_rows.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def _with_slice_carryover(
    sliced: DataFrame, keys: list[str], window_expr: Column, carryover: Column
) -> DataFrame:
    """Add ``_inside``, the window result within the slice, and ``_handed``, the carryover from earlier slices."""
    # Safe to broadcast at any data size: one row per slice, plus at most one per hot key.
    carryovers = sliced.groupBy(*keys, "_slice").agg(carryover.alias("_handed"))
    join_key = F.struct(*keys, "_slice").alias("_place")
    return sliced.select("*", window_expr.alias("_inside"), join_key).join(
        F.broadcast(carryovers.select(join_key, "_handed")), "_place"
    )
