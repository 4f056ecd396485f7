"""Exact medians of groups that may be far too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, group_keys: list[str], value_column: str, bits: int
) -> DataFrame:
    """Return the row count (``rows``) and exact ``median`` of ``value_column`` for each group.

    ``group_keys`` must be non-null and values must be integers below ``2^bits``.

    Spark's built-in ``median`` collects a group's values in one task. Here a coarse histogram finds the one or
    two bins that contain the middle ranks, and only their values are ranked. No window partition exceeds about
    ``2^(bits / 2)`` rows, regardless of group size.
    """
    value_counts = (
        df.groupBy(*group_keys, value_column)
        .count()
        .withColumn("bin", F.shiftright(value_column, bits // 2))
    )
    lower_rank = F.shiftright(F.col("rows") + 1, 1)
    upper_rank = F.shiftright("rows", 1) + 1
    contains_median_rank = (F.col("before") < upper_rank) & (
        F.col("before") + F.col("count") >= lower_rank
    )

    group_window = Window.partitionBy(*group_keys)
    median_bins = (
        value_counts.groupBy(*group_keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("rows", F.sum("count").over(group_window))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("bin")) - F.col("count")
        )
        .filter(contains_median_rank)
        .drop("count")
    )
    offset_in_bin = F.sum("count").over(
        Window.partitionBy(*group_keys, "bin").orderBy(value_column)
    ) - F.col("count")
    # Join on a struct: plain columns would add null filters to one side, so ``value_counts`` would be computed twice.
    join_key = F.struct(*group_keys, "bin").alias("place")
    median_values = (
        value_counts.select("*", join_key)
        .join(median_bins.select(join_key, "rows", "before"), "place")
        .withColumn("before", F.col("before") + offset_in_bin)
        .filter(contains_median_rank)
    )
    return median_values.groupBy(*group_keys, "rows").agg(
        F.avg(value_column).alias("median")
    )
