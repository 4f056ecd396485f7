"""Detect fact anomalies that suggest upstream problems: unusual daily volumes and bot-like activity bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.operators.skew import lookup
from eventmart.sources.scratch import materialize

_BASELINE_DAYS = 7
_WINDOWS_PER_TIME_BUCKET = 10


def detect_volume_anomalies(facts_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Compare each action's daily count with its mean over the preceding week.

    More than double is a 'spike' and less than half is a 'drop'. An action with no events on a date when
    other actions occur gets a count of zero, so that missed loads are detected.
    """
    key_counts_df = facts_df.groupBy(clock.event_date(), "action_key").agg(
        F.count("*").alias("events")
    )
    joined_df = lookup(
        materialize(key_counts_df, "daily-counts"), actions_df, ["action_key"]
    )
    counts_df = joined_df.select("event_date", "action_type", "events")
    # The date list and each action's window partition scale with the number of dates, not the number of facts.
    dates = counts_df.agg(F.collect_set("event_date")).scalar()
    zero_counts_df = (
        counts_df.select("action_type")
        .distinct()
        .withColumn("dates", dates)
        .select(F.explode("dates"), "action_type", F.lit(0))
    )
    baseline_window = Window.partitionBy("action_type").orderBy(
        F.unix_date("event_date")
    )
    baseline_window = baseline_window.rangeBetween(-_BASELINE_DAYS, -1)
    events = F.col("events")
    prior_events = F.col("prior_events")
    verdict = (
        F.when(prior_events == 0, "no_baseline")
        .when(events * _BASELINE_DAYS > prior_events * 2, "spike")
        .when(events * _BASELINE_DAYS * 2 < prior_events, "drop")
        .otherwise("normal")
    )
    return (
        counts_df.union(zero_counts_df)
        .repartition("action_type")
        .groupBy("event_date", "action_type")
        .agg(F.sum("events").alias("events"))
        .withColumn(
            "prior_events", F.coalesce(F.sum("events").over(baseline_window), F.lit(0))
        )
        .withColumn("verdict", verdict)
    )


def detect_bursts(
    facts_df: DataFrame,
    users_df: DataFrame,
    window_secs: int = 60,
    min_events: int = 20,
) -> DataFrame:
    """Return users with at least ``min_events`` facts within ``window_secs`` seconds, and their earliest peak.

    To avoid processing a user's entire history in one task, events are pre-aggregated by timestamp and
    partitioned into time buckets several windows long. Each bucket overlaps the next by one window.
    """
    window_micros = window_secs * clock.MICROS_PER_SECOND
    bucket_micros = window_micros * _WINDOWS_PER_TIME_BUCKET
    micros = F.col("micros")
    offset = F.pmod(micros, F.lit(bucket_micros))
    bucket = micros - offset
    bucketed_df = (
        facts_df.groupBy(
            "user_key", clock.to_micros(F.col("event_timestamp")).alias("micros")
        )
        .agg(F.count("*").alias("events"))
        .withColumn(
            "stretch",
            F.explode(
                F.array(bucket, F.when(offset < window_micros, bucket - bucket_micros))
            ),
        )
        .filter(F.col("stretch").isNotNull())
    )
    # Two running sums take linear time, whereas a sliding frame would be recomputed for every row.
    bucket_window = Window.partitionBy("user_key", "stretch").orderBy(micros)
    sum_to_window_end = F.sum("events").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, window_micros - 1)
    )
    sum_to_current_row = F.sum("events").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    window_counts_df = bucketed_df.withColumn(
        "in_window", sum_to_window_end - sum_to_current_row + F.col("events")
    )

    burst_size = F.when(F.col("in_window") >= min_events, F.col("in_window"))
    burst_sizes_df = (
        window_counts_df.filter(F.col("stretch") == bucket)
        .groupBy("user_key", burst_size.alias("level"))
        .agg(F.min(micros).alias("micros"), F.sum("events").alias("events"))
    )
    peaks_df = burst_sizes_df.groupBy("user_key").agg(
        F.max("level").alias("peak_events"),
        clock.from_micros(F.min_by(micros, -F.col("level"))).alias("peak_start"),
        F.sum("events").alias("total_events"),
    )
    joined_df = peaks_df.filter(F.col("peak_events").isNotNull()).join(
        users_df, "user_key"
    )
    return joined_df.select("user_id", "peak_events", "peak_start", "total_events")
