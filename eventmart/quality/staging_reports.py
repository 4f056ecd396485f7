"""Data quality reports for the staging table: backlog, late-arriving data, skew and fact table reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.model import EVENT_COLUMNS, MAX_CHARS
from eventmart.operators import star

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def backlog_by_run(staging_df: DataFrame) -> DataFrame:
    """Count processed, pending and unflagged (null ``is_processed``) rows per ingestion run."""
    is_processed = F.col("is_processed")
    return staging_df.groupBy("load_ts").agg(
        F.count("*").alias("staged_rows"),
        F.count_if(is_processed).alias("processed_rows"),
        F.count_if(~is_processed).alias("pending_rows"),
        F.count_if(is_processed.isNull()).alias("unflagged_rows"),
        F.count_distinct(F.when(~is_processed, F.col("user_id"))).alias(
            "pending_users"
        ),
        F.min(F.when(~is_processed, F.col("event_timestamp"))).alias(
            "oldest_pending_event"
        ),
    )


def lateness_by_load_date(staging_df: DataFrame) -> DataFrame:
    """Count rows and distinct event dates per load date and lateness bucket. Assumes daily loads."""
    delay_days = F.datediff(clock.day_of("load_ts"), clock.day_of("event_timestamp"))
    lateness = (
        F.when(F.col("event_timestamp") > F.col("load_ts"), "future")
        .when(delay_days <= 1, "on_time")
        .when(delay_days <= 7, "within_week")
        .otherwise("older")
    )
    buckets_df = staging_df.groupBy(
        clock.day_of("load_ts").alias("load_date"), lateness.alias("lateness")
    ).agg(
        F.count("*").alias("staged_rows"),
        F.count_distinct(clock.day_of("event_timestamp")).alias("event_dates"),
        F.min("event_timestamp").alias("oldest_event"),
    )
    daily_total = F.sum("staged_rows").over(Window.partitionBy("load_date"))
    return buckets_df.withColumn("share", F.col("staged_rows") / daily_total)


def delay_quantiles(staging_df: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 delay from event time to load time per device, in seconds."""
    delay_seconds = (
        clock.micros_between(F.col("event_timestamp"), F.col("load_ts"))
        / clock.MICROS_PER_SECOND
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        delay_seconds, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return staging_df.groupBy("device").agg(
        F.count("*").alias("staged_rows"),
        *[
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percentiles)
        ],
    )


def find_heavy_hitter_users(staging_df: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the user ids that account for at least ``1 / one_in_n`` of all rows.

    A fixed-size frequent-items sketch selects the candidates and only those are counted, so the long tail of
    ids is never shuffled. The sketch has no false negatives above its support threshold, regardless of row order.
    """
    candidates_df = staging_df.stat.freqItems(["user_id"], 1 / (2 * one_in_n)).select(
        F.explode("user_id_freqItems").alias("candidate")
    )
    # Safe to broadcast: there are at most 2 * one_in_n candidates. All other rows are grouped under a null key.
    counts_df = (
        staging_df.join(
            F.broadcast(candidates_df), F.col("user_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("user_id"))
        .agg(F.count("*").alias("approx_rows"))
    )
    summary_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("users"),
        F.sum("approx_rows").alias("total_rows"),
    )
    users_df = summary_df.select(F.inline("users"), "total_rows")
    return users_df.filter(
        F.col("user_id").isNotNull()
        & (F.col("approx_rows") * one_in_n >= F.col("total_rows"))
    )


def text_column_profile(
    df: DataFrame, columns: tuple[str, ...] = tuple(MAX_CHARS)
) -> DataFrame:
    """Profile each string column: null, empty, padded and distinct counts, maximum length and most frequent value."""
    value, count = F.col("value"), F.col("count")
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholders ensure that every column is reported, even for an empty table.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )

    def count_rows_where(condition):
        return F.sum(F.when(condition, count).otherwise(0))

    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated_count"), value))
    )
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.char_length(value)).alias("max_chars"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["negated_count"], F.lit(0)).alias("top_rows"),
        )
    )


def find_overlapping_runs(staging_df: DataFrame) -> DataFrame:
    """Return pairs of ingestion runs that staged the same events, e.g. because a file was re-ingested.

    To avoid a self-join, distinct events are counted by the set of runs they appear in. Only those few
    run sets are then exploded into run pairs, no matter how many duplicates an event has.
    """
    run_sets_df = (
        staging_df.groupBy(*EVENT_COLUMNS)
        .agg(F.sort_array(F.collect_set("load_ts")).alias("runs"))
        .groupBy("runs")
        .agg(F.count("*").alias("events"))
    )
    exploded_df = run_sets_df.select(
        "*", F.posexplode("runs").alias("place", "earlier_load_ts")
    )
    same_or_later_runs = F.slice("runs", F.col("place") + 1, F.size("runs"))
    run_pairs_df = (
        exploded_df.withColumn("later_load_ts", F.explode(same_or_later_runs))
        .groupBy("earlier_load_ts", "later_load_ts")
        .agg(F.sum("events").alias("shared_events"))
    )
    # A run's largest overlap is with itself, so the maximum equals its distinct event count.
    earlier_events = F.max("shared_events").over(Window.partitionBy("earlier_load_ts"))
    return (
        run_pairs_df.withColumn("earlier_events", earlier_events)
        .filter(F.col("earlier_load_ts") < F.col("later_load_ts"))
        .withColumn("overlap_share", F.col("shared_events") / F.col("earlier_events"))
    )


def find_unreconciled_events(
    staging_df: DataFrame,
    facts_df: DataFrame,
    users_df: DataFrame,
    actions_df: DataFrame,
) -> DataFrame:
    """Return events whose processed staging row count differs from their fact row count."""
    loaded_df = star.join_dimensions(
        facts_df.drop("fact_key", "record_id"), users_df, actions_df, "left"
    )
    comparison_df = star.compare_events(
        staging_df.filter("is_processed"), loaded_df, "staged_rows", "fact_rows"
    )
    count_diff = F.col("staged_rows") - F.col("fact_rows")
    finding = F.when(count_diff > 0, "missing_in_fact").otherwise("extra_in_fact")
    return comparison_df.filter(count_diff != 0).withColumn("finding", finding)
