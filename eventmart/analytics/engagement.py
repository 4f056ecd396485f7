"""Engagement metrics for active, new and returning users.

Every report first aggregates the facts to one row per user per day or week. Each user's window partition
is therefore bounded by the date range, regardless of how many facts the user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import clock

ROLLING_DAYS = (1, 7, 28)


def compute_daily_kpis(facts: DataFrame) -> DataFrame:
    """Count daily events and active users, splitting users into new, retained from the previous day, and resumed."""
    days_since_active = F.datediff(
        "event_date", F.lag("event_date").over(_user_date_window())
    )
    user_days = (
        facts.groupBy("user_key", clock.event_date())
        .count()
        .withColumn("days_away", days_since_active)
    )
    return user_days.groupBy("event_date").agg(
        F.sum("count").alias("events"),
        F.count("*").alias("active_users"),
        F.count_if(F.col("days_away").isNull()).alias("new_users"),
        F.count_if(F.col("days_away") == 1).alias("retained_users"),
        F.count_if(F.col("days_away") > 1).alias("resumed_users"),
        (F.sum("count") / F.count("*")).alias("events_per_user"),
    )


def compute_rolling_active_users(facts: DataFrame) -> DataFrame:
    """Compute exact active user counts over the trailing 1, 7 and 28 days for each date.

    On any date, a user is counted once, by their most recent active day. That day remains the most recent
    until their next activity, so user-days can be pre-aggregated by the length of that gap. Only these
    aggregates, at most 28 per date, are then exploded across the following dates.
    """
    max_window_days = max(ROLLING_DAYS)
    days_until_next = F.datediff(
        F.lead("event_date").over(_user_date_window()), "event_date"
    )
    gap_counts = (
        facts.select("user_key", clock.event_date())
        .distinct()
        .withColumn("latest_for", F.least(days_until_next, F.lit(max_window_days)))
        .groupBy("event_date", "latest_for")
        .count()
    )
    exploded = gap_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
    )
    user_counts = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"users_{days}d")
        for days in ROLLING_DAYS
    ]
    return (
        exploded.groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(*user_counts)
        .filter(F.col("users_1d").isNotNull())
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = facts.select(
        "user_key", clock.week_start("event_timestamp").alias("week")
    ).distinct()
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_key"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    # Every user in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def _user_date_window():
    return Window.partitionBy("user_key").orderBy("event_date")
