"""Reports and models exposed as read-only queries that take ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmart.analytics import baskets, engagement, forecasts, journeys, segments
from eventmart.model import DIM_ACTIONS, DIM_USERS, EVENT_COLUMNS, FACTS
from eventmart.operators import star
from eventmart.sources.datasets import read_table, read_tables

# By default, forecasts are trained on facts before this timestamp.
DEFAULT_CUTOFF = datetime(2024, 3, 11)

_FACTS_AND_DIMENSIONS = (FACTS, DIM_USERS, DIM_ACTIONS)


def star_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts as a denormalized table, with business keys in place of surrogate keys."""
    return star.join_dimensions(
        *read_tables(spark, data_dir, *_FACTS_AND_DIMENSIONS)
    ).select("fact_key", *EVENT_COLUMNS)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs: events, active, new and returning users, and events per user."""
    return engagement.compute_daily_kpis(read_table(spark, data_dir, FACTS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling daily, weekly and monthly active users, and the DAU/MAU ratio."""
    return engagement.compute_rolling_active_users(read_table(spark, data_dir, FACTS))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return engagement.compute_cohort_retention(read_table(spark, data_dir, FACTS))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions, splitting on inactivity gaps of more than 30 minutes."""
    return journeys.build_user_sessions(
        *read_tables(spark, data_dir, *_FACTS_AND_DIMENSIONS)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each funnel step: login, item view, add to cart and purchase."""
    return journeys.compute_daily_funnel(
        *read_tables(spark, data_dir, FACTS, DIM_ACTIONS)
    )


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and median time gap of each in-session action transition."""
    return journeys.compute_transitions(
        *read_tables(spark, data_dir, FACTS, DIM_ACTIONS)
    )


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a purchase from each action."""
    return journeys.compute_reach_probabilities(
        *read_tables(spark, data_dir, FACTS, DIM_ACTIONS)
    )


def frequent_action_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of actions that occur in at least 2% of all user-days."""
    return baskets.find_frequent_itemsets(
        *read_tables(spark, data_dir, FACTS, DIM_ACTIONS)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their action distribution."""
    return segments.segment_users(read_table(spark, data_dir, FACTS))


def churn_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each user's churn probability and actual outcome for the two weeks starting at the cutoff."""
    return forecasts.forecast_churn(read_table(spark, data_dir, FACTS), cutoff)


def next_action_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the predicted and actual next action for each in-session transition at or after the cutoff."""
    return forecasts.forecast_next_action(read_table(spark, data_dir, FACTS), cutoff)
