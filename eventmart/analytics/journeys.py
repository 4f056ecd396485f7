"""User journey analytics: sessions, the purchase funnel and action transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.operators import sessions
from eventmart.operators.markov import hitting_probabilities
from eventmart.operators.median import exact_median
from eventmart.operators.skew import lookup
from eventmart.sources.scratch import materialize

PURCHASE = "purchase"
FUNNEL_STEPS = ("login", "view_item", "add_to_cart", PURCHASE)


def build_user_sessions(
    facts: DataFrame, users: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per session with its start and end times, event count, and entry and exit actions."""
    user_actions = _join_actions(facts, actions)
    event = F.struct("event_timestamp", "fact_key", "action_type")
    spans = sessions.to_spans(
        user_actions,
        "user_key",
        F.min(event).alias("first"),
        F.max(event).alias("last"),
    )
    user_sessions = sessions.merge_spans(
        spans,
        "user_key",
        F.min("first")["action_type"].alias("entry_action"),
        F.max("last")["action_type"].alias("exit_action"),
    )
    return user_sessions.join(users, "user_key").select(
        "user_id",
        "session_no",
        "session_start",
        "session_end",
        "events",
        "entry_action",
        "exit_action",
    )


def compute_daily_funnel(facts: DataFrame, actions: DataFrame) -> DataFrame:
    """Count the users per date who log in, view an item, add to cart and purchase, strictly in that order.

    Events do not need sorting. A user converts if their first view after their first login precedes their
    last add-to-cart before their last purchase, and two aggregations compute those four timestamps.
    """
    login, view, cart, purchase = FUNNEL_STEPS
    user_day_keys = ["user_key", "event_date"]
    event_time = F.col("event_timestamp")

    def filter_events(*action_types: str) -> DataFrame:
        selected_actions = actions.filter(F.col("action_type").isin(*action_types))
        return lookup(
            facts.select("user_key", clock.event_date(), event_time, "action_key"),
            selected_actions,
            ["action_key"],
        )

    def get_step_time(step: str, condition: Column | None = None) -> Column:
        is_step = F.col("action_type") == step
        return F.when(is_step if condition is None else is_step & condition, event_time)

    funnel_bounds = (
        filter_events(login, purchase)
        .groupBy(*user_day_keys)
        .agg(
            F.min(get_step_time(login)).alias("login_at"),
            F.max(get_step_time(purchase)).alias("purchase_at"),
        )
    )
    logged_in = funnel_bounds.filter(F.col("login_at").isNotNull())
    step_times = (
        lookup(filter_events(login, view, cart), logged_in, user_day_keys)
        .groupBy(*user_day_keys)
        .agg(
            F.min(get_step_time(view, event_time > F.col("login_at"))).alias("view_at"),
            F.max(get_step_time(cart)).alias("cart_at"),
            F.max(get_step_time(cart, event_time < F.col("purchase_at"))).alias(
                "bought_cart_at"
            ),
        )
    )
    funnel = step_times.groupBy("event_date").agg(
        F.count("*").alias("login_users"),
        F.count("view_at").alias("view_users"),
        F.count_if(F.col("cart_at") > F.col("view_at")).alias("cart_users"),
        F.count_if(F.col("bought_cart_at") > F.col("view_at")).alias("purchase_users"),
    )
    return funnel.withColumn(
        "conversion_rate", F.col("purchase_users") / F.col("login_users")
    )


def compute_transitions(facts: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the count, probability and exact median time gap of each in-session action transition."""
    transitions = _steps(facts, actions).filter(F.col("gap_micros").isNotNull())
    transition_stats = exact_median(
        transitions,
        ["from_action", "to_action"],
        "gap_micros",
        sessions.SESSION_GAP_MICROS.bit_length(),
    )
    return transition_stats.select(
        "from_action",
        "to_action",
        F.col("rows").alias("transitions"),
        (F.col("rows") / F.sum("rows").over(Window.partitionBy("from_action"))).alias(
            "probability"
        ),
        (F.col("median") / clock.MICROS_PER_SECOND).alias("median_gap_seconds"),
    )


def compute_reach_probabilities(
    facts: DataFrame, actions: DataFrame, target_action: str = PURCHASE
) -> DataFrame:
    """Compute the probability that a session reaches ``target_action`` from each action, using observed transitions."""
    counts = materialize(
        _steps(facts, actions).groupBy("from_action", "to_action").count(),
        "transitions",
    )
    event_counts = counts.groupBy(F.col("to_action").alias("state")).agg(
        F.sum("count").alias("events")
    )
    transitions = counts.select(
        F.col("from_action").alias("state"),
        F.col("to_action").alias("next_state"),
        "count",
    )
    markov_chain = transitions.join(event_counts, "state").withColumn(
        "probability", F.col("count") / F.col("events")
    )
    reach_probabilities = hitting_probabilities(
        markov_chain.select("state", "next_state", "probability"), target_action
    )
    outgoing_counts = transitions.groupBy("state").agg(F.sum("count").alias("followed"))
    state_stats = (
        event_counts.join(outgoing_counts, "state", "left")
        .join(reach_probabilities, "state", "left")
        .fillna(0)
    )
    return state_stats.select(
        F.col("state").alias("action_type"),
        "events",
        ((F.col("events") - F.col("followed")) / F.col("events")).alias("end_share"),
        F.col("reach").alias("reach_probability"),
    )


def _steps(facts: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each fact as a transition into ``to_action``. ``from_action`` and ``gap_micros`` are null at session start."""
    return sessions.with_previous_action(
        _join_actions(facts, actions), "action_type"
    ).selectExpr(
        "previous_action_type AS from_action", "action_type AS to_action", "gap_micros"
    )


def _join_actions(facts: DataFrame, actions: DataFrame) -> DataFrame:
    return lookup(
        facts.select("user_key", "event_timestamp", "fact_key", "action_key"),
        actions,
        ["action_key"],
    )
