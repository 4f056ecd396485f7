"""Forecasts that are learned from the facts before a cutoff and can be tested on those after it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.operators.sessions import SESSION_GAP_MICROS, with_previous_action
from eventmart.operators.skew import lookup
from eventmart.sources.scratch import materialize

_LOOKBACK_DAYS = (7, 14, 28)
# Times further back come from broken clocks, and say no more than "long ago".
_MAX_RECENCY_DAYS = 120


def forecast_churn(
    facts: DataFrame, cutoff: datetime, away: timedelta = timedelta(days=14)
) -> DataFrame:
    """For each user seen before the cutoff: the chance of staying ``away`` after it, and whether they did.

    A logistic regression learns from the same question asked one period earlier, whose answer is known
    by the cutoff. Later facts only fill in ``churned``.
    """
    examples = materialize(
        _build_churn_features(facts, cutoff - away, away), "churn-examples"
    )
    scored = _build_churn_features(facts, cutoff, away).withColumn(
        "churn_probability", _fit_churn(examples)
    )
    return scored.select(
        "user_key", "prior_events", "last_seen", "churned", "churn_probability"
    )


def forecast_next_action(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """For each step within a session from the cutoff on: the action before, the actual and the predicted.

    The prediction is what most often followed that action before the cutoff. If nothing ever did, it is
    the most common action. Ties go to the lowest key.
    """
    in_training = F.col("event_timestamp") < clock.timestamp_ntz_literal(cutoff)
    counted = (
        with_previous_action(facts.filter(in_training))
        .groupBy("previous_action_key", "action_key")
        .count()
    )
    counts = materialize(counted, "next-actions")
    most_frequent = F.min(F.struct(-F.col("count"), "action_key"))["action_key"]
    successors = counts.groupBy("previous_action_key").agg(
        most_frequent.alias("successor")
    )
    most_common = (
        counts.groupBy("action_key")
        .agg(F.sum("count").alias("count"))
        .agg(most_frequent)
        .scalar()
    )

    # A step after the cutoff may follow a fact from just before it.
    since = clock.timestamp_ntz_literal(
        cutoff - timedelta(microseconds=SESSION_GAP_MICROS)
    )
    steps = with_previous_action(facts.filter(F.col("event_timestamp") >= since))
    tested = steps.filter(~in_training & F.col("previous_action_key").isNotNull())
    return lookup(tested, successors, ["previous_action_key"], "left").select(
        "fact_key",
        "previous_action_key",
        F.col("action_key").alias("actual_action_key"),
        F.coalesce("successor", most_common).alias("predicted_action_key"),
    )


def _build_churn_features(
    facts: DataFrame, cutoff: datetime, away: timedelta
) -> DataFrame:
    """Per user seen before the cutoff: measures of their activity until then, and ``churned``."""
    moment = F.col("event_timestamp")
    day_micros = 24 * 3600 * clock.MICROS_PER_SECOND
    days_back = F.ceil(
        clock.micros_between(moment, clock.timestamp_ntz_literal(cutoff)) / day_micros
    )
    days = (
        facts.filter(moment < clock.timestamp_ntz_literal(cutoff + away))
        .groupBy(
            "user_key",
            F.when(moment < clock.timestamp_ntz_literal(cutoff), days_back).alias(
                "days_back"
            ),
        )
        .agg(F.count("*").alias("events"), F.max(moment).alias("latest"))
    )
    before = F.col("days_back").isNotNull()
    users = days.groupBy("user_key").agg(
        F.sum(F.when(before, F.col("events"))).alias("prior_events"),
        F.max(F.when(before, F.col("latest"))).alias("last_seen"),
        F.bool_and(before).alias("churned"),
        F.count("days_back").alias("active_days"),
        F.least(F.min("days_back"), F.lit(_MAX_RECENCY_DAYS)).alias("idle_days"),
        F.least(F.max("days_back"), F.lit(_MAX_RECENCY_DAYS)).alias("known_days"),
        *[
            F.count_if(F.col("days_back") <= days).alias(f"active_days_{days}")
            for days in _LOOKBACK_DAYS
        ],
    )
    return users.filter(F.col("active_days") > 0)


def _fit_churn(examples: DataFrame) -> Column:
    """The learned probability as a plain expression, so that scoring stays inside generated code."""
    users, churned = examples.agg(F.count("*"), F.count_if("churned")).first()
    if churned in (0, users):
        return F.lit((churned + 1) / (users + 2))
    measures = ["prior_events", "active_days", "idle_days", "known_days"]
    features = {
        name: F.log1p(name)
        for name in [*measures, *(f"active_days_{d}" for d in _LOOKBACK_DAYS)]
    }
    labelled = examples.withColumns(
        {**features, "label": F.col("churned").cast("double")}
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3).fit(
        assembled
    )
    score = sum(
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-(score + model.intercept)))
