"""Tests for model outputs against brute-force baselines and on holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from eventmart.analytics import forecasts, segments
from eventmart.analytics.queries import DEFAULT_CUTOFF
from eventmart.catalog import QUERIES
from eventmart.model import FACTS
from eventmart.sources.datasets import read_table
from tests.support import make_fact_row, make_input_df, run_sql, values


def get_session_transitions(data_dir, condition="true") -> list[tuple]:
    """Return ``(previous action, action, time)`` for each user's consecutive facts at most 30 minutes apart."""
    _, fact_rows = run_sql(
        data_dir,
        f"SELECT user_key, event_timestamp, fact_key, action_key FROM fact_user_actions WHERE {condition}",
    )
    return [
        (prev_action, action, time)
        for (prev_user, prev_time, _, prev_action), (user, time, _, action) in pairwise(
            sorted(fact_rows)
        )
        if user == prev_user and time - prev_time <= timedelta(minutes=30)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_reach_probabilities_satisfy_markov_chain_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, action_counts = run_sql(
        data_dir,
        "SELECT action_key, action_type, count(*) FROM fact_user_actions NATURAL JOIN dim_actions GROUP BY ALL",
    )
    rows_by_name = {
        row.action_type: row
        for row in QUERIES["purchase_reach_probability"](spark, data_dir).collect()
    }
    rows_by_key = {key: rows_by_name.pop(name) for key, name, _ in action_counts}
    assert not rows_by_name
    successor_probs = defaultdict(list)
    for prev_action, action, _ in get_session_transitions(
        data_dir, "action_key IN (SELECT action_key FROM dim_actions)"
    ):
        successor_probs[prev_action].append(rows_by_key[action].reach_probability)
    for key, name, event_count in action_counts:
        expected = (
            event_count,
            1 - len(successor_probs[key]) / event_count,
            1 if name == "purchase" else sum(successor_probs[key]) / event_count,
        )
        assert rows_by_key[key][1:] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_segments_converge_and_outperform_most_frequent_action_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    facts_pdf = pd.read_parquet(f"{data_dir}/fact_user_actions.parquet")
    counts = pd.crosstab(facts_pdf.user_key, facts_pdf.action_key)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments_pdf = (
        QUERIES["user_segments"](spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_key")
        .sort_index()
    )
    assert segments_pdf.events.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments_pdf.segment) == {0, 1, 2, 3}

    centroids = profiles.groupby(segments_pdf.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    assert segments_pdf.squared_distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95

    top_actions = counts[sorted(counts.sum().nlargest(4).index)].idxmax(axis=1)
    assert (
        assigned_distances.sum()
        <= ((profiles - profiles.groupby(top_actions).transform("mean")) ** 2)
        .to_numpy()
        .sum()
        + 1e-12
    )


@pytest.mark.parametrize(
    ("mixes", "used"),
    [([(1, 0), (9, 1), (8, 2), (7, 3), (6, 4)], 4), ([(1, 1), (1, 2)], 2)],
)
def test_few_distinct_profiles_use_as_many_segments_as_possible(spark, mixes, used):
    user_action_counts = [*mixes, *[(2 * first, 2 * second) for first, second in mixes]]
    rows = [
        make_fact_row(0, user, action)
        for user, counts in enumerate(user_action_counts)
        for action in (0, 1)
        for _ in range(counts[action])
    ]
    assignments = [
        row.segment
        for row in segments.segment_users(make_input_df(spark, FACTS, rows))
        .orderBy("user_key")
        .collect()
    ]
    assert set(assignments) == set(range(used))
    assert assignments[: len(mixes)] == assignments[len(mixes) :]


def test_churn_forecast_meets_auc_threshold_and_outperforms_constant_baseline(
    spark, large_sample_dir
):
    forecast_pdf = (
        QUERIES["churn_forecast"](spark, large_sample_dir).toArrow().to_pandas()
    )
    churned = forecast_pdf.churned.to_numpy()
    probabilities = forecast_pdf.churn_probability.to_numpy()
    assert (
        min(churned.sum(), (~churned).sum()) >= 100
        and ((0 <= probabilities) & (probabilities <= 1)).all()
    )
    assert (probabilities[churned, None] > probabilities[~churned]).mean() >= 0.75
    assert ((probabilities - churned) ** 2).mean() < churned.var()


def test_churn_forecast_does_not_leak_post_cutoff_data(spark, sample_dir):
    facts_df = read_table(spark, sample_dir, FACTS)
    pre_cutoff_df = facts_df.where(
        f"event_timestamp < TIMESTAMP_NTZ '{DEFAULT_CUTOFF}'"
    )
    full_forecast_df, pre_cutoff_forecast_df = (
        forecasts.forecast_churn(df, DEFAULT_CUTOFF) for df in (facts_df, pre_cutoff_df)
    )
    expected = dict(
        pre_cutoff_forecast_df.select("user_key", "churn_probability").collect()
    )
    assert dict(
        full_forecast_df.select("user_key", "churn_probability").collect()
    ) == pytest.approx(expected, abs=1e-9)
    assert all(values(pre_cutoff_forecast_df, "churned"))


def test_next_action_accuracy_meets_most_frequent_successor_baseline(spark, sample_dir):
    transition_counts = defaultdict(Counter)
    holdout_transitions = []
    for prev_action, action, time in get_session_transitions(sample_dir):
        if time < DEFAULT_CUTOFF:
            transition_counts[prev_action][action] += 1
        else:
            holdout_transitions.append((prev_action, action))
    top_successors = {
        prev_action: max(sorted(counts), key=counts.get)
        for prev_action, counts in transition_counts.items()
    }
    predictions = QUERIES["next_action_forecast"](spark, sample_dir).collect()
    assert len(predictions) == len(holdout_transitions) >= 1000
    correct_count = sum(
        row.predicted_action_key == row.actual_action_key for row in predictions
    )
    assert correct_count >= sum(
        top_successors.get(prev_action) == action
        for prev_action, action in holdout_transitions
    )


def test_unseen_previous_action_falls_back_to_most_frequent_action(spark):
    hour = timedelta(hours=1)
    training_rows = [
        make_fact_row(key, action=action, time=DEFAULT_CUTOFF - key * hour)
        for key, action in ((1, 4), (2, 5), (3, 5))
    ]
    holdout_rows = [make_fact_row(key, action=9, time=DEFAULT_CUTOFF) for key in (4, 5)]
    for fact_rows, expected_action in (
        (training_rows + holdout_rows, 5),
        (holdout_rows, None),
    ):
        forecast_df = forecasts.forecast_next_action(
            make_input_df(spark, FACTS, fact_rows), DEFAULT_CUTOFF
        )
        assert forecast_df.collect() == [(5, 9, 9, expected_action)]
