"""Markov chain hitting probabilities: the probability of ever reaching a goal state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.frames import from_rows
from eventmart.sources.scratch import materialize_measured

_TOLERANCE = 1e-14
# 2^64 steps are enough to converge for any termination probability that is significant at double precision.
_MAX_ITERATIONS = 64


def hitting_probabilities(chain: DataFrame, goal: str) -> DataFrame:
    """Return each ``state`` with its probability of reaching ``goal`` as ``reach``.

    ``chain`` holds ``(state, next_state, probability)`` transitions. If a state's probabilities sum to less than 1,
    the remainder is the probability of terminating there. States that cannot reach the goal are omitted. The goal is
    made absorbing and the transition matrix is repeatedly squared, doubling the step count on each iteration, until
    the transient probability mass is within tolerance of zero.
    """
    goal_self_loop = from_rows(
        chain.sparkSession,
        [(goal, goal, 1.0)],
        "state string, next_state string, probability double",
    )
    transitions = chain.filter(F.col("state") != goal).unionByName(goal_self_loop)
    transient_mass = F.sum(
        F.when(F.col("next_state") != goal, F.col("probability")).otherwise(0.0)
    )
    for _ in range(_MAX_ITERATIONS):
        matrix, metrics = materialize_measured(
            transitions, "walks", under_way=transient_mass
        )
        if metrics["under_way"] <= _TOLERANCE:
            break
        transition_pairs = matrix.toDF("state", "middle", "first").join(
            matrix.toDF("middle", "next_state", "second"), "middle"
        )
        transitions = transition_pairs.groupBy("state", "next_state").agg(
            F.sum(F.col("first") * F.col("second")).alias("probability")
        )
    return matrix.filter(F.col("next_state") == goal).select(
        "state", F.col("probability").alias("reach")
    )
