"""Star schema lookups between business keys and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.model import ACTIONS, EVENT_COLUMNS, USERS, Dimension
from eventmart.operators.skew import lookup, prefilter_by_keys


def with_surrogate_keys(
    events: DataFrame, users: DataFrame, actions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``user_key`` and ``action_key``. Both dimensions must have one row per business key."""
    return lookup(
        lookup(events, users, [USERS.business_key], how),
        actions,
        [ACTIONS.business_key],
        how,
        probed=events,
    )


def deduplicate_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate an unvalidated dimension, keeping the lowest surrogate key per business key."""
    return members.groupBy(dimension.business_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def join_dimensions(
    facts: DataFrame, users: DataFrame, actions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to both dimensions on their surrogate keys."""
    return lookup(
        lookup(facts, actions, [ACTIONS.key], how),
        users,
        [USERS.key],
        how,
        probed=facts,
    )


def lookup_member_keys(
    events: DataFrame,
    members: dict[Dimension, DataFrame],
    earliest: tuple[str, ...] = (),
) -> DataFrame:
    """Return each distinct business key (``name``) in ``events`` per ``dimension``, with its ``key`` (null if new).

    Uses a single aggregation over the union of all inputs, so it is unaffected by skewed users. It also returns
    the lowest key of a duplicated member and the minimum of each event column listed in ``earliest``.
    """
    business_keys = [dimension.business_key for dimension in members]
    combined = events.unpivot(
        list(earliest), business_keys, "dimension", "name"
    ).withColumn("is_used", F.lit(True))
    for business_key, (dimension, existing) in zip(business_keys, members.items()):
        candidates = prefilter_by_keys(existing, events, business_key)
        member_keys = candidates.select(
            F.lit(business_key), business_key, dimension.key
        ).toDF("dimension", "name", "key")
        combined = combined.unionByName(member_keys, allowMissingColumns=True)
    min_exprs = [
        F.min(column).alias(column) for column in ("key", *earliest, "is_used")
    ]
    return (
        combined.groupBy("dimension", "name")
        .agg(*min_exprs)
        .filter("is_used")
        .drop("is_used")
    )


def compare_events(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return each distinct event from either side with its row count on each side. The comparison is null-safe."""
    combined = left.select(*EVENT_COLUMNS, F.lit(True).alias("is_left")).union(
        right.select(*EVENT_COLUMNS, F.lit(False))
    )
    is_left = F.col("is_left")
    return combined.groupBy(*EVENT_COLUMNS).agg(
        F.count_if(is_left).alias(left_count_col),
        F.count_if(~is_left).alias(right_count_col),
    )


def find_new_events(events: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return the distinct events not in ``existing_events``, each with its row count as ``copies``."""
    event_counts = compare_events(events, existing_events, "copies", "known_copies")
    return event_counts.filter(F.col("known_copies") == 0).drop("known_copies")
