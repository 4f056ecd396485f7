"""K-means segmentation of users by their action distribution.

Clusters are initialized by grouping users on which of the top actions they perform most, and each iteration can
only improve on that baseline. MLlib's k-means does not accept initial centroids and may leave a cluster empty,
so the algorithm is implemented here. Each iteration is one aggregation over the user profiles.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.frames import from_rows
from eventmart.operators.skew import lookup
from eventmart.sources.scratch import materialize

# Training stops once at most this fraction of users would be reassigned to another segment.
_CONVERGENCE_THRESHOLD = 0.02
# Squared distances below this are floating-point noise.
_EPSILON = 1e-14


def segment_users(facts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's ``events``, ``segment`` and ``squared_distance`` to the segment's mean profile.

    A profile is a vector of each action's share of the user's facts.
    """
    action_keys = _get_action_keys_by_frequency(facts)
    # Sort the top actions by key so that ties in the initial assignment go to the lowest key.
    action_keys = sorted(action_keys[:num_segments]) + action_keys[num_segments:]
    profiles = materialize(_build_user_profiles(facts, action_keys), "profiles")
    centroids = means = np.eye(
        max(1, min(num_segments, len(action_keys))), max(1, len(action_keys))
    )
    if action_keys:
        centroids, means = _fit_kmeans(profiles, centroids, num_segments)
    assignments = profiles.withColumn("segment", _nearest_centroid(centroids))
    return assignments.select(
        "user_key",
        "events",
        "segment",
        _squared_distance_to_centroid(means).alias("squared_distance"),
    )


def _get_action_keys_by_frequency(facts: DataFrame) -> list[int]:
    """Collect the action keys (one per feature), most frequent first. The size is bounded by the action dimension."""
    ranked = facts.groupBy("action_key").count().orderBy(F.desc("count"), "action_key")
    return [row.action_key for row in ranked.collect()]


def _build_user_profiles(facts: DataFrame, action_keys: list[int]) -> DataFrame:
    """Build each user's ``profile`` as a sparse vector: an array of (``axis``, ``share``) structs."""
    feature_indices = from_rows(
        facts.sparkSession, enumerate(action_keys), "axis int, action_key bigint"
    )
    action_counts = lookup(
        facts.groupBy("user_key", "action_key").count(),
        feature_indices,
        ["action_key"],
        probed=facts,
    )
    users = action_counts.groupBy("user_key").agg(
        F.sum("count").alias("events"),
        F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("counts"),
    )
    profile = F.transform(
        "counts",
        lambda entry: F.struct(
            entry["axis"].alias("axis"),
            (entry["count"] / F.col("events")).alias("share"),
        ),
    )
    return users.select("user_key", "events", profile.alias("profile"))


def _fit_kmeans(
    profiles: DataFrame, centroids: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return the centroids used for assignment and the means of the resulting segments."""
    means, _ = _update_centroids(profiles, centroids, centroids)
    while True:
        all_nonempty = len(means) == len(centroids)
        outlier = (
            _find_farthest_profile(profiles, centroids, means)
            if all_nonempty and len(means) < num_segments
            else None
        )
        next_centroids = means if outlier is None else np.vstack([means, outlier])
        next_means, reassigned_fraction = _update_centroids(
            profiles, next_centroids, centroids
        )
        if (
            all_nonempty
            and outlier is None
            and reassigned_fraction <= _CONVERGENCE_THRESHOLD
        ):
            return centroids, means
        centroids, means = next_centroids, next_means


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Assign users to ``centroids`` and return the non-empty segments' means and the fraction of users reassigned."""
    assignments = profiles.select(
        "profile",
        _nearest_centroid(centroids).alias("segment"),
        _nearest_centroid(previous_centroids).alias("earlier"),
    )
    entries = assignments.select(
        "segment", "earlier", F.posexplode("profile").alias("place", "entry")
    )
    is_first_entry = F.col("place") == 0
    totals = entries.groupBy("segment", "entry.axis").agg(
        F.sum("entry.share"),
        F.count_if(is_first_entry),
        F.count_if(is_first_entry & (F.col("segment") != F.col("earlier"))),
    )
    sums = np.zeros(centroids.shape)
    sizes = np.zeros(len(centroids))
    total_reassigned = 0
    for segment, axis, share_sum, user_count, reassigned_count in totals.collect():
        sums[segment, axis] = share_sum
        sizes[segment] += user_count
        total_reassigned += reassigned_count
    return sums[sizes > 0] / sizes[sizes > 0, None], total_reassigned / sizes.sum()


def _find_farthest_profile(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> np.ndarray | None:
    """Return the profile farthest from its segment mean to seed a new segment, or None if all match their mean."""
    assignments = profiles.withColumn("segment", _nearest_centroid(centroids))
    distance, profile = assignments.agg(
        F.max(F.struct(_squared_distance_to_centroid(means), "profile"))
    ).first()[0]
    if distance < _EPSILON:
        return None
    centroid = np.zeros(means.shape[1])
    for axis, share in profile:
        centroid[axis] = share
    return centroid


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the nearest centroid's index (lowest on ties). The profile's norm is constant across centroids and omitted."""
    scores = [
        F.struct(
            (
                float(centroid @ centroid) - 2 * _dot_product(_array_literal(centroid))
            ).alias("score"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*scores))["number"]


def _squared_distance_to_centroid(means: np.ndarray) -> Column:
    profile_norm_sq = F.aggregate(
        F.col("profile.share"), F.lit(0.0), lambda acc, share: acc + share * share
    )
    mean_norm_sq = _array_literal((means * means).sum(axis=1))[F.col("segment")]
    return F.greatest(
        profile_norm_sq
        - 2 * _dot_product(_array_literal(means)[F.col("segment")])
        + mean_norm_sq,
        F.lit(0.0),
    )


def _dot_product(vector: Column) -> Column:
    return F.aggregate(
        "profile",
        F.lit(0.0),
        lambda acc, entry: acc + entry["share"] * vector[entry["axis"]],
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(
        F.lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )
