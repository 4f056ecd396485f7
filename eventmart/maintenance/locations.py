"""A type 2 slowly changing dimension (SCD2) of user locations that handles late-arriving events.

A late event can split a version, and only later observations show when the old location resumed, so observations
are stored alongside the history. A merge recomputes only the versions of the users in the load, starting from each
user's earliest new observation, and overwrites the hash buckets that contain those users.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import clock, periods
from eventmart.model import DIM_USERS, FACTS, Table
from eventmart.operators.skew import (
    HotKeys,
    find_crowds,
    lookup,
    with_row_number,
    with_previous,
)
from eventmart.sources.scratch import materialize, materialize_measured, scratch_scope
from eventmart.sources.warehouse import Load, Warehouse

LOCATION_OBSERVATIONS = Table(
    "location_sightings",
    {"user_id": "string", "event_timestamp": "timestamp_ntz", "location": "string"},
    cluster_by="event_timestamp",
)
VERSION_COLUMNS = {
    "user_id": "string",
    "version_no": "bigint",
    "location": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
LOCATION_HISTORY = Table(
    "user_location_history",
    {**VERSION_COLUMNS, "bucket": "bigint"},
    partition_by="bucket",
)

_USER_KEY_COLUMNS = ["user_id"]
_BUCKET_EXPR = "pmod(xxhash64(user_id), 16)"
_MERGED_CURSOR = "locations_merged_version"


def merge_new_facts(warehouse: Warehouse) -> int:
    """Like :func:`merge_locations`, but read the fact folders added since the last incremental merge."""
    load = warehouse.begin("merge_locations")
    facts = load.read_added(
        FACTS, warehouse.snapshot(load.cursors.get(_MERGED_CURSOR, 0))
    )
    load.cursors[_MERGED_CURSOR] = load.version
    return _merge(load, lookup(facts, load.read(DIM_USERS), ["user_key"]))


def merge_locations(warehouse: Warehouse, events: DataFrame) -> int:
    """Merge events into the stored history in a single commit. Returns the number of new observations.

    Events without a location are ignored. If a user has several locations at one timestamp, the minimum is used.
    """
    return _merge(warehouse.begin("merge_locations"), events)


def _merge(load: Load, events: DataFrame) -> int:
    with scratch_scope(load.spark):
        observations = events.select(*LOCATION_OBSERVATIONS.columns).dropna().distinct()
        if load.folders_of(LOCATION_OBSERVATIONS):
            observations, metrics = materialize_measured(
                observations,
                "sightings",
                dates=periods.collect_distinct_dates("event_timestamp"),
            )
            observations = observations.join(
                load.read_dates(LOCATION_OBSERVATIONS, metrics["dates"]),
                observations.columns,
                "left_anti",
            )
        write_result = load.append(
            LOCATION_OBSERVATIONS,
            observations,
            earliest=F.min("event_timestamp"),
            buckets=F.collect_set(F.expr(_BUCKET_EXPR)),
        )
        if write_result.metrics["rows"]:
            history = _rebuild_bucket_history(
                load, write_result.metrics["earliest"], write_result.metrics["buckets"]
            )
            load.replace_partitions(
                LOCATION_HISTORY, history.withColumn("bucket", F.expr(_BUCKET_EXPR))
            )
            load.commit(new_sightings=write_result.metrics["rows"])
    return write_result.metrics["rows"]


def build_location_history(observations: DataFrame) -> DataFrame:
    """Build the location history from stored observations. Hot user keys are processed in slices to limit skew."""
    hot_keys = find_crowds(observations, _USER_KEY_COLUMNS)
    non_skewed = observations.filter(~hot_keys.condition) if hot_keys else observations
    # The aggregation and all window functions share a single shuffle and sort by user.
    version_starts = _number_version_starts(
        non_skewed.repartition(*_USER_KEY_COLUMNS), HotKeys.none()
    )
    versions = version_starts.withColumn(
        "valid_to",
        F.lead("valid_from").over(
            Window.partitionBy(_USER_KEY_COLUMNS).orderBy("valid_from")
        ),
    )
    if hot_keys:
        all_keys_hot = HotKeys(F.lit(True), hot_keys.slices)
        version_starts = materialize(
            _number_version_starts(
                observations.filter(hot_keys.condition), all_keys_hot
            ),
            "versions",
        )
        version_ends = version_starts.selectExpr(
            *_USER_KEY_COLUMNS, "version_no - 1 AS version_no", "valid_from AS valid_to"
        )
        versions = versions.unionByName(
            version_starts.join(
                version_ends, [*_USER_KEY_COLUMNS, "version_no"], "left"
            )
        )
    return versions.withColumn("is_current", F.isnull("valid_to")).select(
        *VERSION_COLUMNS
    )


def _number_version_starts(observations: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return each user's first observation and subsequent location changes, numbered by ``version_no``."""
    by_timestamp = observations.groupBy(
        *_USER_KEY_COLUMNS, F.col("event_timestamp").alias("valid_from")
    )
    deduplicated = by_timestamp.agg(F.min("location").alias("location"))
    lagged = with_previous(
        deduplicated, _USER_KEY_COLUMNS, ["valid_from"], ["location"], hot_keys
    )
    location_changed = ~F.col("previous.location").eqNullSafe(F.col("location"))
    version_starts = lagged.filter(location_changed).drop("previous")
    return with_row_number(
        version_starts, _USER_KEY_COLUMNS, ["valid_from"], hot_keys
    ).withColumnRenamed("position", "version_no")


def _rebuild_bucket_history(
    load: Load, min_timestamp: datetime, buckets: list[int]
) -> DataFrame:
    """Return the buckets' full history. Versions predating a user's new data are used instead of their observations."""
    if not load.start.folders_of(LOCATION_OBSERVATIONS) and not load.folders_of(
        LOCATION_HISTORY
    ):
        return build_location_history(load.read(LOCATION_OBSERVATIONS))
    user_cutoffs = (
        load.read_added(LOCATION_OBSERVATIONS, load.start)
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("since"))
    )
    user_cutoffs = materialize(user_cutoffs, "since")
    stored_history = lookup(
        load.read_partitions(LOCATION_HISTORY, buckets),
        user_cutoffs,
        ["user_id"],
        "left",
    )
    prior_versions = stored_history.filter(F.col("valid_from") < F.col("since")).select(
        "user_id", "valid_from", "location"
    )
    recent_observations = load.read(LOCATION_OBSERVATIONS).filter(
        F.col("event_timestamp") >= clock.timestamp_ntz_literal(min_timestamp)
    )
    user_observations = lookup(recent_observations, user_cutoffs, ["user_id"])
    to_reprocess = user_observations.filter(
        F.col("event_timestamp") >= F.col("since")
    ).select(*LOCATION_OBSERVATIONS.columns)
    rebuilt_history = build_location_history(
        materialize(to_reprocess.union(prior_versions), "reopened")
    )
    return (
        stored_history.filter(F.isnull("since"))
        .select(*VERSION_COLUMNS)
        .union(rebuilt_history)
    )
