"""Repair surrogate key conflicts in the user dimension caused by concurrent writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.maintenance import rewrites
from eventmart.model import Table
from eventmart.operators.components import connected_components
from eventmart.operators.skew import lookup
from eventmart.session import run_concurrently
from eventmart.sources.scratch import materialize, materialize_measured
from eventmart.sources.warehouse import Warehouse


def merge_user_keys(
    warehouse: Warehouse, user_table: Table, fact_table: Table
) -> DataFrame:
    """Deduplicate each user's surrogate keys, keeping the lowest and remapping facts to it, in one commit.

    Keys shared by multiple users are skipped because their facts cannot be attributed to one user. Returns each
    ``retired_key`` with its ``user_id``, the ``kept_key`` and the ``facts_moved`` count. Only folders that
    contain a retired key are rewritten.
    """
    load = warehouse.begin("merge_user_keys")
    retired_keys, metrics = materialize_measured(
        _find_retired_keys(load.read(user_table)), "retired-keys"
    )
    key_mapping = retired_keys.select("user_key", "kept_key")

    def remap_user_keys(df: DataFrame) -> DataFrame:
        return lookup(df, key_mapping, ["user_key"], "left").withColumn(
            "user_key", F.coalesce("kept_key", "user_key")
        )

    def rewrite_affected_folders(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        key_counts = (
            rewrites.read_with_directory(load, table)
            .groupBy("user_key", "directory")
            .count()
        )
        affected_counts = key_counts.join(key_mapping, "user_key", "left_semi")
        affected_counts, table_metrics = materialize_measured(
            affected_counts, "held", at=rewrites.collect_directories()
        )
        rewrites.rewrite_folders(load, table, table_metrics["at"], transform)
        return affected_counts.groupBy("user_key").agg(F.sum("count").alias("count"))

    _, remapped_counts = run_concurrently(
        load.spark,
        lambda: rewrite_affected_folders(
            user_table, lambda df: lookup(df, key_mapping, ["user_key"], "left_anti")
        ),
        lambda: rewrite_affected_folders(fact_table, remap_user_keys),
    )
    if metrics["rows"]:
        load.commit(retired_keys=metrics["rows"])
    report = retired_keys.join(remapped_counts, "user_key", "left")
    return report.select(
        F.col("user_key").alias("retired_key"),
        "user_id",
        "kept_key",
        F.coalesce("count", F.lit(0)).alias("facts_moved"),
    )


def find_connected_users(users: DataFrame) -> DataFrame:
    """Group user ids that are transitively connected through shared surrogate keys.

    Returns each id with its group's lowest key as ``group_key``, and the group's id and key counts.
    """
    id_key_pairs = materialize(_drop_null_keys(users).distinct(), "user-pairs")
    # Link each id's other keys to its lowest key. Most ids have a single key and add no edges to the graph.
    min_keys = id_key_pairs.groupBy("user_id").agg(F.min("user_key").alias("node"))
    edges = lookup(id_key_pairs, min_keys.withColumnRenamed("node", "low"), ["user_id"])
    components = connected_components(
        edges.select(F.col("user_key").alias("node"), "low").filter("node > low")
    )

    user_groups = lookup(min_keys, components, ["node"], "left").select(
        "user_id", F.coalesce("low", "node").alias("group_key")
    )
    group_members = user_groups.select("group_key", F.lit(True).alias("is_id")).union(
        components.select("low", F.lit(False))
    )
    group_sizes = group_members.groupBy("group_key").agg(
        F.count_if("is_id").alias("group_users"),
        (F.count_if(~F.col("is_id")) + 1).alias("group_keys"),
    )
    has_key_conflict = (F.col("group_users") > 1) | (F.col("group_keys") > 1)
    return lookup(user_groups, group_sizes, ["group_key"]).select(
        "user_id",
        "group_key",
        "group_users",
        "group_keys",
        has_key_conflict.alias("is_tangled"),
    )


def _drop_null_keys(users: DataFrame) -> DataFrame:
    return users.filter(F.col("user_key").isNotNull() & F.col("user_id").isNotNull())


def _find_retired_keys(users: DataFrame) -> DataFrame:
    key_owners = (
        _drop_null_keys(users)
        .groupBy("user_key")
        .agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("last_owner"))
    )
    unambiguous_keys = key_owners.filter(F.col("user_id") == F.col("last_owner")).drop(
        "last_owner"
    )
    canonical_keys = unambiguous_keys.groupBy("user_id").agg(
        F.min("user_key").alias("kept_key")
    )
    return lookup(unambiguous_keys, canonical_keys, ["user_id"]).filter(
        F.col("user_key") != F.col("kept_key")
    )
