"""Jobs that deduplicate, validate, sync and partition a stored fact table. Each job is a single commit."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock, limits
from eventmart.maintenance import rewrites
from eventmart.model import FACT_COLUMNS, FACTS, Table
from eventmart.operators.skew import fits_broadcast, lookup
from eventmart.plans import key_cursors
from eventmart.quality.constraints import (
    FACT_KEYS_AND_TIME,
    any_null,
    find_duplicate_values,
)
from eventmart.session import run_concurrently, shuffle_partitions
from eventmart.sources.scratch import materialize, materialize_measured
from eventmart.sources.warehouse import Folder, Load, Warehouse

FACTS_BY_DAY = Table(
    "facts_by_day", {**FACTS.columns, "event_date": "date"}, partition_by="event_date"
)
PUBLISHED_FACTS = Table("published_facts", FACT_COLUMNS)
WITHHELD_FACTS = Table("withheld_facts", {**FACT_COLUMNS, "verdict": "string"})

_VALUE_COLUMNS = [column for column in FACT_COLUMNS if column != "fact_key"]
# Deduplicated folders also store the number of duplicates removed per fact. Fact table readers do not see that column.
_COUNTED_FACTS = dataclasses.replace(
    FACTS, columns={**FACTS.columns, "copies_removed": "bigint"}
)


def remove_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts that differ only in ``fact_key``, keeping the one with the lowest key.

    Returns the retained facts with their ``copies_removed``. Only folders with duplicates to remove are rewritten.
    """
    load = warehouse.begin("remove_duplicates")
    groups = (
        load.read(FACTS)
        .groupBy(*_VALUE_COLUMNS)
        .agg(
            F.min("fact_key").alias("kept_key"),
            (F.count("*") - 1).alias("copies_removed"),
        )
    )
    duplicate_groups = groups.filter(F.col("copies_removed") > 0)
    duplicate_groups, metrics = materialize_measured(
        duplicate_groups, "repeated", removed=F.sum("copies_removed")
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return _flag_duplicates(rows.select(*FACTS.columns), duplicate_groups).filter(
            ~F.col("is_surplus")
        )

    if metrics["rows"]:
        affected_dirs, _ = run_concurrently(
            load.spark,
            lambda: _find_directories_with_duplicates(load, duplicate_groups),
            lambda: key_cursors.remember_highest(load),
        )
        rewrites.rewrite_folders(load, _COUNTED_FACTS, affected_dirs, deduplicate)
        load.commit(removed_facts=metrics["removed"])
    return _with_copies_removed(load, duplicate_groups).fillna({"copies_removed": 0})


def _flag_duplicates(rows: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Add ``is_surplus`` to all facts, and ``copies_removed`` to those in a duplicate group."""

    def with_join_keys(df: DataFrame) -> DataFrame:
        # Struct equality is null-safe. Structs are slow to sort, so their hash is the leading join key.
        return df.withColumns(
            {"event_hash": F.hash(*_VALUE_COLUMNS), "event": F.struct(*_VALUE_COLUMNS)}
        ).drop(*_VALUE_COLUMNS)

    joined = lookup(
        with_join_keys(rows),
        with_join_keys(duplicate_groups),
        ["event_hash", "event"],
        "left",
    ).select("*", "event.*")
    is_duplicate = F.col("fact_key") > F.coalesce("kept_key", "fact_key")
    return joined.select(
        *rows.columns, "copies_removed", is_duplicate.alias("is_surplus")
    )


def _find_directories_with_duplicates(
    load: Load, duplicate_groups: DataFrame
) -> list[str]:
    """Return all directories that contain a duplicate to remove.

    If the duplicate groups are too large to broadcast, the join shuffles the facts. One match is enough to flag a
    directory, so probe with one group per day first, and run the full join only on directories without a match.
    """
    facts_with_dir = rewrites.read_with_directory(load, FACTS)

    def find_directories(rows: DataFrame, groups: DataFrame) -> list[str]:
        return (
            _flag_duplicates(rows, groups)
            .filter("is_surplus")
            .agg(rewrites.collect_directories())
            .first()[0]
        )

    if fits_broadcast(duplicate_groups):
        return find_directories(facts_with_dir, duplicate_groups)
    daily_sample = duplicate_groups.select("*", clock.event_date()).dropDuplicates(
        ["event_date"]
    )
    matched_dirs = find_directories(
        facts_with_dir, materialize(daily_sample, "one_a_day")
    )
    return matched_dirs + find_directories(
        facts_with_dir.filter(~F.col("directory").isin(matched_dirs)), duplicate_groups
    )


def _with_copies_removed(load: Load, duplicate_groups: DataFrame) -> DataFrame:
    """Return the deduplicated facts with ``copies_removed`` per key. Rewritten folders store it and need no join."""
    deduplicated = load.read(FACTS)
    counts = duplicate_groups.select(
        F.col("kept_key").alias("fact_key"), "copies_removed"
    ).dropna()
    # The stored counts are per event, so they cannot be used when several facts share a retained key.
    if fits_broadcast(counts) or _has_duplicate_keys(deduplicated, counts):
        return deduplicated.join(counts, "fact_key", "left")
    rewritten_folders = load.folders_added(FACTS, load.start)
    unchanged_facts = load.read_folders(
        FACTS,
        [
            folder
            for folder in load.folders_of(FACTS)
            if folder not in rewritten_folders
        ],
    )
    return unchanged_facts.join(counts, "fact_key", "left").unionByName(
        load.read_folders(_COUNTED_FACTS, rewritten_folders)
    )


def _has_duplicate_keys(facts: DataFrame, keys: DataFrame) -> bool:
    """Return whether any of ``keys`` matches more than one fact. Assumes that every key occurs in ``facts``."""
    # Key-only rows are so small that Spark would coalesce their partitions and sort far more rows per task.
    repartitioned_keys = keys.select("fact_key").repartition(
        shuffle_partitions(keys.sparkSession), "fact_key"
    )
    return facts.join(repartitioned_keys, "fact_key").count() > keys.count()


def store_by_day(warehouse: Warehouse, facts: DataFrame) -> None:
    """Write facts partitioned by event date, overwriting only the partitions present in the input."""
    load = warehouse.begin("store_by_day")
    write_result = load.replace_partitions(
        FACTS_BY_DAY, facts.select("*", clock.event_date())
    )
    load.commit(facts=write_result.metrics["rows"], days=len(write_result.folders))


def sync_copy(warehouse: Warehouse, source: DataFrame, copy: Table) -> DataFrame:
    """Sync a stored copy of the facts with ``source``. Returns the changes by ``fact_key``.

    Only folders that contain stale rows are rewritten, and the correct source rows are appended.
    """
    load = warehouse.begin("sync_copy")
    changes, metrics = materialize_measured(
        diff_facts(source, load.read(copy)), "changes"
    )

    def join_changed_keys(rows: DataFrame, how: str) -> DataFrame:
        join_key = F.struct("fact_key").alias("key")
        return lookup(
            rows.select("*", join_key), changes.select(join_key), ["key"], how
        )

    if metrics["rows"]:
        (affected_dirs,) = (
            join_changed_keys(rewrites.read_with_directory(load, copy), "left_semi")
            .agg(rewrites.collect_directories())
            .first()
        )
        rewrites.rewrite_folders(
            load, copy, affected_dirs, lambda rows: join_changed_keys(rows, "left_anti")
        )
        load.append(copy, changes.filter(F.col("change_kind") != "delete"))
        load.commit(changed_keys=metrics["rows"])
    return changes.drop(*_VALUE_COLUMNS)


def diff_facts(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Return the keys for which ``copy`` needs an 'insert', 'delete', 'collapse' or 'update', with source values."""
    # Values are compared only where the copy has a single row, so it does not matter which one is kept.
    copy_by_key = copy.groupBy("fact_key").agg(
        F.count("*").alias("lake_rows"),
        F.any_value(F.struct(*_VALUE_COLUMNS)).alias("copied"),
    )
    joined = source.select(*FACT_COLUMNS, F.lit(True).alias("is_true")).join(
        copy_by_key, "fact_key", "full"
    )
    changed_columns = F.concat_ws(
        ",",
        *[F.when(~F.col(c).eqNullSafe(F.col("copied")[c]), c) for c in _VALUE_COLUMNS],
    )
    change_kind = (
        F.when(F.col("lake_rows").isNull(), "insert")
        .when(F.col("is_true").isNull(), "delete")
        .when(F.col("lake_rows") > 1, "collapse")
        .when(changed_columns != "", "update")
    )
    changes = joined.withColumn("change_kind", change_kind).filter(
        F.col("change_kind").isNotNull()
    )
    return changes.select(
        "fact_key",
        "change_kind",
        F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
        F.when(F.col("change_kind") == "update", changed_columns).alias(
            "changed_columns"
        ),
        *_VALUE_COLUMNS,
    )


def publish_checked(
    warehouse: Warehouse, facts: DataFrame, users: DataFrame, actions: DataFrame
) -> None:
    """Publish the facts that satisfy all constraints, and route the rest to ``WITHHELD_FACTS`` with their ``verdict``.

    Both tables are written in a single pass, overwriting the output of the previous run.
    """
    load = warehouse.begin("publish_checked")
    is_published = F.col("verdict") == "published"
    routed = with_validation_status(facts, users, actions).withColumn(
        "table",
        F.when(is_published, PUBLISHED_FACTS.name).otherwise(WITHHELD_FACTS.name),
    )
    paths, counts = warehouse.write_split(
        "checked_facts", routed, ["table"], published=F.count_if(is_published)
    )
    for table in (PUBLISHED_FACTS, WITHHELD_FACTS):
        load.detach(table, load.folders_of(table))
        load.attach(
            table,
            [Folder(path) for (name,), path in paths.items() if name == table.name],
        )
    load.commit(**counts)


def with_validation_status(
    facts: DataFrame, users: DataFrame, actions: DataFrame
) -> DataFrame:
    """Add ``verdict``: the first that applies of 'null_value', 'too_long', 'duplicate_key', 'orphan', 'published'."""
    keys_by_flag = {
        "is_repeated": find_duplicate_values(facts, "fact_key"),
        "has_user": users.select("user_key").distinct(),
        "has_action": actions.select("action_key").distinct(),
    }
    flagged_facts = facts
    for flag, keys in keys_by_flag.items():
        flagged_facts = lookup(
            flagged_facts, keys.withColumn(flag, F.lit(True)), keys.columns, "left"
        )
    status = (
        F.when(any_null("fact_key", *FACT_KEYS_AND_TIME), "null_value")
        .when(~limits.within_limits("device", "location"), "too_long")
        .when(F.col("is_repeated"), "duplicate_key")
        .when(any_null("has_user", "has_action"), "orphan")
        .otherwise("published")
    )
    return flagged_facts.select(*FACT_COLUMNS, status.alias("verdict"))
