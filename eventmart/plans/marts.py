"""Load pending staging rows into the mart dimension and fact tables.

A load commits its dimension members, facts and processed flags atomically. A failed load leaves no
visible changes, and a load with no pending rows is a no-op.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from eventmart.functions import limits, periods
from eventmart.model import (
    DIM_ACTIONS,
    DIM_USERS,
    EVENT_COLUMNS,
    FACTS,
    STAGING,
    Dimension,
    Table,
)
from eventmart.operators import keys, star
from eventmart.operators.skew import prefilter_by_keys
from eventmart.plans import key_cursors, staging
from eventmart.plans.dimensions import ReferencedMembers, find_referenced_members
from eventmart.quality.constraints import QualityError, facts_with_null_keys
from eventmart.session import run_concurrently
from eventmart.sources.scratch import materialize, scratch_scope
from eventmart.sources.warehouse import Load, Snapshot, Warehouse, WriteResult

log = logging.getLogger(__name__)

_LAST_CLEAN_CURSOR = "last_clean_fact_folder"


def load_marts(warehouse: Warehouse, fail_on_null_keys: bool = False) -> dict[str, int]:
    """Load one fact for each pending row within the marts' length limits. Returns the load's counters."""
    load = warehouse.begin("mart_load")
    if not staging.list_pending_folders(load):
        log.info("Nothing new is pending")
        held_back_count = _report_held_back(load)
        return {"held_back_rows": held_back_count} if held_back_count else {}
    counts = prepare_mart_load(load)
    counts["null_key_facts"] = check_facts(load, fail_on_null_keys)
    load.commit(**counts)
    log.info("Mart load committed: %s", counts)
    return counts


def prepare_mart_load(load: Load) -> dict[str, int]:
    """Write dimension members and facts for the pending rows and mark those rows processed, without committing."""
    loadable = staging.read_pending(load).filter(limits.within_limits())
    counts, _ = run_concurrently(
        load.spark,
        partial(add_events, load, loadable),
        partial(staging.mark_processed, load),
    )
    return {**counts, "held_back_rows": _report_held_back(load)}


def load_newly_staged_rows(load: Load) -> dict[str, int]:
    """Like :func:`prepare_mart_load`, but only for rows staged by this load, which are all within the length limits."""
    folders = load.folders_added(STAGING, load.start)
    counts = add_events(
        load, load.read_folders(STAGING, folders).filter(limits.within_limits())
    )
    load.raise_flag(STAGING, folders, staging.LOADABLE_CONDITION)
    return counts


def check_facts(load: Load, fail_on_null_keys: bool = False) -> int:
    """Count facts with a null key or timestamp. Folders are immutable, so clean ones are checked only once."""
    folders = load.folders_of(FACTS)
    paths = [folder.path for folder in folders]
    last_clean_path = load.cursors.get(_LAST_CLEAN_CURSOR)
    unchecked_folders = (
        folders[paths.index(last_clean_path) + 1 :]
        if last_clean_path in paths
        else folders
    )
    invalid_count = facts_with_null_keys(
        load.read_folders(FACTS, unchecked_folders)
    ).count()
    if invalid_count:
        message = (
            f"{invalid_count} facts have a null event time, user key or action key"
        )
        if fail_on_null_keys:
            raise QualityError(message)
        log.warning(message)
    elif paths:
        load.cursors[_LAST_CLEAN_CURSOR] = paths[-1]
    return invalid_count


def update_dimension(warehouse: Warehouse, dimension: Dimension) -> int:
    """Insert new business keys from the pending rows into one dimension. Returns the number inserted."""
    load = warehouse.begin(f"update_{dimension.table.name}")
    pending = staging.read_all_pending(load).filter(
        limits.within_limits(dimension.business_key)
    )
    with scratch_scope(load.spark):
        [members] = find_referenced_members(load, pending, (dimension,))
        _append_new_members(load, members)
    if members.unseen_count:
        load.commit(new_members=members.unseen_count)
    return members.unseen_count


def load_distinct_events(warehouse: Warehouse) -> DataFrame:
    """Load the pending rows, deduplicating events both within the batch and against existing facts.

    Returns the new facts with their business keys and their staged row count as ``staged_copies``.
    """
    load = warehouse.begin("deduplicated_load")
    loadable = staging.read_pending(load).filter(limits.within_limits())
    (dates,), _ = run_concurrently(
        load.spark,
        loadable.agg(periods.collect_distinct_dates("event_timestamp")).first,
        partial(key_cursors.remember_highest, load),
    )
    # Only facts with the same dates and timestamps as this load's events can be duplicates.
    candidate_facts = load.read_dates(FACTS, dates)
    existing_events = star.join_dimensions(
        prefilter_by_keys(candidate_facts, loadable, "event_timestamp"),
        load.read(DIM_USERS),
        load.read(DIM_ACTIONS),
    )
    events = star.find_new_events(loadable, existing_events).withColumnRenamed(
        "copies", "staged_copies"
    )
    events = materialize(
        keys.number_rows(events, "fact_key", load.cursors["fact_key"]), "new-events"
    )
    if staging.list_pending_folders(load):
        counts, _ = run_concurrently(
            load.spark,
            partial(add_events, load, events),
            partial(staging.mark_processed, load),
        )
        load.commit(**counts, held_back_rows=_report_held_back(load))
    return events


def add_events(load: Load, events: DataFrame) -> dict[str, int]:
    """Append the events' new users and actions, then one fact per row, assigning ``fact_key`` if it is missing."""
    events = events.select(
        *[
            name
            for name in events.columns
            if name in EVENT_COLUMNS or name in FACTS.columns
        ]
    )
    with scratch_scope(load.spark):
        users, actions = find_referenced_members(load, events)
        members = run_concurrently(
            load.spark,
            partial(_append_new_members, load, users),
            partial(_append_new_members, load, actions),
        )
        facts = star.with_surrogate_keys(events, *members)
        if "fact_key" not in events.columns:
            facts = keys.number_rows(facts, "fact_key", load.cursors["fact_key"])
        new_fact_count = _append_keyed(load, FACTS, facts, "fact_key").metrics["rows"]
    return {
        "new_users": users.unseen_count,
        "new_actions": actions.unseen_count,
        "new_facts": new_fact_count,
    }


def read_new_facts(snapshot: Snapshot, since: Snapshot) -> DataFrame:
    """Return the facts added since an earlier snapshot, with business keys, ``new_user`` and ``new_action``."""
    return star.join_dimensions(
        snapshot.read_added(FACTS, since),
        snapshot.read_marking_added(DIM_USERS, since, "new_user"),
        snapshot.read_marking_added(DIM_ACTIONS, since, "new_action"),
    )


def _report_held_back(load: Load) -> int:
    held_back_count = load.cursors.get(staging.HELD_BACK_CURSOR, 0)
    if held_back_count:
        log.warning(
            "%d rows stay pending because a value is too long for the marts",
            held_back_count,
        )
    return held_back_count


def _append_new_members(load: Load, needed: ReferencedMembers) -> DataFrame:
    """Append the new members to their dimension and return all referenced members as persisted."""
    table = needed.dimension.table
    key = needed.dimension.key
    return needed.stored(
        load,
        (
            _append_keyed(load, table, needed.unseen, key).folders
            if needed.unseen_count
            else []
        ),
    )


def _append_keyed(load: Load, table: Table, rows: DataFrame, key: str) -> WriteResult:
    write_result = load.append(table, rows, **key_cursors.range_metrics(key))
    key_cursors.advance(load, key, write_result.metrics)
    return write_result
