"""Strict mart load: each day's pending rows are loaded as one atomic batch."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row
from pyspark.sql import functions as F

from eventmart.functions import clock, limits
from eventmart.model import FACTS, STAGING
from eventmart.operators.frames import union_all
from eventmart.plans import staging
from eventmart.plans.day_batches import add_events_by_day
from eventmart.session import run_concurrently
from eventmart.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchOutcome:
    """The result of one daily batch, including the fact table's row count afterwards."""

    load_date: date
    pending_rows: int
    offending_rows: int
    outcome: str
    new_users: int
    new_actions: int
    total_facts: int


def load_marts_strictly(warehouse: Warehouse) -> list[BatchOutcome]:
    """Load the pending rows in one batch per calendar date of ``load_ts``, oldest first.

    If any value exceeds a mart length limit, its entire batch stays pending; later batches still load.
    """
    load = warehouse.begin("strict_mart_load")
    if not staging.list_pending_folders(load):
        return []
    batches, total_facts = run_concurrently(
        load.spark, lambda: _pending_batches(load), load.read(FACTS).count
    )
    pending_paths = {batch.load_date: set(batch.paths) for batch in batches}
    valid_days = [batch.load_date for batch in batches if not batch.offending_rows]

    day_counts = {}
    pending_df = staging.read_pending(load).withColumn(
        "load_date", clock.day_of("load_ts")
    )
    for day, counts in add_events_by_day(load, pending_df, valid_days):
        _mark_day_processed(
            load,
            day,
            pending_paths.pop(day),
            still_pending=set().union(*pending_paths.values()),
        )
        load.load_ts = clock.now()
        load.commit(**counts)
        day_counts[day] = counts

    outcomes = []
    for day, pending_rows, offending_rows, _ in batches:
        if offending_rows:
            log.warning(
                "The batch of %s stays pending: %d rows are too long",
                day,
                offending_rows,
            )
            outcomes.append(
                BatchOutcome(
                    day, pending_rows, offending_rows, "rolled_back", 0, 0, total_facts
                )
            )
        else:
            total_facts += day_counts[day].pop("new_facts")
            outcomes.append(
                BatchOutcome(
                    day,
                    pending_rows,
                    0,
                    "committed",
                    **day_counts[day],
                    total_facts=total_facts,
                )
            )
    return outcomes


def _pending_batches(load: Load) -> list[Row]:
    """Return each day's pending row count, overlong row count and folder ``paths``, sorted by date."""
    pending_df = union_all(
        load.read_unflagged(STAGING, [folder]).withColumn("path", F.lit(folder.path))
        for folder in staging.list_pending_folders(load)
    )
    folder_counts_df = pending_df.groupBy(
        clock.day_of("load_ts").alias("load_date"), "path"
    ).agg(
        F.count("*").alias("pending_rows"),
        F.count_if(~limits.within_limits()).alias("offending_rows"),
    )
    daily_counts_df = folder_counts_df.groupBy("load_date").agg(
        *[F.sum(column).alias(column) for column in ("pending_rows", "offending_rows")],
        F.collect_list("path").alias("paths"),
    )
    return sorted(daily_counts_df.collect())


def _mark_day_processed(
    load: Load, day: date, paths: set[str], still_pending: set[str]
) -> None:
    """Mark a day's rows as processed.

    Folders with no other pending days are marked fully processed so that later loads skip them.
    """
    folders = [
        folder for folder in staging.list_pending_folders(load) if folder.path in paths
    ]
    load.raise_flag(
        STAGING,
        [f for f in folders if f.path in still_pending],
        staging.day_predicate("load_ts", day),
    )
    load.raise_flag(
        STAGING,
        [f for f in folders if f.path not in still_pending],
        staging.LOADABLE_CONDITION,
    )
