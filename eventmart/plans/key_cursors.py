"""Surrogate key high-water marks, persisted in the ledger between loads."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.model import DIM_ACTIONS, DIM_USERS, FACTS, SURROGATE_KEYS
from eventmart.sources.warehouse import Load


def remember_highest(load: Load) -> None:
    """Initialize the cursors with each key's high-water mark. Only the first load has to scan the star schema.

    Keys found only in the fact table are included, so a new member never reuses the key of orphaned facts.
    """
    if all(key in load.cursors for key in SURROGATE_KEYS):
        return
    star_rows = load.read(FACTS)
    for table in (DIM_USERS, DIM_ACTIONS):
        star_rows = star_rows.unionByName(load.read(table), allowMissingColumns=True)
    max_keys = star_rows.agg(
        *[F.greatest(F.max(key), F.lit(0)).alias(key) for key in SURROGATE_KEYS]
    )
    load.cursors.update(max_keys.first().asDict())


def range_metrics(key: str) -> dict[str, Column]:
    """Return the min and max key metrics that a write of newly keyed rows must collect for :func:`advance`."""
    return {"lowest": F.min(key), "highest": F.max(key)}


def advance(load: Load, key: str, metrics: dict[str, Any]) -> None:
    """Advance a key's cursor to the highest value written."""
    if not metrics["rows"]:
        return
    if metrics["lowest"] <= load.cursors[key]:
        raise OverflowError(f"There are no values left for {key}")
    load.cursors[key] = metrics["highest"]
