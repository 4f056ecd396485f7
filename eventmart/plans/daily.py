"""The daily pipeline: the extract followed by the mart load. Can be triggered by any scheduler."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from eventmart.plans import extract, marts
from eventmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily_load(
    warehouse: Warehouse,
    landing_dir: str,
    processed_dir: str,
    retries: int = 1,
    **extract_options,
) -> dict[str, int]:
    """Stage the files in ``landing_dir``, then load all pending rows. Returns the counters of both tasks.

    The tasks share only the persisted staging table. Each is safe to rerun after a failure and is retried
    up to ``retries`` times before the error is raised. ``extract_options`` are passed to the extract.
    """
    run_extract = partial(
        extract.run_extract, warehouse, landing_dir, processed_dir, **extract_options
    )
    extract_counts = _with_retries("extract", run_extract, retries)
    load_counts = _with_retries(
        "mart load", lambda: marts.load_marts(warehouse), retries
    )
    return {**extract_counts, **load_counts}


def _with_retries(
    task_name: str, task: Callable[[], dict[str, int]], retries: int
) -> dict[str, int]:
    for _ in range(retries):
        try:
            return task()
        except Exception:
            log.exception("The %s failed and is tried again", task_name)
    return task()
