"""Compaction of the small folders that frequent loads create, which slow down reads."""

from __future__ import annotations

import dataclasses
import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from eventmart.model import Table
from eventmart.session import run_concurrently
from eventmart.sources import files
from eventmart.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

SMALL_FOLDER_BYTES = 256 << 20


@dataclass(frozen=True)
class Compacted:
    """Compaction statistics for one table."""

    table_name: str
    folders_before: int
    folders_after: int
    rewritten_rows: int


def compact(
    warehouse: Warehouse, tables: Iterable[Table], small_bytes: int = SMALL_FOLDER_BYTES
) -> list[Compacted]:
    """Compact each table's small folders in a single commit, without changing the data that readers see.

    Large folders are skipped, so the cost scales with recent loads rather than table size.
    """
    load = warehouse.begin("compact")
    results = run_concurrently(
        load.spark,
        *[partial(_compact_table, load, table, small_bytes) for table in tables],
    )
    folders_removed = sum(
        result.folders_before - result.folders_after for result in results
    )
    if folders_removed:
        load.commit(
            folders_merged_away=folders_removed,
            rewritten_rows=sum(result.rewritten_rows for result in results),
        )
        log.info("Compacted: %s", results)
    return results


def _compact_table(load: Load, table: Table, small_bytes: int) -> Compacted:
    folders_before = load.folders_of(table)
    # Only merge folders with the same flag, so that already processed staging rows do not become pending again.
    small_folders = defaultdict(lambda: defaultdict(list))
    for folder in folders_before:
        if files.size_in_bytes(load.spark, folder.path) < small_bytes:
            small_folders[folder.flagged][folder.partition].append(folder)

    rewritten_rows = 0
    for flagged, by_partition in small_folders.items():
        to_compact = [
            folder
            for folders in by_partition.values()
            if len(folders) > 1
            for folder in folders
        ]
        if to_compact:
            write_result = load.warehouse.write(
                table, load.read_folders(table, to_compact).hint("rebalance")
            )
            load.detach(table, to_compact)
            load.attach(
                table,
                [
                    dataclasses.replace(folder, flagged=flagged)
                    for folder in write_result.folders
                ],
            )
            rewritten_rows += write_result.metrics["rows"]
    return Compacted(
        table.name, len(folders_before), len(load.folders_of(table)), rewritten_rows
    )
