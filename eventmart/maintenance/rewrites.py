"""Copy-on-write updates and deletes that rewrite only the folders containing affected rows.

A job finds the affected rows with :func:`read_with_directory`, aggregates their directories with
:func:`collect_directories`, and then calls :func:`rewrite_folders`.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.model import Table
from eventmart.sources import files
from eventmart.sources.warehouse import Folder, Load, Snapshot


def read_with_directory(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table with each row's source ``directory``."""
    return snapshot.read_folders(table, snapshot.folders_of(table), located=True)


def collect_directories(condition: Column | None = None) -> Column:
    """Aggregate the distinct directories of matching rows. The result size is bounded by the ledger's folders."""
    return F.collect_set(
        "directory" if condition is None else F.when(condition, F.col("directory"))
    )


def rewrite_folders(
    load: Load,
    table: Table,
    directories: Iterable[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the folders with files in ``directories`` by applying ``transform``. Other folders keep their paths."""
    qualified_dirs = {
        files.qualify_path(load.spark, unquote(directory)) for directory in directories
    }
    affected_folders = [
        folder
        for folder in load.folders_of(table)
        if _has_files_in(folder, qualified_dirs)
    ]
    # Rewrite each flag state separately so that processed staging rows do not become pending again.
    for flagged in dict.fromkeys(folder.flagged for folder in affected_folders):
        old_folders = [
            folder for folder in affected_folders if folder.flagged == flagged
        ]
        write_result = load.warehouse.write(
            table, transform(load.read_folders(table, old_folders))
        )
        load.detach(table, old_folders)
        load.attach(
            table,
            [
                dataclasses.replace(folder, flagged=flagged)
                for folder in write_result.folders
            ],
        )


def _has_files_in(folder: Folder, directories: set[str]) -> bool:
    """Check whether a folder has files in ``directories``. An adopted export may be a single file or have subfolders."""
    is_matching_file = (
        folder.path.endswith(".parquet")
        and folder.path.rpartition("/")[0] in directories
    )
    return is_matching_file or any(
        f"{directory}/".startswith(f"{folder.path}/") for directory in directories
    )
