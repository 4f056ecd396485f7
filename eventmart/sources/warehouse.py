"""Parquet tables with atomic multi-table commits.

A load writes plain Parquet to new folders, then appends one versioned JSON entry to the commit log,
listing the folders that now make up each table::

    <root>/_ledger/00000007.json
    <root>/fact_user_actions/load=<id>/part-....parquet

Readers use the latest entry. A load that fails before committing has no visible effect, and its
retry starts from the same state. Files are never overwritten, and only :meth:`Warehouse.release` deletes them.
Run one writer at a time: a load fails to commit if its target version already exists.
"""

from __future__ import annotations

import bisect
import dataclasses
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import clock, periods
from eventmart.model import Table, to_ddl
from eventmart.operators.frames import union_all
from eventmart.sources import files


class ConcurrentLoadError(RuntimeError):
    """Another load committed after this one began. The commit had no effect; retry the load."""


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet files that belongs to a table.

    ``flagged`` holds SQL predicates: a flag stored as false is read as true if the row matches any of them.
    ``periods`` holds the inclusive ranges of consecutive dates with data, if the table is clustered by time.
    """

    path: str
    partition: str | None = None
    flagged: tuple[str, ...] = ()
    periods: tuple[periods.Period, ...] | None = None


@dataclass(frozen=True)
class WriteResult:
    """The output folders of a write and its metrics: the ``rows`` count and any requested aggregates."""

    folders: list[Folder]
    metrics: dict[str, Any]


class Snapshot:
    """The state of all tables at one commit.

    ``cursors`` hold small state values that must be committed atomically with the data, such as the last
    assigned surrogate key or a stream's last processed micro-batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: dict[str, list[Folder]],
        cursors: dict[str, Any] | None = None,
        version: int = 0,
    ):
        self.spark = spark
        self.folders = dict(folders)
        self.cursors = dict(cursors or {})
        self.version = version

    def folders_of(self, table: Table) -> list[Folder]:
        return self.folders.get(table.name, [])

    def folders_added(self, table: Table, since: Snapshot) -> list[Folder]:
        previous_paths = {folder.path for folder in since.folders_of(table)}
        return [
            folder
            for folder in self.folders_of(table)
            if folder.path not in previous_paths
        ]

    def read(self, table: Table) -> DataFrame:
        return self.read_folders(table, self.folders_of(table))

    def read_partitions(self, table: Table, partitions: Iterable[object]) -> DataFrame:
        """Read the given partitions of a table without listing files in other partitions."""
        partition_values = set(map(str, partitions))
        return self.read_folders(
            table,
            [f for f in self.folders_of(table) if f.partition in partition_values],
        )

    def read_dates(self, table: Table, dates: Iterable[date]) -> DataFrame:
        """Read the given dates using folder pruning and predicate pushdown. May also return rows for other dates."""
        date_ranges = periods.from_dates(dates)
        matching_folders = [
            f
            for f in self.folders_of(table)
            if f.periods is None or periods.has_overlap(f.periods, date_ranges)
        ]
        return self.read_folders(table, matching_folders).filter(
            periods.condition(table.cluster_by, date_ranges)
        )

    def read_folders(
        self, table: Table, folders: list[Folder], located: bool = False
    ) -> DataFrame:
        """Read the given folders of a table, applying the flag updates recorded in the commit log.

        ``located`` adds a ``directory`` column with the URI of each row's source directory.
        """
        dfs = []
        for conditions, group in _group_folders(
            folders, lambda folder: folder.flagged, default=()
        ):
            df = self._scan(table, group, located)
            dfs.append(
                df.withColumn(table.flag, _flag_column(table, conditions))
                if conditions
                else df
            )
        return union_all(dfs)

    def read_unflagged(self, table: Table, folders: list[Folder]) -> DataFrame:
        """Read rows whose flag is still false, using a filter that is pushed down to the Parquet scan."""
        return union_all(
            self._scan(table, group).filter(
                ~F.col(table.flag) & ~_flag_column(table, conditions)
            )
            for conditions, group in _group_folders(
                folders, lambda folder: folder.flagged, default=()
            )
        )

    def read_added(self, table: Table, since: Snapshot) -> DataFrame:
        """Read the rows written after the ``since`` snapshot."""
        return self.read_folders(table, self.folders_added(table, since))

    def read_marking_added(
        self, table: Table, since: Snapshot, column: str
    ) -> DataFrame:
        """Read all rows, adding a boolean ``column`` that is true for those written after ``since``."""
        previous_paths = {folder.path for folder in since.folders_of(table)}
        existing_df = self.read_folders(
            table, [f for f in self.folders_of(table) if f.path in previous_paths]
        )
        added_df = self.read_added(table, since)
        return existing_df.withColumn(column, F.lit(False)).union(
            added_df.withColumn(column, F.lit(True))
        )

    def read_flag_changes(self, table: Table, since: Snapshot) -> DataFrame:
        """Read all rows, with ``was_updated`` true for those whose flag was set after ``since``."""
        previous_conditions_by_path = {
            folder.path: folder.flagged for folder in since.folders_of(table)
        }
        groups = _group_folders(
            self.folders_of(table),
            lambda f: (previous_conditions_by_path.get(f.path, ()), f.flagged),
            ((), ()),
        )
        dfs = []
        for (old_conditions, new_conditions), group in groups:
            changed = ~_flag_column(table, new_conditions).eqNullSafe(
                _flag_column(table, old_conditions)
            )
            dfs.append(
                self._scan(table, group).withColumns(
                    {
                        "was_updated": changed,
                        table.flag: _flag_column(table, new_conditions),
                    }
                )
            )
        return union_all(dfs)

    def _scan(
        self, table: Table, folders: list[Folder], located: bool = False
    ) -> DataFrame:
        if not folders:
            columns = table.columns | ({"directory": "string"} if located else {})
            return conform_to_schema(self.spark.range(0).limit(0).drop("id"), columns)
        if table.partition_by:
            folders_by_write = _group_folders(
                folders, lambda folder: _root_of_write(folder.path)
            )
            scans = [
                read_partitioned(self.spark, [f.path for f in group], table.columns)
                for _, group in folders_by_write
            ]
        else:
            scans = [
                self.spark.read.load(
                    [folder.path for folder in folders], "parquet", table.ddl
                )
            ]
        if located:
            directory = F.regexp_replace("_metadata.file_path", "/[^/]*+$", "")
            scans = [scan.withColumn("directory", directory) for scan in scans]
        return union_all(scans)


class Load(Snapshot):
    """A write transaction. It reads its own uncommitted changes; other readers see them after :meth:`commit`."""

    def __init__(self, warehouse: Warehouse, job: str, start: Snapshot):
        super().__init__(start.spark, start.folders, start.cursors, start.version)
        self.warehouse = warehouse
        self.job = job
        self.start = start
        self.load_ts = clock.now()

    def attach(self, table: Table, folders: list[Folder]) -> None:
        """Add existing folders to a table. They may be inside or outside the warehouse."""
        self.folders[table.name] = self.folders_of(table) + folders

    def detach(self, table: Table, folders: list[Folder]) -> None:
        """Remove folders from a table. Their files are retained for readers of earlier snapshots."""
        removed_folders = set(folders)
        self.folders[table.name] = [
            f for f in self.folders_of(table) if f not in removed_folders
        ]

    def append(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        result = self.warehouse.write(table, rows, **metrics)
        self.attach(table, result.folders)
        return result

    def replace(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        result = self.warehouse.write(table, rows, **metrics)
        self.folders[table.name] = result.folders
        return result

    def replace_partitions(self, table: Table, rows: DataFrame) -> WriteResult:
        """Replace only the partitions present in ``rows`` (dynamic partition overwrite)."""
        result = self.warehouse.write(table, rows)
        replaced_partitions = {folder.partition for folder in result.folders}
        self.detach(
            table,
            [f for f in self.folders_of(table) if f.partition in replaced_partitions],
        )
        self.attach(table, result.folders)
        return result

    def raise_flag(self, table: Table, folders: list[Folder], condition: str) -> None:
        """Update the table's flag from false to true for rows in ``folders`` that match a SQL condition."""
        self.detach(table, folders)
        self.attach(
            table,
            [dataclasses.replace(f, flagged=(*f.flagged, condition)) for f in folders],
        )

    def commit(self, **counts: int) -> None:
        """Atomically commit all pending changes along with ``counts``. The load remains usable afterwards."""
        entry = {
            "version": self.version + 1,
            "job": self.job,
            "load_ts": self.load_ts.isoformat(),
            "counts": counts,
            "cursors": self.cursors,
            "folders": {
                table_name: [vars(f) for f in folders]
                for table_name, folders in self.folders.items()
            },
        }
        file_name = _entry_name(self.version + 1)
        if not files.write_text_atomically(
            self.spark, self.warehouse.ledger, file_name, json.dumps(entry)
        ):
            raise ConcurrentLoadError(
                f"{self.warehouse.ledger}/{file_name} was written by another load"
            )
        self.version += 1


class Warehouse:
    """The tables under one root folder. Reading a table that was never written returns an empty DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.ledger = f"{self.root}/_ledger"
        self._own_writes: set[str] = set()

    def latest_version(self) -> int:
        """Return the number of commits. Versions are contiguous, so a binary search avoids listing the commit log."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, f"{self.ledger}/{_entry_name(version)}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, defaulting to the latest."""
        if version is None:
            version = self.latest_version()
        if version == 0:
            return Snapshot(self.spark, {})
        entry = json.loads(
            files.read_text(self.spark, f"{self.ledger}/{_entry_name(version)}")
        )
        folders = {
            table_name: [
                Folder(**{field: _lists_to_tuples(value) for field, value in f.items()})
                for f in folder_entries
            ]
            for table_name, folder_entries in entry["folders"].items()
        }
        return Snapshot(self.spark, folders, entry["cursors"], version)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self, job: str) -> Load:
        return Load(self, job, self.snapshot())

    def begin_first(self, job: str) -> Load:
        """Begin an initial load. The warehouse must have no commits, because a rerun would duplicate rows."""
        load = self.begin(job)
        if load.version:
            raise ValueError(f"{self.root} holds data already")
        return load

    def history(self) -> DataFrame:
        """Return one row per commit, with its ``version``, ``job``, ``load_ts`` and ``counts``."""
        files.make_folder(self.spark, self.ledger)
        schema = (
            "version int, job string, load_ts timestamp_ntz, counts map<string, bigint>"
        )
        return self.spark.read.schema(schema).json(self.ledger)

    def write(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Write rows to new folders not yet attached to a table, collecting aggregate ``metrics`` in the same pass."""
        rows = conform_to_schema(rows, table.columns)
        if table.partition_by:
            # Rebalance so that a small partition gets one file and a large one is split across many tasks.
            rows = rows.hint("rebalance", table.partition_by)
            if table.cluster_by:
                rows = rows.sortWithinPartitions(table.partition_by, table.cluster_by)
            paths, observed_metrics = self.write_split(
                table.name, rows, [table.partition_by], **metrics
            )
            return WriteResult(
                [Folder(path, value) for (value,), path in paths.items()],
                observed_metrics,
            )
        if table.cluster_by:
            rows, metrics["dates"] = rows.sortWithinPartitions(
                table.cluster_by
            ), periods.collect_distinct_dates(table.cluster_by)
        paths, observed_metrics = self.write_split(table.name, rows, [], **metrics)
        folder = Folder(
            paths[()],
            periods=(
                periods.from_dates(observed_metrics["dates"])
                if table.cluster_by
                else None
            ),
        )
        return WriteResult(
            [folder] if observed_metrics["rows"] else [], observed_metrics
        )

    def write_split(
        self,
        subdir: str,
        rows: DataFrame,
        partition_columns: list[str],
        **metrics: Column,
    ) -> tuple[dict[tuple[str, ...], str], dict[str, Any]]:
        """Write one new folder per partition in a single pass. Return the paths by partition value, and the metrics."""
        output_path = f"{self.root}/{subdir}/load={clock.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        observed_metrics = files.write_parquet(
            rows, output_path, partition_columns, **metrics
        )
        self._own_writes.add(output_path)
        paths = files.list_matches(
            self.spark,
            output_path + "".join(f"/{column}=*" for column in partition_columns),
        )
        partition_values = [
            tuple(
                part.partition("=")[2] for part in p[len(output_path) :].split("/")[1:]
            )
            for p in paths
        ]
        return dict(zip(partition_values, paths)), observed_metrics

    def release(self, tables: Iterable[Table]) -> list[str]:
        """Vacuum the superseded folders of the given tables. Earlier snapshots become unreadable.

        Only folders written by this instance are deleted. All other superseded paths, including those of attached
        exports, are returned for their owner to delete.
        """
        latest_snapshot = self.snapshot()
        first_snapshot = self.snapshot(min(self.latest_version(), 1))
        active_paths = {
            folder.path
            for folders in latest_snapshot.folders.values()
            for folder in folders
        }
        skipped_paths = []
        for table in tables:
            name = table.name
            patterns = (
                f"{name}/*",
                f"{name}/*/*=*",
                f"intake/*/table={name}",
                f"intake/*/*/table={name}",
            )
            candidate_paths = {
                path
                for pattern in patterns
                for path in files.list_matches(self.spark, f"{self.root}/{pattern}")
            }
            candidate_paths |= {
                folder.path
                for folder in first_snapshot.folders_of(table)
                if files.exists(self.spark, folder.path)
            }
            for path in sorted(
                candidate_paths
                - active_paths
                - {path.rpartition("/")[0] for path in candidate_paths}
            ):
                if any(
                    f"{path}/".startswith(f"{write_root}/")
                    for write_root in self._own_writes
                ):
                    files.delete(self.spark, path)
                else:
                    skipped_paths.append(path)
        return skipped_paths


def read_partitioned(
    spark: SparkSession, paths: list[str], columns: dict[str, str]
) -> DataFrame:
    """Read folders from one :meth:`Warehouse.write_split` call, deriving partition columns from their paths."""
    return spark.read.load(
        paths, "parquet", to_ddl(columns), basePath=_root_of_write(paths[0])
    ).select(*columns)


def conform_to_schema(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select the declared columns and cast them to their types, filling missing columns with null."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *[
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
    )


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _root_of_write(path: str) -> str:
    return re.match(r".*/load=[^/]+", path)[0]


def _flag_column(table: Table, conditions: tuple[str, ...]) -> Column:
    predicate = " OR ".join(f"({condition})" for condition in conditions) or "false"
    return F.expr(f"if(NOT {table.flag} AND ({predicate}), true, {table.flag})")


def _group_folders(
    folders: list[Folder], key: Callable[[Folder], Any], default: Any = None
):
    """Group folders into ``(key, folders)`` pairs. Empty input returns one empty group keyed by ``default``."""
    groups = defaultdict(list)
    for folder in folders:
        groups[key(folder)].append(folder)
    return groups.items() or [(default, [])]


def _entry_name(version: int) -> str:
    return f"{version:08d}.json"
