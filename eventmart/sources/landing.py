"""List, open, write and archive files in the landing directory that upstream producers upload to.

A source file (a *delivery*) is identified by its path, size and modification time, so producers may reuse paths.
Names starting with ``.`` or ``_`` are ignored: upload under such a name and rename once the upload completes.
"""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventmart.model import SOURCE_FILE_COLUMNS, to_ddl
from eventmart.operators.frames import union_all
from eventmart.operators.skew import with_row_number
from eventmart.session import settings_applied, task_count
from eventmart.sources import files
from eventmart.sources.scratch import materialize, materialize_measured

_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = (1, 1000)
# Rows containing whole files would fill Spark's default 64 MB Arrow batches, and each task holds two in memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

# Settings are session-wide, so without a lock concurrent threads would restore each other's values.
_small_batches_lock = threading.Lock()


@dataclass(frozen=True)
class FileManifest:
    """An immutable list of files in a directory, with the size statistics used to plan tasks."""

    folder: str
    rows: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, landing_dir: str, files_df: DataFrame) -> FileManifest:
        """Materialize ``SOURCE_FILE_COLUMNS`` rows as a manifest, so files that arrive mid-run do not change it."""
        materialized_df, stats = materialize_measured(
            files_df, "deliveries", **_file_size_metrics()
        )
        return cls(
            landing_dir,
            materialized_df,
            *(stats[name] for name in _file_size_metrics()),
        )

    def in_groups(self, max_files: int, max_bytes: int) -> Iterator[FileManifest]:
        """Yield all files, oldest first, in the fewest equal-count groups that stay within the limits on average."""
        num_groups = min(
            self.count,
            max(
                math.ceil(self.count / max_files),
                math.ceil(self.total_bytes / max_bytes),
            ),
        )
        if num_groups <= 1:
            yield from [self] * num_groups
            return
        ranked_df = with_row_number(
            self.rows.withColumn("all", F.lit(0)),
            ["all"],
            ["modified_ms", "source_file"],
        )
        ranked_df = materialize(ranked_df, "queue")
        group_size = math.ceil(self.count / num_groups)
        for start in range(1, self.count + 1, group_size):
            group_df = ranked_df.filter(
                F.col("position").between(start, start + group_size - 1)
            )
            yield FileManifest.of(self.folder, group_df.select(*SOURCE_FILE_COLUMNS))


def list_landed_files(spark: SparkSession, landing_dir: str) -> FileManifest:
    """Recursively list the files in a directory. Return an empty manifest if the directory does not exist.

    Unlike Spark's file sources, this includes zero-byte files so that failed uploads are detected. Subdirectories
    at each level are listed in parallel. A task holds one batch of entries in memory on a mounted filesystem,
    and one full directory listing on other filesystems.
    """
    fs, resolve_path = _resolve_task_filesystem(spark, landing_dir)
    list_dir = _make_folder_lister(fs)

    def list_level(batches):
        for parent in (
            parent for batch in batches for parent in batch["source_file"].to_pylist()
        ):
            visible = (
                info
                for info in list_dir(resolve_path(parent))
                if not info.base_name.startswith((".", "_"))
            )
            while batch := list(islice(visible, _ENTRIES_PER_BATCH)):
                yield pa.record_batch(
                    {
                        "source_file": [f"{parent}/{info.base_name}" for info in batch],
                        "file_bytes": pa.array(
                            [info.size for info in batch], pa.int64()
                        ),
                        "modified_ms": [
                            (info.mtime_ns or 0) // 1_000_000 for info in batch
                        ],
                        "is_folder": [
                            info.type == arrow_fs.FileType.Directory for info in batch
                        ],
                    }
                )

    dirs_df = spark.range(1, numPartitions=1).select(
        F.lit(files.qualify_path(spark, landing_dir)).alias("source_file")
    )
    levels = []
    while True:
        listing_df = dirs_df.mapInArrow(
            list_level, f"{to_ddl(SOURCE_FILE_COLUMNS)}, is_folder boolean"
        )
        entries_df, stats = materialize_measured(
            listing_df,
            "listing",
            folders=F.count_if("is_folder"),
            **_file_size_metrics(),
        )
        levels.append(
            (
                entries_df.filter(F.col("file_bytes").isNotNull()).select(
                    *SOURCE_FILE_COLUMNS
                ),
                stats,
            )
        )
        if not stats["folders"]:
            counts, sizes, max_sizes = zip(
                *([stats[name] for name in _file_size_metrics()] for _, stats in levels)
            )
            return FileManifest(
                landing_dir,
                union_all(df for df, _ in levels),
                sum(counts),
                sum(sizes),
                max(max_sizes),
            )
        dirs_df = entries_df.filter("is_folder").repartition(
            task_count(spark, stats["folders"], *_FOLDERS_PER_TASK)
        )


def require_outside(spark: SparkSession, landing_dir: str, output_dir: str) -> None:
    """Raise ValueError if ``output_dir`` is within ``landing_dir``, where the next run would ingest its files."""
    if f"{files.qualify_path(spark, output_dir)}/".startswith(
        f"{files.qualify_path(spark, landing_dir)}/"
    ):
        raise ValueError(
            f"{output_dir} must lie outside the landing folder {landing_dir}"
        )


def stream_reader(
    spark: SparkSession, landing_dir: str, max_bytes_per_batch: int
) -> DataStreamReader:
    """Return a stream reader with recursive file lookup, creating the directory if it does not exist."""
    files.make_folder(spark, landing_dir)
    # By default, a file stream ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    )


def make_file_opener(deliveries: FileManifest) -> Callable[[dict], pa.NativeFile]:
    """Return a function that opens a row's file on an executor, raising OSError if its size changed since listing."""
    fs, resolve_path = _resolve_task_filesystem(
        deliveries.rows.sparkSession, deliveries.folder
    )

    def open_file(row):
        file = fs.open_input_file(resolve_path(row["source_file"]))
        if file.size() != row["file_bytes"]:
            file.close()
            raise OSError(f"{row['source_file']} has changed since it was listed")
        return file

    return open_file


def archive_files(files_df: DataFrame, landing_dir: str, target_dir: str) -> None:
    """Move each source file to ``target_dir`` on the same filesystem, renaming it to its ``archive_name``.

    Runs on the executors. Skips files that a previous attempt moved or that the producer has since replaced.
    """
    fs, resolve_path = _resolve_task_filesystem(files_df.sparkSession, landing_dir)
    _, target_root = files.resolve_arrow_path(files_df.sparkSession, target_dir)

    def move_batch(batch):
        fs.create_dir(target_root)
        for row in batch.to_pylist():
            info = fs.get_file_info(resolve_path(row["source_file"]))
            if info.is_file and (info.size, info.mtime_ns // 1_000_000) == (
                row["file_bytes"],
                row["modified_ms"],
            ):
                fs.move(info.path, f"{target_root}/{row['archive_name']}")

    _run_on_executors(files_df.select(*SOURCE_FILE_COLUMNS, "archive_name"), move_batch)


def write_deliveries(deliveries: DataFrame, landing_dir: str) -> None:
    """Write each row's ``body`` byte for byte to the file ``name`` in the landing directory.

    Executors receive small Arrow batches and write directly from their buffers, without decoding or copying.
    """
    fs, root = files.resolve_arrow_path(deliveries.sparkSession, landing_dir)
    fs.create_dir(root)

    def write_batch(batch):
        for name, body in zip(batch["name"].to_pylist(), batch["body"]):
            with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
                stream.write(body.as_buffer())

    with _small_batches_lock, settings_applied(
        deliveries.sparkSession, _SMALL_BATCH_SETTINGS
    ):
        _run_on_executors(deliveries.select("name", "body"), write_batch)


def _file_size_metrics() -> dict[str, Column]:
    return {
        "files": F.count("file_bytes"),
        "total_bytes": F.coalesce(F.sum("file_bytes"), F.lit(0)),
        "largest_bytes": F.coalesce(F.max("file_bytes"), F.lit(0)),
    }


def _resolve_task_filesystem(
    spark: SparkSession, landing_dir: str
) -> tuple[arrow_fs.FileSystem, Callable[[str], str]]:
    """Return the directory's Arrow filesystem and a function that maps a ``source_file`` to a path within it."""
    fs, root = files.resolve_arrow_path(spark, landing_dir)
    qualified_dir = files.qualify_path(spark, landing_dir)
    return fs, lambda source_file: root + source_file.removeprefix(qualified_dir)


def _make_folder_lister(
    fs: arrow_fs.FileSystem,
) -> Callable[[str], Iterable[arrow_fs.FileInfo]]:
    """Return a function that lists a directory on an executor.

    Arrow loads the full listing into memory, so mounted directories are scanned lazily instead.
    """

    def list_eagerly(path):
        return fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))

    def list_lazily(path):
        with os.scandir(path) as entries:
            yield from (fs.get_file_info(entry.path) for entry in entries)

    is_mounted = isinstance(fs, arrow_fs.LocalFileSystem)
    return lambda path: (
        list_lazily(path) if is_mounted and os.path.isdir(path) else list_eagerly(path)
    )


def _run_on_executors(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], None]
) -> None:
    """Call ``batch_fn`` on the executors for each Arrow batch of ``df``."""

    def process_partition(batches):
        for batch in batches:
            batch_fn(batch)
        return iter(())

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "overwrite"
    ).save()
