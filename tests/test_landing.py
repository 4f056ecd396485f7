"""Filling and listing the landing folder in bounded memory. All files here are made up for the tests."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventmart.operators.frames import from_rows
from eventmart.session import run_concurrently, settings_applied
from eventmart.sources.landing import list_landed_files, write_deliveries
from tests.support import values


@pytest.fixture
def task_peak(spark, tmp_path, monkeypatch):
    """Return a function that reports the highest peak Python memory usage of any ``mapInArrow`` task, in bytes."""
    df_class = type(spark.range(0))
    log_path = tmp_path / "peaks"
    original_map_in_arrow = df_class.mapInArrow

    def profiled_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            # Warm up before tracing: the first Arrow array built in a process triggers lazy imports.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from func(batches)
                _, peak_bytes = tracemalloc.get_traced_memory()
            finally:
                tracemalloc.stop()
            with log_path.open("a") as file:
                file.write(f"{peak_bytes}\n")

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", profiled_map_in_arrow)
    return lambda: max(map(int, log_path.read_text().split()))


def make_file_bodies(spark, num_files: int, size_bytes: int):
    """Build a single-partition DataFrame of files. The emoji forces Python strings to use four bytes per character."""
    body = F.rpad(F.concat(F.lit("🔑"), "id"), size_bytes - 3, "x")
    return spark.range(num_files, numPartitions=1).select(
        F.col("id").cast("string").alias("name"), body.alias("body")
    )


def test_writing_many_files_uses_bounded_task_memory(spark, landing, task_peak):
    write_deliveries(make_file_bodies(spark, 400, 100_000), str(landing.path))
    assert [file.stat().st_size for file in landing.path.iterdir()] == [100_000] * 400
    assert task_peak() < 10_000_000


def test_large_file_is_written_without_extra_memory_copies(spark, landing, task_peak):
    write_deliveries(make_file_bodies(spark, 1, 10_000_000), str(landing.path))
    assert (landing.path / "0").stat().st_size == 10_000_000
    assert task_peak() < 15_000_000


def test_file_contents_are_written_byte_for_byte(spark, landing):
    contents = {
        "empty": "",
        "wide": '\ufeff["é🔑"]',
        "control": "a\x00\r\n",
        "plain.gz": "[]",
    }
    write_deliveries(
        from_rows(spark, list(contents.items()), "name string, body string").coalesce(
            1
        ),
        str(landing.path),
    )
    assert {
        file.name: file.read_bytes().decode() for file in landing.path.iterdir()
    } == contents


def test_concurrent_writes_preserve_session_arrow_batch_size(spark, landing):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    writes = [
        partial(
            write_deliveries, make_file_bodies(spark, 1, 10), str(landing.path / name)
        )
        for name in "abcd"
    ]
    with settings_applied(spark, {config_key: "12345678"}):
        run_concurrently(spark, *writes)
        assert spark.conf.get(config_key) == "12345678"


def test_listing_many_files_uses_bounded_task_memory(
    spark, landing, task_peak, monkeypatch
):
    monkeypatch.setattr("eventmart.sources.landing._ENTRIES_PER_BATCH", 100)
    expected_uris = [
        f"file:{landing.deliver(f'{index}.json', '')}" for index in range(10_050)
    ]
    assert values(
        list_landed_files(spark, str(landing.path)).rows, "source_file"
    ) == sorted(expected_uris)
    assert task_peak() < 400_000


def test_listing_follows_symlinks_and_skips_broken_ones(spark, landing):
    hidden_file = landing.deliver("_work/a.json", "[]")
    for name, target in {
        "file": hidden_file,
        "folder": hidden_file.parent,
        "broken": hidden_file.with_name("gone"),
    }.items():
        (landing.path / name).symlink_to(target)
    listing = list_landed_files(spark, str(landing.path))
    assert values(listing.rows, "source_file") == [
        f"file:{landing.path}/{name}" for name in ("file", "folder/a.json")
    ]
    assert (listing.count, listing.total_bytes) == (2, 4)
