"""Streaming versions of the extract and the mart load, which ingest input as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions import limits
from eventmart.maintenance.compaction import compact
from eventmart.model import DELIVERY_LOG, QUARANTINE, STAGING, STAR_TABLES
from eventmart.operators import records
from eventmart.plans import extract, marts, staging
from eventmart.sources.warehouse import Load, Warehouse
from eventmart.streaming import runner


def stage_landed_files(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    max_bytes_per_batch: int = runner.MAX_BYTES_PER_BATCH,
    processed_dir: str | None = None,
    **options,
) -> StreamingQuery:
    """Stage the valid records of JSON array files as they land, and quarantine the rest.

    Spark's file source reads each path only once and skips empty files, but producers reuse paths and failed uploads
    must be detected. Each trigger therefore compares the landing folder with the delivery log, which is committed
    atomically with the rows. Set ``processed_dir`` to keep the folder small. ``options`` are passed to the extract.
    """

    def ingest_new_files() -> None:
        staged = extract.run_extract(
            warehouse,
            landing_dir,
            processed_dir,
            max_bytes=max_bytes_per_batch,
            **options,
        )
        if (
            staged
            and len(warehouse.snapshot().folders_of(DELIVERY_LOG))
            >= runner.BATCHES_PER_COMPACTION
        ):
            compact(warehouse, (STAGING, QUARANTINE, DELIVERY_LOG))

    return runner.poll(warehouse.spark, ingest_new_files, every)


def load_feed(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of raw lines into the star schema, quarantining records that are invalid or too long."""
    sink = runner.Sink(
        "feed_to_marts", _stage_and_load, (STAGING, QUARANTINE, *STAR_TABLES)
    )
    return runner.start(warehouse, sink, lines, every)


def _stage_and_load(load: Load, lines: DataFrame) -> dict[str, int]:
    """Stage the batch before loading the marts, so it is parsed once and staging reconciles with the facts."""
    is_too_long = (F.col("status") == "ok") & ~limits.within_limits()
    validated_df = records.validate_lines(lines).withColumn(
        "status", F.when(is_too_long, "too_long").otherwise(F.col("status"))
    )
    counts = staging.stage_records(load, validated_df)
    return {**counts, **marts.load_newly_staged_rows(load)}
