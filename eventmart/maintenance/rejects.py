"""Reprocess rejected records after they have been corrected.

Corrections are made in the extract error files or in a full quarantine export. They are submitted to the error
store, and a replay stages the records that now pass validation. Records rejected only for an unrecognized timestamp
format need no correction and are recovered directly from the quarantine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.maintenance import rewrites
from eventmart.model import (
    SOURCE_FILE_COLUMNS,
    ERROR_RECORDS,
    EVENT_COLUMNS,
    LINEAGE_COLUMNS,
    QUARANTINE,
    STAGING,
    Table,
)
from eventmart.operators import keys, records
from eventmart.operators.skew import lookup, spread
from eventmart.session import run_concurrently
from eventmart.sources import arrays, error_files, files, landing
from eventmart.sources.lines import write_json_if_any
from eventmart.sources.scratch import materialize, materialize_measured, scratch_scope
from eventmart.sources.warehouse import Load, Warehouse, WriteResult

INGESTED_ERROR_FILES = Table("taken_error_files", SOURCE_FILE_COLUMNS)

_SUBMITTED_CURSOR = "submitted_corrections"


def export_rejects(
    warehouse: Warehouse, folder: str, since: datetime | None = None
) -> DataFrame:
    """Export quarantined records, if any, to a new folder as JSON, optionally only those ``since`` a UTC time."""
    rejected = warehouse.read(QUARANTINE)
    if since:
        rejected = rejected.filter(
            F.col("load_ts") >= clock.timestamp_ntz_literal(since)
        )
    return write_json_if_any(rejected, folder)


def submit_corrections(warehouse: Warehouse, folder: str) -> int:
    """Append each ``payload`` in a folder of JSON files to the error store and return the record count.

    Each folder is ingested only once. A malformed line fails the run so that no correction is lost.
    """
    load = warehouse.begin("submit_corrections")
    folder = files.qualify_path(load.spark, folder)
    submitted_folders = load.cursors.get(_SUBMITTED_CURSOR, [])
    if folder in submitted_folders:
        return 0
    corrections = load.spark.read.json(
        folder, "payload string", mode="FAILFAST"
    ).fillna("")
    write_result = _append_error_records(
        load,
        corrections.withColumn(
            "rejected_at", clock.timestamp_ntz_literal(load.load_ts)
        ),
    )
    load.cursors[_SUBMITTED_CURSOR] = [*submitted_folders, folder]
    load.commit(submitted_rows=write_result.metrics["rows"])
    return write_result.metrics["rows"]


def take_error_files(warehouse: Warehouse, folder: str) -> int:
    """Ingest a folder of JSON array files, in any layout, into the error store and return the record count.

    A file is re-ingested only if modified. A file that is not an array fails the run so that no correction is lost.
    """
    load = warehouse.begin("take_error_files")
    with scratch_scope(load.spark):
        landed_files = landing.list_landed_files(load.spark, folder).rows
        new_files = landing.FileManifest.of(
            folder,
            landed_files.join(
                load.read(INGESTED_ERROR_FILES), list(SOURCE_FILE_COLUMNS), "left_anti"
            ),
        )
        if not new_files.count:
            return 0
        elements = arrays.read_elements(new_files).filter(
            F.coalesce("element_no", "part_no").isNotNull()
        )
        first_unreadable_file = F.min(
            F.when(F.col("part_no").isNotNull(), F.col("source_file"))
        )
        corrections, metrics = materialize_measured(
            elements, "entries", unread=first_unreadable_file
        )
        if metrics["unread"]:
            raise ValueError(f"{metrics['unread']} is not a readable JSON array")
        rejection_times = new_files.rows.select(
            "source_file", error_files.rejected_at().alias("rejected_at")
        )
        _append_error_records(
            load, lookup(corrections, rejection_times, ["source_file"])
        )
        load.append(INGESTED_ERROR_FILES, new_files.rows)
    load.commit(files=new_files.count, submitted_rows=metrics["rows"])
    return metrics["rows"]


def recover_timestamps(
    warehouse: Warehouse, time_forms: tuple[str, ...] = ()
) -> DataFrame:
    """Move quarantined records that parse with the extra formats in ``time_forms`` to staging, in one commit.

    Recovered records are staged as pending. Returns every record that was quarantined for an invalid timestamp,
    with an ``outcome`` of 'staged' or 'bad_ts'.
    """
    load = warehouse.begin("recover_timestamps")
    has_bad_timestamp = F.col("status") == "bad_ts"
    is_staged = F.col("outcome") == "staged"

    def revalidate(df: DataFrame) -> DataFrame:
        return records.validate_lines(spread(df.filter(has_bad_timestamp)), time_forms)

    def drop_recovered(df: DataFrame) -> DataFrame:
        return df.filter(~has_bad_timestamp).union(
            revalidate(df).filter(has_bad_timestamp).select(*df.columns)
        )

    outcome = F.when(has_bad_timestamp, "bad_ts").otherwise("staged").alias("outcome")
    validated = revalidate(rewrites.read_with_directory(load, QUARANTINE)).select(
        *LINEAGE_COLUMNS, outcome, *EVENT_COLUMNS, "directory"
    )
    outcomes, metrics = materialize_measured(
        validated, "recovery", at=rewrites.collect_directories(is_staged)
    )
    if metrics["at"]:
        staging_result, _ = run_concurrently(
            load.spark,
            lambda: load.append(STAGING, _as_pending(load, outcomes.filter(is_staged))),
            lambda: rewrites.rewrite_folders(
                load, QUARANTINE, metrics["at"], drop_recovered
            ),
        )
        load.commit(staged_rows=staging_result.metrics["rows"])
    return outcomes.drop("directory")


def replay_rejects(warehouse: Warehouse) -> DataFrame:
    """Move rejected records that now pass validation from the error store to staging, in one commit.

    A record rejected by multiple runs is staged only once. Returns each record's ``outcome``: 'staged' with
    the event values, 'repeat' for a duplicate, or its validation failure status.
    """
    load = warehouse.begin("replay_rejects")
    outcomes = materialize(_with_outcomes(load.read(ERROR_RECORDS)), "replay")
    corrected = _as_pending(load, outcomes.filter(F.col("outcome") == "staged"))
    staging_result, error_store_result = run_concurrently(
        load.spark,
        lambda: load.append(STAGING, corrected),
        lambda: load.replace(
            ERROR_RECORDS, outcomes.filter(~F.col("outcome").isin("staged", "repeat"))
        ),
    )
    if staging_result.metrics["rows"]:
        load.commit(
            staged_rows=staging_result.metrics["rows"],
            rejected_rows=error_store_result.metrics["rows"],
        )
    return outcomes.select("error_id", "outcome", *EVENT_COLUMNS)


def _append_error_records(load: Load, error_records: DataFrame) -> WriteResult:
    max_error_id = (
        load.read(ERROR_RECORDS).agg(F.greatest(F.max("error_id"), F.lit(0))).first()[0]
    )
    return load.append(
        ERROR_RECORDS, keys.number_rows(error_records, "error_id", max_error_id)
    )


def _as_pending(load: Load, events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "is_processed": F.lit(False),
            "load_ts": clock.timestamp_ntz_literal(load.load_ts),
        }
    )


def _with_outcomes(error_records: DataFrame) -> DataFrame:
    hashed = error_records.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    first_ids = hashed.groupBy("digest").agg(F.min("error_id").alias("first_id"))
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("error_id") == F.col("first_id"), "staged")
        .otherwise("repeat")
    )
    validated = records.validate_lines(
        lookup(spread(hashed), first_ids, ["digest"])
    ).withColumn("outcome", outcome)
    event_columns = [
        F.when(F.col("outcome") == "staged", F.col(name)).alias(name)
        for name in EVENT_COLUMNS
    ]
    return validated.select(*ERROR_RECORDS.columns, "outcome", *event_columns)
