"""Write streams to the warehouse with exactly-once semantics for each micro-batch.

Spark's checkpoint determines each batch's input and replays the last batch after an unclean shutdown. The
batch ID is committed atomically with its data, so an already committed batch is detected and skipped.
The checkpoint is stored inside the warehouse, because neither is valid without the other.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventmart.maintenance.compaction import compact
from eventmart.model import RAW_LOGS, Table
from eventmart.sources import landing, lines
from eventmart.sources.scratch import scratch_path, scratch_scope
from eventmart.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

# Cap the input per batch, so that a failure while processing a backlog loses at most one batch of work.
MAX_BYTES_PER_BATCH = 64 << 30
# A running stream is its warehouse's only writer, so it has to run small-file compaction itself.
BATCHES_PER_COMPACTION = 30


@dataclass(frozen=True)
class Sink:
    """A micro-batch handler that applies each batch as one load. Its progress is tracked under ``name``."""

    name: str
    apply: Callable[[Load, DataFrame], dict[str, int]]
    appended_tables: tuple[Table, ...] = ()


def file_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings for streams with many files. By default, Spark runs one listing task per file."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def read_feed(
    spark: SparkSession, feed_dir: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream captured raw lines from the Parquet files arriving in ``feed_dir``."""
    return (
        landing.stream_reader(spark, feed_dir, max_bytes_per_batch)
        .schema(RAW_LOGS.ddl)
        .parquet(feed_dir)
    )


def read_line_feed(
    spark: SparkSession, feed_dir: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the line-delimited JSON files arriving in ``feed_dir``. ``record_id`` is always null."""
    text_df = landing.stream_reader(spark, feed_dir, max_bytes_per_batch).text(
        feed_dir, lineSep="\n"
    )
    return lines.as_lines(text_df).withColumn("record_id", F.lit(None).cast("bigint"))


def start(
    warehouse: Warehouse, sink: Sink, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start or resume a stream.

    By default it stops after processing all available input. If ``every`` sets a trigger interval
    (such as "1 minute"), it runs until stopped.
    """
    writer = stream_df.writeStream.foreachBatch(
        partial(_process_batch, warehouse, sink)
    )
    return _start(writer, f"{warehouse.root}/_streams/{sink.name}", every)


def poll(
    spark: SparkSession, catch_up: Callable[[], object], every: str | None = None
) -> StreamingQuery:
    """Run an idempotent job that discovers its own input, using the same triggers as :func:`start`."""
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    # The rate source only triggers the job and tracks none of its progress, so each start gets a new checkpoint.
    return _start(
        trigger_df.writeStream.foreachBatch(lambda *_: catch_up()),
        scratch_path(spark, "ticks"),
        every,
    )


def _start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def _process_batch(
    warehouse: Warehouse, sink: Sink, rows: DataFrame, number: int
) -> None:
    load = warehouse.begin(f"stream_{sink.name}")
    cursor_key = f"stream.{sink.name}"
    last_committed = load.cursors.get(cursor_key, -1)
    if number < last_committed:
        raise RuntimeError(
            f"The checkpoint of {sink.name} is at batch {number}, the warehouse at {last_committed}"
        )
    if number == last_committed:
        log.info("Batch %d of %s is committed already", number, sink.name)
        return
    with scratch_scope(load.spark):
        counts = sink.apply(load, rows)
    load.cursors[cursor_key] = number
    load.commit(batch=number, **counts)
    log.info("Batch %d of %s committed: %s", number, sink.name, counts)
    if (number + 1) % BATCHES_PER_COMPACTION == 0:
        compact(warehouse, sink.appended_tables)
