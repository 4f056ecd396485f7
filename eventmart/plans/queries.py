"""Load jobs exposed as queries with the signature ``(spark, data_dir)``.

Each query runs the actual job in a sandbox seeded from the tables in ``data_dir`` and returns the stored
result. The tables in ``data_dir`` are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import clock
from eventmart.functions.json_text import raw_json_type
from eventmart.model import (
    ACTIONS,
    DELIVERY_LOG,
    DIM_ACTIONS,
    DIM_USERS,
    EVENT_COLUMNS,
    FACTS,
    LANDING_FILES,
    QUARANTINE,
    RAW_LOGS,
    STAGING,
    STAR_TABLES,
    SURROGATE_KEYS,
    USERS,
    Dimension,
    Table,
)
from eventmart.operators import records, star
from eventmart.operators.frames import from_reports, union_all
from eventmart.operators.skew import spread
from eventmart.plans import backfill, daily, marts, staging, strict_marts
from eventmart.sources import arrays, landing, lines, replay
from eventmart.sources.datasets import (
    create_empty_sandbox,
    open_snapshot,
    read_table,
    create_sandbox,
)
from eventmart.sources.scratch import materialize, scratch_path
from eventmart.sources.warehouse import Snapshot, Warehouse

_STAGED_COLUMNS = (*EVENT_COLUMNS, "is_processed", "load_ts")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw JSON object lines into string columns, including the nested device and location."""
    objects_df = records.parse_lines(_raw_lines(spark, data_dir)).filter(
        F.col("fields").isNotNull()
    )
    return records.flatten(objects_df).select("record_id", *records.FLAT_COLUMNS)


def standardize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's event time as a wall-clock timestamp, or null if it cannot be parsed."""
    return records.validate_lines(_raw_lines(spark, data_dir)).select(
        "record_id", "event_timestamp"
    )


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's validation status: 'ok', 'missing', 'bad_ts' or 'not_object'."""
    return records.validate_lines(_raw_lines(spark, data_dir)).select(
        "record_id", "status"
    )


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records missing a mandatory field to JSON error files unchanged, then read them back."""
    rejected_df = records.select_incomplete_records(_raw_lines(spark, data_dir))
    return lines.write_json_if_any(rejected_df, scratch_path(spark, "errors"))


def scan_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element of the landed JSON array files with its position and JSON type, before validation."""
    landed_files = landing.list_landed_files(spark, _land_files(spark, data_dir))
    elements_df = arrays.read_elements(landed_files).filter(
        F.col("element_no").isNotNull()
    )
    return records.flatten(records.parse_lines(elements_df)).select(
        *replay.landed_element(),
        raw_json_type(F.col("payload")).alias("json_type"),
        *records.FLAT_COLUMNS,
    )


def upsert_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new users from the pending rows and return the user dimension."""
    return _updated_dimension(spark, data_dir, USERS)


def upsert_dim_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new action types from the pending rows and return the action dimension."""
    return _updated_dimension(spark, data_dir, ACTIONS)


def lookup_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fact load by looking up each pending row's surrogate keys in the current dimensions."""
    snapshot = open_snapshot(spark, data_dir, STAGING, DIM_USERS, DIM_ACTIONS)
    dim_dfs = [
        star.deduplicate_dimension(snapshot.read(dimension.table), dimension)
        for dimension in (USERS, ACTIONS)
    ]
    keyed_df = star.with_surrogate_keys(
        staging.read_all_pending(snapshot).select(*EVENT_COLUMNS), *dim_dfs, "left"
    )
    is_resolved = F.col("user_key").isNotNull() & F.col("action_key").isNotNull()
    return keyed_df.select(
        *EVENT_COLUMNS, "user_key", "action_key", is_resolved.alias("resolved")
    )


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the rows eligible for a mart load as processed and return the staging table."""
    warehouse = create_sandbox(spark, data_dir, STAGING)
    before = warehouse.snapshot()
    load = warehouse.begin("mark_processed")
    staging.mark_processed(load)
    load.commit()
    return (
        warehouse.snapshot()
        .read_flag_changes(STAGING, before)
        .select(*_STAGED_COLUMNS, "was_updated")
    )


def stage_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart load and return all facts with their business keys; ``is_new`` marks inserted rows."""
    warehouse = create_sandbox(spark, data_dir, STAGING, *STAR_TABLES)
    before = warehouse.snapshot()
    marts.load_marts(warehouse)
    after = warehouse.snapshot()
    facts_df = after.read_marking_added(FACTS, before, "is_new")
    joined_df = star.join_dimensions(
        facts_df, after.read(DIM_USERS), after.read(DIM_ACTIONS), "left"
    )
    return joined_df.select(*SURROGATE_KEYS, *EVENT_COLUMNS, "is_new")


def daily_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that one daily run inserts from landed files and previously pending rows."""
    warehouse = create_sandbox(spark, data_dir, STAGING, *STAR_TABLES)
    before = warehouse.snapshot()
    daily.run_daily_load(
        warehouse, _land_files(spark, data_dir), scratch_path(spark, "processed")
    )
    new_facts_df = marts.read_new_facts(warehouse.snapshot(), before)
    return new_facts_df.select("fact_key", *EVENT_COLUMNS, "new_user", "new_action")


def daily_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters committed by the extract and mart load steps of one daily run."""
    warehouse = create_sandbox(spark, data_dir, STAGING, *STAR_TABLES)
    daily.run_daily_load(
        warehouse, _land_files(spark, data_dir), scratch_path(spark, "processed")
    )
    return warehouse.history().select(
        "job", F.explode("counts").alias("counter", "value")
    )


def mart_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: return the visible row counts after an uncommitted mart load, a restart and a rerun."""
    warehouse = create_sandbox(spark, data_dir, STAGING, *STAR_TABLES)
    marts.prepare_mart_load(warehouse.begin("mart_load"))
    phase_dfs = [_table_sizes("stopped", warehouse.snapshot())]
    for phase in ("restarted", "rerun"):
        marts.load_marts(warehouse)
        phase_dfs.append(_table_sizes(phase, warehouse.snapshot()))
    return union_all(phase_dfs)


def strict_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily batch of pending rows was committed, or rolled back for an overlong value."""
    outcomes = strict_marts.load_marts_strictly(
        create_sandbox(spark, data_dir, STAGING, *STAR_TABLES)
    )
    return from_reports(spark, outcomes, strict_marts.BatchOutcome)


def deduplicated_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated events, skipping those already in the fact table, and return the new facts."""
    new_facts_df = marts.load_distinct_events(
        create_sandbox(spark, data_dir, STAGING, *STAR_TABLES)
    )
    return new_facts_df.select("fact_key", *EVENT_COLUMNS, "staged_copies")


def build_star_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the raw lines in an empty warehouse and return all facts."""
    warehouse = create_empty_sandbox(spark)
    backfill.build_star(warehouse, _raw_lines(spark, data_dir))
    snapshot = warehouse.snapshot()
    joined_df = star.join_dimensions(
        snapshot.read(FACTS), snapshot.read(DIM_USERS), snapshot.read(DIM_ACTIONS)
    )
    return joined_df.select("record_id", *SURROGATE_KEYS, *EVENT_COLUMNS)


def incremental_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into an empty star schema one arrival date at a time and report its growth."""
    daily_loads = backfill.load_backlog(
        create_empty_sandbox(spark), _raw_lines(spark, data_dir)
    )
    return from_reports(spark, daily_loads, backfill.DailyLoad)


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, RAW_LOGS))


def _land_files(spark: SparkSession, data_dir: str) -> str:
    landing_dir = scratch_path(spark, "landing")
    replay.land_files(read_table(spark, data_dir, LANDING_FILES), landing_dir)
    return landing_dir


def _updated_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_sandbox(spark, data_dir, STAGING, dimension.table)
    before = warehouse.snapshot()
    marts.update_dimension(warehouse, dimension)
    dim_df = warehouse.snapshot().read_marking_added(dimension.table, before, "is_new")
    return dim_df.select(dimension.business_key, dimension.key, "is_new")


def _table_sizes(phase: str, snapshot: Snapshot) -> DataFrame:
    def label_rows(table: Table, label) -> DataFrame:
        return snapshot.read(table).select(F.lit(label).alias("label"))

    is_processed = F.col("is_processed")
    labels_df = union_all(
        [
            label_rows(DIM_USERS, "user_rows"),
            label_rows(DIM_ACTIONS, "action_rows"),
            label_rows(FACTS, "fact_rows"),
            label_rows(
                STAGING,
                F.when(is_processed, "processed_rows").when(
                    ~is_processed, "pending_rows"
                ),
            ),
        ]
    )
    labels = ("user_rows", "action_rows", "fact_rows", "processed_rows", "pending_rows")
    count_exprs = [F.count_if(F.col("label") == label).alias(label) for label in labels]
    return labels_df.agg(F.lit(phase).alias("phase"), *count_exprs)
