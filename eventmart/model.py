"""The data model: table schemas and mart column length limits."""

from __future__ import annotations

from dataclasses import dataclass


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Files are always read with the declared schema, never an inferred one.

    Columns missing from a file are read as null. ``flag`` names a boolean column that loads switch from
    false to true through the ledger, without rewriting any file. ``cluster_by`` names the timestamp column that
    each file is sorted by; the ledger tracks its dates per folder.
    """

    name: str
    columns: dict[str, str]
    partition_by: str | None = None
    flag: str | None = None
    cluster_by: str | None = None

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


@dataclass(frozen=True)
class Dimension:
    """An insert-only table that maps each business key to one surrogate key."""

    table: Table
    key: str
    business_key: str


# The five columns that define an event in any table.
EVENT_COLUMNS = {
    "user_id": "string",
    "action_type": "string",
    "event_timestamp": "timestamp_ntz",
    "device": "string",
    "location": "string",
}

# Record lineage: the source file and array position, or the record number in a JSON Lines feed.
LINEAGE_COLUMNS = {
    "source_file": "string",
    "element_no": "bigint",
    "record_id": "bigint",
}

# Identifies a delivered file. The path alone is not unique because senders reuse paths.
SOURCE_FILE_COLUMNS = {
    "source_file": "string",
    "file_bytes": "bigint",
    "modified_ms": "bigint",
}

FACT_COLUMNS = {
    "fact_key": "bigint",
    "user_key": "bigint",
    "action_key": "bigint",
    "event_timestamp": "timestamp_ntz",
    "device": "string",
    "location": "string",
}

SURROGATE_KEYS = ("fact_key", "user_key", "action_key")

# Maximum length of each string column in the marts, in Unicode code points. Staging has no limits.
MAX_CHARS = {"user_id": 50, "action_type": 50, "device": 100, "location": 100}

# Maps our column names to those used by a database staging table and its exports.
EXPORTED_NAMES = {"event_timestamp": "timestamp"}

# Raw input tables.
LANDING_FILES = Table(
    "landing_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
)
BULK_FILES = Table("bulk_files", LANDING_FILES.columns)
RAW_LOGS = Table(
    "raw_logs",
    {
        "record_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "payload": "string",
    },
)
ERROR_RECORDS = Table(
    "error_records",
    {"error_id": "bigint", "rejected_at": "timestamp_ntz", "payload": "string"},
)

# Staging and quarantine tables.
STAGING = Table(
    "stg_logs",
    {
        **EVENT_COLUMNS,
        "is_processed": "boolean",
        "load_ts": "timestamp_ntz",
        **LINEAGE_COLUMNS,
    },
    flag="is_processed",
)
# A copy of the rows that mart loads left pending for exceeding length limits, to avoid scanning staging for them.
HELD_BACK = Table("held_back", STAGING.columns)
# Malformed files and oversized elements are stored as numbered byte ranges, in ``payload_bytes`` if not valid UTF-8.
TEXT_PART_COLUMNS = {
    "part_no": "bigint",
    "byte_start": "bigint",
    "byte_stop": "bigint",
    "payload_bytes": "binary",
}
QUARANTINE = Table(
    "quarantine",
    {
        **dict.fromkeys(("payload", "status", "error_reason"), "string"),
        "load_ts": "timestamp_ntz",
    }
    | LINEAGE_COLUMNS
    | TEXT_PART_COLUMNS,
)

# One row per file inspected by an extract. ``outcome`` is 'archived', or the reason the file remains
# in the landing folder: 'empty', 'bad_file', 'no_valid_rows' or 'refused'. Only strict runs populate ``verdict``.
DELIVERY_LOG = Table(
    "delivery_log",
    {
        **SOURCE_FILE_COLUMNS,
        "outcome": "string",
        "verdict": "string",
        "raw_records": "bigint",
        "valid_records": "bigint",
        "staged_rows": "bigint",
        "archive_name": "string",
        "load_ts": "timestamp_ntz",
    },
)

# Star schema. Each fact retains the ``record_id`` of its source feed line, if any.
DIM_USERS = Table("dim_users", {"user_key": "bigint", "user_id": "string"})
DIM_ACTIONS = Table("dim_actions", {"action_key": "bigint", "action_type": "string"})
FACTS = Table(
    "fact_user_actions",
    {**FACT_COLUMNS, "record_id": "bigint"},
    cluster_by="event_timestamp",
)
STAR_TABLES = (DIM_USERS, DIM_ACTIONS, FACTS)

USERS = Dimension(DIM_USERS, key="user_key", business_key="user_id")
ACTIONS = Dimension(DIM_ACTIONS, key="action_key", business_key="action_type")

# A data lake copy of the star schema, stored as plain files with no enforced constraints.
LAKE_USERS = Table("lake_users", DIM_USERS.columns)
LAKE_ACTIONS = Table("lake_actions", DIM_ACTIONS.columns)
LAKE_FACTS = Table("lake_facts", FACT_COLUMNS)
