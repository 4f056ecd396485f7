"""Validate and flatten raw activity records from JSON Lines or JSON array files.

Parsing adds ``fields``: the record's known fields (see :mod:`eventmart.functions.record_fields`), or null
if the record is not a JSON object. :func:`flatten` and :func:`validate_lines` read that column. When
``is_plain`` is true, the record has no other keys. All transformations are row-wise, so none requires a shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import json_text, record_fields, timestamps
from eventmart.functions.record_fields import MANDATORY_KEYS, METADATA_KEYS
from eventmart.model import EVENT_COLUMNS
from eventmart.operators.frames import with_column_evaluated_once

# The reason stored with a rejected record, by status. The first is also used when only the timestamp
# is missing, because downstream tools match on this text.
ERROR_REASONS = {
    "missing": "Missing user_id or action_type",
    "bad_ts": "Unreadable timestamp",
    "not_object": "Not a JSON object",
    "bad_file": "Not a JSON array file",
    "too_large": "Element too large to read",
    "too_long": "Value too long for the marts",
}

FLAT_COLUMNS = ("user_id", "action_type", "timestamp_text", "device", "location")

# Additional timestamp formats for every job in a session, separated by semicolons.
TIMESTAMP_FORMATS_SETTING = "spark.eventmart.timestamps.furtherForms"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON record in each row's ``payload``, adding ``is_plain`` and ``fields``."""
    parsed_record, has_only_known_keys, fields = _parse_expressions()
    parsed = lines.withColumn("reading", parsed_record).withColumn(
        "is_plain", has_only_known_keys
    )
    return with_column_evaluated_once(parsed, "fields", fields).drop("reading")


def flatten(parsed: DataFrame) -> DataFrame:
    """Add the string columns ``user_id``, ``action_type``, ``timestamp_text``, ``device`` and ``location``.

    Values are not trimmed or case-folded. Device and location are null if the metadata is not an object.
    """
    return parsed.withColumns(_flat_columns())


def validate_lines(lines: DataFrame, time_forms: tuple[str, ...] = ()) -> DataFrame:
    """Parse and flatten each ``payload``, and add ``event_timestamp``, ``missing_fields`` and ``status``.

    The status is the first match among 'not_object', 'missing' (a mandatory field is absent or falsy),
    'bad_ts' and 'ok'. Metadata, unknown keys and long values never fail validation. ``time_forms`` lists
    timestamp formats to accept in addition to the defaults and those configured for the session.
    """
    session_formats = filter(
        None, lines.sparkSession.conf.get(TIMESTAMP_FORMATS_SETTING, "").split(";")
    )
    parsed = with_column_evaluated_once(
        parse_lines(lines),
        "findings",
        _validation_inputs((*time_forms, *session_formats)),
    )
    return flatten(parsed).withColumns(_validation_columns()).drop("findings")


def validate_elements(
    elements: DataFrame, time_forms: tuple[str, ...] = ()
) -> DataFrame:
    """Validate the rows returned by :func:`eventmart.sources.arrays.read_elements`.

    Rows that are not complete elements get the status 'bad_file', 'too_large' or, if there is no error, 'no_records'.
    """
    status = (
        F.when(F.col("part_no").isNotNull(), F.col("file_status"))
        .when(F.col("element_no").isNotNull(), F.col("status"))
        .otherwise("no_records")
    )
    return validate_lines(elements, time_forms).withColumn("status", status)


def is_first_part() -> Column:
    """Match unsplit records and first parts, so that a multi-part payload counts as one record."""
    return F.coalesce("part_no", F.lit(0)) == 0


def select_valid_events(lines: DataFrame) -> DataFrame:
    """Return the ``record_id`` and the five event columns of every valid line."""
    return (
        validate_lines(lines)
        .filter(F.col("status") == "ok")
        .select("record_id", *EVENT_COLUMNS)
    )


def select_incomplete_records(lines: DataFrame) -> DataFrame:
    """Return JSON objects missing a mandatory field, with their raw payload, error reason and missing field names."""
    objects = parse_lines(lines).filter(F.col("fields").isNotNull())
    reason = F.lit(ERROR_REASONS["missing"]).alias("error_reason")
    annotated = objects.select(
        "record_id", "payload", reason, _missing_fields().alias("missing_fields")
    )
    return annotated.filter(F.col("missing_fields") != "")


def error_reason(status: Column) -> Column:
    """Return the error reason for a status, or null for 'ok'."""
    reasons = F.create_map(
        *[F.lit(text) for entry in ERROR_REASONS.items() for text in entry]
    )
    return F.try_element_at(reasons, status)


# The expressions below are cached: they are large and constant, and building each subexpression is a JVM call.


@cache
def _parse_expressions() -> tuple[Column, Column, Column]:
    payload = F.col("payload")
    parsed_record = F.col("reading")
    parse_expression = record_fields.parse_record(payload)
    return (
        parse_expression,
        record_fields.has_only_known_keys(parsed_record, payload),
        record_fields.read_fields(parsed_record, payload),
    )


@cache
def _flat_columns() -> dict[str, Column]:
    column_key_pairs = zip(FLAT_COLUMNS, (*MANDATORY_KEYS, *METADATA_KEYS))
    return {
        name: json_text.to_text(F.col("fields")[key]) for name, key in column_key_pairs
    }


@cache
def _missing_fields() -> Column:
    return F.concat_ws(
        ",",
        *[
            F.when(json_text.is_falsy(F.col("fields")[key]), key)
            for key in MANDATORY_KEYS
        ],
    )


@cache
def _validation_inputs(time_forms: tuple[str, ...]) -> Column:
    parsed_timestamp = timestamps.parse_timestamp(F.col("fields.timestamp"), time_forms)
    return F.struct(
        parsed_timestamp.alias("stated_time"), _missing_fields().alias("missing_fields")
    )


@cache
def _validation_columns() -> dict[str, Column]:
    event_timestamp = timestamps.null_if_out_of_range(F.col("findings.stated_time"))
    missing_fields = F.col("findings.missing_fields")
    status = (
        F.when(F.col("fields").isNull(), "not_object")
        .when(missing_fields != "", "missing")
        .when(event_timestamp.isNull(), "bad_ts")
        .otherwise("ok")
    )
    return {
        "event_timestamp": event_timestamp,
        "missing_fields": missing_fields,
        "status": status,
    }
