"""Extract the known fields from a JSON record. This is where a load spends most of its time.

The fast path is a single ``from_json`` with the declared schema. It handles records whose values are plain
strings, which is nearly all of them. The remaining records are reparsed losslessly with
:mod:`eventmart.functions.json_text`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions import json_text

RECORD_SCHEMA = "user_id string, action_type string, timestamp string, metadata struct<device string, location string>"

MANDATORY_KEYS = ("user_id", "action_type", "timestamp")
RECORD_KEYS = (*MANDATORY_KEYS, "metadata")
METADATA_KEYS = ("device", "location")

# Spark cannot return a JSON value as a string if it is nested deeper than this.
_MAX_TEXT_DEPTH = 1000


def parse_record(text: Column) -> Column:
    """Parse a record with ``RECORD_SCHEMA``. The result is the input to the other functions in this module."""
    return json_text.parse_with_schema(text, RECORD_SCHEMA)


def read_fields(parsed: Column, text: Column) -> Column:
    """Return ``MANDATORY_KEYS`` and ``METADATA_KEYS`` as a struct of tagged values, or null for a non-object.

    The text is reparsed only if the fast-path result is not guaranteed to be lossless.
    """
    values = F.struct(
        *[value.alias(key) for key, value in _get_field_values(parsed).items()]
    )
    reparsed = json_text.evaluate_once(
        json_text.tag(json_text.truncate_keys(text)), _parse_lossless
    )
    return F.when(_is_lossless(parsed), values).otherwise(reparsed)


def has_only_known_keys(parsed: Column, text: Column) -> Column:
    """Check whether the record contains only known fields with string values. Never returns null.

    Each extra key would add two quotes, so counting quotes avoids parsing the record for its keys.
    """
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    field_quotes = sum(
        F.when(value.isNotNull(), 4).otherwise(0)
        for value in _get_field_values(parsed).values()
    )
    metadata_quotes = F.when(
        F.coalesce(*[parsed["metadata"][key] for key in METADATA_KEYS]).isNotNull(), 2
    ).otherwise(0)
    return F.when(
        _is_lossless(parsed), quote_count == field_quotes + metadata_quotes
    ).otherwise(False)


def _get_field_values(parsed: Column) -> dict[str, Column]:
    return {key: parsed[key] for key in MANDATORY_KEYS} | {
        key: parsed["metadata"][key] for key in METADATA_KEYS
    }


def _is_lossless(parsed: Column) -> Column:
    return reduce(
        and_,
        map(json_text.needs_no_tag, _get_field_values(parsed).values()),
        json_text.matches_schema(parsed),
    )


def _parse_lossless(tagged: Column) -> Column:
    def flatten_with_metadata(record: Column) -> Column:
        return _flatten_record(
            record, json_text.extract_fields(record["metadata"], METADATA_KEYS)
        )

    def flatten_with_deep_metadata(record: Column) -> Column:
        return _flatten_record(
            record, json_text.extract_nested_fields(tagged, "metadata", METADATA_KEYS)
        )

    primary = json_text.evaluate_once(
        json_text.parse_object(tagged, RECORD_KEYS), flatten_with_metadata
    )
    fallback = json_text.evaluate_once(
        json_text.parse_object(tagged, MANDATORY_KEYS), flatten_with_deep_metadata
    )
    return F.coalesce(
        primary, F.when(F.octet_length(tagged) > 2 * _MAX_TEXT_DEPTH, fallback)
    )


def _flatten_record(record: Column, metadata: Column) -> Column:
    def build_struct(metadata_fields: Column) -> Column:
        sources = dict.fromkeys(MANDATORY_KEYS, record) | dict.fromkeys(
            METADATA_KEYS, metadata_fields
        )
        return F.struct(*[source[key].alias(key) for key, source in sources.items()])

    return F.when(record.isNotNull(), json_text.evaluate_once(metadata, build_struct))
