"""The reports on keys and types, against Python's JSON parser. The damaged records are made up for the tests."""

import random
from collections import Counter

import pytest

from eventmart.model import RAW_LOGS
from eventmart.quality import feed
from tests import awkward_tables, record_rules
from tests.support import assert_same_rows, timestamp_at, make_input_df, make_json_line

KNOWN_KEYS = {
    "record": {"user_id", "action_type", "timestamp", "metadata"},
    "metadata": {"device", "location"},
}
TYPE_NAMES = {
    type(None): "null",
    str: "string",
    record_rules.JsonNumber: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    rng = random.Random(0)
    base_payloads = [
        payload for *_, payload in awkward_tables.build_tables()["raw_logs"]
    ] + [f" \t{make_json_line(extra=1)}\r", "{}"]
    return base_payloads + [
        record_rules.corrupt(rng.choice(base_payloads), rng) for _ in range(20_000)
    ]


@pytest.fixture(scope="module")
def lines(spark, payloads):
    return make_input_df(
        spark,
        RAW_LOGS,
        [(0, "a.jsonl", timestamp_at(), payload) for payload in payloads],
    ).repartition(4)


def iter_scopes(payloads):
    """Yield ``(scope, object)`` for each JSON object record and its metadata (``{}`` if missing or not an object)."""
    for record in map(record_rules.parse, payloads):
        if isinstance(record, dict):
            yield "record", record
            yield "metadata", (
                record["metadata"] if isinstance(record.get("metadata"), dict) else {}
            )


def test_unknown_key_counts_match_python_parser(lines, payloads):
    expected_counts = Counter(
        (scope, key)
        for scope, obj in iter_scopes(payloads)
        for key in obj.keys() - KNOWN_KEYS[scope]
    )
    report_df = feed.find_unknown_keys(lines).select("scope", "key_name", "records")
    assert_same_rows(
        report_df, [(*key, count) for key, count in expected_counts.items()]
    )


def test_field_type_counts_match_python_parser(lines, payloads):
    expected_counts = Counter(
        (
            key if scope == "record" else f"metadata.{key}",
            TYPE_NAMES[type(obj[key])] if key in obj else "absent",
        )
        for scope, obj in iter_scopes(payloads)
        for key in KNOWN_KEYS[scope]
    )
    report_df = feed.profile_field_types(lines).select(
        "field_name", "json_type", "records"
    )
    assert_same_rows(
        report_df, [(*key, count) for key, count in expected_counts.items()]
    )
