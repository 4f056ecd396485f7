"""Judging and flattening records. All records here are made up for the tests, the broken ones too."""

import random
from datetime import datetime

import pytest

from eventmart.model import EVENT_COLUMNS, RAW_LOGS
from eventmart.operators import records
from eventmart.operators.frames import from_rows
from eventmart.session import settings_applied
from eventmart.sources.datasets import read_table
from tests import record_rules
from tests.support import assert_same_rows, make_json_line


def make_line_with_raw_json(key: str, raw_json: str) -> str:
    """Return an otherwise valid JSON line with ``raw_json`` inserted verbatim as the value of ``key``."""
    return make_json_line(**{key: "?"}).replace('"?"', raw_json)


STATUSES = {
    "ok": [
        make_json_line(),
        f" {make_json_line()}\r",
        *[
            make_line_with_raw_json("user_id", v)
            for v in (
                '"0"',
                '" "',
                '"false"',
                '"null"',
                '"[]"',
                '"NaN"',
                "true",
                "[0]",
                "0.1",
            )
        ],
        *[
            make_line_with_raw_json("metadata", v)
            for v in ("null", '"text"', "7", "[]", "{}")
        ],
        make_json_line(extra=1, is_processed=True),
        make_json_line(user_id="x" * 100_000),
    ],
    "missing": [
        "{}",
        make_json_line().replace("user_id", "User_ID"),
        make_json_line(timestamp=0),
        make_json_line(user_id=None, timestamp="now"),
        *[
            make_line_with_raw_json("action_type", v)
            for v in ("null", "false", '""', "0", "-0.0", "0e5", "[ ]", "{ }", "NaN")
        ],
    ],
    "bad_ts": [
        make_json_line(timestamp=v)
        for v in ("now", "NaT", " ", True, 1.5, ["2024-01-02"])
    ],
    "not_object": [
        *[
            "",
            "null",
            "17",
            "timed out",
            f"[{make_json_line()}]",
            '"{}"',
            "{'user_id': 'ann'}",
        ],
        *[
            make_json_line()[:-1],
            make_json_line() + "x",
            make_json_line() + make_json_line(),
            f"{make_json_line()},{make_json_line()}",
            make_json_line()[:-1] + ",}",
            make_json_line() + "]}",
        ],
        *[f'{{"{key}":true}}}}' for key in ("#", r"\u0023", "#end")],
        *[
            make_line_with_raw_json("user_id", v)
            for v in ("012", "+1", "1.", "tru", '"tab\there"', r'"\x"')
        ],
    ],
}

USER_IDS = {
    "12": "12",
    "1.0": "1.0",
    "1.50e+3": "1.50e+3",
    "123456789012345678901234567890": "123456789012345678901234567890",
    "-1e999": "-1e999",
    "1E-7": "1E-7",
    "true": "true",
    '" Ann "': " Ann ",
    r'"e\u0301\n\"\\"': 'e\u0301\n"\\',
    r'"\ud83d\udd11"': "🔑",
    '"#true"': "#true",
    r'"\u007b}"': "{}",
    '[1.0, "#a", {"[": null}]': '[1.0,"#a",{"[":null}]',
    '"first", "user_id": "last"': "last",
}

TIMESTAMPS = {
    "2024-01-02": datetime(2024, 1, 2),
    "2024-01-02 15:04": datetime(2024, 1, 2, 15, 4),
    "2024-01-02T15:04Z": datetime(2024, 1, 2, 15, 4),
    "2024-01-02T15:04:05+05:30": datetime(2024, 1, 2, 15, 4, 5),
    "2024-01-02T15:04:05.999999999-08:00": datetime(2024, 1, 2, 15, 4, 5, 999999),
    "  2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
    "01/02/2024": datetime(2024, 1, 2),
    "01/02/2024 3:04 PM": datetime(2024, 1, 2, 15, 4),
    "01/02/2024 12:04 AM": datetime(2024, 1, 2, 0, 4),
    "01/02/2024 12:04 PM": datetime(2024, 1, 2, 12, 4),
    "03/10/2024 2:30 AM": datetime(2024, 3, 10, 2, 30),
    "Feb 29, 2024": datetime(2024, 2, 29),
    "20240102": datetime(2024, 1, 2),
    "1677-09-22": datetime(1677, 9, 22),
    "2262-04-11T23:59:59": datetime(2262, 4, 11, 23, 59, 59),
    1710037800000000999: datetime(2024, 3, 10, 2, 30),
    20240102: datetime(1970, 1, 1, 0, 0, 0, 20240),
    -1: datetime(1969, 12, 31, 23, 59, 59, 999999),
    **dict.fromkeys(
        [
            "2024",
            "2024-01",
            "10:00",
            "2024-1-2",
            "2024-01-02Z",
            "2024-01-02T15",
            "\t2024-01-02",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-02-30",
            "Feb 29, 2023",
            "13/01/2024",
            "01/02/2024 13:04 PM",
            "2024-01-02T24:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-01-02T15:04:60",
            "1677-09-21",
            "2262-04-12",
            "1710037800000000000",
            10**19,
            10**40,
        ]
    ),
}


def validate_payloads(spark, payloads) -> dict:
    lines_df = from_rows(
        spark, [(payload,) for payload in payloads], "payload string"
    ).repartition(4)
    return {
        row.payload: row
        for row in records.validate_lines(lines_df)
        .select("payload", "status", *EVENT_COLUMNS)
        .collect()
    }


@pytest.fixture(scope="module")
def examples() -> list[str]:
    status_payloads = [
        payload for payloads in STATUSES.values() for payload in payloads
    ]
    return [
        *status_payloads,
        *(make_line_with_raw_json("user_id", v) for v in USER_IDS),
        *(make_json_line(timestamp=v) for v in TIMESTAMPS),
    ]


@pytest.fixture(scope="module")
def judged(spark, examples):
    return validate_payloads(spark, examples)


@pytest.mark.parametrize("status", STATUSES)
def test_validation_status(judged, status):
    assert [
        payload for payload in STATUSES[status] if judged[payload].status != status
    ] == []


@pytest.mark.parametrize("written", USER_IDS)
def test_strings_are_decoded_and_other_json_literals_are_preserved(judged, written):
    assert (
        judged[make_line_with_raw_json("user_id", written)].user_id == USER_IDS[written]
    )


@pytest.mark.parametrize("stated", TIMESTAMPS, ids=repr)
def test_timestamp_parsing(judged, stated):
    assert (
        judged[make_json_line(timestamp=stated)].event_timestamp == TIMESTAMPS[stated]
    )


def test_json_parser_limits_do_not_affect_status(spark):
    valid_payloads = record_rules.BEYOND_PARSER_LIMITS
    malformed_payloads = [payload[:-1] for payload in valid_payloads] + [
        valid_payloads[0].replace('k"', 'k\t"'),
        valid_payloads[2].replace("[1]", "[1,]"),
    ]
    results = validate_payloads(spark, valid_payloads + malformed_payloads)
    assert [
        (results[payload].status, results[payload].device) for payload in valid_payloads
    ] == [("ok", "web")] * len(valid_payloads)
    assert [results[payload].status for payload in malformed_payloads] == [
        "not_object"
    ] * len(malformed_payloads)


def test_custom_timestamp_formats_are_parsed_only_when_configured(spark):
    expected_timestamps = {
        " 2.1.2024 ": datetime(2024, 1, 2),
        "10.3.2024 2:30": datetime(2024, 3, 10, 2, 30),
        "30.2.2024": None,
    }
    payloads = [make_json_line(timestamp=text) for text in expected_timestamps]
    assert {row.status for row in validate_payloads(spark, payloads).values()} == {
        "bad_ts"
    }
    with settings_applied(
        spark, {records.TIMESTAMP_FORMATS_SETTING: "%Y/%m/%d;%-d.%-m.%Y[ %-H:%M]"}
    ):
        results = validate_payloads(spark, payloads)
    assert [results[payload].event_timestamp for payload in payloads] == list(
        expected_timestamps.values()
    )
    with settings_applied(
        spark, {records.TIMESTAMP_FORMATS_SETTING: "%d.%m."}
    ), pytest.raises(ValueError, match="needs year"):
        validate_payloads(spark, payloads)


def test_device_is_extracted_only_from_direct_child_of_last_metadata_field(spark):
    expected_devices = {
        make_json_line(metadata={}, device="top level"): None,
        make_json_line(metadata={"screen": {"device": "deeper"}}): None,
        make_json_line(metadata='{"device": "within text"}'): None,
        make_json_line(metadata={"device": ""}): "",
        make_json_line(metadata={"device": False}): "false",
        make_line_with_raw_json(
            "metadata", '{"device": "first"}, "metadata": {"location": "Oslo"}'
        ): None,
        make_line_with_raw_json(
            "metadata", '7, "metadata": {"device": "last"}'
        ): "last",
    }
    assert {
        payload: row.device
        for payload, row in validate_payloads(spark, expected_devices).items()
    } == expected_devices


def assert_matches_reference_rules(rows) -> None:
    assert_same_rows(
        rows,
        [
            (
                row.payload,
                *record_rules.validate_record(record_rules.parse(row.payload)),
            )
            for row in rows
        ],
    )


def test_corrupted_records_match_python_reference(spark, examples):
    rng = random.Random(0)
    short_payloads = [example for example in examples if len(example) < 1000]
    corrupted_payloads = [
        record_rules.corrupt(rng.choice(short_payloads), rng) for _ in range(40_000)
    ]
    assert_matches_reference_rules(
        list(validate_payloads(spark, corrupted_payloads + examples).values())
    )


def test_sample_records_match_python_reference(spark, large_sample_dir):
    validated_df = records.validate_lines(read_table(spark, large_sample_dir, RAW_LOGS))
    assert_matches_reference_rules(
        validated_df.select("payload", "status", *EVENT_COLUMNS).collect()
    )
