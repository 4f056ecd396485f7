"""Row-by-row reference implementation of record parsing and validation, using the stdlib JSON and date parsers."""

from __future__ import annotations

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

MALFORMED = object()

_VALID_JSON_PREFIX = '{"user_id": "ann", "action_type": "click", "timestamp": "2024-03-10", "metadata": {"device": "web"'
# Valid records that exceed JSON parser limits on key length, nesting depth or number length.
BEYOND_PARSER_LIMITS = [
    prefix + suffix
    for prefix in (_VALID_JSON_PREFIX, _VALID_JSON_PREFIX.replace('"ann"', "12"))
    for suffix in (
        '}, "' + "k" * 50_001 + '": 1}',
        ', "' + '\\"é' * 40_000 + '" : "' + "v" * 60_000 + '"}}',
        ', "more": ' + '{"a":[' * 800 + "1" + "]}" * 800 + "}}",
        '}, "more": ' + "[" * 5000 + "]" * 5000 + ', "count": ' + "9" * 2000 + "}",
    )
]

_ISO_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?"
_NON_ISO_FORMATS = {
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d\d/\d\d/\d{4} \d\d?:\d\d [AP]M": "%m/%d/%Y %I:%M %p",
    r"[A-Z][a-z]{2} \d\d?, \d{4}": "%b %d, %Y",
    r"\d{8}": "%Y%m%d",
}


class JsonNumber(str):
    """A JSON number stored as its original literal text."""


def parse(text: str):
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=JsonNumber,
        )
    except ValueError:
        return MALFORMED


def validate_record(record) -> tuple:
    """Validate a parsed record and return ``(status, user_id, action_type, event_timestamp, device, location)``."""
    if not isinstance(record, dict):
        return "not_object", None, None, None, None, None
    user_id, action_type, raw_ts = (
        record.get(key) for key in ("user_id", "action_type", "timestamp")
    )
    metadata = record["metadata"] if isinstance(record.get("metadata"), dict) else {}
    event_ts = parse_timestamp(raw_ts)
    status = (
        "missing"
        if any(map(_is_blank, (user_id, action_type, raw_ts)))
        else "ok" if event_ts else "bad_ts"
    )
    return (
        status,
        _to_text(user_id),
        _to_text(action_type),
        event_ts,
        _to_text(metadata.get("device")),
        _to_text(metadata.get("location")),
    )


def parse_timestamp(raw_ts) -> datetime | None:
    try:
        parsed_ts = _parse_datetime(raw_ts)
    except (ValueError, OverflowError):
        return None
    return (
        parsed_ts
        if parsed_ts and date(1677, 9, 22) <= parsed_ts.date() <= date(2262, 4, 11)
        else None
    )


def corrupt(text: str, rng: random.Random) -> str:
    """Apply one or two random deletions, insertions or replacements to simulate corrupt input in tests."""
    for _ in range(rng.choice([1, 1, 2])):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(
            ["", "", *'"\\{}[],: 019-.e#\t', "null", "true", '"x":1,', "'"]
        )
        text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
    return text


def _parse_datetime(raw_ts) -> datetime | None:
    if isinstance(raw_ts, JsonNumber):
        return (
            datetime(1970, 1, 1) + timedelta(microseconds=int(raw_ts) // 1000)
            if int(raw_ts)
            else None
        )
    if not isinstance(raw_ts, str):
        return None
    text = raw_ts.strip(" ")
    if iso_match := re.fullmatch(_ISO_TIMESTAMP_PATTERN, text, re.ASCII):
        return datetime.fromisoformat(iso_match[1] + (iso_match[2] or ""))
    formats = [
        fmt
        for pattern, fmt in _NON_ISO_FORMATS.items()
        if re.fullmatch(pattern, text, re.ASCII)
    ]
    return datetime.strptime(text, formats[0]) if formats else None


def _is_blank(value) -> bool:
    if isinstance(value, JsonNumber):
        return value == "NaN" or Decimal(value.lower().partition("e")[0]) == 0
    return not value


def _to_text(value) -> str | None:
    if value is None:
        return None
    # Unpaired surrogates cannot be encoded as UTF-8, so they are replaced with "?".
    return (
        (value if isinstance(value, str) else _compact_json(value))
        .encode(errors="replace")
        .decode()
    )


def _compact_json(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_compact_json(key)}:{_compact_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )
