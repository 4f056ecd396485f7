"""Parse the timestamp formats used by upstream producers into ``timestamp_ntz``."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.functions import clock, json_text

# The range of whole days representable as 64-bit epoch nanoseconds. Anything outside it indicates a faulty clock.
MIN_TIMESTAMP = datetime(1677, 9, 22)
MAX_TIMESTAMP = datetime(2262, 4, 11, 23, 59, 59, 999999)

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_ZONE = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO = rf"^\d{{4}}-\d\d-\d\d(?:\z|{_TIME}(?=(?:{_ZONE})?\z))"
_MONTH_FIRST = r"^(\d\d)/(\d\d)/(\d{4})\z"
_MONTH_FIRST_WITH_TIME = r"^(\d\d)/(\d\d)/(\d{4}) (0?[1-9]|1[0-2]):(\d\d) [AP]M\z"
_MONTH_NAME = rf"^(?:{'|'.join(_MONTHS)}) (\d\d?), \d{{4}}\z"
_COMPACT = r"^(\d{4})(\d\d)(\d\d)\z"

# Directives supported in custom formats. Any other character is matched literally.
_FORMAT_DIRECTIVES = {
    "%Y": r"(\d{4})",
    **dict.fromkeys(("%m", "%d", "%H", "%M", "%S"), r"(\d\d)"),
    **dict.fromkeys(("%-m", "%-d", "%-H"), r"(\d\d?)"),
    "%f": r"(\d{1,9})",
    "%z": r"([+-](?:[01]\d|2[0-3])[0-5]\d)",
    "[": "(?:",
    "]": ")?",
}


def parse_timestamp(value: Column, custom_formats: tuple[str, ...] = ()) -> Column:
    """Parse a tagged JSON value as ``timestamp_ntz``, or return null if it cannot be parsed.

    A non-zero integer is read as nanoseconds since the Unix epoch. A string is trimmed and must match one of
    ``2024-01-02[T15:04[:05[.123456789]][Z|+05:30]]``, ``01/02/2024[ 3:04 PM]``, ``Jan 2, 2024`` or
    ``20240102``. Time zone offsets are dropped, not applied, and precision is truncated to microseconds.

    ``custom_formats`` are tried in order after the built-in formats. They use ``strftime`` syntax, with optional
    parts in square brackets, such as ``%-m/%-d/%Y[ %H:%M]``.
    """
    text = F.trim(value)
    iso_candidates = [
        _normalize_to_iso(text),
        *(_from_custom_format(text, fmt) for fmt in custom_formats),
    ]
    from_epoch = _from_nanoseconds(json_text.parse_integer(value))
    return F.coalesce(
        *(iso.try_cast("timestamp_ntz") for iso in iso_candidates), from_epoch
    )


def null_if_out_of_range(timestamp: Column) -> Column:
    """Return the timestamp if it is between ``MIN_TIMESTAMP`` and ``MAX_TIMESTAMP``, otherwise null."""
    return F.when(
        timestamp.between(
            clock.timestamp_ntz_literal(MIN_TIMESTAMP),
            clock.timestamp_ntz_literal(MAX_TIMESTAMP),
        ),
        timestamp,
    )


def _normalize_to_iso(text: Column) -> Column:
    """Normalize the built-in formats to ISO for a single cast. A plain cast would also accept '2024' or '10:00'."""
    normalized = (
        F.when(text.rlike(_COMPACT), F.regexp_replace(text, _COMPACT, "$1-$2-$3"))
        .when(
            text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
        )
        .when(text.rlike(_MONTH_FIRST_WITH_TIME), _from_twelve_hour_clock(text))
        .when(text.rlike(_MONTH_NAME), _from_month_name(text))
    )
    return F.coalesce(F.regexp_substr(text, F.lit(_ISO)), normalized)


def _from_custom_format(text: Column, fmt: str) -> Column:
    tokens = re.findall(r"%-?.|.", fmt)
    fields = [token[-1] for token in tokens if token.startswith("%")]
    if not {*"Ymd"} <= {*fields} or any(
        token.startswith("%") and token not in _FORMAT_DIRECTIVES for token in tokens
    ):
        raise ValueError(
            f"The timestamp form {fmt!r} needs year, month and day, and may use {' '.join(_FORMAT_DIRECTIVES)}"
        )
    pattern = (
        "^"
        + "".join(_FORMAT_DIRECTIVES.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    year, month, day, *time = (
        f"${fields.index(field) + 1}" if field in fields else "" for field in "YmdHMSf"
    )
    partial_iso = F.regexp_replace(
        text, pattern, "{}-{}-{} {}:{}:{}.{}".format(year, month, day, *time)
    )
    return F.when(
        text.rlike(pattern), F.regexp_replace(partial_iso, r"(?<=[ :.])(?!\d)", "0")
    )


def _from_twelve_hour_clock(text: Column) -> Column:
    iso_date = F.regexp_replace(text, _MONTH_FIRST_WITH_TIME, "$3-$1-$2")
    hour = F.regexp_extract(text, _MONTH_FIRST_WITH_TIME, 4).try_cast("int") % 12
    pm_offset = F.when(text.endswith("PM"), 12).otherwise(0)
    minute = F.regexp_extract(text, _MONTH_FIRST_WITH_TIME, 5)
    return F.format_string("%s %s:%s", iso_date, hour + pm_offset, minute)


def _from_month_name(text: Column) -> Column:
    month = F.find_in_set(F.substring(text, 1, 3), F.lit(",".join(_MONTHS)))
    return F.concat_ws(
        "-", F.substring(text, -4, 4), month, F.regexp_extract(text, _MONTH_NAME, 1)
    )


def _from_nanoseconds(nanos: Column) -> Column:
    micros = F.floor(nanos / 1000).cast("bigint")
    return F.when(F.abs(nanos).between(1, 1e19), clock.from_micros(micros))
