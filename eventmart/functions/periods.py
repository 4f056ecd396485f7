"""Compact sets of dates into a few ranges, to keep ledger entries short and enable Parquet data skipping."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive start and end dates, in ISO format.
Period = tuple[str, str]

_MAX_PERIODS = 32


def collect_distinct_dates(column: str) -> Column:
    """Collect the distinct dates of a timestamp column, clamped to Python's date range, which bounds the result."""
    return F.collect_set(
        F.expr(f"greatest(least(date({column}), DATE '{date.max}'), DATE '{date.min}')")
    )


def from_dates(dates: Iterable[date]) -> tuple[Period, ...]:
    """Build periods covering the dates, merging across the shortest gaps to stay within ``_MAX_PERIODS``."""
    days = sorted(dates)
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[
        : _MAX_PERIODS - 1
    ]
    starts = (
        [0, *sorted(i for i in gap_indices if (days[i] - days[i - 1]).days > 1)]
        if days
        else []
    )
    return tuple(
        (str(days[start]), str(days[end - 1]))
        for start, end in zip(starts, [*starts[1:], len(days)])
    )


def has_overlap(left: Iterable[Period], right: Iterable[Period]) -> bool:
    return any(
        l_start <= r_end and r_start <= l_end
        for l_start, l_end in left
        for r_start, r_end in right
    )


def condition(column: str, periods: Iterable[Period]) -> str:
    """Build a SQL predicate matching timestamps within any of the periods."""
    template = "{} BETWEEN TIMESTAMP_NTZ '{}' AND TIMESTAMP_NTZ '{} 23:59:59.999999'"
    predicates = (template.format(column, start, end) for start, end in periods)
    return " OR ".join(predicates) or "false"
