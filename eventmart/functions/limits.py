"""Predicates that check the marts' column length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.model import MAX_CHARS


def within_limits_sql(*columns: str) -> str:
    """Build a SQL length check for ``columns`` (default: all in ``MAX_CHARS``). Nulls pass; the result is never null."""
    return " AND ".join(
        f"({column} IS NULL OR char_length({column}) <= {MAX_CHARS[column]})"
        for column in columns or MAX_CHARS
    )


def within_limits(*columns: str) -> Column:
    """Return :func:`within_limits_sql` as a column expression."""
    return F.expr(within_limits_sql(*columns))
