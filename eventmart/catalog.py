"""Registry of queries by name, built from the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventmart.analytics import queries as analytics
from eventmart.maintenance import queries as maintenance
from eventmart.plans import queries as plans
from eventmart.quality import queries as quality
from eventmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, maintenance, analytics, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
