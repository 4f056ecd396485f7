"""Spark jobs that load raw user-activity records into a star schema, maintain it and report on it."""

__version__ = "0.1.0"
