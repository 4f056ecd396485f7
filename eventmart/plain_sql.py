"""Reference implementations of the queries in plain SQL (DuckDB dialect), used by tests to verify results.

Each statement is a ``.sql`` file next to its query's code and reads the input tables by name. It omits
nondeterministic values, such as new surrogate keys and the run timestamp.
A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def list_statement_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
