"""Reference SQL definitions, in DuckDB's dialect, used to validate the results of the Spark jobs.

Each package keeps its definitions in its ``sql`` directory. A definition includes another with ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return the SQL definition of the result ``name``, with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with that definition as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
