"""Null checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*column_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))
