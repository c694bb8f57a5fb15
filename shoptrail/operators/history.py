"""Shared filters and expressions for the stored activity table.

The table holds one copy of an event per category row of its item, plus duplicates whenever a load
was appended twice. Reports therefore count distinct events, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.times import parse_stored_seconds, parse_date


def is_log_type(*log_types: str) -> Column:
    """Return whether a row's ``log_type`` is one of ``log_types``."""
    return F.col("log_type").isin(*log_types)


def count_log_type(log_type: str) -> Column:
    """Return an aggregate expression that counts the rows with the given ``log_type``."""
    return F.count_if(is_log_type(log_type))


def filter_valid_dates(activity: DataFrame, *required_columns: str) -> DataFrame:
    """Add the parsed date as ``day`` and keep rows where it and all ``required_columns`` are non-null."""
    return activity.withColumn("day", parse_date(F.col("transaction_date"))).filter(
        all_not_null(*required_columns, "day")
    )


def filter_valid_timestamps(activity: DataFrame, *required_columns: str) -> DataFrame:
    """Add the parsed date and time as ``second`` and keep rows where it and all ``required_columns`` are non-null."""
    second = parse_stored_seconds(F.col("transaction_date"), F.col("transaction_time"))
    return activity.withColumn("second", second).filter(
        all_not_null(*required_columns, "second")
    )


def get_latest_date(activity: DataFrame) -> Column:
    """Return the latest valid date in ``activity`` as a scalar subquery."""
    # Deduplicate first so that only the few distinct date strings are parsed.
    date_strings = activity.select("transaction_date").distinct()
    return date_strings.select(F.max(parse_date(F.col("transaction_date")))).scalar()
