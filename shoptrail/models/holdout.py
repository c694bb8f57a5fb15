"""Time-based holdout split that excludes the most recent days from training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.history import filter_valid_dates, get_latest_date

HOLDOUT_DAYS = 14


def with_age_in_days(activity: DataFrame, holdout_days: int) -> DataFrame:
    """Filter to rows with a valid date and add their ``age`` in days before the start of the holdout period.

    The last training day has age 1. Holdout rows have age 0 or less.
    """
    return filter_valid_dates(activity).withColumn(
        "age", F.datediff(get_latest_date(activity), "day") - (holdout_days - 1)
    )
