"""Event time in the shops' local time (UTC+9), independent of the session time zone.

Jobs represent time as *local epoch seconds*: whole seconds since 1970-01-01 00:00:00 local time. These are
cheap to shuffle and compare, and are converted to strings or timestamps only for output. Spark's
``date_format`` and ``timestamp_diff`` are avoided because they depend on the session time zone and its DST rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
LOCAL_OFFSET = 9 * HOUR

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Matches a UTC device timestamp without milliseconds.
_WHOLE_SECOND_UTC_PATTERN = r"(\d+-\d+-\d+T\d+:\d+:\d+)Z"

# Spark's casts accept many more formats than these, so strings are validated before casting.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DEVICE_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:Z|\.\d{{3}}(?:Z|[+-]\d\d:\d\d))\z"
)
_STORED_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"


def with_milliseconds(timestamp: Column) -> Column:
    """Normalize ``...:ssZ`` to ``...:ss.000Z``, leaving other strings unchanged."""
    return F.regexp_replace(timestamp, _WHOLE_SECOND_UTC_PATTERN, "$1.000Z")


def parse_log_seconds(timestamp: Column) -> Column:
    """Parse a device timestamp ending in ``Z``, ``.SSSZ`` or ``.SSS[+-]hh:mm`` to local epoch seconds, else null."""
    return _parse_unix_seconds(timestamp, _DEVICE_TIMESTAMP_PATTERN) + LOCAL_OFFSET


def parse_stored_seconds(date: Column, time: Column) -> Column:
    """Parse a stored ``yyyy-MM-dd`` and ``HH:mm:ss`` to local epoch seconds, or null if either is invalid."""
    return _parse_unix_seconds(
        F.concat(date, F.lit("T"), time, F.lit("Z")), _STORED_TIMESTAMP_PATTERN
    )


def timestamp_to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to local epoch seconds, truncating fractional seconds."""
    return (timestamp - F.expr(_EPOCH_SQL)).cast("long")


def parse_date(date_str: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string to a date, or null if it is invalid."""
    return F.when(date_str.rlike(rf"\A{_DATE_PATTERN}\z"), date_str.try_cast("date"))


def period_index(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the period of length ``period_seconds`` that contains ``epoch_seconds``."""
    return F.floor(epoch_seconds / period_seconds)


def seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert local epoch seconds to a date."""
    return F.date_from_unix_date(period_index(epoch_seconds, DAY))


def seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert local epoch seconds to a timestamp without time zone."""
    return F.expr(_EPOCH_SQL) + epoch_seconds.cast("interval second")


def format_date(epoch_seconds: Column) -> Column:
    """Format local epoch seconds as ``yyyy-MM-dd``."""
    return F.substring_index(_format_datetime(epoch_seconds), " ", 1)


def format_time(epoch_seconds: Column) -> Column:
    """Format local epoch seconds as ``HH:mm:ss``."""
    return F.substring_index(_format_datetime(epoch_seconds), " ", -1)


def _format_datetime(epoch_seconds: Column) -> Column:
    return seconds_to_timestamp(epoch_seconds).cast("string")


def _parse_unix_seconds(timestamp_str: Column, pattern: str) -> Column:
    return F.when(
        timestamp_str.rlike(pattern),
        F.unix_seconds(timestamp_str.try_cast("timestamp")),
    )
