"""Skew-resistant operators on each key's time-ordered events.

A placeholder device ID or a bot can account for a large share of all rows, so none of these operators
puts a key's raw events into a single window partition. They bucket events into time slices, process each
slice separately, and pass at most one summary row per slice to a window over the whole key. Inputs must
have a non-null ``second`` column (see ``shoptrail.functions.times``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.times import DAY, MINUTE, period_index

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE

_NEXT_EVENT_SLICE_SECONDS = 10 * MINUTE


def assign_overlapping_slices(
    df: DataFrame, reach: int, length: int, carried: Column | None = None
) -> DataFrame:
    """Prepare ``df`` for a window over ``(key, slice)`` with a lookback of up to ``reach`` seconds.

    Each row is assigned to its own ``slice`` of ``length`` seconds, with ``is_own`` true. A row within
    ``reach`` seconds of the next slice is also replicated there, unless ``carried`` is false for it. Filter
    on ``is_own`` after the window to drop the replicas.
    """
    if reach > length:
        raise ValueError("a slice must be at least as long as the reach")
    own_slice = period_index(F.col("second"), length)
    overlap_slice = period_index(F.col("second") + reach, length)
    last_slice = (
        overlap_slice
        if carried is None
        else F.when(carried, overlap_slice).otherwise(own_slice)
    )
    return df.withColumn(
        "slice", F.explode(F.sequence(own_slice, last_slice))
    ).withColumn("is_own", F.col("slice") == own_slice)


def with_next_event(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``next``: a struct of the ``second`` and ``tie_breakers`` of the key's next row, or null."""
    sort_key = F.struct("second", *tie_breakers)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("second", *tie_breakers)
    sliced_df = df.withColumn(
        "_slice", period_index(F.col("second"), _NEXT_EVENT_SLICE_SECONDS)
    ).withColumns(
        {
            "next": F.lead(sort_key).over(slice_window),
            "_head": F.first(sort_key).over(slice_window),
        }
    )
    next_slice_head = F.lead("_head").over(Window.partitionBy(*keys).orderBy("_slice"))
    last_in_slice_df = sliced_df.filter(F.col("next").isNull()).withColumn(
        "next", next_slice_head
    )
    return (
        sliced_df.filter(F.col("next").isNotNull())
        .unionByName(last_in_slice_df)
        .drop("_slice", "_head")
    )


def with_next_marked_time(
    df: DataFrame, keys: Sequence[str], is_marked: Column
) -> DataFrame:
    """Add ``next_mark``: the key's earliest ``second``, at or after the current row, where ``is_marked`` is true.

    The lookahead is unbounded. ``df`` must have non-null keys and one row per key and second.
    """
    second = F.col("second")
    # The join implies this filter. Making it explicit keeps both subplans of ``df`` identical, so Spark computes them once.
    bucketed_df = df.withColumns(
        {"_day": period_index(second, DAY), "_mark": F.when(is_marked, second)}
    ).filter(all_not_null("_day"))
    rest_of_day_window = Window.partitionBy(*keys, "_day").orderBy(F.desc("second"))
    later_days_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_marks_df = (
        bucketed_df.groupBy(*keys, "_day")
        .agg(F.min("_mark").alias("_mark"))
        .select(*keys, "_day", F.min("_mark").over(later_days_window).alias("_later"))
    )
    return (
        bucketed_df.withColumn("_today", F.min("_mark").over(rest_of_day_window))
        .join(later_marks_df, [*keys, "_day"])
        .select(*df.columns, F.coalesce("_today", "_later").alias("next_mark"))
    )


def build_activity_spans(
    events: DataFrame, keys: Sequence[str], *agg_exprs: Column, gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate events into one span (``first_second`` to ``last_second``) per key and ``gap``-second bucket.

    Events in the same bucket always belong to the same session, and the number of spans per key is bounded
    (48 a day for the default gap) regardless of its event count. ``agg_exprs`` are computed per span.
    """
    return (
        events.groupBy(*keys, period_index(F.col("second"), gap).alias("_slot"))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            *agg_exprs,
        )
        .drop("_slot")
    )


def assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap: int = SESSION_GAP
) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Spans that overlap or are at most ``gap`` seconds apart share a session."""
    window = Window.partitionBy(*keys).orderBy("first_second", "last_second")
    previous_max_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        F.col("first_second") - previous_max_end <= gap, 0
    ).otherwise(1)
    return (
        spans.withColumn("_starts", new_session_flag)
        .withColumn("session_no", F.sum("_starts").over(window).cast("int"))
        .drop("_starts")
    )
