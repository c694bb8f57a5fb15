"""Category history (SCD Type 2) and point-in-time category lookups.

The load joins every event with the current category table, so reloading a month after updates rewrites
history. The update timestamps make it possible to use the category that was valid at event time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.times import seconds_to_timestamp, timestamp_to_seconds
from shoptrail.operators.categories import deduplicate_categories
from shoptrail.operators.joins import lookup_join, skew_join
from shoptrail.operators.ranking import first_per_group
from shoptrail.operators.timeline import with_next_marked_time, with_next_event
from shoptrail.plans.activity import join_filings
from shoptrail.schemas import CATEGORY_COLUMNS, ITEM_KEY

# Sentinel end time for current versions in join keys, where null would match nothing.
_OPEN_END_SECOND = 2**62


def build_category_history(categories: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every category version of each item, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Versions from the base table have a null start, and current versions a null end. A delete only closes a version.
    """
    valid_from = seconds_to_timestamp(F.col("start"))
    valid_to = seconds_to_timestamp(F.col("end"))
    versions = _build_category_versions(categories, updates)
    return versions.select(
        *CATEGORY_COLUMNS, valid_from.alias("valid_from"), valid_to.alias("valid_to")
    )


def categorise_as_of(
    events: DataFrame, categories: DataFrame, updates: DataFrame
) -> DataFrame:
    """Like ``categorise``, but use the category versions that were valid in each event's second.

    Events without a timestamp get the current versions. A version is looked up by its end time,
    which is the item's first update after the event. This makes it an equi-join, so the events of
    a popular item never fan out across its versions.
    """
    version_last_seconds = updates.select(
        *ITEM_KEY, (timestamp_to_seconds(F.col("updated_at")) - 1).alias("second")
    )
    timeline = (
        events.select(*ITEM_KEY, "second", F.lit(False).alias("ends_version"))
        .unionByName(version_last_seconds.withColumn("ends_version", F.lit(True)))
        .filter(all_not_null(*ITEM_KEY, "second"))
        .groupBy(*ITEM_KEY, "second")
        .agg(F.bool_or("ends_version").alias("ends_version"))
    )
    version_ends = with_next_marked_time(timeline, ITEM_KEY, F.col("ends_version"))
    events_with_end = skew_join(
        events, version_ends, [*ITEM_KEY, "second"], "left"
    ).withColumn("end", F.col("next_mark") + 1)
    versions = _build_category_versions(categories, updates)
    return join_filings(
        events_with_end.fillna(_OPEN_END_SECOND, "end"),
        versions.fillna(_OPEN_END_SECOND, "end"),
        [*ITEM_KEY, "end"],
    )


def _build_category_versions(categories: DataFrame, updates: DataFrame) -> DataFrame:
    """Return category versions with their ``start`` and ``end`` second, keeping the latest update per item and second."""
    valid_updates = updates.filter(all_not_null(*ITEM_KEY)).withColumn(
        "second", timestamp_to_seconds(F.col("updated_at"))
    )
    latest_updates = first_per_group(
        valid_updates,
        [*ITEM_KEY, "second"],
        [F.desc("updated_at"), F.desc("update_id")],
    )
    updated_versions = (
        with_next_event(latest_updates, ITEM_KEY)
        .filter(~F.col("is_deleted"))
        .select(
            *CATEGORY_COLUMNS,
            F.col("second").alias("start"),
            F.col("next.second").alias("end"),
        )
    )
    first_updates = valid_updates.groupBy(*ITEM_KEY).agg(F.min("second").alias("end"))
    initial_versions = lookup_join(
        deduplicate_categories(categories), first_updates, ITEM_KEY, "left"
    )
    return updated_versions.unionByName(initial_versions, allowMissingColumns=True)
