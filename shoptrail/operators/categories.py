"""Operators on the category table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.joins import lookup_join, lookup_join_with_duplicates
from shoptrail.operators.ranking import first_per_group
from shoptrail.schemas import (
    ACTIVITY_COLUMNS,
    CATEGORY_COLUMNS,
    EVENT_COLUMNS,
    ITEM_ATTRIBUTE_COLUMNS,
    ITEM_KEY,
)


def normalize_category_schema(df: DataFrame) -> DataFrame:
    """Select the twelve category columns as strings, regardless of source types and column name case."""
    return df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in CATEGORY_COLUMNS)
    )


def deduplicate_categories(categories: DataFrame) -> DataFrame:
    """Return the distinct category rows with a non-null item key. An item may still have several rows."""
    return (
        categories.filter(all_not_null(*ITEM_KEY)).select(*CATEGORY_COLUMNS).distinct()
    )


def get_catalog_items(categories: DataFrame) -> DataFrame:
    """Return the distinct non-null item keys in the category table."""
    return categories.filter(all_not_null(*ITEM_KEY)).select(*ITEM_KEY).distinct()


def apply_category_updates(categories: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``updates`` to the category table.

    Only an item's latest update applies (ties go to the highest ``update_id``): it deletes the item or
    replaces all of its rows with one. Updates with a null item key are ignored; other rows are unchanged.
    """
    latest_updates = first_per_group(
        updates.filter(all_not_null(*ITEM_KEY)),
        ITEM_KEY,
        [F.desc("updated_at"), F.desc("update_id")],
    )
    unchanged_rows = lookup_join_with_duplicates(
        categories, latest_updates.select(*ITEM_KEY), ITEM_KEY, "left_anti"
    )
    return unchanged_rows.unionByName(
        latest_updates.filter(~F.col("is_deleted")).select(*CATEGORY_COLUMNS)
    )


def recategorize_activity(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Return distinct activity rows with item attributes refreshed from the current category table.

    Rows with no item, or whose item is no longer in the table, keep their existing values. Old attributes
    are nulled and deduplicated before the join, so an event never fans out to old times new category rows.
    """
    catalog_items = get_catalog_items(categories).withColumn("is_known", F.lit(True))
    fallback_columns = [
        F.when(F.col("is_known").isNull(), F.col(name)).alias(f"kept_{name}")
        for name in ITEM_ATTRIBUTE_COLUMNS
    ]
    events = (
        lookup_join_with_duplicates(activity, catalog_items, ITEM_KEY, "left")
        .select(*EVENT_COLUMNS, *fallback_columns)
        .distinct()
    )
    return (
        lookup_join(events, deduplicate_categories(categories), ITEM_KEY, "left")
        .withColumns(
            {name: F.coalesce(name, f"kept_{name}") for name in ITEM_ATTRIBUTE_COLUMNS}
        )
        .select(*ACTIVITY_COLUMNS)
    )
