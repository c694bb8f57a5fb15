"""Data quality checks for the category table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.identifiers import fingerprint
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.ranking import first_per_group
from shoptrail.schemas import (
    COMMON_CATEGORY_PATH,
    ITEM_ATTRIBUTE_COLUMNS,
    ITEM_KEY,
    SHOP_CATEGORY_PATH,
)


def find_key_conflicts(categories: DataFrame) -> DataFrame:
    """Find items with multiple category rows. Each event of such an item fans out to ``filings`` rows in the load."""
    return (
        categories.filter(all_not_null(*ITEM_KEY))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("category_rows"),
            F.count_distinct(fingerprint(*ITEM_ATTRIBUTE_COLUMNS)).alias("filings"),
            F.count_distinct("intg_id").alias("intg_ids"),
            F.count_distinct("item_name").alias("item_names"),
        )
        .filter(F.col("category_rows") > 1)
    )


def measure_completeness(categories: DataFrame) -> DataFrame:
    """Count, per shop, the distinct category rows that have a missing value or skip a level of a category path."""
    return (
        categories.distinct()
        .groupBy("shopping_id")
        .agg(
            F.count("*").alias("filings"),
            F.count_if(_is_missing("item_code")).alias("no_code"),
            F.count_if(_is_missing("item_name")).alias("no_name"),
            F.count_if(_is_missing("intg_id")).alias("no_intg_id"),
            F.count_if(_is_missing("intg_cat1")).alias("no_intg_cat1"),
            F.count_if(
                _has_path_gap(SHOP_CATEGORY_PATH) | _has_path_gap(COMMON_CATEGORY_PATH)
            ).alias("path_gaps"),
        )
    )


def map_shop_categories(categories: DataFrame) -> DataFrame:
    """Map each second-level shop category to the most frequent common category among its items.

    ``agreement`` is the fraction of its items in that common category; a low value suggests miscategorised items.
    """
    shop_cols = ["shopping_id", "cat1", "cat2"]
    common_cols = ["intg_cat1", "intg_cat2"]
    categorised_items = categories.filter(
        all_not_null(*ITEM_KEY, "cat1", "intg_cat1")
    ).select(F.struct(*shop_cols).alias("own"), *common_cols, "item_code")
    item_counts = categorised_items.groupBy("own").agg(
        F.count_distinct("item_code").alias("items")
    )
    mapping_counts = categorised_items.groupBy("own", *common_cols).agg(
        F.count_distinct("item_code").alias("mapped_items")
    )
    top_mappings = first_per_group(
        mapping_counts,
        ["own"],
        [F.desc("mapped_items"), "intg_cat1", F.asc_nulls_last("intg_cat2")],
    )
    agreement = F.col("mapped_items") / F.col("items")
    return top_mappings.join(item_counts, "own").select(
        "own.*", *common_cols, "items", "mapped_items", agreement.alias("agreement")
    )


def _is_missing(col_name: str) -> Column:
    return F.coalesce(F.trim(col_name), F.lit("")) == ""


def _has_path_gap(path_cols: Sequence[str]) -> Column:
    return reduce(
        operator.or_,
        (
            _is_missing(parent) & ~_is_missing(child)
            for parent, child in pairwise(path_cols)
        ),
    )
