"""Propose integrated product IDs by fuzzy-matching item names across shops."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.identifiers import fingerprint
from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.words import name_words
from shoptrail.operators.joins import lookup_join, skew_join
from shoptrail.operators.similarity import find_similar_sets
from shoptrail.schemas import ITEM_KEY
from shoptrail.sources.workspace import materialize

MIN_SIMILARITY = Fraction(4, 5)


def propose_product_ids(
    categories: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Match each item without an ``intg_id`` to every similarly named item in another shop that has one.

    Similarity is the fraction of words the two names share. The search is exact. Identical word sets
    are compared only once, and same-shop matches are filtered out before expanding to individual items.
    """
    items = materialize(
        categories.filter(all_not_null(*ITEM_KEY))
        .groupBy(*ITEM_KEY)
        .agg(
            name_words(F.min("item_name")).alias("words"),
            F.min("intg_id").alias("intg_id"),
        )
        .filter(F.size("words") > 0)
        .withColumn("set_id", fingerprint("words")),
        "names",
    )
    items_without_id = items.filter(F.col("intg_id").isNull())
    items_with_id = items.filter(F.col("intg_id").isNotNull())
    similar_names = find_similar_sets(
        *(
            df.select("set_id", "words").distinct()
            for df in (items_without_id, items_with_id)
        ),
        threshold,
    )

    match_items = items_with_id.drop("words").withColumnsRenamed(
        {
            "set_id": "right_id",
            "shopping_id": "match_shopping_id",
            "item_code": "match_item_code",
        }
    )
    shop_matches = skew_join(
        similar_names,
        match_items.select("right_id", "match_shopping_id").distinct(),
        ["right_id"],
    )
    candidates = lookup_join(
        items_without_id.select(*ITEM_KEY, F.col("set_id").alias("left_id")),
        shop_matches,
        ["left_id"],
    )
    cross_shop_candidates = candidates.filter(
        F.col("shopping_id") != F.col("match_shopping_id")
    )
    return skew_join(
        cross_shop_candidates, match_items, ["right_id", "match_shopping_id"]
    ).select(*ITEM_KEY, "match_shopping_id", "match_item_code", "intg_id", "similarity")
