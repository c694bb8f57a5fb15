"""Entry points that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    categories,
    matching,
    neighbours,
    propensity,
    recommend,
    segments,
)
from shoptrail.sources.tables import read_table


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, training on all but the last two weeks."""
    return recommend.recommend_unseen(read_table(spark, data_dir, "activity_history"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's purchase probability for the last two weeks, with the actual outcome."""
    return propensity.predict_purchase_propensity(
        read_table(spark, data_dir, "activity_history")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    return segments.segment_users(read_table(spark, data_dir, "activity_history"))


def learned_item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar items for each item, based on user interactions alone."""
    return neighbours.find_similar_items(
        read_table(spark, data_dir, "activity_history")
    )


def predict_integrated_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's integrated top-level category from its name and shop-specific categories."""
    return categories.predict_top_categories(
        read_table(spark, data_dir, "item_categories")
    )


def match_items_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose integrated product IDs for items that lack one."""
    return matching.propose_product_ids(read_table(spark, data_dir, "item_categories"))
