"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.reports import (
    audience,
    baskets,
    identity,
    items,
    journeys,
    sales,
    shops,
    users,
)
from shoptrail.sources.tables import read_table
from shoptrail.sources.workspace import materialize


def daily_shop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins, views, carts, items bought, users and buyers per shop and day."""
    return shops.compute_daily_metrics(read_table(spark, data_dir, "activity_history"))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's actions by weekday and hour."""
    return shops.compute_hour_of_week_profile(
        read_table(spark, data_dir, "activity_history")
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return shops.compute_cohort_retention(
        read_table(spark, data_dir, "activity_history")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts per shop and day."""
    return shops.count_active_users(read_table(spark, data_dir, "activity_history"))


def idle_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog items with no activity in the last 30 days."""
    categories = read_table(spark, data_dir, "item_categories")
    return items.find_idle_items(
        categories, read_table(spark, data_dir, "activity_history")
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users at every level of the common category tree."""
    return items.aggregate_category_tree(
        read_table(spark, data_dir, "activity_history")
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's ten best sellers in each top-level common category."""
    return items.rank_best_sellers(read_table(spark, data_dir, "activity_history"))


def cross_shop_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's performance across the shops that sell it."""
    return items.compare_products_across_shops(
        read_table(spark, data_dir, "activity_history")
    )


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over the browsing graph."""
    return items.compute_item_pagerank(read_table(spark, data_dir, "activity_history"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their event counts."""
    return users.sessionize(read_table(spark, data_dir, "activity_history"))


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three top-level common categories with the most events for each user."""
    return users.compute_category_affinity(
        read_table(spark, data_dir, "activity_history")
    )


def buyer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers by purchase recency and frequency."""
    return users.score_recency_frequency(
        read_table(spark, data_dir, "activity_history")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's conversion funnel from view to cart to purchase."""
    return journeys.compute_funnel(read_table(spark, data_dir, "activity_history"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that were added to a cart but not purchased within a day."""
    return journeys.find_abandoned_carts(
        read_table(spark, data_dir, "activity_history")
    )


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchased item with the buyer's views of it in the preceding week."""
    return journeys.find_views_before_purchases(
        read_table(spark, data_dir, "activity_history")
    )


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product page dwell time percentiles per shop."""
    return journeys.compute_dwell_percentiles(
        read_table(spark, data_dir, "activity_history")
    )


def attribute_anonymous_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to the most likely account."""
    return identity.attribute_anonymous_events(read_table(spark, data_dir, "shop_logs"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster linked accounts and devices into people or households."""
    return identity.cluster_accounts(read_table(spark, data_dir, "shop_logs"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the five items most often bought with it."""
    return baskets.bought_together(read_table(spark, data_dir, "activity_history"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items purchased together."""
    return baskets.frequent_sets(read_table(spark, data_dir, "activity_history"))


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per shop and month from materialized daily sketches."""
    sketches = audience.build_daily_user_sketches(
        read_table(spark, data_dir, "activity_history")
    )
    return audience.estimate_monthly_users(materialize(sketches, "sketches"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of sites."""
    return audience.estimate_audience_overlap(read_table(spark, data_dir, "shop_logs"))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that account for a large share of all views."""
    return audience.find_popular_items(read_table(spark, data_dir, "activity_history"))


def daily_shop_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and revenue per site, day and payment method from the prices in purchase payloads."""
    return sales.compute_daily_revenue(read_table(spark, data_dir, "shop_logs"))


def search_keyword_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per site and keyword, and how many led to a view, cart or purchase."""
    return sales.compute_keyword_outcomes(read_table(spark, data_dir, "shop_logs"))
