"""Item and category performance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.categories import get_catalog_items
from shoptrail.operators.history import (
    count_log_type,
    filter_valid_dates,
    is_log_type,
    get_latest_date,
    filter_valid_timestamps,
)
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.timeline import SESSION_GAP, with_next_event
from shoptrail.schemas import (
    CART,
    COMMON_CATEGORY_PATH,
    EVENT_COLUMNS,
    ITEM_EVENT_TYPES,
    ITEM_KEY,
    PURCHASE,
    USER_KEY,
    VIEW,
)


def find_idle_items(
    categories: DataFrame, activity: DataFrame, min_idle_days: int = 30
) -> DataFrame:
    """Return catalog items with no view, cart or purchase in the table's last ``min_idle_days`` days, or ever."""
    last_active = (
        filter_valid_dates(activity.filter(is_log_type(*ITEM_EVENT_TYPES)), "item_code")
        .groupBy(*ITEM_KEY)
        .agg(F.max("day").alias("last_active"))
    )
    return (
        get_catalog_items(categories)
        .join(last_active, list(ITEM_KEY), "left")
        .withColumn("idle_days", F.datediff(get_latest_date(activity), "last_active"))
        .filter(F.col("last_active").isNull() | (F.col("idle_days") >= min_idle_days))
    )


def aggregate_category_tree(activity: DataFrame) -> DataFrame:
    """Roll up views, carts, purchases and users to every node of the common category tree.

    ``depth`` ranges from 0 (the grand total) to 4 and distinguishes subtotals from null categories. Each event
    or user is counted once per node, so the measures are not additive across child nodes.
    """
    item_activity = activity.filter(
        is_log_type(*ITEM_EVENT_TYPES) & F.col("item_code").isNotNull()
    )
    event_paths = _get_paths_with_branch_depth(item_activity, EVENT_COLUMNS).select(
        *COMMON_CATEGORY_PATH, "new_depth", "log_type"
    )
    user_paths = _get_paths_with_branch_depth(item_activity, USER_KEY).select(
        *COMMON_CATEGORY_PATH, "new_depth", "user_id"
    )
    measures = {
        "views": count_log_type(VIEW),
        "carts": count_log_type(CART),
        "purchases": count_log_type(PURCHASE),
        "users": F.count("user_id"),
    }
    node_columns = (
        F.when(F.col("depth") > level, F.col(name)).alias(name)
        for level, name in enumerate(COMMON_CATEGORY_PATH)
    )
    return (
        event_paths.unionByName(user_paths, allowMissingColumns=True)
        .groupBy(*COMMON_CATEGORY_PATH, "new_depth")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn(
            "depth",
            F.explode(F.sequence("new_depth", F.lit(len(COMMON_CATEGORY_PATH)))),
        )
        .groupBy("depth", *node_columns)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _get_paths_with_branch_depth(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct category paths per key, with the depth at which each diverges from the previous path.

    Counting a path only from that depth onward counts each key once per node. This allows rows to be
    aggregated before they are exploded across the five depths.
    """
    path_window = Window.partitionBy(*keys).orderBy(*COMMON_CATEGORY_PATH)
    previous_path = F.col("previous")
    branch_depth = F.when(previous_path.isNull(), 0)
    for depth, name in enumerate(COMMON_CATEGORY_PATH, start=1):
        branch_depth = branch_depth.when(
            ~previous_path[name].eqNullSafe(F.col(name)), depth
        )
    return (
        df.select(*keys, *COMMON_CATEGORY_PATH)
        .distinct()
        .withColumn(
            "previous", F.lag(F.struct(*COMMON_CATEGORY_PATH)).over(path_window)
        )
        .withColumn("new_depth", branch_depth)
    )


def rank_best_sellers(activity: DataFrame, count: int = 10) -> DataFrame:
    """Return the most purchased items per shop and top-level common category, breaking ties by buyer count."""
    group_keys = ["shopping_id", "intg_cat1"]
    sales = (
        activity.filter(is_log_type(PURCHASE) & F.col("item_code").isNotNull())
        .groupBy(*group_keys, "item_code")
        .agg(
            F.count_distinct(
                F.struct("user_id", "transaction_date", "transaction_time")
            ).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    top_items = top_n_per_group(
        sales, group_keys, [F.desc("purchases"), F.desc("buyers"), "item_code"], count
    )
    return top_items.select(*group_keys, "place", "item_code", "purchases", "buyers")


def compare_products_across_shops(activity: DataFrame) -> DataFrame:
    """Count views and purchases per shop for each integrated product sold by two or more shops."""
    product_window = Window.partitionBy("intg_id")
    return (
        activity.filter(is_log_type(VIEW, PURCHASE) & F.col("intg_id").isNotNull())
        .select("intg_id", *EVENT_COLUMNS)
        .distinct()
        .groupBy("intg_id", "shopping_id")
        .agg(
            count_log_type(VIEW).alias("views"),
            count_log_type(PURCHASE).alias("purchases"),
        )
        .select(
            "intg_id",
            "shopping_id",
            F.count("*").over(product_window).alias("shops"),
            "views",
            "purchases",
            F.try_divide("purchases", F.sum("purchases").over(product_window)).alias(
                "purchase_share"
            ),
        )
        .filter(F.col("shops") > 1)
    )


def count_view_transitions(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count how often (``weight``) a user viewed ``source`` and then ``target`` within ``gap`` seconds.

    Views in the same second are ordered by item code.
    """
    views = filter_valid_timestamps(
        activity.filter(is_log_type(VIEW)), *USER_KEY, "item_code"
    ).select(*USER_KEY, "second", "item_code")
    return (
        with_next_event(views.distinct(), USER_KEY, ["item_code"])
        .filter(
            (F.col("next.second") - F.col("second") <= gap)
            & (F.col("next.item_code") != F.col("item_code"))
        )
        .groupBy(
            "shopping_id",
            F.col("item_code").alias("source"),
            F.col("next.item_code").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def compute_item_pagerank(
    activity: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each item's PageRank in its shop's transition graph, built by ``count_view_transitions``."""
    return pagerank(
        count_view_transitions(activity), "shopping_id", iterations, damping
    ).withColumnRenamed("node", "item_code")
