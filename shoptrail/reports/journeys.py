"""User-item journey reports covering view, cart and purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, HOUR, WEEK, seconds_to_timestamp
from shoptrail.operators.history import is_log_type, filter_valid_timestamps
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.timeline import (
    SESSION_GAP,
    assign_overlapping_slices,
    with_next_marked_time,
)
from shoptrail.schemas import (
    CART,
    ITEM_EVENT_TYPES,
    USER_ITEM_KEY,
    PURCHASE,
    USER_KEY,
    VIEW,
)

DWELL_PERCENTILES = (50, 90, 99)


def compute_funnel(activity: DataFrame) -> DataFrame:
    """Compute each shop's view-to-cart-to-purchase conversion funnel over user-item pairs.

    Steps must occur in that order. Equal timestamps are allowed, and there is no time limit.
    """
    events = filter_valid_timestamps(
        activity.filter(is_log_type(*ITEM_EVENT_TYPES)), *USER_ITEM_KEY
    )
    second, first_view, last_cart, last_purchase = map(
        F.col, ("second", "first_view", "last_cart", "last_purchase")
    )
    journeys = (
        events.groupBy(*USER_ITEM_KEY)
        .agg(
            F.min(F.when(is_log_type(VIEW), second)).alias("first_view"),
            F.max(F.when(is_log_type(CART), second)).alias("last_cart"),
            F.max(F.when(is_log_type(PURCHASE), second)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )
    funnel_flags = journeys.select(
        "shopping_id",
        F.lit(True).alias("viewed"),
        (last_cart >= first_view).alias("carted"),
        last_cart.between(first_view, last_purchase).alias("bought"),
    )
    # Earlier cart events only matter if the item was added to the cart again after its last purchase.
    carted_again = journeys.filter(
        (first_view <= last_purchase) & (last_purchase < last_cart)
    )
    carts = events.filter(is_log_type(CART)).select(*USER_ITEM_KEY, "second").distinct()
    earlier_cart_conversions = (
        lookup_join(carts, carted_again, USER_ITEM_KEY)
        .filter(second.between(first_view, last_purchase))
        .select(*USER_ITEM_KEY)
        .distinct()
        .select("shopping_id", F.lit(True).alias("bought"))
    )
    return (
        funnel_flags.unionByName(earlier_cart_conversions, allowMissingColumns=True)
        .groupBy("shopping_id")
        .agg(*(F.count_if(step).alias(step) for step in ("viewed", "carted", "bought")))
        .withColumns(
            {
                "cart_rate": F.try_divide("carted", "viewed"),
                "buy_rate": F.try_divide("bought", "carted"),
            }
        )
    )


def find_abandoned_carts(activity: DataFrame, patience: int = DAY) -> DataFrame:
    """Return cart events with no purchase of the item within ``patience`` seconds, and any later purchase time.

    Cart events whose deadline falls after the last event in the table are excluded, as their outcome is unknown.
    """
    events = filter_valid_timestamps(activity, *USER_ITEM_KEY)
    events_by_second = (
        events.filter(is_log_type(CART, PURCHASE))
        .groupBy(*USER_ITEM_KEY, "second")
        .agg(F.bool_or(is_log_type(PURCHASE)).alias("bought"))
    )
    deadline = F.col("second") + patience
    next_purchase = F.col("next_mark")
    # For a purchase row, next_purchase is its own timestamp, so only cart rows pass the filter.
    return (
        with_next_marked_time(events_by_second, USER_ITEM_KEY, F.col("bought"))
        .filter(next_purchase.isNull() | (next_purchase > deadline))
        .filter(deadline <= events.select(F.max("second")).scalar())
        .select(
            *USER_ITEM_KEY,
            seconds_to_timestamp(F.col("second")).alias("carted_at"),
            seconds_to_timestamp(next_purchase).alias("bought_later_at"),
        )
    )


def find_views_before_purchases(activity: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Summarize the buyer's views of each purchased item in the ``lookback`` seconds up to the purchase."""
    events_by_second = (
        filter_valid_timestamps(
            activity.filter(is_log_type(VIEW, PURCHASE)), *USER_ITEM_KEY
        )
        .groupBy(*USER_ITEM_KEY, "second")
        .agg(
            F.bool_or(is_log_type(VIEW)).alias("viewed"),
            F.bool_or(is_log_type(PURCHASE)).alias("bought"),
        )
    )
    second = F.col("second")
    last_view = F.col("last_view")
    view_time = F.when(F.col("viewed"), second)
    running_window = Window.partitionBy(*USER_ITEM_KEY, "slice").orderBy("second")
    # Subtracting two cumulative frames takes linear time; a sliding frame would be re-aggregated for every row.
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -lookback - 1
    )
    prior_views = F.count(view_time).over(running_window) - F.count(view_time).over(
        expired_window
    )
    return (
        assign_overlapping_slices(
            events_by_second,
            reach=lookback,
            length=max(lookback, HOUR),
            carried=F.col("viewed"),
        )
        .withColumns(
            {
                "prior_views": prior_views,
                "last_view": F.max(view_time).over(running_window),
            }
        )
        .filter(F.col("is_own") & F.col("bought"))
        .withColumn("last_view", F.when(F.col("prior_views") > 0, last_view))
        .select(
            *USER_ITEM_KEY,
            seconds_to_timestamp(second).alias("bought_at"),
            "prior_views",
            seconds_to_timestamp(last_view).alias("last_view_at"),
            (second - last_view).alias("seconds_to_buy"),
        )
    )


def compute_dwell_percentiles(
    activity: DataFrame, max_dwell: int = SESSION_GAP
) -> DataFrame:
    """Compute per-shop percentiles of dwell time: the seconds from a product view to the user's next action.

    Gaps longer than ``max_dwell`` are excluded. This leaves so few distinct values that a histogram is
    as compact as a sketch and gives exact percentiles.
    """
    events_by_second = (
        filter_valid_timestamps(activity, "user_id")
        .groupBy(*USER_KEY, "second")
        .agg(F.bool_or(is_log_type(VIEW)).alias("viewed"))
    )
    user_window = Window.partitionBy(*USER_KEY, "slice").orderBy("second")
    dwell = F.col("second") - F.lag(F.when(F.col("viewed"), F.col("second"))).over(
        user_window
    )
    shop_window = Window.partitionBy("shopping_id")
    percentiles = (
        F.min(
            F.when(
                100 * F.col("up_to_here") >= percent * F.col("dwells"), F.col("dwell")
            )
        ).alias(f"p{percent}")
        for percent in DWELL_PERCENTILES
    )
    return (
        assign_overlapping_slices(
            events_by_second, reach=max_dwell, length=max(max_dwell, DAY)
        )
        .withColumn("dwell", dwell)
        .filter(F.col("is_own") & (F.col("dwell") <= max_dwell))
        .groupBy("shopping_id", "dwell")
        .count()
        .withColumns(
            {
                "dwells": F.sum("count").over(shop_window),
                "up_to_here": F.sum("count").over(shop_window.orderBy("dwell")),
            }
        )
        .groupBy("shopping_id", "dwells")
        .agg(*percentiles)
    )
