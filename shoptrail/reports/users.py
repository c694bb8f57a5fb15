"""User-level reports: sessions, category affinity and recency/frequency scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.times import seconds_to_date, seconds_to_timestamp
from shoptrail.operators.history import (
    count_log_type,
    is_log_type,
    get_latest_date,
    filter_valid_timestamps,
)
from shoptrail.operators.joins import join_shop_summary
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.timeline import (
    SESSION_GAP,
    build_activity_spans,
    assign_session_numbers,
)
from shoptrail.schemas import (
    CART,
    EVENT_COLUMNS,
    ITEM_EVENT_TYPES,
    PURCHASE,
    USER_KEY,
    VIEW,
)

SCORE_LEVELS = 5


def sessionize(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's events at a shop into sessions, split by more than ``gap`` seconds of inactivity."""
    metrics = {
        "event_count": F.count("*"),
        "views": count_log_type(VIEW),
        "carts": count_log_type(CART),
        "items_bought": count_log_type(PURCHASE),
    }
    events = (
        filter_valid_timestamps(activity, "user_id")
        .select(*USER_KEY, "second", "log_type", "item_code")
        .distinct()
    )
    spans = build_activity_spans(
        events,
        USER_KEY,
        *(metric.alias(name) for name, metric in metrics.items()),
        gap=gap,
    )
    return (
        assign_session_numbers(spans, USER_KEY, gap)
        .groupBy(*USER_KEY, "session_no")
        .agg(
            seconds_to_timestamp(F.min("first_second")).alias("started_at"),
            seconds_to_timestamp(F.max("last_second")).alias("ended_at"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )


def compute_category_affinity(activity: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's ``top_n`` top-level common categories, with their share of the user's events."""
    category_counts = (
        activity.filter(
            is_log_type(*ITEM_EVENT_TYPES) & all_not_null("user_id", "intg_cat1")
        )
        .select(*EVENT_COLUMNS, "intg_cat1")
        .distinct()
        .groupBy(*USER_KEY, "intg_cat1")
        .agg(F.count("*").alias("event_count"))
        .withColumn(
            "share",
            F.col("event_count")
            / F.sum("event_count").over(Window.partitionBy(*USER_KEY)),
        )
    )
    top_categories = top_n_per_group(
        category_counts, USER_KEY, [F.desc("event_count"), "intg_cat1"], top_n
    )
    return top_categories.select(
        *USER_KEY, "place", "intg_cat1", "event_count", "share"
    )


def score_recency_frequency(activity: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on purchase frequency and recency, relative to the shop's other buyers.

    Scores are quintiles based on the number of buyers with a strictly lower value, so ties get the same score.
    """
    buyers = (
        filter_valid_timestamps(activity.filter(is_log_type(PURCHASE)), *USER_KEY)
        .groupBy(*USER_KEY)
        .agg(
            F.count_distinct("second").alias("purchases"),
            seconds_to_date(F.max("second")).alias("last_day"),
        )
    )
    metrics = {
        "frequency_score": F.col("purchases"),
        "recency_score": F.unix_date("last_day").cast("long"),
    }
    scores = (
        _score_from_bounds(metric, F.col(f"{name}_bounds")).alias(name)
        for name, metric in metrics.items()
    )
    recency_days = F.datediff(get_latest_date(activity), "last_day").alias(
        "recency_days"
    )
    with_bounds = join_shop_summary(buyers, _compute_score_bounds(buyers, metrics))
    return with_bounds.select(*USER_KEY, "purchases", recency_days, *scores)


def _compute_score_bounds(buyers: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Compute the lower bound of each score, per shop and metric.

    Buyers are counted per value first, so the window runs over a histogram rather than all of a shop's buyers.
    """
    metric_values = F.create_map(
        *(part for name, metric in metrics.items() for part in (F.lit(name), metric))
    )
    histogram_window = Window.partitionBy("shopping_id", "measure")
    count_below = F.sum("count").over(histogram_window.orderBy("value")) - F.col(
        "count"
    )
    score = 1 + F.floor(
        SCORE_LEVELS * count_below / F.sum("count").over(histogram_window)
    )

    def build_bounds(name: str) -> Column:
        metric_value = F.when(F.col("measure") == name, F.col("value"))
        return F.array(
            *(
                F.min(F.when(F.col("score") >= level, metric_value))
                for level in range(1, SCORE_LEVELS + 1)
            )
        )

    return (
        buyers.select("shopping_id", F.explode(metric_values).alias("measure", "value"))
        .groupBy("shopping_id", "measure", "value")
        .count()
        .withColumn("score", score)
        .groupBy("shopping_id")
        .agg(*(build_bounds(name).alias(f"{name}_bounds") for name in metrics))
    )


def _score_from_bounds(value: Column, bounds: Column) -> Column:
    return F.size(F.filter(bounds, lambda bound: bound <= value))
