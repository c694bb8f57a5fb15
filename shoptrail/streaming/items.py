"""Streaming jobs that maintain cart conversions and trending items from the activity stream.

Each job stores its checkpoint, deduplicated event history and output table under a single ``folder``.
Updates are derived from all rows of a micro-batch, including previously seen ones, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.functions.times import DAY, HOUR, seconds_to_timestamp, period_index
from shoptrail.operators.history import is_log_type, filter_valid_timestamps
from shoptrail.operators.joins import lookup_join, skew_join, prefilter_by_keys
from shoptrail.operators.pruning import Days
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.timeline import assign_overlapping_slices
from shoptrail.schemas import CART, ITEM_KEY, USER_ITEM_KEY, PURCHASE, VIEW
from shoptrail.sinks.merge import DatedTable
from shoptrail.sources.workspace import temporary_table
from shoptrail.streaming.keyed_table import KeyedTable
from shoptrail.streaming.runner import start_foreach_batch

CONVERSION_WINDOW = HOUR
TREND_WINDOW, TREND_STEP = DAY, 6 * HOUR
TRENDING_ITEM_COUNT = 3

_WINDOW_KEY = ("shopping_id", "window_start")


def read_cart_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current conversions written by ``start_cart_conversions``."""
    return _conversions_table(spark, folder).read().drop("day")


def start_cart_conversions(
    activity: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Match cart events to the same user's purchases of that item within an hour, writing each pair exactly once.

    Events may arrive out of order: a cart event can arrive arbitrarily long after its purchase.
    """
    conversions_table = _conversions_table(activity.sparkSession, folder)

    def match_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_table(batch_df.distinct(), "events") as events:
            days, history_table = _remember(events, f"{folder}/events")
            days = days.widened(before=CONVERSION_WINDOW, after=CONVERSION_WINDOW)
            user_item_keys = events.select(*USER_ITEM_KEY).distinct()
            affected_events = lookup_join(
                history_table.read(days), user_item_keys, USER_ITEM_KEY, "left_semi"
            )
            conversions_table.append_missing(
                _join_carts_to_purchases(affected_events), days
            )

    events = filter_valid_timestamps(
        activity.filter(is_log_type(CART, PURCHASE)), *USER_ITEM_KEY
    )
    events = events.select(*USER_ITEM_KEY, "log_type", "second", _day_column())
    return start_foreach_batch(events, match_batch, f"{folder}/checkpoint", interval)


def read_trending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rankings written by ``start_trending_items``."""
    return _ranking_table(spark, folder).read()


def start_trending_items(
    activity: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each shop's three most viewed items over 24-hour windows that slide every six hours.

    Views are pre-aggregated per item and six-hour bucket. Each micro-batch recomputes only the counts
    affected by its views, then uses the counts to re-rank only the affected shop and window pairs.
    """
    spark = activity.sparkSession
    counts_table = _view_counts_table(spark, folder)
    ranking_table = _ranking_table(spark, folder)
    bucket_start = (period_index(F.col("second"), TREND_STEP) * TREND_STEP).alias(
        "step"
    )

    def rank_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df.distinct(), "views") as views:
            days, history_table = _remember(views, f"{folder}/views")
            affected_keys = views.select(*ITEM_KEY, bucket_start)
            stored_views = prefilter_by_keys(
                history_table.read(days).select(*ITEM_KEY, bucket_start),
                affected_keys,
                affected_keys.columns,
            )
            counts_table.upsert(
                stored_views.groupBy(*affected_keys.columns).agg(
                    F.count("*").alias("views")
                ),
                batch_id,
            )

            candidate_counts = counts_table.read(
                batch_id + 1, days.widened(before=TREND_WINDOW, after=TREND_WINDOW)
            )
            affected_windows = (
                _explode_windows(affected_keys).select(*_WINDOW_KEY).distinct()
            )
            ranking_table.upsert(
                _rank_trending_items(
                    skew_join(
                        _explode_windows(candidate_counts),
                        affected_windows,
                        _WINDOW_KEY,
                        "left_semi",
                    )
                ),
                batch_id,
            )

    views = filter_valid_timestamps(
        activity.filter(is_log_type(VIEW)), "item_code"
    ).select(*USER_ITEM_KEY, "second", _day_column())
    return start_foreach_batch(views, rank_batch, f"{folder}/checkpoint", interval)


def _day_column() -> Column:
    return period_index(F.col("second"), DAY).alias("day")


def _remember(events: DataFrame, path: str) -> tuple[Days, DatedTable]:
    """Append unseen ``events`` to the history table at ``path``. Return the days of all ``events`` and the table."""
    days = Days.of(events, "day")
    history_table = DatedTable(events.sparkSession, path, events.schema, "day")
    history_table.append_missing(events, days)
    return days, history_table


def _conversions_table(spark: SparkSession, folder: str) -> DatedTable:
    schema = (
        "shopping_id string, user_id string, item_code string, "
        "carted_at timestamp_ntz, bought_at timestamp_ntz, seconds_to_buy long, day long"
    )
    return DatedTable(spark, f"{folder}/conversions", StructType.fromDDL(schema), "day")


def _join_carts_to_purchases(events: DataFrame) -> DataFrame:
    """Join carts to purchases on the user-item key and hourly bucket to avoid a join explosion for very active users."""
    carts = assign_overlapping_slices(
        events.filter(is_log_type(CART)),
        reach=CONVERSION_WINDOW,
        length=CONVERSION_WINDOW,
    )
    purchases = events.filter(is_log_type(PURCHASE)).withColumn(
        "slice", period_index(F.col("second"), CONVERSION_WINDOW)
    )
    cart_time = F.col("carted")
    purchase_time = F.col("second")
    return (
        purchases.join(
            carts.select(*USER_ITEM_KEY, "slice", F.col("second").alias("carted")),
            [*USER_ITEM_KEY, "slice"],
        )
        .filter((purchase_time - cart_time).between(0, CONVERSION_WINDOW))
        .select(
            *USER_ITEM_KEY,
            seconds_to_timestamp(cart_time).alias("carted_at"),
            seconds_to_timestamp(purchase_time).alias("bought_at"),
            (purchase_time - cart_time).alias("seconds_to_buy"),
            "day",
        )
    )


def _ranking_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "shopping_id string, window_start timestamp_ntz, place int, item_code string, views long"
    return KeyedTable(spark, f"{folder}/ranking", schema, (*_WINDOW_KEY, "place"))


def _view_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "shopping_id string, item_code string, step long, views long"
    return KeyedTable(
        spark, f"{folder}/counts", schema, (*ITEM_KEY, "step"), span=("step", "step")
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window that contains its ``step``, adding ``window_start``."""
    window_starts = (
        seconds_to_timestamp(F.col("step") - offset)
        for offset in range(0, TREND_WINDOW, TREND_STEP)
    )
    return df.withColumn("window_start", F.explode(F.array(*window_starts)))


def _rank_trending_items(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*ITEM_KEY, "window_start").agg(
        F.sum("views").alias("views")
    )
    return top_n_per_group(
        totals, _WINDOW_KEY, [F.desc("views"), "item_code"], TRENDING_ITEM_COUNT
    )
