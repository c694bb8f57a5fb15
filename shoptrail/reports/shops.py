"""Shop-level traffic and audience metrics over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, seconds_to_date, period_index
from shoptrail.operators.history import (
    count_log_type,
    filter_valid_dates,
    is_log_type,
    filter_valid_timestamps,
)
from shoptrail.schemas import CART, EVENT_COLUMNS, LOGIN, PURCHASE, USER_KEY, VIEW


def compute_daily_metrics(activity: DataFrame) -> DataFrame:
    """Count logins, views, carts, items bought, users and buyers per shop and ``transaction_date``.

    A login that references an item has rows both with and without an item code; only the latter is counted.
    """
    metrics = {
        "logins": F.count_if(is_log_type(LOGIN) & F.col("item_code").isNull()),
        "views": count_log_type(VIEW),
        "carts": count_log_type(CART),
        "items_bought": count_log_type(PURCHASE),
    }
    per_user = (
        activity.select(*EVENT_COLUMNS)
        .distinct()
        .groupBy("shopping_id", "transaction_date", "user_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        per_user.groupBy("shopping_id", "transaction_date")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count("user_id").alias("users"),
            F.count_if(
                F.col("user_id").isNotNull() & (F.col("items_bought") > 0)
            ).alias("buyers"),
        )
        .withColumn("buyer_share", F.try_divide("buyers", "users"))
    )


def compute_hour_of_week_profile(activity: DataFrame) -> DataFrame:
    """Compute the distribution of actions by weekday (1 is Monday) and hour, per shop and log type.

    A multi-item purchase counts as one action.
    """
    second = F.col("second")
    log_type_window = Window.partitionBy("shopping_id", "log_type")
    return (
        filter_valid_timestamps(activity)
        .select(*USER_KEY, "log_type", "second")
        .distinct()
        .groupBy(
            "shopping_id",
            "log_type",
            (F.weekday(seconds_to_date(second)) + 1).alias("day_of_week"),
            F.pmod(period_index(second, HOUR), F.lit(24))
            .cast("int")
            .alias("hour_of_day"),
        )
        .agg(F.count("*").alias("actions"))
        .withColumn("share", F.col("actions") / F.sum("actions").over(log_type_window))
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention per shop, with cohorts defined by first active week (starting Monday)."""
    week_start = F.date_sub("day", F.weekday("day"))
    cohort_window = Window.partitionBy("shopping_id", "cohort_week")
    return (
        filter_valid_dates(activity, "user_id")
        .select(*USER_KEY, week_start.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*USER_KEY)))
        .groupBy(
            "shopping_id",
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
        .select(
            "shopping_id",
            "cohort_week",
            "weeks_later",
            F.max("active_users").over(cohort_window).alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def count_active_users(
    activity: DataFrame, periods: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact distinct users over the trailing ``periods`` days, per shop and active day.

    Each day a user is active opens an interval that ends when the period expires or on their next
    active day. A running sum of +1/-1 deltas at the interval bounds then replaces a distinct count per day.
    """
    user_window = Window.partitionBy(*USER_KEY).orderBy("day")
    intervals = (
        filter_valid_dates(activity, "user_id")
        .select(*USER_KEY, "day")
        .distinct()
        .select(
            "shopping_id",
            "day",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(periods))
            ).alias("days_to_next"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("shopping_id", "day", "days_to_next")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
    )
    offset, users = F.col("offset"), F.col("users")
    end_offsets = {period: F.least("days_to_next", F.lit(period)) for period in periods}
    deltas = (
        intervals.withColumn(
            "offset",
            F.explode(F.array_distinct(F.array(F.lit(0), *end_offsets.values()))),
        )
        .groupBy("shopping_id", F.date_add("day", offset).alias("activity_date"))
        .agg(
            *(
                F.sum(
                    F.when(offset == 0, users)
                    .when(offset == end_offset, -users)
                    .otherwise(0)
                ).alias(f"change_{period}")
                for period, end_offset in end_offsets.items()
            ),
            F.sum(F.when(offset == 0, F.col("new_users"))).alias("new_users"),
        )
    )
    running_window = Window.partitionBy("shopping_id").orderBy("activity_date")
    totals = (
        F.sum(f"change_{period}").over(running_window).alias(f"users_{period}d")
        for period in periods
    )
    is_active_day = F.col("new_users").isNotNull()
    return deltas.select("shopping_id", "activity_date", *totals, "new_users").filter(
        is_active_day
    )
