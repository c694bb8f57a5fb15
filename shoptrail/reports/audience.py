"""Audience size estimates from mergeable sketches, and the most viewed items overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.extract import annotate_logs
from shoptrail.operators.history import filter_valid_dates, is_log_type
from shoptrail.schemas import ITEM_KEY, VIEW
from shoptrail.sources.workspace import materialize

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
USER_SKETCH_BITS = 14

# 64 sketches of 2**12 entries per site: the standard error is at most 0.2% of a site pair's union.
DEVICE_SHARDS = 64
DEVICE_SKETCH_BITS = 12
# Number of salt buckets used to spread each shard's site pairs across tasks.
SITE_BLOCKS = 16


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per shop and day.

    Append each load's sketches to a single table. Merging is a set union, so a day can safely appear more than once.
    """
    # Hash first because the sketch would ignore an empty user ID.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS)
    return (
        filter_valid_dates(activity, "user_id")
        .groupBy("shopping_id", "day")
        .agg(sketch.alias("user_sketch"))
    )


def estimate_monthly_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per shop for each month (``yyyy-MM``) and overall (period 'all')."""
    periods = F.array(F.substring(F.col("day").cast("string"), 1, 7), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("shopping_id", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).alias("users"))
    )


def estimate_audience_overlap(logs: DataFrame) -> DataFrame:
    """Estimate the number of devices in the union and intersection of each pair of sites.

    Devices are hashed into shards, with a small theta sketch per site and shard. Shards are
    disjoint, so their counts are additive; they also spread a high-traffic site across tasks. Sketches are
    intersected only for shards where both sites have devices, and each site's total is estimated once.
    """
    sketches = (
        annotate_logs(logs)
        .filter(F.col("site_id").isNotNull() & (F.col("maid") != ""))
        .groupBy("site_id", F.pmod(F.hash("maid"), F.lit(DEVICE_SHARDS)).alias("shard"))
        .agg(F.theta_sketch_agg("maid", DEVICE_SKETCH_BITS).alias("sketch"))
    )
    sketches = materialize(sketches, "sketches")
    site_totals = sketches.groupBy("site_id").agg(
        F.sum(F.theta_sketch_estimate("sketch"))
    )
    shard_overlap = F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias(
        "shared"
    )
    pair_totals = _build_site_pairs(site_totals).select(
        "site_a", "site_b", (F.col("a") + F.col("b")).alias("apart")
    )
    shared_devices = F.coalesce(F.sum("shared"), F.lit(0))
    return (
        pair_totals.unionByName(
            _build_site_pairs(sketches, "shard").select(
                "site_a", "site_b", shard_overlap
            ),
            allowMissingColumns=True,
        )
        .groupBy("site_a", "site_b")
        .agg(
            (F.sum("apart") - shared_devices).alias("either_devices"),
            shared_devices.alias("shared_devices"),
        )
    )


def find_popular_items(activity: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return items that account for at least ``1 / share_denominator`` of all view rows across shops.

    Counts are exact: partial aggregation already reduces rows before the shuffle, so a sketch would save little.
    """
    views = activity.filter(is_log_type(VIEW) & F.col("item_code").isNotNull())
    return (
        views.groupBy(*ITEM_KEY)
        .agg(F.count("*").alias("view_rows"))
        .withColumn("total_rows", views.select(F.count("*")).scalar())
        .filter(F.col("view_rows") * share_denominator >= F.col("total_rows"))
    )


def _build_site_pairs(site_values: DataFrame, *keys: str) -> DataFrame:
    """Self-join ``(site_id, *keys, value)`` rows on ``keys``, returning each site pair's values as ``a`` and ``b``."""
    left = site_values.toDF("site_a", *keys, "a").withColumn(
        "block", F.pmod(F.hash("site_a"), F.lit(SITE_BLOCKS))
    )
    right = site_values.toDF("site_b", *keys, "b").withColumn(
        "block", F.explode(F.lit(list(range(SITE_BLOCKS))))
    )
    return left.join(right, [*keys, "block"]).filter(F.col("site_a") < F.col("site_b"))
