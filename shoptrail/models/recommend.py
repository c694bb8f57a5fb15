"""Personalized item recommendations based on category preferences and item popularity.

The model is Dirichlet-multinomial: a user draws a top-level category from a per-user distribution,
then an item within it by popularity. With ``n`` items seen, ``k`` of them in the item's category:

    score = (k * item's share of its category + prior * item's share of the shop) / (n + prior)

``prior`` is fitted per shop: the more concentrated its users' category preferences, the smaller it is.
Training takes a few aggregations, and the exact top items can be found without scoring every item.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.models.holdout import HOLDOUT_DAYS, with_age_in_days
from shoptrail.operators.history import is_log_type
from shoptrail.operators.joins import SUMMARY_SALT_BUCKETS, lookup_join, skew_join
from shoptrail.operators.ranking import rank_within_groups, top_n_per_group
from shoptrail.schemas import ITEM_EVENT_TYPES, ITEM_KEY, USER_ITEM_KEY, USER_KEY
from shoptrail.sources.workspace import materialize

# Bounds for the fitted prior, which is noisy in small shops.
MIN_PRIOR, MAX_PRIOR = 2.0, 50.0

# The ``shelf`` column identifies a group of items ranked by popularity: a whole shop or one category.
_SHOP_LEVEL_GROUP = "shop"
_CATEGORY_KEY = ("shopping_id", "shelf")
# Users are joined to pages of ranked items rather than to individual items. Most need only the first page.
_PAGE_SIZE = 32


@dataclass(frozen=True)
class PreferenceModel:
    """A fitted preference model, stored as DataFrames.

    ``seen`` holds the user-item training pairs, ``tastes`` each user's seen-item count per group
    (a category or the whole shop), and ``shelves`` each group's ranked items with their popularity shares.
    """

    seen: DataFrame
    tastes: DataFrame
    shelves: DataFrame


def recommend_unseen(
    activity: DataFrame, count: int = 10, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each user's top ``count`` unseen items, training on all but the last ``holdout_days`` days."""
    events = activity.filter(
        is_log_type(*ITEM_EVENT_TYPES) & all_not_null(*USER_ITEM_KEY)
    )
    return rank_unseen_items(
        fit_preference_model(
            with_age_in_days(events, holdout_days).filter(F.col("age") > 0)
        ),
        count,
    )


def fit_preference_model(events: DataFrame) -> PreferenceModel:
    """Fit the model to activity rows, which must have non-null user and item keys."""
    interactions = materialize(
        events.groupBy(*USER_ITEM_KEY).agg(F.min("intg_cat1").alias("category")), "seen"
    )
    items = interactions.groupBy(*ITEM_KEY).agg(
        F.concat_ws(":", F.lit("category"), F.min("category")).alias("shelf"),
        F.count("*").alias("users"),
    )
    item_groups = F.explode(F.array("shelf", F.lit(_SHOP_LEVEL_GROUP)))
    preferences = (
        lookup_join(interactions, items, ITEM_KEY)
        .withColumn("shelf", item_groups)
        .groupBy(*USER_KEY, "shelf")
        .agg(F.count("*").alias("seen_here"))
        .withColumn(
            "seen_overall", F.max("seen_here").over(Window.partitionBy(*USER_KEY))
        )
    )
    preferences = materialize(preferences, "tastes")
    ranked_items = rank_within_groups(
        items.withColumn("shelf", item_groups),
        _CATEGORY_KEY,
        [F.desc("users"), "item_code"],
    )
    item_popularity = skew_join(
        ranked_items,
        _get_category_pair_totals(preferences),
        _CATEGORY_KEY,
        ways=SUMMARY_SALT_BUCKETS,
    ).select(
        *_CATEGORY_KEY,
        "place",
        "item_code",
        "prior",
        (F.col("users") / F.col("shelf_pairs")).alias("shelf_share"),
        (F.col("users") / F.col("shop_pairs")).alias("shop_share"),
    )
    return PreferenceModel(
        interactions.select(*USER_ITEM_KEY), preferences, item_popularity
    )


def rank_unseen_items(model: PreferenceModel, count: int) -> DataFrame:
    """Return the ``count`` highest-scoring unseen items per user; ties go to the smaller item code.

    Within a category, and across the categories a user has not interacted with, the score is monotonic
    in popularity. For each of the user's groups, it is therefore enough to score the top ``count``
    items plus as many more as the user has already seen in that group.
    """
    max_rank = F.col("seen_here") + count
    pages = model.shelves.groupBy(
        *_CATEGORY_KEY, "prior", F.ceil(F.col("place") / _PAGE_SIZE).alias("page")
    ).agg(
        F.collect_list(
            F.struct("place", "item_code", "shelf_share", "shop_share")
        ).alias("items")
    )
    user_pages = model.tastes.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.ceil(max_rank / _PAGE_SIZE)))
    )
    category_affinity = F.when(F.col("shelf") == _SHOP_LEVEL_GROUP, 0.0).otherwise(
        F.col("seen_here") * F.col("shelf_share")
    )
    score = (category_affinity + F.col("prior") * F.col("shop_share")) / (
        F.col("seen_overall") + F.col("prior")
    )
    candidates = (
        lookup_join(user_pages, materialize(pages, "pages"), [*_CATEGORY_KEY, "page"])
        .select("*", F.inline("items"))
        .filter(F.col("place") <= max_rank)
        .select(*USER_ITEM_KEY, score.alias("score"))
        .join(model.seen, list(USER_ITEM_KEY), "left_anti")
        .groupBy(*USER_ITEM_KEY)
        .agg(F.max("score").alias("score"))
    )
    top_items = top_n_per_group(
        candidates, USER_KEY, [F.desc("score"), "item_code"], count
    )
    return top_items.select(*USER_KEY, "place", "item_code", "score")


def _get_category_pair_totals(preferences: DataFrame) -> DataFrame:
    """Count training pairs per group and shop, and estimate each shop's ``prior`` by the method of moments.

    Two items from the same user share a category with probability ``(1 + prior * c) / (1 + prior)``, where
    ``c`` is that probability for items from different users. Both are estimated from the data.
    """
    seen_in_group = F.col("seen_here")
    seen_overall = F.col("seen_overall")
    group_pairs = F.col("shelf_pairs")
    # Probability that two of a user's items are both in this group; cast to decimal so the sum is deterministic.
    p_both_in_group = (
        seen_in_group / seen_overall * F.try_divide(seen_in_group - 1, seen_overall - 1)
    ).cast("decimal(18,12)")
    totals = preferences.groupBy(*_CATEGORY_KEY).agg(
        F.sum(seen_in_group).alias("shelf_pairs"),
        F.sum(p_both_in_group).alias("agreement"),
    )

    # The shop-level group contains every item, so the maximum over a shop's groups is the shop total.
    shop_window = Window.partitionBy("shopping_id")
    is_category = F.col("shelf") != _SHOP_LEVEL_GROUP
    shop_pairs = F.max(group_pairs).over(shop_window)
    num_multi_item_users = F.max("agreement").over(shop_window)
    p_within_user = F.try_divide(
        F.sum(F.when(is_category, F.col("agreement"))).over(shop_window),
        num_multi_item_users,
    )
    p_across_users = F.sum(F.when(is_category, F.pow(group_pairs, 2))).over(
        shop_window
    ) / F.pow(shop_pairs, 2)
    raw_prior = F.when(
        p_within_user > p_across_users,
        (1 - p_within_user) / (p_within_user - p_across_users),
    ).otherwise(MAX_PRIOR)
    prior = F.greatest(F.least(raw_prior, F.lit(MAX_PRIOR)), F.lit(MIN_PRIOR))
    return totals.select(
        *_CATEGORY_KEY,
        group_pairs,
        shop_pairs.alias("shop_pairs"),
        prior.alias("prior"),
    )
