"""Market basket analysis: co-purchased items and frequent itemsets.

A basket is the set of items that one user bought at one shop in the same second. Baskets of every size
are included and all results are exact, but a bulk order of thousands of items is never expanded into all
of its pairs: each report first prunes the pairs that cannot affect its result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.identifiers import fingerprint
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.history import is_log_type
from shoptrail.operators.joins import join_shop_summary, lookup_join, skew_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.schemas import EVENT_COLUMNS, ITEM_KEY, PURCHASE
from shoptrail.sources.workspace import materialize

# Minimum support: the number of baskets that must contain an itemset.
MIN_BASKETS = 2
# Baskets with more items than this are bulk orders. Also the chunk size for pair generation.
BULK_ORDER_SIZE = 64
# Approximate number of pairs per hash bucket when counting low-volume items.
PAIRS_PER_BUCKET = 200_000

_BASKET_KEY = ("shopping_id", "basket")
_PAIR_COLUMNS = (*ITEM_KEY, "other_code", "item_baskets", "other_baskets")
_OTHER_ITEM_ALIASES = {
    "item_code": "other_code",
    "item_baskets": "other_baskets",
    "largest": "other_largest",
}


def bought_together(
    activity: DataFrame, count: int = 5, bulk_size: int = BULK_ORDER_SIZE
) -> DataFrame:
    """Return each item's top ``count`` co-purchased items by shared baskets, with confidence and lift.

    Items in exactly the same bulk orders have identical co-occurrence counts within those orders,
    so only the first few of each such group, by code, are paired there. The rest are dominated: they can only
    reach the top through a regular basket, and pairs found that way get their bulk order counts by lookup.

    Pairs for best sellers are aggregated across many tasks. Pairs for any other item are generated,
    counted and pruned to the top candidates within a single task, which avoids shuffling them.
    """
    all_lines = _materialize_basket_lines(activity)
    is_bulk = F.col("basket_size") > bulk_size
    is_dominated = F.col("is_follower")
    lines = _flag_dominated_items(
        _filter_frequent_item_lines(all_lines), is_bulk, count + 1
    )
    candidate_lines = lines.filter(~(is_bulk & is_dominated))
    is_best_seller = F.col("item_baskets") > bulk_size
    pairs = _pair_basket_lines(
        lines.filter(is_best_seller).drop("is_follower"), candidate_lines, bulk_size
    )
    pairs = pairs.groupBy(*_PAIR_COLUMNS, "is_follower").count()
    pairs = pairs.unionByName(
        _find_candidate_pairs(
            lines.filter(~is_best_seller), candidate_lines, count, bulk_size
        )
    )

    pruned_lines = lines.filter(is_bulk & is_dominated).select(
        *_BASKET_KEY, F.col("item_code").alias("other_code")
    )
    probes = skew_join(
        pairs.filter(is_dominated), pruned_lines, ["shopping_id", "other_code"]
    )
    bulk_matches = skew_join(
        probes, lines.filter(is_bulk), [*_BASKET_KEY, "item_code"], "left_semi"
    )
    pairs = pairs.drop("is_follower").union(
        bulk_matches.select(*_PAIR_COLUMNS, F.lit(1))
    )

    pair_count = F.col("baskets_together")
    pair_totals = pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("count").alias("baskets_together")
    )
    top_pairs = top_n_per_group(
        pair_totals.filter(pair_count >= MIN_BASKETS),
        ITEM_KEY,
        [pair_count.desc(), "other_code"],
        count,
    )
    confidence = pair_count / F.col("item_baskets")
    lift = confidence / (F.col("other_baskets") / F.col("shop_baskets"))
    return join_shop_summary(top_pairs, _count_shop_baskets(all_lines)).select(
        *ITEM_KEY,
        "place",
        "other_code",
        pair_count,
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_sets(
    activity: DataFrame, max_size: int = 4, bulk_size: int = BULK_ORDER_SIZE
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items that appear in at least two of a shop's baskets.

    Candidates are generated level by level, as in Apriori, by joining frequent itemsets in the same basket that
    differ only in their last item. Items are ordered by ascending frequency, so best sellers are rarely extended.
    """
    all_lines = _materialize_basket_lines(activity)
    occurrences = _find_pair_occurrences(
        _filter_frequent_item_lines(all_lines), bulk_size
    )
    levels = []
    for size in range(2, max_size + 1):
        if size < max_size:
            occurrences = materialize(occurrences, "sets")
        levels.append(
            occurrences.groupBy("shopping_id", "head", "last")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= MIN_BASKETS)
        )
        occurrences = _extend_itemsets(
            skew_join(
                occurrences, levels[-1], ["shopping_id", "head", "last"], "left_semi"
            )
        )

    codes = F.array_sort(F.array_append("head", F.col("last.code")))
    itemsets = reduce(DataFrame.unionByName, levels).select(
        "shopping_id", codes.alias("codes"), "baskets"
    )
    return join_shop_summary(itemsets, _count_shop_baskets(all_lines)).select(
        "shopping_id",
        *(
            F.get("codes", index).alias(f"item_{index + 1}")
            for index in range(max_size)
        ),
        F.size("codes").alias("set_size"),
        "baskets",
        (F.col("baskets") / F.col("shop_baskets")).alias("support"),
    )


def _materialize_basket_lines(activity: DataFrame) -> DataFrame:
    """Materialize one row per basket and item. Purchases are a small subset, so this scans the table only once."""
    basket = fingerprint("user_id", "transaction_date", "transaction_time").alias(
        "basket"
    )
    purchases = activity.filter(is_log_type(PURCHASE) & all_not_null(*EVENT_COLUMNS))
    return materialize(purchases.select(*ITEM_KEY, basket).distinct(), "baskets")


def _count_shop_baskets(lines: DataFrame) -> DataFrame:
    return lines.groupBy("shopping_id").agg(
        F.count_distinct("basket").alias("shop_baskets")
    )


def _filter_frequent_item_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of items that meet minimum support, adding ``item_baskets`` and ``basket_size``."""
    item_counts = lines.groupBy(*ITEM_KEY).agg(F.count("*").alias("item_baskets"))
    frequent_lines = lookup_join(
        lines, item_counts.filter(F.col("item_baskets") >= MIN_BASKETS), ITEM_KEY
    )
    basket_sizes = frequent_lines.groupBy(*_BASKET_KEY).agg(
        F.count("*").alias("basket_size")
    )
    return materialize(
        skew_join(
            frequent_lines, basket_sizes.filter(F.col("basket_size") > 1), _BASKET_KEY
        ),
        "lines",
    )


def _pair_basket_lines(
    lines: DataFrame, candidate_lines: DataFrame, chunk_size: int
) -> DataFrame:
    """Pair each line with the other ``candidate_lines`` in its basket, salting large baskets across tasks."""
    num_chunks = F.ceil(F.col("basket_size") / chunk_size)
    left = lines.withColumn("chunk", F.pmod(F.xxhash64("item_code"), num_chunks))
    right = candidate_lines.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    ).drop("basket_size")
    pairs = left.join(
        right.withColumnsRenamed(_OTHER_ITEM_ALIASES), [*_BASKET_KEY, "chunk"]
    )
    return pairs.filter(F.col("item_code") != F.col("other_code"))


def _find_candidate_pairs(
    lines: DataFrame, candidate_lines: DataFrame, count: int, chunk_size: int
) -> DataFrame:
    """Return each item's top ``count`` pairs, plus all pairs with dominated items, whose counts are still partial.

    Shuffles arrays instead of pairs: a basket's items in one hash bucket, with a chunk of that basket's candidates.
    """
    bucket_counts = candidate_lines.groupBy("shopping_id").agg(
        F.ceil(F.sum("basket_size") / PAIRS_PER_BUCKET).alias("lots")
    )
    bucketed_items = (
        join_shop_summary(lines, bucket_counts)
        .groupBy(*_BASKET_KEY, F.pmod(F.xxhash64("item_code"), "lots").alias("lot"))
        .agg(F.collect_list(F.struct("item_code", "item_baskets")).alias("items"))
    )
    candidate_chunks = (
        candidate_lines.withColumnsRenamed(_OTHER_ITEM_ALIASES)
        .groupBy(
            *_BASKET_KEY,
            F.pmod(F.xxhash64("other_code"), F.ceil(F.col("basket_size") / chunk_size)),
        )
        .agg(
            F.collect_list(
                F.struct("other_code", "other_baskets", "is_follower")
            ).alias("others")
        )
    )
    rank_window = Window.partitionBy(*ITEM_KEY, "lot").orderBy(
        F.desc("count"), "other_code"
    )
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        skew_join(
            bucketed_items, candidate_chunks.select(*_BASKET_KEY, "others"), _BASKET_KEY
        )
        .repartition(num_partitions, "shopping_id", "lot")
        .select("shopping_id", "lot", "others", F.inline("items"))
        .select(*ITEM_KEY, "lot", "item_baskets", F.inline("others"))
        .filter(F.col("item_code") != F.col("other_code"))
        .groupBy(*_PAIR_COLUMNS, "is_follower", "lot")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter((F.col("place") <= count) | F.col("is_follower"))
        .drop("lot", "place")
    )


def _flag_dominated_items(lines: DataFrame, is_bulk: Column, top_n: int) -> DataFrame:
    """Add ``is_follower``: whether at least ``top_n`` items with smaller codes are in exactly the same bulk orders."""
    bulk_lines = lines.filter(is_bulk)
    if bulk_lines.isEmpty():
        return lines.withColumn("is_follower", F.lit(False))
    # Two 64-bit hashes form a 128-bit signature of the item's bulk orders, independent of row order.
    hash_columns = {
        f"orders_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "basket"))
        for seed in (1, 2)
    }
    signatures = bulk_lines.groupBy(*ITEM_KEY).agg(
        *(column.alias(name) for name, column in hash_columns.items())
    )
    top_items = top_n_per_group(
        signatures, ["shopping_id", *hash_columns], ["item_code"], top_n
    )
    dominated_items = signatures.join(top_items, list(ITEM_KEY), "left_anti").select(
        *ITEM_KEY, F.lit(True).alias("is_follower")
    )
    return materialize(
        skew_join(lines, dominated_items, ITEM_KEY, "left").fillna(
            False, "is_follower"
        ),
        "lines",
    )


def _find_pair_occurrences(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Return ``(shopping_id, basket, head, last)`` for every occurrence of a potentially frequent pair.

    If two items share two baskets, at least one of those is the largest basket of neither item. Each item
    can therefore be excluded from its largest basket during pair generation, which prunes bulk orders. This
    misses at most one basket per pair, the smaller of the two largest, which is recovered with a semi join.
    """
    largest_baskets = lines.groupBy(*ITEM_KEY).agg(
        F.max(F.struct("basket_size", "basket")).alias("largest")
    )
    remaining_lines = skew_join(lines, largest_baskets, ITEM_KEY).filter(
        F.col("basket") != F.col("largest.basket")
    )
    item_sort_key, other_sort_key = (
        F.struct(F.col(count_col).alias("baskets"), F.col(code_col).alias("code"))
        for count_col, code_col in (
            ("item_baskets", "item_code"),
            ("other_baskets", "other_code"),
        )
    )
    pairs = _pair_basket_lines(remaining_lines, remaining_lines, chunk_size).filter(
        item_sort_key < other_sort_key
    )
    pairs = pairs.withColumns({"head": F.array("item_code"), "last": other_sort_key})

    probe_code = F.when(
        F.col("largest") < F.col("other_largest"), F.col("other_code")
    ).otherwise(F.col("item_code"))
    probes = pairs.select(
        "shopping_id",
        F.least("largest", "other_largest")["basket"].alias("basket"),
        "head",
        "last",
        probe_code.alias("item_code"),
    ).distinct()
    recovered_pairs = skew_join(
        probes, lines, [*_BASKET_KEY, "item_code"], "left_semi"
    ).drop("item_code")
    return pairs.select(*recovered_pairs.columns).unionByName(recovered_pairs)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Self-join the occurrences of frequent k-itemsets to generate those of candidate (k+1)-itemsets."""
    return (
        skew_join(
            occurrences,
            occurrences.withColumnRenamed("last", "added"),
            [*_BASKET_KEY, "head"],
        )
        .filter(F.col("last") < F.col("added"))
        .select(
            *_BASKET_KEY,
            F.array_append("head", F.col("last.code")).alias("head"),
            F.col("added").alias("last"),
        )
    )
