"""Exact Jaccard similarity join on word sets.

Two kinds of blocking key find every similar pair without a cross join:

* Two *short* sets can only be similar if they are equal or one has a single extra word. Their keys
  are hashes of the full set and of the set with one word removed, so every candidate is a near duplicate.
* *Long* sets are keyed by their few rarest words, at least one of which similar sets must share (prefix
  filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Frequent words never become keys unless a
  set has no others.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_join

_SAME_OR_RIGHT_LARGER, _LEFT_LARGER, _RARE_WORD = range(3)


def find_similar_sets(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for all pairs with a Jaccard similarity of at least ``threshold``.

    Both sides must have one row per ``set_id``, with a non-empty array of distinct ``words``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    # Two sets that differ by two words must share at least this many words to be similar.
    min_long_size = math.ceil(2 * threshold / (1 - threshold))
    sets = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    sets = sets.withColumn("size", F.size("words"))
    keys = _build_near_duplicate_keys(
        sets.filter(F.col("size") <= min_long_size), threshold
    ).unionByName(
        _build_prefix_filter_keys(
            sets.filter(F.col("size") >= min_long_size), threshold
        )
    )
    left_keys = (
        keys.filter("is_left")
        .select("kind", "key", "set_id", "size")
        .toDF("kind", "key", "left_id", "m")
    )
    right_keys = (
        keys.filter("NOT is_left")
        .select("kind", "key", "set_id", "size")
        .toDF("kind", "key", "right_id", "n")
    )
    candidates = (
        skew_join(left_keys, right_keys, ["kind", "key"])
        .filter(_meets_threshold(F.least("m", "n"), F.greatest("m", "n"), threshold))
        .select("left_id", "right_id")
        .distinct()
    )
    for side_df, side in ((left, "left"), (right, "right")):
        words = side_df.select(
            F.col("set_id").alias(f"{side}_id"), F.col("words").alias(f"{side}_words")
        )
        candidates = skew_join(candidates, words, [f"{side}_id"])
    intersection_size = F.size(F.array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    similarity = (intersection_size / union_size).alias("similarity")
    return candidates.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select("left_id", "right_id", similarity)


def _build_near_duplicate_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build blocking keys for short sets from their full-set and leave-one-out hashes.

    A full-set hash joins with both kinds on the other side; two leave-one-out hashes never join.
    """
    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    set_hash = F.col("whole")
    size = F.col("size")
    is_left = F.col("is_left")
    subset_hashes = F.transform(
        word_hashes, lambda word_hash: set_hash.bitwiseXOR(word_hash)
    )
    subset_hashes = F.when(
        _meets_threshold(size - 1, size, threshold), subset_hashes
    ).otherwise(F.array())
    keys_by_kind = F.create_map(
        F.lit(_SAME_OR_RIGHT_LARGER),
        F.when(is_left, F.array(set_hash)).otherwise(
            F.array_append(subset_hashes, set_hash)
        ),
        F.lit(_LEFT_LARGER),
        F.when(is_left, subset_hashes).otherwise(F.array(set_hash)),
    )
    return (
        sets.withColumn(
            "whole",
            F.aggregate(
                word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            ),
        )
        .select(
            "set_id", "is_left", "size", F.explode(keys_by_kind).alias("kind", "keys")
        )
        .select("set_id", "is_left", "size", "kind", F.explode("keys").alias("key"))
    )


def _build_prefix_filter_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build blocking keys for long sets from their rarest words.

    A word is a key if it and the set's more frequent words alone could still meet the threshold.
    """
    words = sets.select("set_id", "is_left", "size", F.explode("words").alias("word"))
    rarer_word_count = (
        F.row_number().over(
            Window.partitionBy("set_id", "is_left").orderBy("count", "word")
        )
        - 1
    )
    return (
        skew_join(words, words.groupBy("word").count(), ["word"])
        .withColumn("rarer_words", rarer_word_count)
        .filter(
            _meets_threshold(
                F.col("size") - F.col("rarer_words"), F.col("size"), threshold
            )
        )
        .select(
            "set_id",
            "is_left",
            "size",
            F.lit(_RARE_WORD).alias("kind"),
            F.xxhash64("word").alias("key"),
        )
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check ``numerator / denominator >= threshold`` in integer arithmetic, so pairs exactly at the threshold are kept."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
