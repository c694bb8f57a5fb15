"""Skew-resistant joins.

``lookup_join`` and ``skew_join`` both return the same result as ``df.join(lookup_df, keys, how)`` for
an inner, left, semi or anti join. They differ from it only in how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.sources.tables import table_from_rows

MAX_BROADCAST_ROWS = 200_000

# Salt buckets for joins with a per-shop summary, which is tiny compared with the other side.
SUMMARY_SALT_BUCKETS = 64

# Only the most frequent keys are salted. Every other key accounts for less than 1% of the rows.
MAX_HOT_KEYS = 100
HOT_KEY_SALT_BUCKETS = 256


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow config table if it has at most ``max_rows`` rows.

    The hinted table is a collected snapshot, so repeated joins do not recompute it. A larger table
    is returned unchanged and uses a shuffle join.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(table_from_rows(df.sparkSession, rows, df.schema))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join raw events with a lookup table that grows with the data, such as the categories.

    ``lookup_df`` is broadcast if it is under the session's broadcast threshold. Otherwise only the hot
    keys of ``df`` are salted, so little of ``lookup_df`` is replicated. Finding them scans the keys of
    ``df`` a second time, which is cheap if they come from files or from a shuffle.
    """
    is_small = _is_under_broadcast_threshold(lookup_df)
    if how == "inner":
        # Without a hint Spark might broadcast the events, whose size it underestimates after an explode.
        lookup_df = lookup_df.hint("broadcast" if is_small else "merge")
    if is_small:
        return df.join(lookup_df, list(keys), how)
    key_hash = F.xxhash64(*keys)
    # Use exact counts and a deterministic order: both sides of the join must get the same hot keys.
    hot_key_hashes = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > HOT_KEY_SALT_BUCKETS)
        .orderBy(F.desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .select(F.collect_list("key_hash"))
        .scalar()
    )
    salt_buckets = F.when(
        F.array_contains(hot_key_hashes, key_hash), HOT_KEY_SALT_BUCKETS
    ).otherwise(1)
    return skew_join(df, lookup_df, keys, how, salt_buckets)


def lookup_join_with_duplicates(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``lookup_join`` on stored data with many exact duplicates, which would otherwise get the same salt.

    The input partition ID distinguishes the duplicates and is stable across task retries.
    """
    return lookup_join(
        df.withColumn("_split", F.spark_partition_id()), lookup_df, keys, how
    ).drop("_split")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    ways: int | Column | None = None,
) -> DataFrame:
    """Join so that Spark can split a hot key across tasks, without an extra pass over ``df``.

    Spark still broadcasts ``lookup_df`` when its size is under the session's threshold. Otherwise
    both sides are shuffled on an additional routing key, which has three effects:

    * rows with a null key, which match nothing, are spread across partitions instead of skewing one;
    * with ``ways``, each key is salted into that many buckets, replicating its ``lookup_df`` rows per bucket;
    * the join does not share its partitioning with an upstream or downstream aggregation, which
      adaptive query execution requires in order to split a skewed partition.

    The salt is a hash of the row rather than a random number, so a task retried after an executor
    loss sends every row to the same partition as before.
    """
    key_hash = F.xxhash64(*keys)
    row_hash = F.xxhash64(*df.columns)
    if ways is None:
        routing_key = key_hash
        routed_lookup_df = lookup_df.withColumn("_route", key_hash)
    else:
        routing_key = key_hash.bitwiseXOR(F.pmod(row_hash, F.lit(ways)))
        routed_lookup_df = (
            lookup_df.withColumn("_ways", F.lit(ways))
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1)))
            .withColumn("_route", key_hash.bitwiseXOR(F.col("_salt")))
            .drop("_ways", "_salt")
        )
    routed_df = df.withColumn(
        "_route", F.when(all_not_null(*keys), routing_key).otherwise(row_hash)
    )
    return routed_df.join(routed_lookup_df, ["_route", *keys], how).drop("_route")


def join_shop_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Join ``df`` with the per-shop ``summary_df`` on ``shopping_id``, using a salted join."""
    return skew_join(df, summary_df, ["shopping_id"], ways=SUMMARY_SALT_BUCKETS)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows of ``df`` whose ``keys`` occur in ``keys_df``, treating nulls as equal.

    If the key hashes of ``keys_df`` are small enough to broadcast, nearly all other rows are dropped
    before any shuffle. Otherwise ``df`` is returned unfiltered.
    """
    key_hash = F.xxhash64(*keys)
    key_hashes = keys_df.select(key_hash.alias("_wanted"))
    if not _is_under_broadcast_threshold(key_hashes):
        return df
    return df.join(key_hashes, key_hash == F.col("_wanted"), "left_semi")


def _is_under_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark will broadcast ``df`` automatically. A database table has no size estimate."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
