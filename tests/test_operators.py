"""Tests for the reusable operators: correctness against brute force, and behaviour under data skew."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY
from shoptrail.operators import timeline
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import (
    broadcast_if_small,
    lookup_join,
    lookup_join_with_duplicates,
    skew_join,
    prefilter_by_keys,
)
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.ranking import rank_within_groups, top_n_per_group
from shoptrail.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, frame, get_physical_plan, session_settings

# Simulate a cluster on small data: disable automatic broadcast joins and shrink partitions to a few kilobytes.
SMALL_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 997)
    return spark.range(0, 60_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("ways", [None, 1, 5])
def test_skew_join_matches_plain_join(spark, how, ways):
    df = frame(
        spark,
        "key string, id int",
        [(key, n) for n, key in enumerate(["a", "a", "b", "", None] * 4)],
    )
    lookup_df = frame(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("", 3), (None, 4), ("z", 5)],
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how, ways), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skew_join_with_aggregate_splits_hot_key(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    counts_df = df.groupBy("key").count()
    with session_settings(spark, SMALL_SCALE_CONF):
        assert largest_task_share(df.join(counts_df, "key", "left")) >= 0.5
        assert largest_task_share(skew_join(df, counts_df, ["key"], "left")) < 0.1


def test_salting_splits_hot_key_without_aqe(spark):
    df = make_skewed_df(spark, 0)
    with session_settings(
        spark, {**SMALL_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            largest_task_share(
                skew_join(df, df.groupBy("key").count(), ["key"], ways=64)
            )
            < 0.1
        )


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = make_skewed_df(spark, 0).drop("id")
    with session_settings(
        spark, {**SMALL_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = lookup_join_with_duplicates(
            duplicates_df, spark.range(10).toDF("key"), ["key"], "left"
        )
        assert joined_df.columns == ["key"]
        assert largest_task_share(joined_df) < 0.2


def test_lookup_join_never_broadcasts_exploded_events(spark):
    events_df = spark.range(10).withColumn(
        "key", F.explode(F.sequence(F.lit(0), F.lit(100_000)))
    )
    for size in (1_000, 100_000_000):
        assert "BuildLeft" not in get_physical_plan(
            lookup_join(events_df, spark.range(size).toDF("key"), ["key"])
        )


def test_prefilter_keeps_all_rows_when_keys_cannot_be_broadcast(spark):
    df = frame(spark, "key string", [("a",), ("b",), (None,)])
    keys_df = frame(spark, "key string", [("a",), (None,)])
    assert_same_rows(prefilter_by_keys(df, keys_df, ["key"]), keys_df)
    with session_settings(spark, SMALL_SCALE_CONF):
        assert_same_rows(prefilter_by_keys(df, keys_df, ["key"]), df)


def test_broadcast_if_small_respects_max_rows(spark):
    with session_settings(spark, SMALL_SCALE_CONF):
        for size, is_broadcast in ((5, True), (6, False)):
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(size), max_rows=5), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == size


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    assert "3, Partial" in get_physical_plan(
        top_n_per_group(make_skewed_df(spark, 0), ["key"], ["id"], 3)
    )


def test_rank_within_groups_matches_row_number_and_splits_hot_key(spark):
    df = make_skewed_df(spark, 0)
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    with session_settings(spark, SMALL_SCALE_CONF):
        ranked_df = rank_within_groups(df, ["key"], [F.desc("id")])
        assert largest_task_share(ranked_df) < 0.2
        assert_same_rows(ranked_df, expected)


@pytest.fixture(scope="module")
def moments(spark):
    rng = Random(5)
    events = {
        (rng.choice("ab"), rng.randrange(-3, 9) * DAY + rng.randrange(-900, 900))
        for _ in range(400)
    }
    rows = [(*event, rng.random() < 0.03) for event in sorted(events)]
    return frame(spark, "key string, second long, marked boolean", rows)


def test_next_event_matches_lead_over_per_key_window(moments):
    expected = F.lead("second").over(Window.partitionBy("key").orderBy("second"))
    result = timeline.with_next_event(moments, ["key"]).select(
        "key", "second", "next.second"
    )
    assert_same_rows(result, moments.select("key", "second", expected))


def test_next_marked_time_matches_per_key_window(moments):
    marked_time = F.when(F.col("marked"), F.col("second"))
    expected = moments.select(
        "*",
        F.min(marked_time).over(Window.partitionBy("key").orderBy(F.desc("second"))),
    )
    assert_same_rows(
        timeline.with_next_marked_time(moments, ["key"], F.col("marked")), expected
    )


def test_overlapping_slices_match_per_key_window(moments):
    def with_rolling_count(df, *keys):
        window = Window.partitionBy(*keys).orderBy("second").rangeBetween(-200, 0)
        return df.withColumn("recent", F.count("*").over(window))

    sliced_df = with_rolling_count(
        timeline.assign_overlapping_slices(moments, reach=200, length=200),
        "key",
        "slice",
    )
    assert_same_rows(
        sliced_df.filter("is_own").drop("slice", "is_own"),
        with_rolling_count(moments, "key"),
    )
    with pytest.raises(ValueError, match="at least as long"):
        timeline.assign_overlapping_slices(moments, reach=201, length=200)


def test_nested_intervals_belong_to_the_same_session(spark):
    rows = [("k", 0, 100), ("k", 5, 6), ("k", 50, 51), ("k", 110, 110), ("k", 121, 121)]
    intervals_df = frame(spark, "key string, first_second long, last_second long", rows)
    sessions_df = timeline.assign_session_numbers(intervals_df, ["key"], gap=10)
    assert_same_rows(
        sessions_df.select("first_second", "session_no"),
        [(0, 1), (5, 1), (50, 1), (110, 1), (121, 2)],
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = Random(1).sample(range(300), 300)
    star = list(range(1000, 1200))
    ring = list(range(2000, 2020))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*ring, ring[0]]),
        (9999, 9999),
    ]
    components_df = connected_components(frame(spark, "a int, b int", edges * 2))
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [sorted(chain), star, ring]


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank_matches_power_iteration(spark, iterations):
    graphs = {
        "cyclic": [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 2), (4, 0, 1)],
        "path": [(0, 1, 1), (1, 2, 1)],
    }
    expected = []
    for name, edges in graphs.items():
        num_nodes = 1 + max(max(source, target) for source, target, _ in edges)
        weights = np.zeros((num_nodes, num_nodes))
        for source, target, weight in edges:
            weights[source, target] = weight
        weights[weights.sum(axis=1) == 0] = 1
        scores = np.full(num_nodes, 1 / num_nodes)
        for _ in range(iterations):
            scores = 0.15 / num_nodes + 0.85 * scores @ (
                weights / weights.sum(axis=1, keepdims=True)
            )
        expected += [(name, node, float(score)) for node, score in enumerate(scores)]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = frame(spark, "graph string, source int, target int, weight int", rows)
    assert_same_rows(pagerank(edges_df, "graph", iterations), expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = Random(2)

    def make_word_sets():
        return [
            {"w0"} | {f"w{n}" for n in range(rng.randint(1, 30)) if rng.random() < 0.9}
            for _ in range(150)
        ]

    left, right = make_word_sets(), make_word_sets()
    expected = [
        (i, j, len(a & b) / len(a | b))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    dfs = (
        frame(spark, "set_id int, words array<string>", enumerate(map(sorted, sets)))
        for sets in (left, right)
    )
    assert_same_rows(find_similar_sets(*dfs, threshold), expected)
