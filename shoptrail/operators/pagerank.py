"""Weighted PageRank on many independent graphs at once.

Standard power iteration needs each graph's total dangling-node score, which costs an aggregation
and a join on the graph ID in every iteration. However, teleportation and dangling-node score are both
distributed uniformly, so the score after ``T`` iterations is a weighted sum of ``T + 1`` *walks*:

    walk[0] = 1 on every node
    walk[k] = damping * (walk[k - 1] propagated along the edges)
    score   = sum of restart[T - k] * walk[k]

``restart[t]`` is the uniform score that every node receives in iteration ``t``. Because scores sum to 1,
it can be derived from the walk totals. The result matches the standard algorithm, with one join per iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import SUMMARY_SALT_BUCKETS, lookup_join, skew_join
from shoptrail.sources.workspace import materialize

# Materialize the walks at this interval to bound both the plan size and recomputation after an executor loss.
_STEPS_PER_TABLE = 7


def pagerank(
    edges: DataFrame, graph_col: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(<graph_col>, node, score)`` after exactly ``iterations`` iterations from uniform initial scores.

    ``edges`` has the graph ID column named by ``graph_col``, plus ``source``, ``target`` and a positive
    ``weight``. The scores of each graph sum to 1.
    """
    edges = materialize(edges, "edges")
    nodes = _index_nodes(edges, graph_col)
    walks = nodes.join(
        _compute_walks(
            _build_transitions(edges, nodes, graph_col, damping), iterations
        ),
        "id",
    )
    totals = F.array(*(F.expr(f"sum(walk_{step})") for step in range(iterations + 1)))
    weights = walks.groupBy(graph_col).agg(totals.alias("totals"))
    weights = weights.select(
        graph_col, _compute_walk_weights(F.col("totals")).alias("weights")
    )
    score = F.expr(
        " + ".join(f"walk_{step} * weights[{step}]" for step in range(iterations + 1))
    )
    return skew_join(walks, weights, [graph_col], ways=SUMMARY_SALT_BUCKETS).select(
        graph_col, "node", score.alias("score")
    )


def _index_nodes(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return the nodes with their weighted out-degree (``outflow``) and a numeric ``id``.

    Iterating on numeric IDs is far cheaper than iterating on strings.
    """
    endpoints = F.stack(F.lit(2), "source", "weight", "target", F.lit(None)).alias(
        "node", "weight"
    )
    nodes = (
        edges.select(graph_col, endpoints)
        .groupBy(graph_col, "node")
        .agg(F.sum("weight").alias("outflow"))
    )
    return materialize(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, graph_col: str, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) from ``id`` to ``target_id``.

    Each node also gets a zero-weight self-loop, flagged by ``keeps``, that preserves its earlier walks.
    """
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select(graph_col, "node", "id").toDF(
        graph_col, "target", "target_id"
    )
    indexed_edges = lookup_join(
        lookup_join(edges, sources, [graph_col, "source"]),
        targets,
        [graph_col, "target"],
    )
    probability = damping * F.col("weight") / F.col("outflow")
    transitions = indexed_edges.select(
        "id", "target_id", probability.alias("share"), F.lit(False).alias("keeps")
    )
    return materialize(
        transitions.union(nodes.select("id", "id", F.lit(0.0), F.lit(True))), "links"
    )


def _compute_walks(transitions: DataFrame, num_steps: int) -> DataFrame:
    """Return one row per ``id``, with the columns ``walk_0`` to ``walk_<num_steps>``."""
    walks = transitions.filter("keeps").select("id", F.lit(1.0).alias("walk_0"))
    checkpoints = []
    for step in range(1, num_steps + 1):
        previous_walks = (
            F.expr(f"max({col_name}) FILTER (WHERE keeps) AS {col_name}")
            for col_name in walks.columns[1:]
        )
        next_walk = F.expr(f"sum(walk_{step - 1} * share) AS walk_{step}")
        walks = (
            skew_join(transitions, walks, ["id"])
            .groupBy(F.expr("target_id AS id"))
            .agg(*previous_walks, next_walk)
        )
        if step % _STEPS_PER_TABLE == 0 or step == num_steps:
            walks = materialize(walks, "walks")
            if step < num_steps:
                checkpoints.append(walks.drop(f"walk_{step}"))
                walks = walks.select("id", f"walk_{step}")
    return reduce(lambda acc, df: acc.join(df, "id"), checkpoints, walks)


def _compute_walk_weights(totals: Column) -> Column:
    """Derive the restart scores from the walk ``totals``, latest first, so element ``k`` is the weight of walk ``k``."""

    def prepend_next_restart(restarts: Column, _: Column) -> Column:
        propagated = F.transform(restarts, lambda restart, i: restart * totals[i + 1])
        remainder = 1 - F.aggregate(propagated, F.lit(0.0), lambda acc, x: acc + x)
        return F.concat(F.array(remainder / totals[0]), restarts)

    return F.aggregate(totals, F.array().cast("array<double>"), prepend_next_restart)
