"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node selects the first node of its neighbourhood, in a pseudo-random order, as its representative,
and the graph is contracted onto the representatives. The graph shrinks geometrically even along long
chains, and fully contracted components drop out, so the total work is linear in the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import (
    materialize,
    create_temp_folder,
    write_and_reload,
    working_scope,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node by an edge ``(a, b)``.

    A component's ID is one of its nodes. Only the result is kept in storage; intermediate graphs are cleaned up.
    """
    output_dir = create_temp_folder(edges.sparkSession, "components")
    with working_scope(edges.sparkSession):
        return write_and_reload(_compute_components(edges), output_dir)


def _compute_components(edges: DataFrame) -> DataFrame:
    mappings: list[DataFrame] = []
    graph = _materialize_graph(edges)
    while not graph.isEmpty():
        # Each seed is used twice: the first round forms stars around hub nodes, and the second collapses them.
        mappings.append(_select_representatives(graph, order_seed=len(mappings) // 2))
        graph = _materialize_graph(
            _remap_nodes(_remap_nodes(graph, "a", mappings[-1]), "b", mappings[-1])
        )
    components = mappings.pop() if mappings else graph.toDF("node", "component")
    while len(mappings) > 1:
        components = materialize(
            _remap_nodes(mappings.pop(), "component", components), "components"
        )
    return (
        _remap_nodes(mappings[0], "component", components) if mappings else components
    )


def _materialize_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "graph"
    )


def _select_representatives(graph: DataFrame, order_seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(order_seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        graph.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its value in ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_mapped"), [column], "left")
    return joined.withColumn(column, F.coalesce("_mapped", column)).select(*df.columns)
