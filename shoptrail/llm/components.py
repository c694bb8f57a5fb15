"""Connected components for graphs made mostly of small stars, such as near-duplicate graphs.

Each task first computes the components of its own edges, similar to a partial aggregation. Only the
bridge edges between those local components are passed to the iterative algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.working_tables import with_join_hint, materialize
from shoptrail.operators.components import connected_components

EDGES_PER_BLOCK = 500_000


def link_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, component)`` for each node of the materialized ``edges`` ``(a, b)``.

    Each component is identified by one of its nodes.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= links_per_block:
                yield _local_components(pa.concat_batches(block))
                block = []
        if block:
            yield _local_components(pa.concat_batches(block))

    num_partitions = max(math.ceil(edges.count() / links_per_block), 1)
    stars = materialize(
        edges.coalesce(num_partitions).mapInArrow(
            contract_partition, "node long, centre long"
        ),
        "stars",
    )
    roots = materialize(
        stars.groupBy("node").agg(F.min("centre").alias("component")), "roots"
    )
    bridges = stars.join(with_join_hint(roots), "node").filter(
        F.col("centre") != F.col("component")
    )
    bridges = materialize(
        bridges.select("centre", "component").toDF("a", "b"), "bridges"
    )
    if bridges.isEmpty():
        return roots
    merged = materialize(
        connected_components(bridges).toDF("component", "merged"), "merged"
    )
    remapped = roots.join(with_join_hint(merged), "component", "left")
    return materialize(
        remapped.select("node", F.coalesce("merged", "component").alias("component")),
        "components",
    )


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the smallest node reachable through ``edges``, using tree hooking and pointer jumping."""
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch([nodes, nodes[parents]], names=["node", "centre"])
