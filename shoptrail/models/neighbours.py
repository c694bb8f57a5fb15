"""Item similarity from embeddings learned on user-item interactions alone.

Each user starts with a random vector. Embeddings are then propagated from users to items and back for
a few steps (iterated random projection; Chen et al., CIKM 2019). Items with the same users, or with
users of similar preferences, end up with similar embeddings. Training uses every user-item pair, is
linear in the number of pairs, and does not use item codes as features.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.history import is_log_type
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.schemas import ITEM_EVENT_TYPES, ITEM_KEY, USER_ITEM_KEY, USER_KEY
from shoptrail.sources.workspace import materialize

DIMENSIONS = 32
PROPAGATION_STEPS = 3

# Embeddings are integer vectors scaled to this norm, so sums do not depend on row order.
_VECTOR_NORM = 1_000_000
_DECIMALS = 4
# The dot product that corresponds to one unit in the last decimal place of the similarity.
_ROUNDING_UNIT = _VECTOR_NORM**2 // 10**_DECIMALS
# Approximate number of items on each side of a tile, which bounds memory per task.
_TILE_ITEMS = 50_000
# Query and candidate batch sizes for matrix multiplication, chosen so the results fit in the CPU cache.
_SEEKERS, _CANDIDATES = 2_048, 128
# The float32 error in the dot product of two embeddings is less than a fifth of this.
_FLOAT32_TOLERANCE = _ROUNDING_UNIT / 10

# Pickle the tile search code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_similar_items(
    activity: DataFrame, count: int = 5, min_users: int = 3
) -> DataFrame:
    """Return each item's ``count`` nearest neighbours in its shop, using only items with at least ``min_users`` users.

    ``similarity`` is the cosine similarity of the embeddings; ties go to the smaller item code. The search
    is exact, so compute is quadratic in a shop's item count. Pairs are partitioned into tiles of bounded
    size, and each tile emits only its top matches per item.
    """
    items = item_directions(activity).filter(F.col("links") >= min_users)
    # Identical embeddings always tie, so keep only the smallest codes, plus one in case the query item is among them.
    candidates = top_n_per_group(
        items, ["shopping_id", "direction"], ["item_code"], count + 1
    )
    output_template = items.select(
        *ITEM_KEY,
        F.col("item_code").alias("other_code"),
        F.lit(0.0).alias("similarity"),
    )
    tile_matches = (
        _replicate_to_tiles(items, candidates)
        .groupBy("shopping_id", "seeker_block", "candidate_block")
        .applyInArrow(
            lambda tile: _top_k_in_tile(tile, count + 1), output_template.schema
        )
        .filter(F.col("item_code") != F.col("other_code"))
    )
    top_matches = top_n_per_group(
        tile_matches, ITEM_KEY, [F.desc("similarity"), "other_code"], count
    )
    return top_matches.select(*ITEM_KEY, "place", "other_code", "similarity")


def item_directions(activity: DataFrame) -> DataFrame:
    """Return each item's learned embedding (``direction``) and distinct user count (``links``)."""
    interactions = (
        activity.filter(is_log_type(*ITEM_EVENT_TYPES) & all_not_null(*USER_ITEM_KEY))
        .select(*USER_ITEM_KEY)
        .distinct()
    )
    interactions = materialize(interactions, "pairs")
    random_vector = _build_array_expr(
        lambda dim: f"xxhash64({dim}, user_id) % {_VECTOR_NORM}"
    )
    users = (
        interactions.groupBy(*USER_KEY)
        .agg(F.count("*").alias("links"))
        .withColumn("direction", random_vector)
    )
    items = _propagate_embeddings(users, USER_KEY, interactions, ITEM_KEY)
    for _ in range(PROPAGATION_STEPS - 1):
        items = _propagate_embeddings(
            _propagate_embeddings(items, ITEM_KEY, interactions, USER_KEY),
            USER_KEY,
            interactions,
            ITEM_KEY,
        )
    return items


def _propagate_embeddings(
    sources: DataFrame,
    source_key: Sequence[str],
    interactions: DataFrame,
    target_key: Sequence[str],
) -> DataFrame:
    """Return each target's normalized mean source embedding, down-weighting uninformative high-degree sources (bots, best sellers)."""
    weighted_sums = _build_array_expr(
        lambda dim: f"sum(bigint(direction[{dim}] / sqrt(links)))"
    )
    norm = F.expr(
        f"greatest(sqrt({_build_sum_sql(lambda dim: f'pow(sums[{dim}], 2)')}), 1)"
    )
    embedding = _build_array_expr(
        lambda dim: f"bigint(sums[{dim}] / norm * {_VECTOR_NORM})"
    )
    targets = (
        lookup_join(interactions, sources, source_key)
        .groupBy(*target_key)
        .agg(weighted_sums.alias("sums"), F.count("*").alias("givers"))
        .withColumn("norm", norm)
        .select(
            *target_key, F.col("givers").alias("links"), embedding.alias("direction")
        )
    )
    return materialize(targets, "directions")


def _replicate_to_tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate items so that each query-candidate pair within a shop appears in exactly one tile."""
    block_counts = queries.groupBy("shopping_id").agg(
        F.ceil(F.count("*") / _TILE_ITEMS).alias("blocks")
    )
    block_counts = materialize(block_counts, "blocks")

    def replicate(items: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(items, block_counts, ["shopping_id"]).select(
            *ITEM_KEY,
            F.col("direction").cast("array<int>"),
            F.lit(side == "seeker").alias("is_seeker"),
            F.pmod(F.xxhash64("item_code"), "blocks").alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    return replicate(queries, "seeker", "candidate").unionByName(
        replicate(candidates, "candidate", "seeker")
    )


def _top_k_in_tile(tile: pa.Table, count: int) -> pa.Table:
    """Return the ``count`` most similar candidates for each query item (``is_seeker``) within a tile."""
    queries = tile.filter(tile["is_seeker"])
    candidates = tile.filter(pc.invert(tile["is_seeker"])).sort_by("item_code")
    # float64 represents these dot products exactly, regardless of summation order.
    query_vectors, candidate_vectors = (
        pc.list_flatten(table["direction"])
        .to_numpy()
        .reshape(-1, DIMENSIONS)
        .astype(float)
        for table in (queries, candidates)
    )
    ranks = np.empty((len(query_vectors), min(count, len(candidate_vectors))), np.int64)
    for start in range(0, len(query_vectors), _SEEKERS):
        ranks[start : start + _SEEKERS] = _top_k_ranks(
            query_vectors[start : start + _SEEKERS], candidate_vectors, ranks.shape[1]
        )
    negated_scores, candidate_indices = np.divmod(ranks.ravel(), len(candidate_vectors))
    pairs = queries.select(ITEM_KEY).take(
        np.arange(len(query_vectors)).repeat(ranks.shape[1])
    )
    pairs = pairs.append_column(
        "other_code", candidates["item_code"].take(candidate_indices)
    )
    return pairs.append_column("similarity", pa.array(-negated_scores / 10**_DECIMALS))


def _top_k_ranks(queries: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` smallest ranks per query, encoded as ``candidate index - rounded score * len(candidates)``.

    All dot products are computed in float32 first. Only pairs that could enter a query's current top k are rescored exactly.
    """
    top_ranks = np.full((len(queries), count), np.inf)
    thresholds = np.full(len(queries), -np.inf, np.float32)
    queries_f32 = queries.T.astype(np.float32, order="C")
    candidates_f32 = candidates.astype(np.float32)
    end = 0
    while end < len(candidates):
        # Start with small batches, because many pairs pass the filter while the thresholds are low.
        start = end
        end = end + min(max(end, count), _CANDIDATES)
        approx_scores = candidates_f32[start:end] @ queries_f32
        active_queries = np.flatnonzero(approx_scores.max(axis=0) >= thresholds)
        rows, offsets = np.nonzero(
            approx_scores.T[active_queries] >= thresholds[active_queries, None]
        )
        exact_scores = np.einsum(
            "ij,ij->i", queries[active_queries[rows]], candidates[start + offsets]
        )
        rounded_scores = np.trunc(
            (exact_scores + np.copysign(_ROUNDING_UNIT / 2, exact_scores))
            / _ROUNDING_UNIT
        )
        cols = np.arange(len(rows)) - np.searchsorted(rows, rows)
        batch_ranks = np.full((len(active_queries), cols.max(initial=0) + 1), np.inf)
        batch_ranks[rows, cols] = start + offsets - rounded_scores * len(candidates)
        top_ranks[active_queries] = np.sort(
            np.hstack([top_ranks[active_queries], batch_ranks])
        )[:, :count]
        thresholds[active_queries] = (
            0.5 - np.floor(top_ranks[active_queries, -1] / len(candidates))
        ) * _ROUNDING_UNIT - _FLOAT32_TOLERANCE
    return top_ranks


def _build_array_expr(term_sql: Callable[[int], str]) -> Column:
    return F.expr(f"array({', '.join(map(term_sql, range(DIMENSIONS)))})")


def _build_sum_sql(term_sql: Callable[[int], str]) -> str:
    """Build an unrolled SQL sum over all dimensions; a higher-order function would prevent code generation."""
    return " + ".join(map(term_sql, range(DIMENSIONS)))
