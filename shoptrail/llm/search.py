"""Exact top-k inner product search with term-at-a-time scoring.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task builds
an inverted index for one shard. For each query in its block, it accumulates the weighted postings term
by term into a dense score array and selects the top k. A final merge keeps the global top k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.working_tables import materialize
from shoptrail.operators.ranking import top_n_per_group

# Target average size of a shard or query block, counted as rows plus non-zero weights.
BLOCK_ENTRIES = 1 << 20

# Terms in more than this fraction of a shard's rows are stored as dense columns, which are faster to accumulate.
_DENSITY_THRESHOLD = 0.25
_INT64_INFO = np.iinfo(np.int64)
_HIT_COLUMNS = ("query_row", "query_id", "id", "score")


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Convert dense vectors to sparse rows ``(id, terms, weights)``, quantizing ``x`` to ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite. Vectors may
    differ in length; missing components are treated as zero. Weights saturate at the int64 limits.
    """
    vector = F.col("vector")
    is_valid = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    entries = F.transform(
        vector,
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    return (
        vectors.select(
            F.col(id_column).alias("id"),
            F.col(vector_column).cast("array<double>").alias("vector"),
        )
        .filter(F.col("id").isNotNull() & is_valid)
        .select(
            "id", F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries")
        )
        .select(
            "id",
            F.col("entries.term").alias("terms"),
            F.col("entries.weight").alias("weights"),
        )
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` corpus rows by inner product for each query, as ``(query_id, rank, id, score)``.

    Both inputs must be sparse rows without nulls, as produced by ``quantize``: an integer ``id``, distinct
    integer ``terms`` and their integer ``weights``. Other columns are ignored. Ties go to the smaller id,
    and all candidates are returned if there are fewer than ``k``. With ``exclude_self``, rows with the
    query's id are excluded. Duplicate rows are treated as separate queries or candidates. Scores saturate
    at the int64 limits. The result is empty if either input is empty.
    """
    queries, num_blocks = _with_row_ids(queries, block_entries)
    corpus, num_shards = _with_row_ids(corpus, block_entries)
    num_shards = max(
        num_shards,
        math.ceil(corpus.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )
    query_tiles = queries.withColumns(
        {"block": _assign_block(num_blocks), "shard": _explode_blocks(num_shards)}
    )
    corpus_tiles = corpus.withColumns(
        {"block": _explode_blocks(num_blocks), "shard": _assign_block(num_shards)}
    )
    hits = (
        query_tiles.groupBy("block", "shard")
        .cogroup(corpus_tiles.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, exclude_self),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
    )
    top_hits = top_n_per_group(hits, ["query_row"], [F.desc("score"), "id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "id", "score")


def _with_row_ids(df: DataFrame, block_entries: int) -> tuple[DataFrame, int]:
    """Materialize ``df`` with unique row ids and return it with the number of blocks it needs.

    The row ids also spread duplicate rows across blocks.
    """
    typed_df = df.select(
        F.col("id").cast("long"),
        F.col("terms").cast("array<long>"),
        F.col("weights").cast("array<long>"),
    )
    indexed_df = materialize(
        typed_df.withColumn("row", F.monotonically_increasing_id()), "vectors"
    )
    num_entries = indexed_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return indexed_df, math.ceil(num_entries / block_entries)


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    postings, max_abs_weight = _build_inverted_index(shard)
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    for batch in block.to_batches(max_chunksize=256):
        for query in batch.to_pylist():
            may_overflow = (
                max_abs_weight * sum(map(abs, query["weights"])) > _INT64_INFO.max
            )
            scores = _accumulate_scores(
                query,
                postings,
                np.zeros(len(ids), object if may_overflow else np.int64),
            )
            candidates = (
                np.flatnonzero(ids != query["id"])
                if exclude_self
                else np.arange(len(ids))
            )
            top_k = candidates[_top_k_indices(scores[candidates], k)]
            hits.append(
                np.stack(
                    np.broadcast_arrays(
                        query["row"], query["id"], ids[top_k], scores[top_k]
                    )
                )
            )
    return pa.table(list(np.concatenate(hits, axis=1)), names=_HIT_COLUMNS)


def _build_inverted_index(shard: pa.Table) -> tuple[dict[int, tuple], int]:
    """Return the postings (row indices and weights) for each term, and the maximum absolute weight."""
    terms, weights = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("terms", "weights")
    )
    row_indices = np.repeat(
        np.arange(len(shard)), pc.list_value_length(shard["terms"]).to_numpy()
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entries in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        if len(entries) > _DENSITY_THRESHOLD * len(shard):
            dense_column = np.zeros(len(shard), np.int64)
            dense_column[row_indices[entries]] = weights[entries]
            postings[term] = slice(None), dense_column
        else:
            postings[term] = row_indices[entries], weights[entries]
    return postings, max(int(weights.max(initial=0)), -int(weights.min(initial=0)))


def _accumulate_scores(
    query: dict, postings: dict[int, tuple], scores: np.ndarray
) -> np.ndarray:
    for term, query_weight in zip(query["terms"], query["weights"]):
        if term in postings:
            row_indices, weights = postings[term]
            scores[row_indices] += query_weight * weights.astype(
                scores.dtype, copy=False
            )
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting. Ties go to the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
