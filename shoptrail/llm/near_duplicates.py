"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are never capped or expanded into all of their pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is verified against the pivot of each of its buckets. The pivot is the member with the most
   collisions across all its buckets, so it is likely the original. This resolves every bucket whose
   other members end up in one group.
3. In unresolved buckets, each node keeps only the shingles that also occur in another group. Most nodes,
   such as those that only share boilerplate, then have too few left to reach the threshold.
4. The remaining shingle count bounds the size of a possible match. Nodes with no small enough candidate
   are pruned.
5. The rest are compared in tiles of bounded size, which return only edges that merge two groups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import broadcast_model, map_rows
from shoptrail.llm.components import link_components
from shoptrail.llm.corpus import (
    KEY,
    document_key,
    pack_documents,
    unpack_documents,
    to_utf8_bytes,
)
from shoptrail.llm.minhash import CirculantMinHash, hash_shingles
from shoptrail.llm.working_tables import with_join_hint, materialize, stored_alone


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for candidate generation.

    With the defaults, LSH misses a pair exactly at the threshold about once in a million, and a pair
    at 0.8 about once in a billion. A lower ``min_percent`` needs more ``bands`` or fewer ``rows``.
    """

    words_per_shingle: int = 5
    min_percent: int = 75
    bands: int = 52
    rows: int = 5
    block_shingles: int = 100_000

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the set of hashed word shingles for a text."""
        return hash_shingles(text, self.words_per_shingle)

    def is_reached(
        self, common: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
        return 100 * common >= self.min_percent * (total_size - common)

    def links(self, first: bytes, second: bytes) -> bool:
        """Return whether two texts are near duplicates by exact Jaccard similarity."""
        a, b = self.shingles(first), self.shingles(second)
        return self.is_reached(
            len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
        )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``documents``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is
    the row's own id. Null, empty and blank texts have no shingles and match nothing. Texts are never
    truncated. Rows that share an id are compared by their own texts, and identical rows count as
    duplicates. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    doc_id = F.col(f"{KEY}.doc_id")
    representative_id = F.col("first.doc_id")
    return _assign_group_representatives(documents, similarity).select(
        doc_id,
        "n_shingles",
        representative_id.alias("component_id"),
        doc_id.eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by smallest text hash.

    Rows are returned unchanged. Rows without words belong to no group and are always kept.
    """
    duplicate_keys = stored_alone(
        documents.sparkSession,
        lambda: _find_duplicate_keys(documents, similarity),
        "surplus",
    )
    packed = pack_documents(documents)
    deduplicated = packed.join(
        with_join_hint(duplicate_keys.select(KEY)), KEY, "left_anti"
    )
    keep_one_keys = duplicate_keys.filter("stays").select(KEY)
    if not keep_one_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            packed.join(with_join_hint(keep_one_keys), KEY, "left_semi").dropDuplicates(
                [KEY]
            )
        )
    return unpack_documents(deduplicated)


def _find_duplicate_keys(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(key, stays)`` for keys with rows to drop: all but one if ``stays`` is true, otherwise all."""
    return (
        _assign_group_representatives(documents, similarity)
        .filter(F.col("n_shingles") > 0)
        .groupBy(KEY, (F.col(KEY) == F.col("first")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )


def _assign_group_representatives(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(key, n_shingles, first)`` per row, where ``first`` is the key of its group's representative."""
    texts = documents.select(document_key().alias(KEY), to_utf8_bytes().alias("text"))
    signatures = materialize(_compute_signatures(texts, similarity), "signatures")
    representatives = stored_alone(
        documents.sparkSession,
        lambda: _find_shingle_set_representatives(signatures, texts, similarity),
        "firsts",
    )
    return signatures.join(with_join_hint(representatives), "digest", "left").select(
        KEY, "n_shingles", F.coalesce("first", KEY).alias("first")
    )


def _find_shingle_set_representatives(
    signatures: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(digest, first)`` for each shingle set whose group has more than one row."""
    nodes = materialize(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(
                F.struct(F.col(f"{KEY}.doc_id").isNull().alias("lacks_id"), KEY)
            ).alias("leader"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    components = _cluster_nodes(nodes, texts, similarity)
    grouped_nodes = materialize(
        nodes.join(with_join_hint(components), "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("digest", "leader", F.coalesce("component", "node").alias("component")),
        "grouped",
    )
    representatives = materialize(
        grouped_nodes.groupBy("component").agg(F.min("leader")[KEY].alias("first")),
        "leaders",
    )
    return grouped_nodes.join(with_join_hint(representatives), "component").select(
        "digest", "first"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    minhash = broadcast_model(
        texts.sparkSession, CirculantMinHash(similarity.bands, similarity.rows)
    )

    def compute_signature(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            minhash.value.buckets(shingles),
        )

    signature = map_rows(
        compute_signature, "n_shingles long, digest binary, buckets array<long>", "text"
    )
    return texts.select(KEY, signature.alias("sketch")).select(KEY, "sketch.*")


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for nodes with at least one near duplicate."""
    candidates = _find_candidate_nodes(nodes)
    members = _with_pivots(candidates)
    candidate_keys = nodes.select("node", f"leader.{KEY}").join(
        with_join_hint(candidates.select("node")), "node", "left_semi"
    )
    node_texts = (
        texts.join(with_join_hint(materialize(candidate_keys, "wanted")), KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    node_texts = materialize(node_texts, "texts")
    checked_pairs = (
        materialize(members.select("node", "pivot").distinct(), "pairs")
        .join(node_texts.hint("merge"), "node")
        .join(node_texts.toDF("pivot", "pivot_text").hint("merge"), "pivot")
        .select(
            "node", "pivot", map_rows(similarity.links, "boolean", "text", "pivot_text")
        )
        .toDF("a", "b", "is_link")
    )
    components = link_components(
        materialize(checked_pairs, "links").filter("is_link").drop("is_link")
    )
    labelled_members = members.join(with_join_hint(components), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("group")
    )
    extra_edges = _find_edges_in_unresolved_buckets(
        materialize(labelled_members, "labelled"), node_texts, similarity
    )
    if extra_edges is None or extra_edges.isEmpty():
        return components
    return link_components(components.toDF("a", "b").union(extra_edges))


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share an LSH bucket, with their shared ``buckets`` and total bucket size (``company``)."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    return materialize(
        node_buckets.join(with_join_hint(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company")
        ),
        "candidates",
    )


def _with_pivots(candidates: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for every bucket member except the pivot itself."""
    members = candidates.select(F.explode("buckets").alias("bucket"), "node", "company")
    pivots = materialize(
        members.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("pivot")
        ),
        "pivots",
    )
    return (
        members.drop("company")
        .join(with_join_hint(pivots), "bucket")
        .filter(F.col("node") != F.col("pivot"))
    )


def _find_edges_in_unresolved_buckets(
    members: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return edges ``(a, b)`` between groups that share a bucket, or None if no pairs are left to compare."""
    members = _filter_unresolved_buckets(members)
    if members.isEmpty():
        return None
    unresolved_nodes = (
        members.select("node", "group")
        .distinct()
        .join(node_texts.hint("merge"), "node")
    )
    cross_group_shingles = _find_cross_group_shingles(unresolved_nodes, similarity)
    eligible_members = materialize(
        members.join(
            with_join_hint(cross_group_shingles.select("node")), "node", "left_semi"
        ),
        "hopeful",
    )
    members = _filter_unresolved_buckets(eligible_members.drop("core"))
    if members.isEmpty():
        return None
    # Buckets with the same core group overlap heavily, so merge them to avoid repeating comparisons.
    neighbours = (
        members.select("core", "node")
        .distinct()
        .join(cross_group_shingles.hint("merge"), "node")
    )
    neighbours = _apply_size_filter(materialize(neighbours, "neighbours"), similarity)
    return (
        None
        if neighbours.isEmpty()
        else materialize(_compare_in_tiles(neighbours, similarity), "links")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding each bucket's largest group as ``core``."""
    core_groups = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("core"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
        .drop("groups")
    )
    return materialize(
        members.join(with_join_hint(materialize(core_groups, "cores")), "bucket"),
        "open",
    )


def _find_cross_group_shingles(
    unresolved_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``shingles`` each node shares with other groups, dropping nodes with too few to match."""
    shingles = map_rows(similarity.shingles, "array<long>", "text")
    shingle_sets = materialize(
        unresolved_nodes.select("node", "group", shingles.alias("shingles")), "sets"
    )
    exploded = shingle_sets.select(
        "node",
        "group",
        F.size("shingles").alias("n_shingles"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        exploded.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("shared"))
        .filter("shared")
    )
    return materialize(
        exploded.join(
            with_join_hint(materialize(shared_shingles.select("shingle"), "contested")),
            "shingle",
            "left_semi",
        )
        .groupBy("node", "group", "n_shingles")
        .agg(F.collect_list("shingle").alias("shingles"))
        .filter(
            F.size("shingles").cast("long") * 100
            >= F.col("n_shingles").cast("long") * similarity.min_percent
        ),
        "remainders",
    )


def _apply_size_filter(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop ``neighbours`` whose set sizes alone rule out a match with any node that has the same ``core``.

    The intersection of two nodes cannot exceed the cross-group shingles of either, so each node bounds
    the size of the other. Sizes and bounds are scaled by ``min_percent``. Core nodes only need checking
    against non-core nodes, while non-core nodes are checked against all nodes.
    """
    is_non_core = F.col("group") != F.col("core")
    scaled_size = F.col("n_shingles").cast("long") * similarity.min_percent
    max_match_size = (
        F.size("shingles").cast("long") * (100 + similarity.min_percent) - scaled_size
    )
    size_bounds = neighbours.groupBy("core").agg(
        *(
            F.struct(
                F.min(F.when(condition, scaled_size)).alias("cost"),
                F.max(F.when(condition, max_match_size)).alias("budget"),
            ).alias(name)
            for name, condition in (("outsiders", is_non_core), ("anyone", F.lit(True)))
        )
    )
    match_bounds = F.when(is_non_core, F.col("anyone")).otherwise(F.col("outsiders"))
    return materialize(
        neighbours.join(with_join_hint(materialize(size_bounds, "offers")), "core")
        .filter(
            (match_bounds["cost"] <= max_match_size)
            & (scaled_size <= match_bounds["budget"])
        )
        .select(*neighbours.columns),
        "partners",
    )


def _compare_in_tiles(neighbours: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare each core group's non-core nodes with each other and with the core, skipping core-core pairs.

    Non-core blocks are numbered from -1 downwards, and core blocks from 0 upwards. An empty core still
    has one block, because its tiles are where each non-core block is compared with itself.
    """
    is_non_core = F.col("group") != F.col("core")
    salt = F.xxhash64("node")
    return (
        neighbours.join(
            with_join_hint(_compute_block_counts(neighbours, similarity)), "core"
        )
        .withColumn(
            "block",
            F.when(is_non_core, -1 - F.pmod(salt, "outer")).otherwise(
                F.pmod(salt, "inner")
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    -F.col("outer"),
                    F.when(is_non_core, F.col("inner") - 1).otherwise(-1),
                )
            ),
        )
        .filter(F.col("partner") != F.col("block"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        # There are about as many large tiles as tasks, so hash partitioning would skew by giving some tasks several.
        .repartitionByRange("core", "low", "high")
        .groupBy("core", "low", "high")
        .applyInArrow(lambda tile: _find_tile_edges(tile, similarity), "a long, b long")
    )


def _compute_block_counts(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the number of non-core (``outer``) and core (``inner``) blocks for each core group.

    Each tile holds one shuffle partition's share of all comparisons (Okcan and Riedewald, SIGMOD 2011),
    so a skewed core group is spread over most of the tasks. ``block_shingles`` bounds a tile's memory.
    """
    is_non_core = F.col("group") != F.col("core")
    conditions = {"outer": is_non_core, "inner": ~is_non_core}
    sizes = neighbours.groupBy("core").agg(
        *(
            F.sum(F.when(condition, F.size("shingles")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        *(
            F.count_if(condition).alias(f"{name}_nodes")
            for name, condition in conditions.items()
        ),
    )
    sizes = materialize(sizes, "blocks")
    (total_cost,) = sizes.agg(
        F.sum(F.col("outer") * (F.col("outer") / 2 + F.col("inner")))
    ).first()
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_size = min(
        similarity.block_shingles, math.sqrt(total_cost / num_partitions) + 1
    )
    block_counts = {
        name: F.least(F.ceil(F.col(name) / block_size), f"{name}_nodes")
        for name in conditions
    }
    return sizes.select(
        "core",
        *(
            F.greatest(count, F.lit(1)).alias(name)
            for name, count in block_counts.items()
        ),
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest, with groups as vertices, of the matches involving the tile's lower block."""
    unique_shingles, shingle_ids = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = np.cumsum([0, *pc.list_value_length(tile["shingles"]).to_numpy()])
    sizes = tile["n_shingles"].to_numpy().astype(np.int64)
    groups = tile["group"].to_numpy().copy()
    edges: list[tuple[int, int]] = []
    for row in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
        shingle_mask = np.zeros(len(unique_shingles), bool)
        shingle_mask[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask[shingle_ids], offsets[:-1], dtype=np.int64
        )
        matched_groups = np.unique(
            groups[
                similarity.is_reached(intersection_sizes, sizes + sizes[row])
                & (groups != groups[row])
            ]
        )
        edges += [(groups[row], other) for other in matched_groups]
        groups[np.isin(groups, matched_groups)] = groups[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
