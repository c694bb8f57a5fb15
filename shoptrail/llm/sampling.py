"""Size-limited, class-balanced sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.corpus import to_utf8_bytes
from shoptrail.llm.working_tables import materialize
from shoptrail.sources.tables import table_from_rows


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts and their labels in pseudo-random order, plus each label's row count before sampling."""

    texts: list[bytes]
    labels: list[Hashable]
    class_sizes: dict[Hashable, int]


def collect_balanced_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect a class-balanced sample of at most ``max_rows`` texts and ``max_bytes`` bytes to the driver.

    ``labels`` has columns ``(doc_id, label)``. ``documents`` has ``(doc_id, text)``, plus ``label`` if it is
    the source of the labels. Ids are sampled first, by hash, so only sampled texts are shuffled and the
    result is deterministic. Texts larger than one eighth of ``max_bytes`` are excluded.
    """
    spark = documents.sparkSession
    labels = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    label_counts = labels.groupBy("label").count()
    class_sizes = dict(
        label_counts.orderBy(F.desc("count"), "label").limit(max_rows).collect()
    )
    # The sort key is uniform between 0 and the class size, so every class has about t rows with a key below t.
    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("count")
    sampled_ids = (
        labels.join(
            F.broadcast(
                table_from_rows(spark, class_sizes.items(), label_counts.schema)
            ),
            "label",
        )
        .select("doc_id", "label", sort_key.alias("turn"))
        .filter(F.col("turn") <= 2 * _per_class_quota(class_sizes.values(), max_rows))
        .distinct()
        .orderBy("turn", "label", "doc_id")
        .limit(max_rows)
    )
    examples = materialize(
        documents.join(
            F.broadcast(sampled_ids),
            [name for name in ("doc_id", "label") if name in documents.columns],
        )
        .select(
            "turn",
            F.xxhash64(to_utf8_bytes(), "label").alias("hash"),
            "label",
            to_utf8_bytes().alias("text"),
        )
        .filter(F.length("text") <= max_bytes // 8)
        .distinct(),
        "sample",
    )
    within_budget, total_bytes = F.lit(False), 0
    sizes = (
        examples.select("turn", "hash", F.length("text"))
        .orderBy("turn", "hash")
        .limit(max_rows)
        .collect()
    )
    selected_keys = [
        (key, hash_)
        for key, hash_, size in sizes
        if (total_bytes := total_bytes + size) <= max_bytes
    ]
    if selected_keys:
        last_key, last_hash = selected_keys[-1]
        within_budget = (F.col("turn") < last_key) | (
            (F.col("turn") == last_key) & (F.col("hash") <= last_hash)
        )
    rows = sorted(examples.filter(within_budget).collect(), key=lambda row: row["hash"])
    return LabelledSample(
        [bytes(row["text"]) for row in rows],
        [row["label"] for row in rows],
        class_sizes,
    )


def _per_class_quota(class_sizes: Iterable[int], row_budget: int) -> float:
    """Return the per-class row limit that splits ``row_budget`` evenly, with smaller classes included in full."""
    remaining_sizes = sorted(class_sizes, reverse=True)
    while (
        len(remaining_sizes) > 1
        and remaining_sizes[-1] * len(remaining_sizes) <= row_budget
    ):
        row_budget -= remaining_sizes.pop()
    return row_budget / max(len(remaining_sizes), 1)
