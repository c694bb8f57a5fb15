"""Pseudonymizes PII with keyed surrogates that are consistent across a corpus.

A surrogate is derived deterministically from the key, the entity and the attempt number, so tasks need
no shared lookup table. Collisions are detected among the distinct entities of the whole corpus, and only
the few entities that needed a retry are joined back to their documents.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_rows
from shoptrail.llm.corpus import (
    KEY,
    document_key,
    pack_documents,
    unpack_documents,
    to_utf8_bytes,
)
from shoptrail.llm.entities import find_mentions
from shoptrail.llm.surrogates import draw_surrogate, apply_original_format
from shoptrail.llm.working_tables import with_join_hint, materialize, stored_alone

_REWRITE_SCHEMA = (
    "text string, entities array<struct<kind: string, start: int, end: int>>"
)


def replace_pii(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add their ``(kind, start, end)`` spans as ``entities``.

    Covers email addresses, phone, card, bank account and social security numbers, IP addresses and names.
    All mentions of an entity get the same surrogate, each in its original format. Distinct entities get
    distinct surrogates; on a collision, the entity with the smaller value keeps it. No surrogate equals
    a real entity in the corpus, except that listed given names are permuted among themselves.

    Texts without PII, including null and empty ones, are unchanged, and texts are never truncated.
    Every input row is returned once, including duplicates, and ids may be null or non-unique.
    An existing ``entities`` column is overwritten. Working tables that list the corpus's real entities are
    deleted before this function returns; only the entities that needed a retry remain in storage.
    """
    retries = stored_alone(
        documents.sparkSession,
        lambda: _find_collision_retries(documents, key),
        "redraws",
    )
    pseudonymized = (
        pack_documents(documents)
        .join(with_join_hint(retries), KEY, "left")
        .withColumn(
            "new",
            map_rows(
                partial(_pseudonymize_text, key),
                _REWRITE_SCHEMA,
                to_utf8_bytes("document.text"),
                "redraws",
            ),
        )
    )
    return unpack_documents(
        pseudonymized,
        {
            "text": F.coalesce("new.text", "document.text"),
            "entities": F.col("new.entities"),
        },
    )


def _find_collision_retries(documents: DataFrame, key: bytes) -> DataFrame:
    """Return, per affected document, the accepted attempt for each entity whose first surrogate collided."""
    entities = map_rows(
        _extract_entities, "array<struct<kind: string, value: string>>", to_utf8_bytes()
    )
    mentions = materialize(
        documents.select(document_key().alias(KEY), F.inline(entities)), "mentions"
    )
    assignments = _resolve_collisions(mentions.select("kind", "value").distinct(), key)
    retried_entities = materialize(
        assignments.filter(F.col("attempt") > 0).select("kind", "value", "attempt"),
        "redrawn",
    )
    return (
        mentions.join(with_join_hint(retried_entities), ["kind", "value"])
        .groupBy(KEY)
        .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("redraws"))
    )


def _resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Find each entity's first ``attempt`` whose ``surrogate`` is neither a real value nor already assigned.

    Names and given names share one namespace. Listed given names are distinct by construction and are
    always accepted.
    """
    entities = materialize(entities, "entities")
    null_value = F.lit(None).cast("string").alias("value")
    is_first = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy(F.asc_nulls_first("value"), "kind")
        )
        == 1
    )
    reserved = entities.select(F.col("value").alias("surrogate"))
    pending = entities
    accepted_dfs = []
    for attempt in count():
        surrogate = map_rows(
            partial(draw_surrogate, key, attempt=attempt), "string", "kind", "value"
        )
        candidates = materialize(
            pending.select("kind", "value", surrogate.alias("surrogate"))
            .unionByName(
                reserved.select("surrogate", null_value), allowMissingColumns=True
            )
            .withColumns(
                {
                    "attempt": F.lit(attempt),
                    "accepted": is_first | (F.col("kind") == "given_name"),
                }
            )
            .filter(F.col("value").isNotNull()),
            "draws",
        )
        accepted_dfs.append(candidates.filter("accepted"))
        reserved = reserved.union(accepted_dfs[-1].select("surrogate"))
        pending = candidates.filter(~F.col("accepted"))
        if pending.isEmpty():
            return reduce(DataFrame.union, accepted_dfs)


def _extract_entities(text: bytes) -> list[tuple[str, str]]:
    return sorted(
        {
            (mention.kind, mention.value)
            for mention in find_mentions(text.decode(errors="replace"))
        }
    )


def _pseudonymize_text(
    key: bytes, encoded: bytes, redraws: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    """Return the pseudonymized text (None if it has no PII) and the spans of its surrogates."""
    text = encoded.decode(errors="replace")
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"] for retry in redraws or ()
    }
    parts = []
    entities = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, value in find_mentions(text):
        raw_surrogate = draw_surrogate(key, kind, value, attempts.get((kind, value), 0))
        surrogate = apply_original_format(text[start:end], kind, raw_surrogate)
        parts += [text[input_offset:start], surrogate]
        output_offset += start - input_offset + len(surrogate)
        entities.append((kind, output_offset - len(surrogate), output_offset))
        input_offset = end
    return ("".join([*parts, text[input_offset:]]) if parts else None), entities
