"""Helpers for reading corpus tables and building document keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import table_path

# Name of the ``document_key()`` column in working tables.
KEY = "key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_holdout() -> Column:
    """Return whether a row is in the holdout set, the third of ids excluded from training. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a join key from the id and a hash of the text.

    Null or duplicate ids are safe, because rows share a key only if their texts also match.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(to_utf8_bytes()).alias("text_hash"),
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return ``(key, document)``, nesting each row in a struct so working columns cannot collide with the caller's."""
    return documents.select(document_key().alias(KEY), F.struct("*").alias("document"))


def unpack_documents(
    packed_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``pack_documents`` and add ``results``, replacing columns of the same name."""
    results = results or {}
    # Use a separate select: otherwise a name in ``results`` could resolve to an unpacked column.
    computed = packed_df.select(
        "document", *(value.alias(name) for name, value in results.items())
    )
    result_columns = {name.lower(): computed[name] for name in results}
    field_names = packed_df.schema["document"].dataType.names
    document_columns = [
        result_columns.pop(name.lower(), computed["document"][name].alias(name))
        for name in field_names
    ]
    return computed.select(*document_columns, *result_columns.values())
