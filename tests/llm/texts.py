"""Helpers for building small synthetic corpora, plus edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import table_path
from tests.support import frame

# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key",
    "document",
    "start",
    "hash",
    "node",
    "tokens",
    "spans",
    "label",
    "row",
    "original",
    "a.b",
)


def prose(
    seed: int,
    words: int,
    syllables: Sequence[str] = ("ka", "lo", "mun", "ret", "si", "vo", "dra", "pe"),
) -> str:
    """Generate deterministic text with ``words`` synthetic words, lowercase by default."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n"),
    (None, None),
    (None, prose(900, 60)),
    (9003, prose(901, 60)),
    (9003, prose(901, 60)),
    (9003, prose(902, 60)),
    (9004, "\x00 😀 한글 İß ▁"),
    (-9005, prose(903, 30_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame coalesced to two partitions, with ``CLASHING_COLUMNS`` added."""
    return with_clashing_columns(
        frame(spark, "doc_id long, text string", rows).coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column whose value is the column name."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_keeps_extra_columns(rows: Sequence) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged in the collected rows."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
