"""Exact substring deduplication: removes every repeated span in a corpus using a depth-limited suffix sort.

One row per suffix would shuffle many times the corpus size. Instead, suffixes are bucketed by an anchor
that adjacent windows share, so a whole run of them is shuffled as one piece of text. A bucket with a
single piece contains no repeats, so its text is never shuffled. The other buckets are radix sorted.

A bucket too large for one task is first deduplicated and then re-bucketed with longer anchors.
The longest anchor is the window itself, so every bucket eventually becomes small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, map_rows
from shoptrail.llm.corpus import (
    KEY,
    document_key,
    pack_documents,
    unpack_documents,
    to_utf8_bytes,
)
from shoptrail.llm.expressions import let
from shoptrail.llm.suffix_sort import find_anchor_runs, find_repeated_suffixes
from shoptrail.llm.working_tables import with_join_hint, materialize, stored_alone

MAX_BUCKET_BYTES = 512 << 10

_MAX_PIECE_WINDOWS = 512
_PIECES_PER_SORT = 1024
_RUN_FIELDS = ("anchor", "first", "windows", "recurs")
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_spans(
    documents: DataFrame, window: int = 200, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Add ``removed``, the maximal repeated spans ``(start, end)``, and ``kept``, the remaining bytes.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also occurs elsewhere, in the
    same document or another. All occurrences are removed, so no tie-breaking is needed, and windows never
    cross document boundaries. ``kept`` is binary because a span may end inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``window`` are kept in full. Duplicate rows count
    as repeats of each other and are all returned; ids may be null or non-unique. Existing ``removed`` and
    ``kept`` columns are overwritten.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    spark = documents.sparkSession
    removed_spans = stored_alone(
        spark,
        lambda: _find_removed_spans(documents, window, max_bucket_bytes),
        "removed",
    )
    joined = pack_documents(documents).join(removed_spans.hint("merge"), KEY, "left")
    spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    return unpack_documents(
        joined,
        {
            "removed": spans,
            "kept": let(
                to_utf8_bytes("document.text"), lambda text: _remove_spans(text, spans)
            ),
        },
    )


def _find_removed_spans(
    documents: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    """Return ``(key, spans)`` for each document that contains a repeated window."""
    pieces = documents.select(
        document_key().alias(KEY),
        F.lit(0).cast("long").alias("start"),
        to_utf8_bytes().alias("text"),
    )
    sortable_dfs, span_dfs = [], []
    for gram in _anchor_lengths(window):
        pieces = stored_alone(
            pieces.sparkSession,
            partial(_split_by_anchor, pieces, window, gram, max_bucket_bytes),
            "pieces",
        )
        sortable_dfs.append(pieces.filter(~F.col("crowded")).drop("crowded"))
        skewed_pieces = pieces.filter("crowded").drop("crowded")
        if skewed_pieces.isEmpty():
            break
        pieces, duplicate_spans = _deduplicate_pieces(skewed_pieces)
        span_dfs.append(duplicate_spans)
    else:
        sortable_dfs.append(pieces)
    span_dfs.append(
        _find_spans_in_buckets(reduce(DataFrame.unionByName, sortable_dfs), window)
    )
    return (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        .select(
            KEY,
            map_rows(_merge_spans, _SPANS_SCHEMA, "spans.start", "spans.end").alias(
                "spans"
            ),
        )
    )


def _anchor_lengths(window: int) -> Iterator[int]:
    """Yield anchor lengths from a third of ``window`` up to ``window``, dividing the gap by four at each step."""
    gap = window * 2 // 3
    while gap:
        yield window - gap
        gap //= 4
    yield window


def _split_by_anchor(
    pieces: DataFrame, window: int, gram: int, max_bucket_bytes: int
) -> DataFrame:
    """Split ``pieces`` into smaller pieces keyed by ``anchor``, dropping singleton buckets."""

    def find_runs(texts: pa.Array) -> pa.Array:
        runs_per_text = [
            find_anchor_runs(text, window, gram) for text in texts.to_pylist()
        ]
        run_structs = pa.StructArray.from_arrays(
            list(np.concatenate(runs_per_text).T), _RUN_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs_per_text)], dtype=np.int32), run_structs
        )

    runs_schema = f"array<struct<{', '.join(f'{name}: long' for name in _RUN_FIELDS)}>>"
    runs = materialize(
        pieces.select(
            KEY, "start", map_batches(find_runs, runs_schema, "text").alias("runs")
        ),
        "runs",
    )
    runs = runs.select(KEY, "start", F.inline("runs"))
    buckets = (
        runs.groupBy("anchor")
        .agg(
            F.sum(F.col("recurs") + 1).alias("uses"),
            F.sum(F.col("windows") + window - 1).alias("bytes"),
        )
        .filter(F.col("uses") > 1)
        .select("anchor", (F.col("bytes") > max_bucket_bytes).alias("crowded"))
    )
    splits = (
        runs.join(materialize(buckets, "buckets").hint("merge"), "anchor")
        .groupBy(KEY, "start")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("first", "windows", "anchor", "crowded"))
            ).alias("cuts")
        )
    )
    run_end = F.col("first") + F.col("windows")
    piece_length = (
        F.least(run_end - F.col("at"), F.lit(_MAX_PIECE_WINDOWS)) + window - 1
    )
    return (
        pieces.select(KEY, "start", "text")
        .join(materialize(splits, "cuts").hint("merge"), [KEY, "start"])
        .select(KEY, "start", "text", F.inline("cuts"))
        .withColumn(
            "at", F.explode(F.sequence("first", run_end - 1, F.lit(_MAX_PIECE_WINDOWS)))
        )
        .select(
            KEY,
            (F.col("start") + F.col("at")).alias("start"),
            _slice_bytes(F.col("text"), F.col("at"), piece_length).alias("text"),
            "anchor",
            "crowded",
        )
    )


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pieces and the spans of all pieces with a duplicate, which are repeats in their entirety."""
    distinct_pieces = materialize(
        pieces.groupBy("anchor", "text").agg(
            F.min(F.struct(KEY, "start")).alias("place"), F.count("*").alias("count")
        ),
        "distinct",
    )
    duplicate_texts = distinct_pieces.filter(F.col("count") > 1).select("text")
    duplicate_pieces = pieces.join(with_join_hint(duplicate_texts), "text", "left_semi")
    return (
        distinct_pieces.select("place.*", "text", "anchor"),
        duplicate_pieces.select(
            KEY, "start", (F.col("start") + F.length("text")).alias("end")
        ),
    )


def _find_spans_in_buckets(pieces: DataFrame, window: int) -> DataFrame:
    """Return the spans ``(key, start, end)`` covered by repeated windows."""

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_spans(batch, window) for batch in _rebatch_by_bucket(batches)
        )

    schema = pieces.select(KEY, "start", F.col("start").alias("end")).schema
    return (
        pieces.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_partition_spans, schema)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor into small batches aligned to bucket boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), _PIECES_PER_SORT):
            rows = pa.concat_batches([*pending, batch.slice(offset, _PIECES_PER_SORT)])
            anchors = rows["anchor"].to_numpy()
            last_bucket_start = int(anchors.searchsorted(anchors[-1]))
            if last_bucket_start:
                yield rows.slice(0, last_bucket_start)
            pending = [rows.slice(last_bucket_start)]
    yield from pending


def _find_repeated_spans(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find repeated spans by suffix-sorting a batch of complete buckets. Identical pieces are sorted only once."""
    encoded = pieces["text"].dictionary_encode()
    texts = encoded.dictionary.to_pylist()
    row_text_ids = encoded.indices.to_numpy()
    _, first_rows, text_counts = np.unique(
        row_text_ids, return_index=True, return_counts=True
    )
    _, text_bucket_ids = np.unique(
        pieces["anchor"].to_numpy()[first_rows], return_inverse=True
    )
    lengths = np.array([len(text) for text in texts])
    offsets = np.cumsum(lengths) - lengths
    window_counts = lengths - window + 1
    suffix_text_ids = np.repeat(np.arange(len(texts)), window_counts)
    suffixes = np.arange(len(suffix_text_ids)) + suffix_text_ids * (window - 1)

    is_repeat = np.zeros(lengths.sum(), np.int8)
    is_repeat[suffixes[text_counts[suffix_text_ids] > 1]] = 1
    is_repeat[
        find_repeated_suffixes(
            b"".join(texts), suffixes, text_bucket_ids[suffix_text_ids], window
        )
    ] = 1
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeat, prepend=np.int8(0))).reshape(-1, 2).T
    )
    run_text_ids = offsets.searchsorted(run_starts, "right") - 1

    duplicate_rows = np.flatnonzero(first_rows[row_text_ids] != np.arange(len(pieces)))
    rows = np.concatenate([first_rows[run_text_ids], duplicate_rows])
    starts = np.concatenate(
        [run_starts - offsets[run_text_ids], np.zeros_like(duplicate_rows)]
    )
    ends = np.concatenate(
        [
            run_ends - offsets[run_text_ids] + window - 1,
            lengths[row_text_ids[duplicate_rows]],
        ]
    )
    piece_starts = pieces["start"].to_numpy()[rows]
    return pa.record_batch(
        [pieces[KEY].take(rows), piece_starts + starts, piece_starts + ends],
        names=[KEY, "start", "end"],
    )


def _merge_spans(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: Column, spans: Column) -> Column:
    parts = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: _slice_bytes(text, start, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _slice_bytes(text: Column, start: Column, length: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), length.cast("int"))
