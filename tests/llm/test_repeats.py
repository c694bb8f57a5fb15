"""Tests for repeated-span removal, checked against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.repeats import remove_repeated_spans
from shoptrail.llm.suffix_sort import find_anchor_runs, find_repeated_suffixes
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows

SMALL_ALPHABET_BYTES = (
    st.text("ab\0", min_size=1, max_size=30)
    .flatmap(lambda s: st.sampled_from([s, s * 3]))
    .map(str.encode)
)


def brute_force_remove_repeats(rows, window):
    """Yield the expected ``(doc_id, removed spans, kept bytes)`` for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[hash(text[i : i + window])] > 1:
                removed_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, tuple(
            run.span() for run in re.finditer(b"x+", removed_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_spans(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, window))
    return result


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
def test_radix_sort_returns_exactly_the_repeated_windows(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    window_counts = Counter(data[i : i + depth] for i in starts)
    expected = [i for i in starts if window_counts[data[i : i + depth]] > 1]
    assert (
        sorted(find_repeated_suffixes(data, starts, np.zeros_like(starts), depth))
        == expected
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12), st.integers(0, 9))
def test_identical_windows_share_a_bucket_that_is_not_pruned(
    data, gram_size, extra_bytes
):
    window = gram_size + extra_bytes
    runs_by_window = {}
    for anchor, start, window_count, has_repeat in find_anchor_runs(
        data, window, gram_size
    ):
        for i in range(start, start + window_count):
            runs_by_window.setdefault(data[i : i + window], []).append(
                (anchor, start, has_repeat)
            )
    assert sum(map(len, runs_by_window.values())) == max(len(data) - window + 1, 0)
    for runs in runs_by_window.values():
        assert len({anchor for anchor, _, _ in runs}) == 1
        assert len(runs) == 1 or len(set(runs)) > 1 or runs[0][2]


def test_boundary_conditions_and_edge_case_rows(spark):
    exact_span = prose(1, 60)[:200]
    short_span = prose(2, 60)[:199]
    split_span = prose(3, 60)[:300]
    rows = [
        *[
            (1, f"<{exact_span}>"),
            (2, f"[{exact_span}]"),
            (3, f"<{short_span}>"),
            (4, f"[{short_span}]"),
        ],
        *[(5, split_span), (6, split_span[:150]), (7, split_span[150:])],
        *[
            (8, "z" * 201),
            (9, "y" * 200),
            (10, "ab " * 30_000),
            (11, f"{prose(4, 50)}|{prose(4, 50)}"),
        ],
        *[
            (12, f"é{prose(5, 50)}é"),
            (13, f"ũ{prose(5, 50)}è"),
            (14, EDGE_CASE_ROWS[-1][1][32_600:33_000]),
        ],
        *EDGE_CASE_ROWS,
    ]
    assert_keeps_extra_columns(assert_matches_brute_force(spark, rows, 200))


def test_splitting_skewed_buckets_preserves_result(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.working_tables.MAX_BROADCAST_ROWS", -1)
    rows = [(i, f"{prose(i, 5)} a common line {prose(-i, 5)}") for i in range(1, 150)]
    rows += [(200 + i, prose(0, 12)) for i in range(60)] + [
        (300 + i, "x" * i) for i in range(70)
    ]
    assert_matches_brute_force(spark, rows, 20, max_bucket_bytes=200)


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_rejects_one_byte_window(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_spans(make_documents_df(spark, []), 1)


def test_query_matches_brute_force(spark, small_corpus_dir):
    rows = read_sample_rows(small_corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 200)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_corpus_dir), expected)
