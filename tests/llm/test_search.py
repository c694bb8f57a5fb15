"""Tests for exact top-k search, checked against brute-force scoring of every pair."""

from __future__ import annotations

import math
import random

import pytest

from shoptrail.llm import queries
from shoptrail.llm.search import quantize, top_inner_products
from tests.llm.texts import read_sample_rows, with_clashing_columns
from tests.support import assert_same_rows, frame


def brute_force_top_k(rows, is_query, k=10):
    valid_vectors = [
        (i, [math.floor(1024 * x) for x in vector])
        for i, vector in rows
        if i is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in valid_vectors:
        if is_query(query_id):
            scores = [
                (sum(a * b for a, b in zip(query, vector)), i)
                for i, vector in valid_vectors
                if i != query_id
            ]
            ranked = sorted(
                (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in scores
            )
            yield from (
                (query_id, rank, i, -score)
                for rank, (score, i) in enumerate(ranked[:k], 1)
            )


def make_vectors_df(spark, rows):
    return quantize(
        with_clashing_columns(frame(spark, "vec_id long, v array<double>", rows)),
        "vec_id",
        "v",
    )


def test_ties_and_edge_case_vectors_across_multiple_tiles(spark):
    rng = random.Random(5)
    rows = [
        (i, [rng.choice([-0.3, 0.5]), *rng.choices([0.0, 1.0], [9, 1], k=6)])
        for i in range(-20, 130)
    ]
    rows += [
        rows[20],
        (10, [1.0]),
        (None, [9.0]),
        (140, None),
        (150, []),
        (160, [0.0] * 5000 + [1.0]),
    ]
    rows += [
        (170, [None, 1.0]),
        (180, [math.nan]),
        (190, [-math.inf]),
        (200, [4e6, 4e6]),
        (201, [4e6, 4e6]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    top_k_df = top_inner_products(
        vectors_df.filter("id % 10 = 0"), vectors_df, block_entries=40
    )
    assert_same_rows(top_k_df, brute_force_top_k(rows, lambda i: i % 10 == 0))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [0.0])]]
)
def test_fewer_than_k_candidates(spark, rows):
    assert_same_rows(
        top_inner_products(make_vectors_df(spark, rows), make_vectors_df(spark, rows)),
        brute_force_top_k(rows, lambda i: True),
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        brute_force_top_k(rows, lambda i: i % 100 == 0),
    )
