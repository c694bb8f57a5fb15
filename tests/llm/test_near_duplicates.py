"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm import near_duplicates, queries
from shoptrail.llm.components import link_components
from shoptrail.llm.minhash import CirculantMinHash, hash_shingles
from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(rows):
    """Yield the expected ``(doc_id, n_shingles, component_id, kept)`` for each row."""
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        component_id = min(
            (
                i
                for (i, _), other in zip(rows, labels)
                if other == label and i is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize(
    "first, second, are_equal",
    [
        ("A b\x0bC", "a\r\nb c", True),
        ("É", "é", False),
        ("a\xa0b", "a b", False),
        ("a b", "b a", False),
    ],
)
def test_shingling_normalizes_only_ascii_case_and_whitespace(first, second, are_equal):
    assert (
        np.array_equal(
            hash_shingles(first.encode(), 5), hash_shingles(second.encode(), 5)
        )
        == are_equal
    )


def test_signatures_are_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=4, universe=16)
    signatures = [minhash.signature(np.array([slot])).tolist() for slot in range(16)]
    assert sorted(signatures[0]) == list(range(16))
    assert sorted(signatures) == sorted(
        np.roll(signatures[0], shift).tolist() for shift in range(16)
    )
    assert (
        minhash.signature(np.array([2, 7])).tolist()
        == np.minimum(signatures[2], signatures[7]).tolist()
    )


def test_band_collision_rate_matches_jaccard_prediction():
    minhash = CirculantMinHash(52, 5)
    collision_rates = []
    for start in range(0, 40_000, 100):
        a, b = (
            minhash.buckets(hash_shingles(make_numbered_words(s, s + 74).encode(), 5))
            for s in (start, start + 10)
        )
        collision_rates.append((a == b).mean())
    assert min(collision_rates) > 0
    assert np.mean(collision_rates) == pytest.approx(0.75**5, abs=0.015)


@pytest.fixture(scope="module")
def tricky_rows():
    rng = random.Random(1)
    on_and_below_threshold = [
        make_numbered_words(0, 74),
        make_numbered_words(10, 84),
        make_numbered_words(100, 174),
        make_numbered_words(110, 185),
    ]
    chain = [make_numbered_words(1000 + 9 * step, 1074 + 9 * step) for step in range(8)]
    boilerplate = [
        f"{make_numbered_words(2000, 2100)} {prose(i, rng.randint(8, 60))}"
        for i in range(60)
    ]
    return [
        *enumerate(
            [*on_and_below_threshold, *chain, *boilerplate, "Two words", "two\nWORDS"]
        ),
        *EDGE_CASE_ROWS,
    ]


def test_groups_match_brute_force_on_edge_cases(spark, tricky_rows):
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, tricky_rows)),
        brute_force_near_duplicates(tricky_rows),
    )


def test_finds_all_links_when_all_documents_share_one_bucket(
    spark, tricky_rows, monkeypatch
):
    monkeypatch.setattr("shoptrail.llm.working_tables.MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(CirculantMinHash, "buckets", lambda self, shingles: [0])
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, tricky_rows), SimilarityConfig(block_shingles=200)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(tricky_rows))


def test_copies_similar_only_to_original_skip_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        "shoptrail.llm.near_duplicates._compare_in_tiles",
        lambda *_: pytest.fail("tiles were needed"),
    )
    rng = random.Random(2)
    original = make_numbered_words(0, 150).split()
    edits = [(), *(rng.sample(range(150), 3) for _ in range(3000))]
    texts = [
        " ".join(f"x{n}" if i in positions else word for i, word in enumerate(original))
        for n, positions in enumerate(edits)
    ]
    group_sizes_df = (
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        .groupBy("component_id")
        .count()
    )
    assert_same_rows(group_sizes_df, [(0, len(texts))])


def test_most_boilerplate_only_candidates_skip_tiled_comparison(spark, monkeypatch):
    compared_counts = []
    original_compare = near_duplicates._compare_in_tiles

    def compare_spy(neighbours, similarity):
        compared_counts.append(neighbours.select("node").distinct().count())
        return original_compare(neighbours, similarity)

    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", compare_spy)
    # With 96 shared shingles, two documents are linked if they have at most 32 unshared words in total.
    unique_word_counts = [10 + i % 22 for i in range(2200)]
    texts = [
        f"{make_numbered_words(0, 100)} {make_numbered_words(100 * i + 100, 100 * i + 100 + n)}"
        for i, n in enumerate(unique_word_counts)
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, [(i, 0 if n <= 22 else i) for i, n in enumerate(unique_word_counts)]
    )
    assert sum(compared_counts) < len(texts) / 4


def test_links_non_core_documents_when_no_core_member_remains(spark, monkeypatch):
    monkeypatch.setattr(CirculantMinHash, "buckets", lambda self, shingles: [0])
    core_texts = [f"{make_numbered_words(0, 100)} x{i}" for i in range(40)]
    rows = list(
        enumerate(
            [
                *core_texts,
                *(
                    make_numbered_words(start, start + 74)
                    for start in (200, 210, 400, 410)
                ),
            ]
        )
    )
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )


def test_connected_components_are_merged_across_blocks(spark):
    edges_df = (
        spark.range(300, numPartitions=3)
        .filter("id % 150 != 149")
        .selectExpr("id * 7 % 300", "(id + 1) * 7 % 300")
    )
    component_by_node = dict(
        link_components(edges_df.toDF("a", "b"), links_per_block=100).collect()
    )
    assert len(component_by_node) == 300
    assert all(
        (component_by_node[i * 7 % 300] == component_by_node[0]) == (i < 150)
        for i in range(300)
    )
    assert len(set(component_by_node.values())) == 2


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(2, prose(1, 80)), (1, f"{prose(1, 80)} more"), *EDGE_CASE_ROWS]
    deduplicated_rows = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in deduplicated_rows], set(rows[1:])
    )
    assert_keeps_extra_columns(deduplicated_rows)


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_corpus_dir):
    expected = brute_force_near_duplicates(
        read_sample_rows(small_corpus_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, small_corpus_dir), expected
    )
