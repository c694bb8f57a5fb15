"""Tests for the compression-based quality classifier, using synthetic spam and held-out sample labels."""

from __future__ import annotations

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    prose,
    read_sample_rows,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    return prose(seed, words, ("BUY", "NOW", "!!", "$$", "WIN"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (prose if i % 3 else junk)(i, 20 + 5 * i)) for i in range(90)]
    labels = [(i, int(i % 3 > 0)) for i in range(90)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (4, 7),
        (9000, 1),
        (777, 0),
    ]
    return fit_quality_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        frame(spark, LABELS_SCHEMA, labels),
    )


def test_classification_uses_full_text(spark, model):
    good_texts = [prose(200, 50), f"{junk(201, 100)} {prose(202, 20_000)}"]
    bad_texts = [junk(203, 50), f"{prose(204, 100)} {junk(205, 20_000)}"]
    filtered_rows = drop_low_quality(
        make_documents_df(spark, enumerate(good_texts + bad_texts)), model
    ).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [0, 1]
    assert_keeps_extra_columns(filtered_rows)


def test_scores_edge_case_rows(spark, model):
    rows = score_quality(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    scores = {row.text: row.quality_score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.quality_score == pytest.approx(scores[row.text])
        and row.quality_score <= 1
        for row in rows
    )
    assert scores[None] == pytest.approx(scores[""])
    assert score_quality(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(0, 1), (1, 1), (2, 1)], 0.8),
        ([(0, 1), (1, 1), (2, 0), (3, 0)], 0.5),
    ],
)
def test_score_falls_back_to_class_prior_without_training_signal(
    spark, labels, expected
):
    fitted_model = fit_quality_model(
        make_documents_df(spark, enumerate([""] * 4)),
        frame(spark, LABELS_SCHEMA, labels),
    )
    assert fitted_model.score([b"", b"anything"]) == pytest.approx([expected] * 2)


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([row.predicted == true_labels[row.doc_id] for row in rows]) > 0.95
    assert np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in rows]) < 0.04
