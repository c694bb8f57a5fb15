"""End-to-end tests for the corpus pipeline, using synthetic documents, spam and contact details."""

from __future__ import annotations

import re

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shoptrail.llm.resources import get_tokenizer_model_path
from shoptrail.sources.tables import table_path
from tests.llm.test_quality import junk
from tests.llm.texts import EDGE_CASE_ROWS, prose, with_clashing_columns
from tests.support import frame


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    rows = [(doc_id, text, None, text and len(text) or None) for doc_id, text in texts]
    tables = {
        "documents": with_clashing_columns(
            frame(spark, "doc_id long, text string, lang string, n_chars long", rows)
        ),
        "labels": frame(spark, "doc_id long, quality int", labels),
        "benchmark": frame(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(data_dir, name))
    return tables["documents"].dtypes


@pytest.fixture
def stage_results(monkeypatch):
    """Capture the dtypes and rows that each stage materializes during the test, keyed by stage name."""
    results = {}
    original_store = corpus_pipeline.stored_alone

    def store_spy(spark, build, name):
        df = original_store(spark, build, name)
        results[name] = df.dtypes, df.collect()
        return df

    monkeypatch.setattr(corpus_pipeline, "stored_alone", store_spy)
    return results


def test_pipeline_applies_every_stage(spark, tmp_path, stage_results, working_tables):
    labelled_rows = [(i, (prose if i % 3 else junk)(i, 20 + 5 * i)) for i in range(60)]
    injected_rows = [
        (100, junk(100, 80)),
        (101, f"{labelled_rows[20][1]} again"),
        (102, f"{prose(102, 80)} {prose(7000, 20)}"),
        (103, f"{prose(103, 80)} sam.roe@example.org"),
    ]
    labels = [(i, int(i % 3 > 0)) for i, _ in labelled_rows]
    input_dtypes = write_corpus(
        spark,
        tmp_path,
        labelled_rows + injected_rows + EDGE_CASE_ROWS,
        labels,
        [(1, prose(7000, 20))],
    )
    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }

    remaining_ids = [
        sorted(row.doc_id for row in rows if row.doc_id in range(100, 104))
        for _, rows in stage_results.values()
    ]
    assert remaining_ids == [[101, 102, 103], [102, 103], [103], [103], [103]]
    assert [dtypes for dtypes, _ in stage_results.values()][:-1] == [input_dtypes] * 4
    assert len(working_tables()) == 1
    assert {i for i, label in labels if label} | {None, 9003, -9005} <= encoded.keys()
    text = SentencePieceProcessor(model_file=str(get_tokenizer_model_path())).decode(
        encoded[103].ids
    )
    assert encoded[103].round_trips and "sam.roe" not in text
    assert re.fullmatch(rf"{prose(103, 80)} \w{{3}}\.\w{{3}}@\w{{7}}\.org", text)


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
