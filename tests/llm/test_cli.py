"""Tests for the command-line interface of the corpus operators."""

from __future__ import annotations

from contextlib import nullcontext

import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm import cli, queries
from tests.support import assert_same_rows


def test_writes_result_and_refuses_to_overwrite_existing_output(
    spark, small_corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda *_: nullcontext(spark))
    output_path = f"{tmp_path}/tokens"
    cli.main(["token_digests", small_corpus_dir, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main([small_corpus_dir, output_path], queries.token_digests)
    assert_same_rows(
        spark.read.parquet(output_path), queries.token_digests(spark, small_corpus_dir)
    )


def test_unknown_query_exits_and_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["tokens", "data", "output"])
    assert "token_digests" in capsys.readouterr().err
