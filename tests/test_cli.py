"""Tests for the CLI commands on small datasets."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from shoptrail.cli import build_parser
from shoptrail.streaming.devices import read_hourly_counts
from tests.records import make_category_row, make_log, make_view_log
from tests.support import assert_same_rows, write_data_folder

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def command(spark):
    def run(*argv):
        args = build_parser().parse_args([str(arg) for arg in argv])
        args.run(spark, args)

    return run


@pytest.fixture
def data(tmp_path):
    update = make_category_row(
        "1",
        "a",
        item_name="Cup",
        update_id=1,
        updated_at=datetime(2019, 7, 1),
        is_deleted=False,
    )
    return write_data_folder(
        tmp_path / "data",
        shop_logs=[
            make_view_log("a", yyyymm=201905),
            make_view_log("a"),
            make_log("9", "view"),
        ],
        item_categories=[make_category_row("1", "a", item_name="Mug")],
        category_updates=[update],
    )


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_query_prints_result_or_writes_parquet(
    command, data, rows_in, tmp_path, capsys
):
    command("query", "late_log_report", data)
    assert "on_time" in capsys.readouterr().out
    command("query", "late_log_report", data, "--output", tmp_path / "report")
    assert rows_in("report").count() == 2


def test_compare_reports_added_and_removed_rows(spark, command, rows_in, tmp_path):
    spark.range(0, 3).write.parquet(f"{tmp_path}/old")
    spark.range(1, 4).write.parquet(f"{tmp_path}/new")
    command(
        "compare",
        tmp_path / "old",
        tmp_path / "new",
        "--output",
        tmp_path / "differences",
    )
    assert_same_rows(rows_in("differences"), [("removed", 0), ("added", 3)])
