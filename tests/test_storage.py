"""Tests for sources, sinks and table maintenance."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoptrail.jobs import exports, maintenance, star
from shoptrail.operators.rules import read_configured_sites, read_rules
from shoptrail.quality.logs import PASSED_FOLDER, QUARANTINE_FOLDER, quarantine_logs
from shoptrail.schemas import TARGET_COLUMNS, TARGET_SCHEMA, SchemaError
from shoptrail.sinks import rewrite
from shoptrail.sinks.files import (
    overwrite_csv,
    overwrite_month_partition,
    overwrite_month_partitions,
    overwrite_parquet,
)
from shoptrail.sources import filesystem
from shoptrail.sources.files import read_csv
from shoptrail.sources.tables import read_table
from shoptrail.sources.workspace import materialize, shared_folder, temporary_table
from tests.records import make_event, make_category_row, make_log
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    session_settings,
    stages_run,
    table,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "\t",
    "\n",
    "\r",
    "a\r\nb",
    "가🎁",
]


@pytest.fixture
def tricky_activity(spark):
    values = [*EDGE_CASE_STRINGS, '\0"', "long" * 10_000]
    rows = [
        {"user_id": first, "transaction_time": first, "intg_cat4": last}
        for first, last in product(values, values)
    ]
    return table(spark, "activity_history", rows).toDF(*TARGET_COLUMNS)


def test_csv_export_writes_single_standard_file_that_round_trips(
    spark, tricky_activity, tmp_path
):
    exports.export_activity_csv(tricky_activity.limit(3), str(tmp_path), files=2)
    exports.export_activity_csv(tricky_activity, str(tmp_path), files=1)
    assert_same_rows(read_csv(spark, str(tmp_path), TARGET_SCHEMA), tricky_activity)

    (csv_path,) = list_data_files(tmp_path, "csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert tuple(header) == TARGET_COLUMNS
    assert_same_rows(rows, tricky_activity.fillna(""))


def test_read_csv_handles_split_boundaries_inside_values(spark, tmp_path):
    # Include synthetic values that look like CSV records or span multiple input splits.
    values = [
        *EDGE_CASE_STRINGS,
        "\uffff",
        "\ufeff",
        '"\n1,a,b\n"',
        "\n\n",
        '\uffff"\n',
    ]
    pairs = [
        *product(values, values),
        ("line\n" * 400, '"\n' * 400),
        ("long" * 400, None),
    ]
    df = frame(
        spark,
        "number int, first string, last string",
        [(i, *pair) for i, pair in enumerate(pairs)] * 2,
    )
    overwrite_csv(df, str(tmp_path), files=1)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "701"}
    ), stages_run(spark) as stages:
        actual_rows = read_csv(spark, str(tmp_path), df.schema).collect()
    assert_same_rows(actual_rows, df)
    assert min(stage.numTasks() for stage in stages if stage.inputBytes()) > 20


def test_csv_headers_are_dropped_from_every_file(spark, tricky_activity, tmp_path):
    overwrite_csv(tricky_activity, str(tmp_path), files=20)
    assert_same_rows(read_csv(spark, str(tmp_path), TARGET_SCHEMA), tricky_activity)


def test_csv_is_encoded_in_parallel_even_for_single_file_output(spark, tmp_path):
    df = spark.range(40, numPartitions=4).withColumn("task", F.spark_partition_id())
    overwrite_csv(df, str(tmp_path))
    assert len(list_data_files(tmp_path, "csv")) == 4
    overwrite_csv(df, str(tmp_path), files=1)
    (csv_path,) = list_data_files(tmp_path, "csv")
    assert csv_path.read_text().splitlines() == [
        "id,task",
        *(f"{i},{i // 10}" for i in range(40)),
    ]


def test_month_overwrite_replaces_only_matching_partition(spark, tmp_path):
    path = str(tmp_path)
    overwrite_month_partitions(
        table(
            spark,
            "shop_logs",
            [make_log("1", "view", yyyymm=201905), make_log("1", "view")],
        ),
        path,
    )
    overwrite_month_partitions(table(spark, "shop_logs", [make_log("2", "view")]), path)
    assert_same_rows(
        spark.read.parquet(path).select("info.siteseq", "yyyymm"),
        [("1", 201905), ("2", 201906)],
    )


def test_snapshot_rerun_writes_same_rows_to_single_file(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "shop_logs")
    rules = read_rules(spark, awkward_dir)
    exports.snapshot_product_events(logs_df, rules, str(tmp_path), files=3)
    first_run_rows = spark.read.parquet(str(tmp_path)).collect()
    exports.snapshot_product_events(logs_df, rules, str(tmp_path), files=1)
    assert_same_rows(spark.read.parquet(str(tmp_path)), first_run_rows)
    assert len(list_data_files(tmp_path)) == 1


def test_every_log_row_is_passed_unchanged_or_quarantined(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "shop_logs")
    quarantine_logs(
        logs_df, read_configured_sites(spark, awkward_dir), f"{tmp_path}/logs"
    )
    passed_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/logs/{name}")
        for name in (PASSED_FOLDER, QUARANTINE_FOLDER)
    )
    assert passed_df.schema == logs_df.schema
    assert Counter(passed_df.union(quarantined_df.drop("reason")).collect()) == Counter(
        logs_df.collect()
    )


def test_quarantine_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "shop_logs")
    sites_df = read_configured_sites(spark, awkward_dir)
    passed_df, quarantined_df = quarantine_logs(
        logs_df, sites_df.limit(0), f"{tmp_path}/logs"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        quarantine_logs(logs_df, sites_df, f"{tmp_path}/logs")
    assert (passed_df.count(), quarantined_df.count()) == (0, logs_df.count())


def test_quarantine_rejects_numeric_site_id(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "shop_logs").withColumn(
        "info", F.struct(F.lit(1).alias("siteseq"))
    )
    with pytest.raises(SchemaError, match="info.siteseq is int, not string"):
        quarantine_logs(
            logs_df, read_configured_sites(spark, awkward_dir), f"{tmp_path}/logs"
        )


def test_compacting_single_partition_keeps_table_readable(spark, tmp_path):
    df = table(
        spark,
        "activity_history",
        [make_event("ann", "view", "a", "2019-06-01 10:00:00")] * 2,
    )
    overwrite_month_partition(df, str(tmp_path), 201906)
    maintenance.compact_activity(
        spark, f"{tmp_path}/yyyymm=201906", f"{tmp_path}/yyyymm=201906"
    )
    overwrite_month_partition(df, str(tmp_path), 201907)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("yyyymm"),
        [(201906,), (201907,), (201907,)],
    )


def test_compaction_and_recategorization_cover_all_partitions(spark, tmp_path):
    df = table(
        spark,
        "activity_history",
        [make_event("ann", "view", "a", "2019-06-01 10:00:00")] * 2,
    )
    for month in (201906, 201907):
        overwrite_month_partition(df, str(tmp_path), month)
    assert_same_rows(
        maintenance.compact_activity(spark, str(tmp_path), str(tmp_path)).select(
            "copies"
        ),
        [(2,)] * 2,
    )
    maintenance.recategorize_stored_activity(
        str(tmp_path),
        table(spark, "item_categories", [make_category_row("1", "a", cat1="Home")]),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("yyyymm", "cat1"),
        [(201906, "Home"), (201907, "Home")],
    )


def test_in_place_compaction_is_idempotent_and_preserves_column_case(spark, tmp_path):
    path = f"{tmp_path}/activity"
    rows = [
        make_event(f"user{i}", "view", "a", "2019-02-01 10:00:00") for i in range(20)
    ]
    overwrite_parquet(
        table(spark, "activity_history", rows * 2).toDF(*TARGET_COLUMNS), path, files=5
    )
    for copies in (2, 1):
        assert_same_rows(
            maintenance.compact_activity(spark, path, path, files=2).select("copies"),
            [(copies,)] * 20,
        )
    assert len(list_data_files(path)) == 2
    assert tuple(spark.read.parquet(path).columns) == TARGET_COLUMNS


def test_recategorization_is_idempotent(spark, awkward_dir, tmp_path):
    path = f"{tmp_path}/activity"
    categories_df = read_table(spark, awkward_dir, "item_categories")
    overwrite_parquet(read_table(spark, awkward_dir, "activity_history"), path)
    maintenance.recategorize_stored_activity(path, categories_df)
    first_run_rows = spark.read.parquet(path).collect()
    maintenance.recategorize_stored_activity(path, categories_df)
    assert_same_rows(spark.read.parquet(path), first_run_rows)


def test_upsert_recovers_from_failed_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/categories"
    overwrite_parquet(
        table(
            spark,
            "item_categories",
            [make_category_row("1", "a"), make_category_row("1", "b")],
        ),
        path,
    )
    update = make_category_row(
        "1",
        "b",
        item_name="new",
        update_id=1,
        updated_at=datetime(2019, 5, 1),
        is_deleted=False,
    )
    updates_df = table(spark, "category_updates", [update])

    def truncate_then_fail(df, path, files):
        overwrite_parquet(df.limit(0), path, files)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrite, "overwrite_parquet", truncate_then_fail)
        maintenance.upsert_categories(path, updates_df)
    maintenance.upsert_categories(path, updates_df)
    assert_same_rows(
        spark.read.parquet(path).select("item_code", "item_name"),
        [("a", None), ("b", "new")],
    )


@pytest.mark.parametrize("dies_in", ["totals", "activity"])
def test_expiry_recovers_from_failed_publish_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, dies_in
):
    path = f"{tmp_path}/activity"
    totals_path = f"{tmp_path}/totals"
    cutoff = date(2019, 3, 1)
    expired_rows = [
        make_event(user_id, "view", "a", "2019-02-28 10:00:00")
        for user_id in ("ann", "ann", "", None)
    ]
    retained_rows = [
        make_event("bo", "view", "a", f"{day} 10:00:00")
        for day in ("2019-03-01", "2019-02-30")
    ]
    overwrite_parquet(
        table(spark, "activity_history", expired_rows + retained_rows), path
    )

    def write_then_fail(df, target_path, files=None):
        overwrite_parquet(df, target_path, files)
        if target_path.startswith(f"{tmp_path}/{dies_in}"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewrite, "overwrite_parquet", write_then_fail)
        maintenance.expire_activity(spark, path, totals_path, cutoff)
    maintenance.expire_activity(spark, path, totals_path, cutoff)
    assert_same_rows(
        spark.read.parquet(path), table(spark, "activity_history", retained_rows)
    )
    assert_same_rows(
        maintenance.read_expired_totals(spark, totals_path),
        [("1", "2019-02-28", "view", "a", 3, 2)],
    )


def test_star_schema_keeps_surrogate_keys_stable_across_loads_and_round_trips(
    spark, data_dir, tmp_path
):
    activity_df = read_table(spark, data_dir, "activity_history")
    path = str(tmp_path)
    star.append_to_star_schema(
        activity_df.filter("log_type = 'cart'").toDF(*TARGET_COLUMNS), path
    )
    first_load_rows = star.read_star_schema(spark, path).collect()
    star.append_to_star_schema(activity_df.filter("log_type != 'cart'"), path)
    rows = star.read_star_schema(spark, path).collect()
    assert_same_rows([row[2:] for row in rows], activity_df)
    assert_same_rows([row for row in rows if row.log_type == "cart"], first_load_rows)
    for key_col, attribute_slice in (
        ("user_key", slice(2, 3)),
        ("filing_key", slice(7, None)),
    ):
        assert all(
            (row[key_col] is None) == (set(row[attribute_slice]) == {None})
            for row in rows
        )
        key_pairs = {
            (row[key_col], (row.shopping_id, *row[attribute_slice]))
            for row in rows
            if row[key_col] is not None
        }
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({natural_key for _, natural_key in key_pairs})
        )


def test_compaction_rejects_table_with_unexpected_columns(spark, tmp_path):
    path = f"{tmp_path}/activity"
    overwrite_parquet(
        table(spark, "activity_history", []).withColumn("yyyymm", F.lit(1)), path
    )
    with pytest.raises(SchemaError, match="unexpected columns yyyymm"):
        maintenance.compact_activity(spark, path, path)


def test_working_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        files = numbers_df.inputFiles()
    assert not any(filesystem.exists(spark, path) for path in files)
