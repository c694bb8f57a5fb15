"""Tests that sketch-based audience estimates stay within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoptrail.definitions import load_sql_definition
from shoptrail.reports import audience, queries
from tests.support import assert_same_rows, run_sql, sorted_rows


def pair_with_exact(result_df, definition_name, data_dir):
    expected_dtypes, exact_rows = run_sql(
        load_sql_definition(definition_name), data_dir
    )
    assert result_df.dtypes == expected_dtypes
    return zip(sorted_rows(result_df), sorted_rows(exact_rows), strict=True)


def assert_close_overlap(estimate, exact):
    assert estimate[:2] == exact[:2]
    assert abs(estimate[2] - exact[2]) <= max(2, 0.05 * exact[2])
    assert abs(estimate[3] - exact[3]) <= max(1, 0.01 * exact[2])


def test_monthly_user_estimates_are_within_tolerance(spark, data_dir):
    result_df = queries.approx_monthly_users(spark, data_dir)
    for estimate, exact in pair_with_exact(result_df, "exact_monthly_users", data_dir):
        assert estimate[:2] == exact[:2]
        assert abs(estimate[2] - exact[2]) <= max(2, 0.05 * exact[2])


def test_audience_overlap_estimates_are_within_tolerance(spark, data_dir):
    result_df = queries.approx_audience_overlap(spark, data_dir)
    for estimate, exact in pair_with_exact(
        result_df, "exact_audience_overlap", data_dir
    ):
        assert_close_overlap(estimate, exact)


def test_high_cardinality_sketches_are_compact_and_merge_idempotently(spark):
    activity_df = spark.range(400_000).selectExpr(
        "'1' AS shopping_id",
        "string(id % 300000) AS user_id",
        "if(id < 200000, '2019-02-01', '2019-03-01') AS transaction_date",
    )
    sketches_df = audience.build_daily_user_sketches(activity_df)
    assert sketches_df.select(F.max(F.length("user_sketch"))).first()[0] < 17_000
    for input_df in (sketches_df, sketches_df.union(sketches_df)):
        users_by_period = dict(
            audience.estimate_monthly_users(input_df)
            .select("period", "users")
            .collect()
        )
        for period, exact in {
            "2019-02": 200_000,
            "2019-03": 200_000,
            "all": 300_000,
        }.items():
            assert abs(users_by_period[period] - exact) <= 0.05 * exact


def test_empty_user_id_is_counted(spark):
    activity_df = spark.sql(
        "SELECT '1' AS shopping_id, '' AS user_id, '2019-02-01' AS transaction_date"
    )
    users_df = audience.estimate_monthly_users(
        audience.build_daily_user_sketches(activity_df)
    )
    assert_same_rows(users_df, [("1", "2019-02", 1), ("1", "all", 1)])


def test_overlap_estimates_when_audiences_exceed_sketch_capacity(spark):
    def make_visitor_logs_df(site, start, end):
        columns = (
            "string(id) AS maid",
            f"struct('{site}' AS siteseq) AS info",
            "'' AS timestamp",
        )
        return spark.range(start, end).selectExpr(*columns)

    logs_df = (
        make_visitor_logs_df(1, 0, 1_000_000)
        .union(make_visitor_logs_df(2, 100_000, 1_100_000))
        .union(make_visitor_logs_df(3, -1, 0))
    )
    exact_rows = [
        (1, 2, 1_100_000, 900_000),
        (1, 3, 1_000_001, 0),
        (2, 3, 1_000_001, 0),
    ]
    for estimate, exact in zip(
        sorted_rows(audience.estimate_audience_overlap(logs_df)),
        exact_rows,
        strict=True,
    ):
        assert_close_overlap(estimate, exact)
