"""Tests for the revenue and search reports, using synthetic payloads."""

from __future__ import annotations

from datetime import date

from shoptrail.reports.sales import compute_daily_revenue, compute_keyword_outcomes
from tests.records import make_log
from tests.support import assert_same_rows, table


def test_revenue_accepts_only_unsigned_integer_prices_and_deduplicates_logs(spark):
    valid_prices = ["100", "[1, 20]", "0", '"x", "price": 999999999999']
    invalid_prices = [
        '"100"',
        "1.0",
        "1e2",
        "-0",
        "-5",
        "1000000000000",
        "[]",
        '[1, "2"]',
        "[[1]]",
        "null",
    ]
    payloads = [
        f'{{"price": {price}, "checkout": {{"pay": "c\\u0061rd"}}}}'
        for price in valid_prices + invalid_prices
    ]
    payloads += [
        '{"price": 5',
        {"price": 7, "checkout": {"pay": 1}},
        {"checkout": '{"pay": "card"}'},
    ]
    logs = [
        make_log(site, "purchase", payload)
        for payload in payloads
        for site in ("1", " 01", "x")
    ]
    expected = [
        (1, date(2019, 6, 1), "card", 14, 4, 1_000_000_000_120),
        (1, date(2019, 6, 1), None, 3, 1, 7),
    ]
    assert_same_rows(compute_daily_revenue(table(spark, "shop_logs", logs)), expected)


def test_search_attribution_ends_after_30_minutes_or_at_next_search(spark):
    def make_log_at(time, logtype, keyword=None):
        return make_log(
            "1", logtype, {"keyword": keyword}, timestamp=f"2019-06-{time}.000+09:00"
        )

    logs = [
        *[
            make_log_at("01T23:50:00", "search", " Mug "),
            make_log_at("01T23:50:00", "search", "É"),
            make_log_at("01T23:50:00", "view"),
        ],
        *[
            make_log_at("02T00:05:00", "search", 7),
            make_log_at("02T00:20:00", "cart"),
            make_log_at("02T00:20:01", "purchase"),
        ],
        *[
            make_log_at("03T10:00:00", "search", "mug"),
            make_log_at("03T10:01:00", "search", "cup"),
            make_log_at("03T10:01:00", "purchase"),
        ],
    ]
    expected = [
        ("1", "mug", 2, 1, 1, 1, 0),
        ("1", "É", 1, 1, 1, 1, 0),
        ("1", "cup", 1, 1, 0, 0, 1),
    ]
    assert_same_rows(
        compute_keyword_outcomes(table(spark, "shop_logs", logs * 2)), expected
    )
