"""Tests for boundary conditions and configurable thresholds in reports and data quality checks."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from shoptrail.quality import logs
from shoptrail.reports import identity, items, journeys, shops, users
from tests.records import make_event, make_log, make_view_log
from tests.support import assert_same_rows, table

START = datetime(2019, 2, 4, 23, 59, 50)


def time_at(seconds):
    return START + timedelta(seconds=seconds)


def make_activity_df(spark, *events):
    """Build an activity DataFrame from ``(user, log_type, item_code, seconds after START)`` tuples."""
    return table(
        spark,
        "activity_history",
        [make_event(*fields, str(time_at(seconds))) for *fields, seconds in events],
    )


def format_kst_timestamp(seconds):
    return f"{time_at(seconds).isoformat()}.000+09:00"


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    activity_df = make_activity_df(
        spark, *(("ann", "view", "a", seconds) for seconds in (0, 60, 120, 181))
    )
    sessions_df = users.sessionize(activity_df, gap=60).select(
        "session_no", "started_at", "ended_at", "views"
    )
    assert_same_rows(
        sessions_df,
        [(1, time_at(0), time_at(120), 3), (2, time_at(181), time_at(181), 1)],
    )


def test_funnel_counts_steps_only_in_order(spark):
    steps = {
        "all at once": [("view", 0), ("cart", 0), ("purchase", 0)],
        "carted again": [("view", 0), ("cart", 1), ("purchase", 2), ("cart", 3)],
        "bought before the cart": [
            ("cart", 0),
            ("view", 1),
            ("purchase", 2),
            ("cart", 3),
        ],
        "carted before the view": [("cart", 0), ("view", 1), ("purchase", 2)],
        "never viewed": [("cart", 0), ("purchase", 1)],
    }
    activity_df = make_activity_df(
        spark,
        *(
            ("ann", log_type, code, seconds)
            for code in steps
            for log_type, seconds in steps[code]
        ),
    )
    assert_same_rows(
        journeys.compute_funnel(activity_df), [("1", 4, 3, 2, 3 / 4, 2 / 3)]
    )


def test_cart_is_abandoned_one_second_after_timeout(spark):
    cart_events = [("ann", "cart", code, 0) for code in "abc"] + [
        ("ann", "cart", "undecided", 2)
    ]
    activity_df = make_activity_df(
        spark,
        *cart_events,
        ("ann", "purchase", "a", 100),
        ("ann", "purchase", "b", 101),
    )
    abandoned_df = journeys.find_abandoned_carts(activity_df, patience=100).select(
        "item_code", "bought_later_at"
    )
    assert_same_rows(abandoned_df, [("b", time_at(101)), ("c", None)])


def test_prior_views_are_counted_within_lookback_window(spark):
    view_events = [("ann", "view", "a", seconds) for seconds in (-1, 0, 90, 101)]
    activity_df = make_activity_df(
        spark,
        *view_events,
        ("ann", "purchase", "a", 100),
        ("ann", "purchase", "a", 202),
    )
    purchases_df = journeys.find_views_before_purchases(activity_df, lookback=100)
    assert_same_rows(
        purchases_df.select("prior_views", "seconds_to_buy"), [(2, 10), (0, None)]
    )


def test_active_user_count_excludes_users_outside_rolling_window(spark):
    visits = [("ann", 0), ("bo", 1), ("bo", 2), ("cy", 3), ("ann", 9)]
    activity_df = make_activity_df(
        spark, *((user, "login", None, day * 86_400) for user, day in visits)
    )
    expected = [(4, 1, 1), (5, 2, 1), (6, 2, 0), (7, 2, 1), (13, 1, 0)]
    active_users_df = shops.count_active_users(activity_df, periods=[3]).select(
        "activity_date", "users_3d", "new_users"
    )
    assert_same_rows(
        active_users_df, [(date(2019, 2, day), *counts) for day, *counts in expected]
    )


def test_tied_buyers_get_equal_scores(spark):
    purchase_counts = {"ann": 1, "bo": 1, "cy": 1, "di": 2, "ed": 3}
    activity_df = make_activity_df(
        spark,
        *(
            (user, "purchase", "a", n)
            for user in purchase_counts
            for n in range(purchase_counts[user])
        ),
    )
    scores_df = users.score_recency_frequency(activity_df).select(
        "purchases", "frequency_score", "recency_score"
    )
    assert_same_rows(scores_df, [(1, 1, 1)] * 3 + [(2, 4, 1), (3, 5, 1)])


def test_event_in_two_categories_counts_once_in_common_ancestors(spark):
    rows = [
        make_event("ann", "view", "a", str(START), intg_cat1="Home", intg_cat2=cat2)
        for cat2 in ("Cups", None)
    ]
    totals_df = items.aggregate_category_tree(
        table(spark, "activity_history", rows)
    ).filter("depth <= 2")
    assert_same_rows(
        totals_df.select("depth", "intg_cat1", "intg_cat2", "views", "users"),
        [
            (0, None, None, 1, 1),
            (1, "Home", None, 1, 1),
            (2, "Home", "Cups", 1, 1),
            (2, "Home", None, 1, 1),
        ],
    )


def test_anonymous_event_is_attributed_to_latest_user_within_lookback(spark):
    events = [("bo", 0), ("ann", 0), ("", 50), (None, 100), (None, 101), ("cy", 102)]
    logs_df = table(
        spark,
        "shop_logs",
        [
            make_log("1", "view", userid=user, timestamp=format_kst_timestamp(seconds))
            for user, seconds in events
        ],
    )
    attributed_df = identity.attribute_anonymous_events(logs_df, lookback=100).select(
        "event_at", "likely_userid", "seen_at"
    )
    assert_same_rows(
        attributed_df, [(time_at(100), "ann", time_at(0)), (time_at(101), None, None)]
    )


def test_bot_detection_window_spans_midnight_and_ignores_duplicates(spark):
    hits = [
        make_view_log("a", maid="fast", timestamp=format_kst_timestamp(seconds))
        for seconds in (8, 10, 12, 14)
    ]
    hits += [
        make_view_log("a", maid="slow", timestamp=format_kst_timestamp(seconds))
        for seconds in (8, 8, 10, 13)
    ]
    bots_df = logs.detect_bots(table(spark, "shop_logs", hits), min_hits=3, stretch=5)
    assert_same_rows(bots_df, [("1", "fast", 4, 3, time_at(12))])
