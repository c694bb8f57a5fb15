"""Boundary-condition tests that run each query on a small synthetic dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shoptrail.operators.rules import STANDARD_PAYLOAD_KEYS
from shoptrail.registry import QUERIES
from shoptrail.schemas import PAYLOAD_KEY_SCHEMA
from tests.records import make_event, make_category_row, make_log, make_view_log
from tests.support import assert_same_rows, write_data_folder

SETTINGS = {
    "site_formats": [{"log_format": "default", "site_ids": [1]}],
    "payload_keys": [
        dict(zip(PAYLOAD_KEY_SCHEMA.names, rule, strict=True))
        for rule in STANDARD_PAYLOAD_KEYS
    ],
}
NOON = "2019-02-01 12:00:00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_data_folder(tmp_path, **SETTINGS, **tables)
    )


def make_update_record(update_id, item_code, day, **fields):
    return make_category_row(
        "1",
        item_code,
        update_id=update_id,
        updated_at=datetime(2019, 6, day),
        is_deleted=not fields,
        **fields,
    )


def test_event_time_is_converted_and_truncated_or_null_if_unparseable(run):
    expected = [
        ("2019-06-30T15:00:00Z", "2019-06-30T15:00:00.000Z", "2019-07-01", "00:00:00"),
        (
            "2019-06-01T00:00:00.999-01:30",
            "2019-06-01T00:00:00.999-01:30",
            "2019-06-01",
            "10:30:00",
        ),
        ("2019-06-01T00:00:00+09:00", "2019-06-01T00:00:00+09:00", None, None),
        ("2019-02-29T00:00:00Z", "2019-02-29T00:00:00.000Z", None, None),
        (None, None, None, None),
    ]
    logs = [make_log("1", "view", timestamp=row[0]) for row in expected]
    assert_same_rows(
        run("normalize_event_time", shop_logs=logs).drop("maid", "siteseq"), expected
    )


def test_key_profile_uses_json_type_of_last_value(run):
    payloads = [
        {"a": "[1]", "b": {"c": 1}},
        {"a": [1]},
        '{"a": "x", "a": null}',
        '{"a": "cut',
        {},
    ]
    result_df = run(
        "payload_key_profile",
        shop_logs=[make_log("1", "view", payload) for payload in payloads],
    )
    assert_same_rows(
        result_df, [("1", "view", "a", 3, 1, 1, 1), ("1", "view", "b", 1, 0, 0, 0)]
    )


def test_drift_is_flagged_when_day_has_at_least_five_rows_and_under_half_match(run):
    stats_by_day = {1: (5, 2, True), 2: (6, 3, False), 3: (4, 0, False)}
    logs = [
        {
            **(make_view_log("a") if i < matching_count else make_log("1", "view", {})),
            "timestamp": f"2019-06-0{day}T01:00:00Z",
        }
        for day, (row_count, matching_count, _) in stats_by_day.items()
        for i in range(row_count)
    ]
    expected = [(1, date(2019, 6, day), *stats) for day, stats in stats_by_day.items()]
    assert_same_rows(run("payload_format_drift", shop_logs=logs), expected)


def test_item_is_idle_after_thirty_days_without_activity(run):
    history = [
        make_event("ann", "view", "a", "2019-03-01 12:00:00"),
        make_event("ann", "cart", "b", "2019-03-02 12:00:00"),
        make_event("ann", "login", "c", "2019-03-31 12:00:00"),
    ]
    result_df = run(
        "idle_catalog_items",
        activity_history=history,
        item_categories=[make_category_row("1", code) for code in "aabc"],
    )
    assert_same_rows(
        result_df, [("1", "a", date(2019, 3, 1), 30), ("1", "c", None, None)]
    )


def test_cross_shop_products_excludes_single_shop_products(run):
    history = [
        *[make_event("ann", "purchase", "a", NOON, intg_id="7")] * 2,
        make_event("ann", "view", "z", NOON, intg_id="7", shopping_id="2"),
        make_event("ann", "purchase", "b", NOON, intg_id="8"),
    ]
    expected = [("7", "1", 2, 0, 1, 1.0), ("7", "2", 2, 1, 0, 0.0)]
    assert_same_rows(run("cross_shop_products", activity_history=history), expected)


def test_browse_rank_propagates_to_next_view_only_within_session(run):
    view_times = {"a": "12:00:00", "b": "12:30:00", "c": "13:00:01"}
    history = [
        make_event("ann", "view", code, f"2019-02-01 {time}")
        for code, time in view_times.items()
    ]
    scores = {
        row.item_code: row.score
        for row in run("item_browse_rank", activity_history=history).collect()
    }
    # The expected score is the fixed point of a = 0.15 / 2 + 0.85 * (1 - a) / 2.
    assert scores == pytest.approx({"a": 20 / 57, "b": 37 / 57})


def test_affinity_share_denominator_includes_categories_outside_top_n(run):
    history = [
        make_event("ann", "view", str(code), NOON, intg_cat1=category)
        for code, category in enumerate("DDCBA")
    ]
    expected = [
        ("1", "ann", 1, "D", 2, 0.4),
        ("1", "ann", 2, "A", 1, 0.2),
        ("1", "ann", 3, "B", 1, 0.2),
    ]
    assert_same_rows(
        run("user_category_affinity", activity_history=history * 2), expected
    )


def test_dwell_time_ends_at_next_event_of_any_type_within_thirty_minutes(run):
    events = [
        ("view", "12:00:00"),
        ("view", "12:00:05"),
        ("login", "12:00:25"),
        ("view", "13:00:00"),
    ]
    events += [("view", "13:30:00"), ("cart", "14:00:01")]
    history = [
        make_event("ann", log_type, "a", f"2019-02-01 {time}")
        for log_type, time in events
    ]
    assert_same_rows(
        run("approx_dwell_percentiles", activity_history=history * 2),
        [("1", 3, 20, 1800, 1800)],
    )


def test_identity_clusters_link_accounts_transitively_and_ignore_placeholder_ids(run):
    links = [
        ("1", "ann", "phone"),
        ("1", "ann", "laptop"),
        ("2", "bo", "phone"),
        ("2", "ann", "tablet"),
    ]
    links += [
        ("1", "ann", "0"),
        ("2", "ann", "0"),
        *(("3", f"user{i}", "0") for i in range(19)),
    ]
    logs = [
        make_log(site_id, "view", userid=user_id, maid=maid)
        for site_id, user_id, maid in links
    ]
    result_df = run("identity_clusters", shop_logs=logs)
    assert_same_rows(
        result_df,
        [
            (1, "ann", "laptop", 2, 2),
            (2, "bo", "laptop", 2, 2),
            (2, "ann", "tablet", 1, 1),
        ],
    )


def test_item_is_popular_at_two_views_per_thousand(run):
    history = [
        make_event("ann", "view", code, NOON) for code in "a" * 1995 + "bbbb" + "c"
    ]
    expected = [("1", "a", 1995, 2000), ("1", "b", 4, 2000)]
    assert_same_rows(run("approx_popular_items", activity_history=history), expected)


def test_item_names_match_at_80_percent_similarity_and_only_across_shops(run):
    categories = [
        make_category_row("1", "new", item_name="Tall BLUE tea\tmug"),
        make_category_row("1", "own", item_name="tall blue tea mug", intg_id="6"),
        make_category_row("2", "near", item_name="tall blue tea mug set", intg_id="7"),
        make_category_row("2", "far", item_name="blue tea mug", intg_id="8"),
    ]
    assert_same_rows(
        run("match_items_across_shops", item_categories=categories),
        [("1", "new", "2", "near", "7", 0.8)],
    )


def test_category_versions_are_ordered_by_update_time_and_closed_by_delete(run):
    updates = [
        make_update_record(1, "a", 9),
        make_update_record(2, "a", 5, item_name="Cup"),
    ]
    result_df = run(
        "category_versions",
        item_categories=[make_category_row("1", "a", item_name="Mug")],
        category_updates=updates,
    )
    expected = [
        ("Mug", None, datetime(2019, 6, 5)),
        ("Cup", datetime(2019, 6, 5), datetime(2019, 6, 9)),
    ]
    assert_same_rows(result_df.select("item_name", "valid_from", "valid_to"), expected)
