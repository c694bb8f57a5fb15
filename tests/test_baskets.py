"""Tests that basket reports remain exact and efficient when the data contains bulk orders."""

from __future__ import annotations

from random import Random

import pytest

from shoptrail.definitions import load_sql_definition
from shoptrail.reports.baskets import bought_together, frequent_sets
from shoptrail.sources.tables import read_table
from tests.records import make_event
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_rows,
    write_data_folder,
)

BULK_ORDER = [f"item{number:05d}" for number in range(30_000)]
REPORTS = {
    "items_bought_together": bought_together,
    "frequent_item_sets": frequent_sets,
}


def make_purchases(*baskets):
    return [
        make_event(f"user{i}", "purchase", code, "2019-02-01 10:00:00")
        for i, codes in enumerate(baskets)
        for code in codes
    ]


def make_purchases_df(spark, folder, *baskets):
    return read_table(
        spark,
        write_data_folder(folder, activity_history=make_purchases(*baskets)),
        "activity_history",
    )


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    """Return a data directory with a mix of small baskets and large, heavily overlapping ones."""
    rng, codes = Random(4), BULK_ORDER[:40]
    baskets = [
        codes[:30],
        codes[10:],
        codes[5:25],
        *(rng.sample(codes, rng.randint(1, 5)) for _ in range(50)),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("baskets"), activity_history=make_purchases(*baskets)
    )


@pytest.mark.parametrize("bulk_size", [2, 8])
@pytest.mark.parametrize("name", REPORTS)
def test_result_is_independent_of_bulk_size(spark, mixed_dir, name, bulk_size):
    result = REPORTS[name](
        read_table(spark, mixed_dir, "activity_history"), bulk_size=bulk_size
    )
    assert_matches_sql(result, load_sql_definition(name), mixed_dir)


def test_duplicate_bulk_order_is_not_expanded_into_all_pairs(spark, tmp_path):
    *_, second_last, last = BULK_ORDER
    activity_df = make_purchases_df(
        spark, tmp_path, BULK_ORDER, BULK_ORDER, [second_last, last]
    )
    result = (
        bought_together(activity_df)
        .select("item_code", "place", "other_code", "baskets_together")
        .collect()
    )
    assert len(result) == 5 * len(BULK_ORDER)
    expected = [
        (last, 1, second_last, 3),
        *((last, 2 + n, BULK_ORDER[n], 2) for n in range(4)),
    ]
    assert_same_rows([row for row in result if row.item_code == last], expected)


def test_partially_overlapping_bulk_orders_do_not_shuffle_all_pairs(spark, tmp_path):
    rng = Random(12)
    activity_df = make_purchases_df(
        spark, tmp_path, *(rng.sample(BULK_ORDER[:1000], 500) for _ in range(12))
    )
    result = bought_together(activity_df)
    assert_matches_sql(
        result, load_sql_definition("items_bought_together"), str(tmp_path)
    )
    assert 0 < count_shuffled_rows(result) < 12 * 500 * 499 / 20


def test_bulk_order_counts_toward_support_of_small_basket_itemsets(spark, tmp_path):
    triples = [BULK_ORDER[start : start + 3] for start in range(0, len(BULK_ORDER), 3)]
    result = frequent_sets(make_purchases_df(spark, tmp_path, BULK_ORDER, *triples))
    assert_same_rows(
        result.groupBy("set_size", "baskets").count(),
        [(2, 2, 3 * len(triples)), (3, 2, len(triples))],
    )
