"""Tests for benchmark decontamination, using synthetic questions."""

from __future__ import annotations

import re

import pytest

from shoptrail.llm import queries
from shoptrail.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame

TEMPLATE = (
    "{0} walks {4} {6} to school and then {1} walks another {5} {7} to the old library, "
    "where {2} meets a friend. How far has {3} walked in all?"
)
QUESTION = TEMPLATE.format("Robin", "Robin", "Robin", "Robin", 3, 2.5, "miles", "miles")
ARITHMETIC_ITEM = "12 + 7 * 3 - 41 / 2 + 19 * 5 - 8 + 64"
SHORT_ITEM = "name the largest moon of saturn"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ARITHMETIC_ITEM),
    (3, SHORT_ITEM),
    (4, "the end"),
    (5, None),
    (6, ""),
    (None, prose(7, 30)),
]

CASES = {
    f"{prose(1, 40)}\n{QUESTION} {prose(2, 40)}": [(1, False)],
    QUESTION.upper(): [(1, False)],
    QUESTION.title(): [(1, False)],
    SHORT_ITEM.title(): [(3, False)],
    prose(4, 40).title(): [],
    re.sub(r"[,?]|\. ", " \n", QUESTION.lower()): [(1, False)],
    QUESTION.replace("another", "yet another"): [(1, False)],
    f"{prose(3, 30_000)} {QUESTION}": [(1, False)],
    TEMPLATE.format("Sasha", "Sasha", "Sasha", "Sasha", "1,200", "seven", "km", "km"): [
        (1, True)
    ],
    TEMPLATE.format("Sasha", "Kim", "Alex", "Noor", 4, 9, "km", "hours"): [],
    QUESTION[:45]: [],
    f"Work out {ARITHMETIC_ITEM}. Then {SHORT_ITEM}.": [(2, False), (3, False)],
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14": [],
    "and that is the end of it": [],
    f"so {prose(7, 30)}": [(None, False)],
}


def make_benchmark_df(spark, items):
    return with_clashing_columns(frame(spark, "item_id long, text string", items))


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1])
def test_detects_copied_and_reparameterised_questions(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "shoptrail.llm.working_tables.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    rows = find_benchmark_items(
        make_documents_df(spark, [*enumerate(CASES), *EDGE_CASE_ROWS]),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    ).collect()
    assert len(rows) == len(CASES) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert [
            (m.item_id, m.reparameterised) for m in row.benchmark_matches
        ] == CASES.get(row.text, []), row.doc_id
    assert_keeps_extra_columns(rows)


def test_detects_reparameterised_questions_with_many_slots(spark):
    # The questions and the names in them are synthetic.
    format_money_question = (
        "{0} has {4} {6} and {1} has {5} {6}. How many {6} do {2} and {3} have?".format
    )
    numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 30))) for start in (1, 101)
    )
    list_formatters = [
        "Find the mean of these: {}".format,
        "{} add up to what?".format,
        "Sort all of {} by size".format,
    ]
    items = [
        format_money_question("Tom", "Ann", "Tom", "Ann", 5, 7, "dollars"),
        *(formatter(numbers) for formatter in list_formatters),
    ]
    reparameterised_question = format_money_question(
        "Eve", "Kim", "Eve", "Kim", 12, 30, "euros"
    )
    expected = {
        items[0]: [(0, 17, False)],
        reparameterised_question: [(0, 17, True)],
        f"{prose(1, 40)} {other_numbers} {reparameterised_question} {other_numbers} {prose(2, 40)}": [
            (0, 17, True)
        ],
        format_money_question("Eve", "Kim", "Noor", "Alex", 12, 30, "euros"): [],
        list_formatters[0](other_numbers): [(1, 35, True)],
        list_formatters[1](other_numbers): [(2, 34, True)],
        list_formatters[2](other_numbers): [(3, 35, True)],
        # The first half matches all three lists verbatim; inconsistent values in the second half must not mask those matches.
        list_formatters[2]([*range(1, 16), *[0] * 15]): [
            (1, 15, False),
            (2, 15, False),
            (3, 18, False),
        ],
        other_numbers: [],
    }
    rows = find_benchmark_items(
        make_documents_df(spark, [*enumerate(expected)]),
        make_benchmark_df(spark, [*enumerate(items)]),
    ).collect()
    actual = {
        row.text: [
            (m.item_id, m.tokens, m.reparameterised) for m in row.benchmark_matches
        ]
        for row in rows
    }
    assert actual == expected


def test_drops_contaminated_rows_by_text_regardless_of_doc_id(spark):
    rows = [
        (9003, QUESTION),
        (None, QUESTION),
        (1, QUESTION),
        (1, QUESTION),
        *EDGE_CASE_ROWS,
    ]
    clean_rows = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in clean_rows], EDGE_CASE_ROWS)
    assert_keeps_extra_columns(clean_rows)


def test_shared_boilerplate_causes_no_matches_or_join_explosion(spark):
    boilerplate = "answer each of the following questions as well as you can"
    documents_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat(repeat('so ', id % 50), '{boilerplate}') AS text"
    )
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{boilerplate} {prose(i, 10)}") for i in range(2000)]
    )
    assert drop_contaminated(documents_df, benchmark_df).count() == 20_000


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_query_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [
        (item_id, text.upper())
        for item_id, text in read_sample_rows(
            sample_dir, "benchmark", "item_id", "text"
        )
    ]
    expected_matches = [
        (
            doc_id,
            ",".join(
                str(item_id)
                for item_id, item_text in sorted(items)
                if item_text in text.upper()
            ),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "items", "contaminated"
    )
    assert_same_rows(
        result,
        [(doc_id, item_ids, bool(item_ids)) for doc_id, item_ids in expected_matches],
    )
