"""Tests for replacing PII with surrogates. All names, addresses and numbers in this file are synthetic."""

from __future__ import annotations

import re

import pytest

from shoptrail.llm import queries
from shoptrail.llm.entities import GIVEN_NAMES, GIVEN_NAME_TO_GROUP, find_mentions
from shoptrail.llm.pii import replace_pii
from shoptrail.llm.surrogates import (
    FORMAT_PRESERVING_ATTEMPTS,
    draw_surrogate,
    apply_original_format,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_extra_columns,
    make_documents_df,
    prose,
    read_sample_rows,
)
from tests.support import assert_same_rows

KEY = b"made up for the tests"


def shape(text):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize(
    "text, kind",
    [
        ("Sam.Roe7@mail.example.com", "email"),
        ("+1 (212) 555-0147", "phone"),
        ("212.555.0147", "phone"),
        ("+44 20 7946 0958", "phone"),
        ("+12125550147", "phone"),
        ("010-1234-5678", "phone"),
        ("4111 1111 1111 1111", "card"),
        ("378282246310005", "card"),
        ("078-05-1120", "ssn"),
        ("GB82 WEST 1234 5698 7654 32", "iban"),
        ("203.0.113.42", "ipv4"),
        ("2001:db8::8a2e:370:7334", "ipv6"),
    ],
)
def test_surrogates_are_distinct_valid_and_format_preserving(text, kind):
    (original,) = find_mentions(text)
    surrogates = {
        draw_surrogate(key, original.kind, original.value, attempt)
        for key in (KEY, b"other")
        for attempt in range(5)
    }
    assert len(surrogates - {original.value}) == 10
    for surrogate in surrogates:
        replaced = text[: original.start] + apply_original_format(
            text[original.start :], kind, surrogate
        )
        assert [
            (mention.kind, mention.value) for mention in find_mentions(f"({replaced}).")
        ] == [(kind, surrogate)]
        assert kind == "ipv6" or shape(replaced) == shape(text)


@pytest.mark.parametrize(
    "text",
    [
        "Apache License, Version 2.0.",
        "4111111111111112",
        "1.2.3.4.5",
        "300.1.1.1",
        "2019-06-01 10:00:00",
        "Mary ran.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_adjacent_entities_are_detected_separately():
    kinds = [
        mention.kind
        for mention in find_mentions(
            "+1 (212) 555-0147 203.0.113.42 4111111111111111 a@example.org"
        )
    ]
    assert kinds == ["phone", "ipv4", "card", "email"]


def test_given_names_are_permuted_within_gender_and_script():
    for names in GIVEN_NAMES.values():
        surrogates = {
            name: draw_surrogate(KEY, "given_name", name, 0)
            for name in map(str.lower, names)
        }
        assert set(surrogates.values()) == set(surrogates)
        assert all(name != surrogate for name, surrogate in surrogates.items())


@pytest.mark.parametrize(
    "name, form",
    [
        ("петрова", "[а-я]{4}ова"),
        ("παππας", "[α-ω]{4}ας"),
        ("김", "[가-힣]"),
        ("o'neil", "[aeiou]'[a-z]{4}"),
    ],
)
def test_family_names_preserve_script_and_gendered_suffix(name, form):
    assert re.fullmatch(form, draw_surrogate(KEY, "name", name, 0))


def test_surrogates_are_consistent_within_and_across_documents(spark):
    rows = [
        (1, "😀 Mary Quorn has (212) 555-0147. Ask Ms. Quorn, or QUORN, or Mary."),
        (None, f"{prose(1, 30_000)} Dr. Quorn has 212-555-0147"),
    ]
    result = replace_pii(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), KEY
    ).collect()
    spans = {
        row.doc_id: [row.text[e.start : e.end] for e in row.entities]
        for row in result
        if row.entities
    }
    given_name, family_name, phone = spans[1][:3]
    assert spans[1][3:] == [family_name, family_name.upper(), given_name]
    assert spans[None] == [family_name, phone[1:].replace(") ", "-")]
    assert GIVEN_NAME_TO_GROUP[given_name.lower()] == GIVEN_NAME_TO_GROUP["mary"]
    assert not re.search(
        "(?i)mary|quorn|555-0147", "".join(row.text or "" for row in result)
    )
    assert_same_rows(
        [(row.doc_id, row.text) for row in result if not row.entities], EDGE_CASE_ROWS
    )
    assert_keeps_extra_columns(result)


def test_surrogate_collisions_are_resolved(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.working_tables.MAX_BROADCAST_ROWS", -1)
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 5)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    assert len(
        {draw_surrogate(KEY, "ipv4", address, 0) for address in addresses}
    ) < len(addresses)
    result = replace_pii(
        make_documents_df(spark, [*enumerate(addresses)] * 2), KEY
    ).collect()
    surrogates = {row.text for row in result}
    assert len(result) == 2 * len(addresses)
    assert (
        len({(row.doc_id, row.text) for row in result})
        == len(surrogates - set(addresses))
        == len(addresses)
    )


def test_original_entities_do_not_remain_in_working_tables(spark, working_tables):
    replace_pii(make_documents_df(spark, [(1, "write to sam.roe@example.org")]), KEY)
    (remaining_path,) = working_tables()
    assert spark.read.parquet(remaining_path).isEmpty()


def test_surrogate_is_lengthened_after_format_preserving_attempts_are_exhausted():
    assert len(draw_surrogate(KEY, "name", "li", FORMAT_PRESERVING_ATTEMPTS + 1)) == 4


def test_empty_input(spark):
    assert replace_pii(make_documents_df(spark, []), KEY).collect() == []


def test_query_replaces_only_contact_details(spark, sample_dir):
    before = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    after = dict(
        queries.anonymised_documents(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert after.keys() == before.keys() and after != before
    for doc_id, text in before.items():
        contact_details = re.findall(r"\w+@\S+|\d{3}-\d{4}|(?:\d+\.){3}\d+", text)
        assert not [detail for detail in contact_details if detail in after[doc_id]]
        assert after[doc_id] == text or re.search(r"\d", text)
