"""Tests for column expressions, using hand-picked values and Python's JSON parser as a reference."""

from __future__ import annotations

import json
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.functions import identifiers, payload, product_lists, times
from shoptrail.functions.words import name_words
from tests.support import frame, session_settings


def evaluate(spark, expression, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression(F.col("text"))).collect())


def assert_maps(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/New_York"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_event_time_is_local_regardless_of_session_config(spark, zone, ansi):
    def format_local_time(text):
        seconds = times.parse_log_seconds(text)
        return F.concat(
            times.format_date(seconds), F.lit(" "), times.format_time(seconds)
        )

    expected = {
        "2019-06-01T01:43:09Z": "2019-06-01 10:43:09",
        "2019-06-01T20:43:09.999Z": "2019-06-02 05:43:09",
        "2019-06-01T01:43:09.000+09:00": "2019-06-01 01:43:09",
        "2019-12-31T23:00:00.000-03:30": "2020-01-01 11:30:00",
        "2019-03-09T17:30:00Z": "2019-03-10 02:30:00",
        "1969-12-31T14:59:59.500Z": "1969-12-31 23:59:59",
        "2020-02-29T00:00:00Z": "2020-02-29 09:00:00",
        "2019-02-29T00:00:00Z": None,
        "2019-06-01T01:43:09+09:00": None,
        "2019-06-01T01:43:09.000+25:00": None,
        "2019-06-01T01:43:09": None,
        " 2019-06-01T01:43:09Z": None,
        "2019-06-01T01:43:09Z\n": None,
        "": None,
        None: None,
    }
    with session_settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert_maps(spark, format_local_time, expected)


def test_stored_date_and_time_require_exact_format(spark):
    def parse_seconds(text):
        return times.parse_stored_seconds(
            F.substring_index(text, "|", 1), F.substring_index(text, "|", -1)
        )

    invalid_times = [
        "10:00:00.123",
        "10:00:00Z",
        "10:00:00.000+09:00",
        "10:00",
        "24:00:00",
        "10:00:00\n",
        "",
    ]
    invalid = [
        *(f"1970-01-02|{time}" for time in invalid_times),
        "1970-02-30|10:00:00",
        "1970-1-2|10:00:00",
        None,
    ]
    assert_maps(
        spark, parse_seconds, {"1970-01-02|10:00:00": 122_400} | dict.fromkeys(invalid)
    )


def test_with_milliseconds_pads_only_whole_second_utc_timestamps(spark):
    expected = {
        "2019-06-01T01:43:09Z": "2019-06-01T01:43:09.000Z",
        "at 1-2-3T4:5:6Z!": "at 1-2-3T4:5:6.000Z!",
        "2019-06-01T01:43:09.789Z": "2019-06-01T01:43:09.789Z",
        "2019-06-01T01:43:09+09:00": "2019-06-01T01:43:09+09:00",
        None: None,
    }
    assert_maps(spark, times.with_milliseconds, expected)


def test_site_id_accepts_only_integers(spark):
    valid = {
        "45": 45,
        " 45 ": 45,
        "0045": 45,
        "+45": 45,
        "-045": -45,
        "3100000417": 3100000417,
    }
    invalid = dict.fromkeys(
        ["45.0", "4 5", "4e1", "\t45", "undefined", "", "9" * 19, None]
    )
    assert_maps(spark, identifiers.site_id, valid | invalid)


def test_user_id_is_truncated_by_code_points(spark):
    assert_maps(
        spark, identifiers.cut_user_id, {"🎁" * 101: "🎁" * 100, "": "", None: None}
    )


def test_fingerprint_distinguishes_nulls_empty_strings_and_positions(spark):
    values = [None, "", "a", "aa"]
    df = frame(
        spark, "x string, y string", [(x, y) for x in values for y in values] * 2
    )
    assert (
        df.select(identifiers.fingerprint("x", "y")).distinct().count()
        == len(values) ** 2
    )


def test_split_product_list_preserves_known_quirks(spark):
    expected = {
        '["a","b"]': ["a", "b"],
        "plain": ["plain"],
        "a,b": ["b"],
        '["a,b","c"]': ["b", "c"],
        "1,000": ["000"],
        "[1,2,3]": ["3"],
        '["a",null]': ["aull"],
        '["a,","b"]': ["", "b"],
        "a,,b": ["b"],
        "🎁,b": ["b"],
        ",": ["", ""],
        "[]": [""],
        "[new] mug [2]": ["new] mug [2"],
        None: None,
    }
    assert_maps(spark, product_lists.split_product_list, expected)


def test_last_path_segment(spark):
    expected = {
        "https://shop.example/p/12": "12",
        "p/12/": "",
        "p/12?x=1": "12?x=1",
        "12": "12",
        None: None,
    }
    assert_maps(spark, product_lists.last_path_segment, expected)


def test_name_words_lowercases_only_ascii(spark):
    assert_maps(
        spark,
        name_words,
        {" Red\tMUG\r\nred É": ["mug", "red", "É"], " ": [], None: None},
    )


def extract_values_for_key_k(spark, texts):
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(
        payload.with_payload_values(
            df, F.col("text"), ["K", "k", "other"], value=F.lit("k")
        ).collect()
    )


def test_payload_cannot_escape_its_json_wrapper(spark):
    # Synthetic malformed payloads, each crafted to be mistaken for a complete payload.
    suffixes = [
        ",null] junk",
        ",{}]} junk",
        '],"x":[{}',
        '],"objects":[{"k": 2}',
        ', {"k": 2}]}',
    ]
    texts = [
        *(f'{{"k": 1}}{suffix}' for suffix in suffixes),
        '{"other": "a\\q, "k": 1}',
    ]
    assert (
        extract_values_for_key_k(spark, texts)
        == evaluate(spark, payload.parse_payload, texts)
        == dict.fromkeys(texts)
    )


def test_integers_keep_full_precision_and_other_numbers_become_doubles(spark):
    numbers = {
        "9" * 30: "9" * 30,
        "-7": "-7",
        "1.50": "1.5",
        "12345678.5": "1.23456785E7",
        "1e400": '"Infinity"',
    }
    expected = {f'{{"k": {raw}}}': parsed for raw, parsed in numbers.items()}
    assert extract_values_for_key_k(spark, expected) == expected


def test_payload_values_follow_strict_json(spark):
    # The malformed payloads are synthetic.
    expected = {
        '{"k": "x\\"y\\u00e9"}': 'x"yé',
        '{"k": [ "a b" , 1, null ]}': '["a b",1,null]',
        '{"k": {"z": true, "a": "\\ud83c\\udf81"}}': '{"z":true,"a":"🎁"}',
        '{"k": ["🎁", "\\\\uD83C", "\\n\\""]}': '["🎁","\\\\uD83C","\\n\\""]',
        '{"k": "[\\"\\\\uD83C\\\\uDF81\\"]"}': '["\\uD83C\\uDF81"]',
        ' {"k": 1, "k": 2} ': "2",
        '{"k": 1, "k": null}': None,
        '{"K": 1, "data": {"k": 1}}': None,
        "{'k': 1}": None,
        '{"k": "raw\ttab"}': None,
        '{"k": 1, "n": NaN}': None,
        '{"k": 1} trailing': None,
        '{"k": 1}]': None,
        '{"k": 1},{"k": 2}': None,
        '{"k": 1': None,
        '[{"k": 1}]': None,
        "": None,
        None: None,
    }
    assert extract_values_for_key_k(spark, expected) == expected


def test_large_payload_is_not_truncated(spark):
    names = ['가 "x" 🎁' * 100_000, "last"]
    text = json.dumps({"filler": "\\" * 500_000, "k": names})
    assert extract_values_for_key_k(spark, [text]) == {text: to_payload_text(names)}


def parse_json_object(text):
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return None
    return value if isinstance(value, dict) else None


def to_payload_text(value):
    is_null_or_string = value is None or isinstance(value, str)
    return (
        value
        if is_null_or_string
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def test_corrupted_payloads_are_accepted_only_if_python_accepts_them(spark):
    # Fuzz the parser with random mutations of one synthetic payload.
    rng = Random(3)
    original = '{"k": ["a", 1, {"x": null}], "n": "b\\"c", "t": true}'
    texts = set()
    for _ in range(6000):
        text = original
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice(["", *'{}[]",:\\ 1', "null"])
                + text[start + rng.randint(0, 2) :]
            )
        texts.add(text)
    expected = {text: parse_json_object(text) is not None for text in texts}
    assert_maps(spark, lambda text: payload.parse_payload(text).isNotNull(), expected)
    assert extract_values_for_key_k(spark, texts) == {
        text: to_payload_text((parse_json_object(text) or {}).get("k"))
        for text in texts
    }


TEXTS = st.text('ab ,:"\\[]{}/\nuD8é가🎁', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)


@given(values=st.lists(JSON_VALUES, min_size=40, max_size=40), escaped=st.booleans())
@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_payload_values_and_elements_match_python_json(spark, values, escaped):
    def extract_elements(text):
        parsed = payload.parse_payload(text)
        key = F.lit("k")
        return payload.get_payload_elements(
            parsed, payload.parse_type_skeleton_if_needed(text, parsed), key
        )

    def get_expected_elements(value):
        elements = (
            value if isinstance(value, list) else [] if value is None else [value]
        )
        return [to_payload_text(element) for element in elements]

    cases = {json.dumps({"k": value}, ensure_ascii=escaped): value for value in values}
    assert extract_values_for_key_k(spark, cases) == {
        text: to_payload_text(value) for text, value in cases.items()
    }
    assert_maps(
        spark,
        extract_elements,
        {text: get_expected_elements(value) for text, value in cases.items()},
    )
