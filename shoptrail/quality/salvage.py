"""Recover products from payloads that the regular load fails to extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.payload import (
    STRING_BODY,
    evaluate_once,
    parse_array,
    parse_payload,
    get_payload_value,
)
from shoptrail.functions.product_lists import last_path_segment
from shoptrail.operators.extract import apply_rules, filter_matching_rules
from shoptrail.operators.joins import broadcast_if_small, skew_join
from shoptrail.operators.rules import group_rules_by_keys
from shoptrail.schemas import MONTH

# Match only complete values: a truncated code could be another item's valid code.
_SCALAR_PATTERN = rf'(?:"{STRING_BODY}"|null|-?\d++(?:\.\d++)?(?=\s*+[,\]}}]))'
_ARRAY_START_PATTERN = rf"\[\s*+{_SCALAR_PATTERN}(?:\s*+,\s*+{_SCALAR_PATTERN})*+"
# Skip all other strings, complete or truncated, so that braces inside them are not tokenized.
_OTHER_STRING_PATTERN = rf'(?<!\\)"{STRING_BODY}(?:"(?=\s*+(?:[,:\]}}]|\z))|\\?\z)'

_OBJECT_TYPE = "struct<codes: array<string>, names: array<string>>"
_PRODUCTS_TYPE = "array<struct<code: string, name: string>>"
_LOG_COLUMNS = ("maid", "siteseq", "userid", "timestamp", "logtype", MONTH)


def recover_products(
    logs: DataFrame, rules: DataFrame, payload_keys: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per product recovered from log rows that match none of their site's rules.

    The raw payload is searched for keys case-insensitively and at any depth. The site's own rules take
    priority over other formats. Every code is extracted and paired only with a name from the same
    JSON object. ``log_format`` is the format whose keys matched, and ``damage`` classifies the error:

    * 'cut_off': the JSON is truncated or malformed;
    * 'wrapped': the object is nested in an array, under another key or in a JSON string;
    * 'wrong_case': the keys differ in letter case;
    * 'other_format': the keys belong to another log format;
    * 'no_name': the code is present, but the load drops it because the name is missing.

    ``in_catalog`` indicates whether the code exists in the category table, which is also used to fill
    missing names. ``name_source`` is 'payload', 'catalog' or null.
    """
    products = _explode_recovered_products(
        _with_best_attempt(_find_unmatched_logs(logs, rules, payload_keys))
    )
    catalog = categories.groupBy(
        F.col("shopping_id").alias("siteseq"), F.col("item_code").alias("productCode")
    ).agg(
        F.min(F.nullif("item_name", F.lit(""))).alias("item_name"),
        F.lit(True).alias("in_catalog"),
    )
    name_source = F.when(F.col("name").isNotNull(), "payload").when(
        F.col("item_name").isNotNull(), "catalog"
    )
    return skew_join(products, catalog, ["siteseq", "productCode"], "left").select(
        *_LOG_COLUMNS,
        "log_format",
        "damage",
        "item_position",
        "productCode",
        F.coalesce("name", "item_name").alias("productName"),
        name_source.alias("name_source"),
        F.col("in_catalog").isNotNull().alias("in_catalog"),
    )


def _find_unmatched_logs(
    logs: DataFrame, rules: DataFrame, payload_keys: DataFrame
) -> DataFrame:
    """Return log rows that match none of their ``own_rules``, with the ``known_rules`` for their event type."""
    rule_sets = group_rules_by_keys(rules, ["site_id", "logtype"], "own_rules").join(
        group_rules_by_keys(payload_keys, ["logtype"], "known_rules"), "logtype"
    )
    is_unmatched = (
        F.size(filter_matching_rules(F.col("custom"), F.col("own_rules"))) == 0
    )
    return apply_rules(logs, broadcast_if_small(rule_sets)).filter(is_unmatched)


def _with_best_attempt(unmatched_logs: DataFrame) -> DataFrame:
    """Add ``best``, the parse result of the best-matching rule, or null if no rule finds a code."""
    custom = F.col("custom")
    unquoted = F.when(
        custom.startswith('"'), F.get(parse_array(_wrap_in_brackets(custom)), 0)
    )
    # Each attempt recompiles its regexes per row, so prefilter the rules with a cheap substring check.
    candidate_rules = F.filter(
        F.array_union("own_rules", "known_rules"),
        lambda rule: F.col("lowered").contains(F.lower(rule["code_key"])),
    )
    successful_attempts = F.filter(
        F.transform(candidate_rules, _try_rule),
        lambda attempt: F.size(attempt["products"]) > 0,
    )
    text_columns = {"text": F.coalesce(unquoted, custom), "lowered": F.lower(custom)}
    return unmatched_logs.withColumns(text_columns).withColumn(
        "best", F.array_min(successful_attempts)
    )


def _try_rule(rule: Column) -> Column:
    """Parse the payload with one rule. Results sort best first: the site's own rules, then those that find names."""
    return evaluate_once(
        _parse_products(F.col("text"), rule["code_key"], rule["name_key"]),
        lambda products: F.struct(
            (~F.array_contains("own_rules", rule)).alias("is_foreign"),
            (F.size(F.array_compact(products["name"])) == 0).alias("lacks_names"),
            rule.alias("rule"),
            products.alias("products"),
        ),
    )


def _parse_products(text: Column, code_key: Column, name_key: Column) -> Column:
    """Extract ``(code, name)`` pairs from all complete values under the two keys, tolerating malformed JSON.

    The parser keeps a stack of open objects. Each object accumulates its own codes and names, which are
    zipped by position when the object closes or the input ends.
    """
    key_pattern = F.concat(
        F.lit(r'(?i:"(?:\Q'),
        code_key,
        F.lit(r"\E|\Q"),
        name_key,
        F.lit(r'\E)")\s*+:\s*+(?!null)'),
    )
    token_pattern = F.concat(
        F.lit("("),
        key_pattern,
        F.lit(
            f"(?:{_ARRAY_START_PATTERN}|{_SCALAR_PATTERN})|[{{}}])|{_OTHER_STRING_PATTERN}"
        ),
    )
    empty_object = F.struct(F.array(), F.array()).cast(_OBJECT_TYPE)

    def zip_products(values: Column) -> Column:
        return F.slice(
            F.arrays_zip(values["codes"], values["names"]).cast(_PRODUCTS_TYPE),
            1,
            F.size(values["codes"]),
        )

    def consume_token(state: Column, token: Column) -> Column:
        current = state["own"]
        stack = state["outer"]
        products = state["done"]
        updated = F.struct(
            F.concat(current["codes"], _extract_entry_values(token, code_key)),
            F.concat(current["names"], _extract_entry_values(token, name_key)),
        )
        parent = F.when(F.size(stack) > 0, stack[0]).otherwise(empty_object)
        return (
            F.when(
                token == "{",
                _build_parser_state(
                    empty_object, F.array_prepend(stack, current), products
                ),
            )
            .when(
                token == "}",
                _build_parser_state(
                    parent,
                    F.slice(stack, 2, F.size(stack)),
                    F.concat(products, zip_products(current)),
                ),
            )
            .otherwise(_build_parser_state(updated, stack, products))
        )

    return F.aggregate(
        F.array_remove(F.regexp_extract_all(text, token_pattern), ""),
        _build_parser_state(empty_object, F.array(), F.array()),
        consume_token,
        lambda state: F.concat(
            state["done"],
            F.flatten(
                F.transform(F.array_prepend(state["outer"], state["own"]), zip_products)
            ),
        ),
    )


def _build_parser_state(current: Column, stack: Column, products: Column) -> Column:
    return F.struct(current, stack, products).cast(
        f"struct<own: {_OBJECT_TYPE}, outer: array<{_OBJECT_TYPE}>, done: {_PRODUCTS_TYPE}>"
    )


def _extract_entry_values(entry: Column, key: Column) -> Column:
    """Return the values of a ``"key": ...`` entry, or an empty array if the key does not match."""
    values = parse_array(
        _wrap_in_brackets(
            F.ltrim(F.substr(entry, F.length(key) + 3), F.lit(":[ \t\r\n"))
        )
    )
    has_key = F.lower(entry).startswith(F.concat(F.lit('"'), F.lower(key), F.lit('"')))
    return F.coalesce(F.when(has_key, values), F.array())


def _explode_recovered_products(parsed_logs: DataFrame) -> DataFrame:
    """Explode the ``best`` attempt into one row per product."""
    code = F.col("product.code")
    code_from_url = last_path_segment(
        F.regexp_replace(code, r"(?s)/*(?:[?#].*)?\z", "")
    )
    return (
        parsed_logs.select(
            "*", F.posexplode("best.products").alias("offset", "product")
        )
        .select(
            *_LOG_COLUMNS,
            "best.rule.log_format",
            _classify_payload_error(F.col("custom"), F.col("best")).alias("damage"),
            (F.col("offset") + 1).alias("item_position"),
            F.when(F.col("best.rule.code_in_url"), code_from_url)
            .otherwise(code)
            .alias("productCode"),
            "product.name",
        )
        .filter(F.col("productCode") != "")
    )


def _classify_payload_error(custom: Column, best_attempt: Column) -> Column:
    payload = parse_payload(custom)
    code_key = best_attempt["rule"]["code_key"]
    is_top_level = F.exists(
        F.map_keys(payload), lambda key: F.lower(key) == F.lower(code_key)
    )
    return (
        F.when(
            payload.isNull() & F.try_parse_json(_wrap_in_brackets(custom)).isNull(),
            "cut_off",
        )
        .when(payload.isNull() | ~is_top_level, "wrapped")
        .when(best_attempt["is_foreign"], "other_format")
        .when(
            best_attempt["lacks_names"]
            & get_payload_value(payload, code_key).isNotNull(),
            "no_name",
        )
        .otherwise("wrong_case")
    )


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))
