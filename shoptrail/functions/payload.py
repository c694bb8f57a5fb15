"""Parse the JSON payload of a log row.

A payload is parsed once: into a struct if the required keys are known, as in the load job, or otherwise
into a map of all its top-level keys. In both cases the lookup key may vary per row.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SURROGATE_ESCAPE = r"\uD"

# Marks the start and end of the JSON envelope around a payload. Randomized per run so no payload can spoof it.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"

# Matches the contents of a JSON string literal. Possessive quantifiers avoid backtracking on long strings.
STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_payload(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level entries; null unless the text is exactly one object.

    Strings are unescaped; other values are serialized as compact JSON. All entries of a duplicate key
    are retained, so read values with ``get_payload_value``.
    """
    return evaluate_once(
        _parse_with_sentinel(text, MapType(StringType(), StringType())),
        lambda envelope: F.when(_is_well_formed(envelope), envelope[_SENTINEL_KEY][0]),
    )


def parse_type_skeleton(text: Column) -> Column:
    """Parse like ``parse_payload``, but with all string values emptied to expose each value's JSON type.

    Strings become ``''``, so only actual arrays start with ``[``. Errors inside string values are
    not detected, so this cannot be used to validate the payload.
    """
    key_or_value_pattern = rf'"(?:({STRING_BODY})"(?=\s*+:)|{STRING_BODY}")'
    return parse_payload(F.regexp_replace(text, key_or_value_pattern, '"$1"'))


def get_payload_value(payload: Column, key: Column) -> Column:
    """Return the value for ``key``: the last one if the key is duplicated, or null if it is missing."""
    return F.try_element_at(
        F.map_values(F.map_filter(payload, lambda k, _: k == key)), F.lit(-1)
    )


def with_payload_values(
    df: DataFrame, text: Column, possible_keys: Iterable[str], **keys: Column
) -> DataFrame:
    """Add a column for each of ``keys``, as in ``get_payload_value``. Each key must be in ``possible_keys``.

    The parser skips all other keys. Emoji inside arrays and objects stay unescaped. Integers keep their
    digits; other numbers are serialized as doubles, so ``1.50`` becomes ``1.5``.
    """
    field_names = sorted(set(possible_keys))
    payload_schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, _SENTINEL_KEY)]
    )
    # Rename fields by position, because Spark cannot distinguish names that differ only in case.
    fields_ddl = ", ".join(
        [
            *(f"value_{index}: string" for index in range(len(field_names))),
            f"{_SENTINEL_KEY}: string",
        ]
    )
    parsed = _parse_with_sentinel(text, payload_schema).cast(
        f"struct<{_SENTINEL_KEY}: array<struct<{fields_ddl}>>, damaged: string>"
    )

    def extract_value(envelope: Column, key: Column) -> Column:
        value = F.when(key.isNull(), F.lit(None).cast("string"))
        for index, name in enumerate(field_names):
            value = value.when(
                key == name, envelope[_SENTINEL_KEY][0][f"value_{index}"]
            )
        return value

    def unescape_value(value: Column, key: Column) -> Column:
        # Nest the conditions so that the second parse runs only for the rare values with a surrogate escape.
        unescaped = F.when(
            get_payload_value(parse_type_skeleton(text), key) == "", value
        ).otherwise(_unescape_surrogates(value))
        return F.when(value.contains(_SURROGATE_ESCAPE), unescaped).otherwise(value)

    envelope = F.col("_frame")
    return (
        df.withColumn("_frame", parsed)
        .withColumns(
            {
                name: F.when(_is_well_formed(envelope), extract_value(envelope, key))
                for name, key in keys.items()
            }
        )
        .withColumns(
            {name: unescape_value(F.col(name), key) for name, key in keys.items()}
        )
        .drop("_frame")
    )


def parse_type_skeleton_if_needed(text: Column, payload: Column) -> Column:
    """Apply ``parse_type_skeleton`` if any ``payload`` value looks like an array or object, else return null."""
    is_ambiguous = F.exists(
        F.map_values(payload),
        lambda value: value.startswith("[") | value.startswith("{"),
    )
    return F.when(is_ambiguous, parse_type_skeleton(text))


def get_payload_elements(payload: Column, type_skeleton: Column, key: Column) -> Column:
    """Return the value for ``key`` as an array: its elements if an array, empty if null, else a single element."""

    def to_elements(value: Column, shape: Column) -> Column:
        return (
            F.when(value.isNull(), F.array().cast("array<string>"))
            .when(
                shape.startswith("["),
                F.zip_with(parse_array(value), parse_array(shape), _element_text),
            )
            .otherwise(F.array(_element_text(value, shape)))
        )

    # As in ``evaluate_once``, the single-element arrays ensure that each lookup is evaluated only once.
    return F.zip_with(
        F.array(get_payload_value(payload, key)),
        F.array(get_payload_value(type_skeleton, key)),
        to_elements,
    )[0]


def parse_array(text: Column) -> Column:
    """Parse a JSON array into an array of strings, or null if it is malformed."""
    return F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def _parse_with_sentinel(text: Column, object_type: DataType) -> Column:
    """Parse ``text`` inside a sentinel envelope, since Spark otherwise ignores content after the first value."""
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    schema = StructType(
        [
            StructField(_SENTINEL_KEY, ArrayType(object_type)),
            StructField("damaged", StringType()),
        ]
    )
    return F.from_json(
        wrapped_json,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )


def _is_well_formed(envelope: Column) -> Column:
    """Return whether the envelope parsed without errors and has exactly one value before the sentinel."""
    objects = envelope[_SENTINEL_KEY]
    return envelope["damaged"].isNull() & F.when(
        F.size(objects) == 2, objects[1][_SENTINEL_KEY].isNotNull()
    )


def _element_text(element: Column, shape: Column) -> Column:
    is_escaped = (shape != "") & element.contains(_SURROGATE_ESCAPE)
    return F.when(is_escaped, _unescape_surrogates(element)).otherwise(element)


def _unescape_surrogates(json_text: Column) -> Column:
    """Decode surrogate escapes such as ``\\uD83C\\uDF81`` from Spark's JSON writer, preserving all other escapes.

    All other backslashes and quotes are escaped first, then the text is parsed as a JSON string.
    """
    escaped = F.replace(json_text, F.lit("\\\\"), F.lit(r"\u005c\u005c"))
    escaped = F.regexp_replace(escaped, r'\\(?!u005c|uD[89A-F])|"', r"\\$0")
    return F.get_json_object(F.concat(F.lit('["'), escaped, F.lit('"]')), "$[0]")
