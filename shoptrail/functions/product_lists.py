"""Regex-based cleaning of product lists such as ``["a","b"]``, as used by the load job.

Lists are not parsed as JSON. A comma that is not between quotes is removed along with one adjacent
character, so ``1,000`` becomes ``000``. Existing activity data was produced this way and new loads must
stay consistent with it; ``shoptrail.functions.payload.get_payload_elements`` is the lossless alternative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that the load job strips from a list, in order: commas inside values, then brackets and quotes.
INNER_COMMAS = r'[^"],+|,+[^"]'
LIST_PUNCTUATION = r'^\[|\]$|"'


def has_inner_commas(text: Column) -> Column:
    """Return whether ``drop_inner_commas`` would modify the text."""
    return text.contains(",") & text.rlike(INNER_COMMAS)


def drop_inner_commas(text: Column) -> Column:
    """Remove commas that do not separate quoted values."""
    # The regex is attempted at every position, so skip it for values without a comma (the common case).
    return F.when(
        text.contains(","), F.regexp_replace(text, INNER_COMMAS, "")
    ).otherwise(text)


def split_product_list(text: Column) -> Column:
    """Split a list or a single value into an array. ``[]`` yields one empty string."""
    return F.split(F.regexp_replace(drop_inner_commas(text), LIST_PUNCTUATION, ""), ",")


def last_path_segment(url: Column) -> Column:
    """Return the substring after the last ``/``: the whole URL if there is none, empty for a trailing slash."""
    return F.substring_index(url, "/", -1)
