"""Tokenization of product names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_words(name: Column) -> Column:
    """Split a name on whitespace into sorted, distinct tokens. Only ASCII letters are lowercased."""
    tokens = F.split(
        F.translate(name, ascii_uppercase + "\t\r\n", ascii_lowercase + "   "), " "
    )
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))
