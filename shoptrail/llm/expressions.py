"""Helpers for building column expressions over large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cumulative_sums(values: Column) -> Column:
    """Return the running totals of a non-empty array, summed in blocks because each append copies the array."""

    def add_block_offsets(blocks: Column, offsets: Column) -> Column:
        return F.flatten(
            F.transform(
                blocks,
                lambda sums, i: F.transform(
                    F.slice(sums, 2, _BLOCK_SIZE), lambda total: total + offsets[i]
                ),
            )
        )

    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
    return let(
        F.transform(
            block_starts,
            lambda start: _prefix_sums(F.slice(values, start, _BLOCK_SIZE)),
        ),
        lambda blocks: let(
            _prefix_sums(F.transform(blocks, _last)),
            lambda offsets: add_block_offsets(blocks, offsets),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    return F.aggregate(
        values,
        F.array(F.lit(0).cast("long")),
        lambda acc, x: F.array_append(acc, _last(acc) + x),
    )


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
