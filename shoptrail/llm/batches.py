"""Helpers that run Python functions as Arrow UDFs over size-limited batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_SLICE_BYTES = 2 << 20


def map_batches(
    func: Callable[..., pa.Array | list], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to Arrow arrays, one per column. ``func`` must return one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                values = func(*batch_slice.flatten())
                yield (
                    pa.array(values, arrow_type) if isinstance(values, list) else values
                )

    input_columns = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.arrow_udf(apply, spark_type)(
        F.struct(*(column.alias(f"_{i}") for i, column in enumerate(input_columns)))
    )


def map_rows(
    func: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the Python values of each row."""

    def apply_per_row(*arrays: pa.Array) -> list:
        return list(map(func, *(array.to_pylist() for array in arrays)))

    return map_batches(apply_per_row, return_type, *columns)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, including its class definition, once to each Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped value. Broadcasts use standard pickle, which serializes classes only by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) <= 1 or batch.nbytes <= MAX_SLICE_BYTES:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
