"""Command-line interface for the corpus operators: ``python -m shoptrail.llm <query> <data_dir> <output>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import queries
from shoptrail.session import start_session

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: Mapping[str, Query] = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, query: Query | None = None) -> None:
    """Run ``query``, defaulting to the one named in ``argv``, and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    parser.add_argument(
        "--master", help="Spark master; default: the one given to spark-submit"
    )
    if query is None:
        parser.add_argument(
            "query", choices=QUERIES, metavar="query", help="one of: %(choices)s"
        )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and the other tables of the corpus",
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    arguments = parser.parse_args(argv)
    with start_session("shoptrail corpus", arguments.master) as spark:
        (query or QUERIES[arguments.query])(spark, arguments.data_dir).write.parquet(
            arguments.output
        )
