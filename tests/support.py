"""Helpers for comparing Spark results with SQL and for building small tables."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.tables import (
    TABLE_SCHEMAS,
    read_folders,
    table_from_rows,
    table_path,
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data directory and return its ``(column name, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(duckdb_type, duckdb_type.lower()))
            for name, duckdb_type, *_ in duckdb_schema
        ]
        return dtypes, connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the SQL query's column names, order and types, and its rows in any order."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_rows, expected_rows = sorted_rows(actual), sorted_rows(expected)
    if len(actual_rows) == len(expected_rows) and all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        return
    actual_rows, expected_rows = (
        Counter(tuple(map(_round_float, row)) for row in rows)
        for rows in (actual_rows, expected_rows)
    )
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    raise AssertionError(
        f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
    )


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(
        tuples,
        key=lambda row: [(value is not None, _round_float(value)) for value in row],
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    return table_from_rows(spark, rows, StructType.fromDDL(schema))


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the named table's schema; columns missing from a record are null."""
    return spark.createDataFrame(_to_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every known table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the final adaptive plan if the query has run, otherwise the initial plan."""
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
        if initial_plan_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings within the block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def recorded_reads(module: str) -> Iterator[set[str]]:
    """Record the input files that a module reads through ``read_folders`` within the block."""
    files: set[str] = set()

    def read_spy(*args: Any) -> DataFrame:
        df = read_folders(*args)
        files.update(df.inputFiles())
        return df

    with mock.patch(f"{module}.read_folders", read_spy):
        yield files


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Any]]:
    """Capture metrics for the Spark stages run within the block. The list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written by the exchanges in the plan. The DataFrame must already be collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def list_data_files(directory: Path | str, suffix: str = "parquet") -> set[Path]:
    """Recursively list the part files under a directory."""
    return set(Path(directory).rglob(f"part-*.{suffix}"))


def _to_arrow_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def _rows_match(ours: tuple, theirs: tuple) -> bool:
    return ours == theirs or all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9)
        )
        for a, b in zip(ours, theirs, strict=True)
    )


def _round_float(value: Any) -> Any:
    return float(f"{value:.9g}") if isinstance(value, float) else value
