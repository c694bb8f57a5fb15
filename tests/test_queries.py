"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.definitions import list_definition_names, load_sql_definition
from shoptrail.registry import QUERIES
from tests.support import assert_matches_sql, get_physical_plan

# Plan nodes that compare all pairs of rows or serialize rows to Python workers.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_definition_names()))
def test_query_matches_sql_definition(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir):
        result = QUERIES[name](spark, data_dir)
        plan = get_physical_plan(result)
        assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]
        assert_matches_sql(result, load_sql_definition(name), data_dir)

    # Query planning dominates the runtime of jobs this small, so check the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_query, (sample_dir, awkward_dir, empty_dir)))


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_result"):
        load_sql_definition("no_such_result")
