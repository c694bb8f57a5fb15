"""Tests for the lifecycle and cleanup of working tables."""

from __future__ import annotations

import pytest

from shoptrail.operators.components import connected_components
from shoptrail.sources.workspace import (
    folder_kept_on_failure,
    materialize,
    temporary_table,
    working_scope,
)


def test_scope_deletes_only_tables_created_within_it(spark, working_tables):
    existing_df = materialize(spark.range(1), "earlier")
    tables_before = working_tables()
    with working_scope(spark):
        outer_df = materialize(spark.range(2), "outer")
        with working_scope(spark), temporary_table(outer_df, "brief") as temp_df:
            materialize(temp_df, "inner")
        assert len(working_tables() - tables_before) == 1
        assert outer_df.count() == 2
    assert working_tables() == tables_before
    assert existing_df.count() == 1


def test_failed_scope_retains_only_recovery_data(spark, working_tables):
    with pytest.raises(OSError), working_scope(spark), folder_kept_on_failure(
        spark, "staged"
    ) as staging_path:
        materialize(spark.range(1), "lost")
        raise OSError("the job stops here")
    assert working_tables() == {staging_path}


def test_connected_components_cleans_up_intermediate_graphs(spark, working_tables):
    components_df = connected_components(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(working_tables()) == 1
    assert (
        components_df.count(),
        components_df.select("component").distinct().count(),
    ) == (13, 1)
