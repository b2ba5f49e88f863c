"""Each table query against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows

from songlens.plans import queries
from songlens.plans.oracle import reference_sql

SQL = reference_sql()


def test_every_reference_sql_names_a_query():
    assert SQL and all(hasattr(queries, name) for name in SQL)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    columns, expected = duckdb_rows(SQL[name], folder)
    result = getattr(queries, name)(spark, folder)
    assert result.columns == columns
    assert_same_rows(spark_rows(result), expected)
