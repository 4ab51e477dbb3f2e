"""Tests that every query with a SQL equivalent matches DuckDB on the sample and edge-case datasets."""

from __future__ import annotations

import inspect
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_duckdb_query

MODULES = (
    "loading",
    "audits",
    "flows",
    "features",
    "baselines",
    "modelling",
    "maintenance",
    "streams",
)


def queries_with_sql():
    for module_name in MODULES:
        module = import_module(f"tidebook.queries.{module_name}")
        sql_module = import_module(f"tidebook.queries.{module_name}_sql")
        for query_name, query in inspect.getmembers(module, inspect.isfunction):
            is_query = (
                query.__module__ == module.__name__ and not query_name.startswith("_")
            )
            if is_query and hasattr(sql_module, query_name.upper()):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), run_duckdb_query(folder, sql))
