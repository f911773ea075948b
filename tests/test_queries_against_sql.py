"""Check that each query with a ``NAME_SQL`` reference matches that SQL's result in DuckDB."""

import importlib
import pkgutil

import pytest

import foldspar.queries
from tests.support import assert_tables_equal, run_sql

MODULES = [
    importlib.import_module(f"foldspar.queries.{module.name}")
    for module in pkgutil.iter_modules(foldspar.queries.__path__)
]
QUERY_SQL_PAIRS = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, many_partitions, query, sql):
    assert_tables_equal(query(spark, odd_dir).toArrow(), run_sql(sql, odd_dir))


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS)
def test_query_matches_sql_on_standard_tables(spark, sf_dir, query, sql):
    actual = query(spark, sf_dir).toArrow()
    assert actual.num_rows
    assert_tables_equal(actual, run_sql(sql, sf_dir))
