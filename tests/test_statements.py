"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest

from highground import queries
from highground.queries.statements import load_sql
from tests.compare import assert_same_rows, run_sql

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{m.name}")
    for m in pkgutil.iter_modules(queries.__path__)
]
QUERIES_WITH_SQL = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and (files(queries) / "sql" / f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per selected query. Small Spark jobs mostly wait, so they run concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda n: QUERIES_WITH_SQL[n](spark, tables).toArrow(), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, tables, name):
    assert_same_rows(results[name].result(), run_sql(load_sql(name), tables))
