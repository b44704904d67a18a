"""Every named query against its reference SQL in DuckDB, on the smallest tables and on the
dirty copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from amicus.plans import event_queries, graph_algorithms, graph_queries, profile_queries, refresh_jobs, text_jobs
from tests.conftest import duck_views
from tests.helpers import rows

MODULES = [graph_queries, profile_queries, text_jobs, event_queries, graph_algorithms, refresh_jobs]


def _pairs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, name.upper() + "_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                found.append(pytest.param(fn, sql, id=name))
    return found


QUERIES = _pairs()


def test_every_module_query_has_reference_sql():
    assert len(QUERIES) >= 55


@pytest.mark.parametrize("fn,sql", QUERIES)
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, folder_name, fn, sql):
    folder = f"{data_dir}/{folder_name}"
    expected = duck_views(folder).execute(sql).fetchall()
    assert rows(fn(spark, folder)) == rows(expected)
