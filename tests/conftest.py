"""Shared fixtures: one local Spark session, the table folders and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from amicus.session import checkpoint_root, get_session
from amicus.sources.tables import TABLES, table_path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = get_session("amicus-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster: use a private folder only when the session names none.
    checkpoint_root(session, fallback=tempfile.mkdtemp(prefix="amicus-tests-"))
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
