"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerwatch.session import build_session

TABLES = ["customers", "accounts", "transactions", "fraud_alerts", "feed_lines"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerwatch-test-")
    session = build_session("local[8]", 8, "ledgerwatch-tests",
                            {"spark.checkpoint.dir": work})
    session.sparkContext.setCheckpointDir(work)
    yield session
    session.stop()


def duck_for(base: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="ledgerwatch-run-")
