"""Shared fixtures: one local Spark session, DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pricegap.session import build_session

TABLES = ["market_snapshots", "odds_events", "odds_roots", "odds_bookmakers",
          "odds_book_markets", "odds_outcomes", "landed_responses", "request_plan"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false"}
    session = build_session("local[*]", "pricegap-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        # The shared folder is a static setting: start again with one of our own.
        session.stop()
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="pricegap-ckpt-")
        session = build_session("local[*]", "pricegap-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
