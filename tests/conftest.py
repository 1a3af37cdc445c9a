"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from vigia.session import build_session

TABLES = ("statuses", "tweets", "users", "places", "tweet_lines", "user_lines", "feed_posts")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="vigia-tests")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigia-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    """Rows as a sorted multiset of plain tuples."""
    out = [tuple(_norm_value(x) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(df, duck_con, sql: str):
    got = rows(df.collect())
    want = rows(duck_con.sql(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, ([r for r in got if r not in want][:5], [r for r in want if r not in got][:5])
