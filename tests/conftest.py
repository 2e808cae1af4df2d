"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session

    session = build_session("local[8]", "rivulet-tests", 8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rivulet-test-")


def _norm(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, 0)
        return (1, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v)
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (2, tuple(_norm(x) for x in v.values()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v))
    if hasattr(v, "asDict"):
        return (2, tuple(_norm(x) for x in v))
    return (1, v)


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    x, y = a[1], b[1]
    if isinstance(x, float) or isinstance(y, float):
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    return x == y


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(left, right, rel=1e-12):
    """Order-insensitive equality of two row lists, with a relative float tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=repr)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ: {x} != {y}"


def duck_rows(sql: str, base_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')")
    return con.execute(sql).fetchall()


def assert_matches_sql(df, sql: str, base_dir: str, rel=1e-12):
    assert_same_bag(rows_of(df), duck_rows(sql, base_dir), rel)
