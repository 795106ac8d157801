"""Shared Spark session and test-data locations.

``TEST_DATA_DIR`` must name the folder holding the sf0.001, sf0.01 and sf0.1 table folders.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from reelflow.session import build_session, ensure_checkpoint_dir

os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "reelflow-tests", {"spark.sql.shuffle.partitions": "4",
                                                            "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="reelflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelflow-test-")


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_bag(df, sql: str, data_dir: str) -> None:
    got = bag(df.collect())
    want = bag(duck(data_dir).execute(sql).fetchall())
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
