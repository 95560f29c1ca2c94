"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from kopascore.sources.tables import table_path

TABLES = [
    "transactions",
    "legacy_transactions",
    "risk_labels",
    "score_requests",
    "model_versions",
    "model_terms",
]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="kopascore-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kopascore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), x if not isinstance(x, float) else round(x, 6)) for x in map(_norm, row))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, sql_rows, tol: float = 1e-9):
    """Rows equal as multisets, floats within ``tol``."""
    got = sorted((tuple(r) for r in spark_rows), key=_key)
    want = sorted(sql_rows, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b, tol), f"{g} != {w}"
