"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("samples", "sweep_points", "instrument_files", "workbook_cells",
          "rect_spectra", "circuit_models", "series_points", "instruments")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ohmflow-test-")
    session = (SparkSession.builder.master("local[*]").appName("ohmflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck_rows(data_dir: str, sql: str, columns=None):
    """Run ``sql`` in DuckDB over the stored tables registered as views.

    Returns (column names, list of row tuples); with ``columns``, in that order.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    if columns is not None:
        cols = ", ".join(f'"{c}"' for c in columns)
        sql = f"SELECT {cols} FROM ({sql}) AS q"
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return f"{float(v):.8g}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_canon(x) for x in v) + "]"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def _same(x, y, rel, abs_tol) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        fx, fy = float(x), float(y)
        if math.isnan(fx) or math.isnan(fy):
            return math.isnan(fx) and math.isnan(fy)
        return math.isclose(fx, fy, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_same(a, b, rel, abs_tol) for a, b in zip(x, y))
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        return x.replace(tzinfo=None) == y.replace(tzinfo=None) if hasattr(x, "tzinfo") else x == y
    return x == y


def assert_same_rows(actual, expected, columns, rel=1e-9, abs_tol=1e-9):
    """Order-insensitive comparison of two row lists, doubles within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def key(r):
        return tuple(_canon(x) for x in r)

    a, e = sorted(actual, key=key), sorted(expected, key=key)
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if not _same(x, y, rel, abs_tol):
                bad.append(f"{c}: {x!r} vs {y!r} in {ra} / {re_}")
                break
        if len(bad) >= 3:
            break
    assert not bad, "\n".join(bad)


def compare_with_sql(df, data_dir, sql, **kw):
    columns = list(df.columns)
    names, expected = duck_rows(data_dir, sql)
    assert sorted(columns) == sorted(names), (columns, names)
    _, expected = duck_rows(data_dir, sql, columns)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, columns, **kw)
