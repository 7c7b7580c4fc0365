"""Shared fixtures: one local Spark session, DuckDB views and row comparison.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = (
    "occupancy_readings",
    "weather_observations",
    "pay_station_records",
    "station_limits",
    "search_requests",
    "station_models",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("curbcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("curbcast.store.dir", os.path.join(scratch, "store"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_for(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().isoformat(sep=" ")
    from decimal import Decimal

    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 5) + 0.0:.5f}"))
        else:
            out.append((1, str(v)))
    return out


def assert_same_rows(actual_rows, expected_rows, columns, rel=1e-6, abs_tol=1e-6):
    """Compare two lists of row tuples as multisets, floats with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(columns, ra, re_):
            if isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {c}: {va} != {ve}\n{ra}\n{re_}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re_}"


def compare_with_sql(df, con, sql: str):
    """Assert a Spark DataFrame holds the same rows as DuckDB SQL."""
    columns = df.columns
    rel = con.sql(sql)
    assert sorted(rel.columns) == sorted(columns), f"columns {columns} != {rel.columns}"
    expected = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    assert_same_rows(df.collect(), expected, columns)
