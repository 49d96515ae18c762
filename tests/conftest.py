"""Shared fixtures: one local Spark session, the test-data folders, and a
comparison helper against DuckDB SQL stating the expected result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

TABLES = ["quote_pages", "fetch_log", "stock_prices", "published_rankings", "run_requests"]


def data_dir(name: str) -> str:
    """Folder of one test-data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from quoteyard.session import build_session

    scratch = tempfile.mkdtemp(prefix="quoteyard-tests-")
    session = build_session(
        "local[4]",
        "quoteyard-tests",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def canon(rows) -> list[tuple]:
    """Rows as normalised tuples, sorted, for order-insensitive comparison."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def duck_rows(root: str, sql: str, columns: list[str] | None = None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
        names = columns
    return names, rows


def assert_matches_sql(df, root: str, sql: str):
    """The DataFrame equals the SQL result on the SQL's columns, as multisets."""
    names, expected = duck_rows(root, sql)
    actual = [tuple(r) for r in df.select(*names).collect()]
    a, e = canon(actual), canon(expected)
    if a != e:
        sa, se = set(a), set(e)
        only_a = [r for r in a if r not in se][:5]
        only_e = [r for r in e if r not in sa][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; only in result: {only_a}; only expected: {only_e}")
