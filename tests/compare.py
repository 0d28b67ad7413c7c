"""Compare Spark results with rows from DuckDB or from a plain-Python model."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["order_log", "order_sends", "user_log", "schema_registry", "topic_configs", "order_lines", "user_entries",
          "user_documents", "consumer_commits", "stock", "orders", "lineitem", "customer", "part"]


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict") and isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    return v


def _key(row):
    return repr(row)


def rows_of(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def duck(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(got: list, want: list, label: str = "") -> None:
    if got == want:
        return
    gs, ws = set(map(_key, got)), set(map(_key, want))
    extra = [r for r in got if _key(r) not in ws][:3]
    missing = [r for r in want if _key(r) not in gs][:3]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n"
                         f"unexpected: {extra}\nmissing: {missing}")
