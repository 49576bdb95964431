"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["link_traffic", "link_inventory", "interface_snapshot", "element_list", "counter_dictionary",
          "huawei_counters", "nokia_counters", "managed_objects", "twamp_raw", "session_feed", "file_listing",
          "ingest_ledger"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got_cols = rel.columns
    idx = [got_cols.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-5, abs_tol=1e-9)
    return x == y


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str | None:
    """None when both sides hold the same rows (floats to about six digits)."""
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    if len(a) == len(b):
        sa, sb = sorted(a, key=_key), sorted(b, key=_key)
        if all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(sa, sb)):
            return None
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_a}\n only sql: {only_b}"
