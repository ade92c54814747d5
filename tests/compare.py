"""Comparison of a job's DataFrame with the rows of a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "tickers", "products", "accounts", "masterchefs", "farm_functions", "cex_responses",
    "dex_responses", "block_headers", "call_log", "code_probes", "asset_returns", "portfolio_slots",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= rel * max(abs(fa), abs(fb), 1e-300) or abs(fa - fb) < 1e-12
    return a == b


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_match(spark_df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    if names != cols:
        return False, f"columns differ: {names} vs {cols}"
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            return False, f"first differing row: spark {g} vs sql {w}"
    return True, ""
