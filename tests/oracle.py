"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "outlet_sales",
    "franchise_sales",
    "outlets",
    "item_catalog",
    "driver_feed",
    "staff",
    "departments",
    "reading_log",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A hashable, tolerance-friendly form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple(("0" if v is None else "1" + (f"{v:.4g}" if isinstance(v, float) else repr(v))) for v in row)


def compare(spark_df, base_dir: str, sql: str) -> str | None:
    """None when the multisets of rows agree (floats within a relative 1e-9), else a message."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(base_dir, sql)
    if [n.lower() for n in s_names] != [n.lower() for n in d_names]:
        return f"columns differ: spark {s_names} vs sql {d_names}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    a = Counter(tuple(norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(norm(v) for v in r) for r in d_rows)
    if a == b:
        return None
    left = sorted((a - b).elements(), key=_sort_key)
    right = sorted((b - a).elements(), key=_sort_key)
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return None
    return f"rows differ ({len(left)} unmatched); only spark {left[:2]}; only sql {right[:2]}"
