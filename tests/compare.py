"""Compare a Spark job's rows with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("weekly_sales", "dashboard_views", "what_if_inputs", "sales_csv_lines")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6) if math.isfinite(v) else str(v)))
        else:
            out.append((1, v))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(a, b):
    """Two Spark tables hold the same rows (floats within tolerance)."""
    assert a.columns == b.columns
    left, right = (sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key) for df in (a, b))
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert all(_close(v, w) for v, w in zip(x, y)), f"{x} vs {y}"


def assert_same_rows(spark_df, folder: str, sql: str, key: list[str] | None = None):
    """Same column names, same row count and equal values (floats within tolerance)."""
    got_cols = spark_df.columns
    want_cols, want = duck_rows(folder, sql)
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    if key:
        idx = [got_cols.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(got_cols, g, w):
            assert _close(a, b), f"column {c}: {a!r} vs {b!r}\n got row {g}\nwant row {w}"
