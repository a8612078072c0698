"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "store_registry", "keyword_rules", "blanks", "sku_mappings", "order_payloads",
    "fulfillment_orders", "order_actions", "csv_uploads", "demand_sheet_cells",
    "stock_sheet_cells", "inventory_events", "product_pages",
)


def data_dir(scale: str) -> str:
    """A test-data folder under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and reference SQL; empty when equal."""
    problems = []
    s_cols = spark_df.columns
    s_rows = normalized(spark_df.collect())
    d_cols, d_rows = duck_rows(sql, folder)
    d_rows = normalized(d_rows)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    unmatched_s = [r for r in s_rows]
    unmatched_d = []
    pool = {}
    for r in s_rows:
        pool.setdefault(_key(r), []).append(r)
    for r in d_rows:
        k = _key(r)
        if pool.get(k):
            pool[k].pop()
        else:
            unmatched_d.append(r)
    unmatched_s = [r for rs in pool.values() for r in rs]
    # Second pass with float tolerance.
    still_d = []
    for r in unmatched_d:
        for i, s in enumerate(unmatched_s):
            if _close(r, s):
                unmatched_s.pop(i)
                break
        else:
            still_d.append(r)
    if still_d or unmatched_s:
        problems.append(f"{len(unmatched_s)} spark-only rows, {len(still_d)} sql-only rows")
        for r in unmatched_s[:limit]:
            problems.append(f"  spark: {r}")
        for r in still_d[:limit]:
            problems.append(f"  sql:   {r}")
    return problems
