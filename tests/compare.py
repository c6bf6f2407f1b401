"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "tenants", "acc_contacts", "acc_invoices", "sheet_sales", "web_forms", "tracked_calls", "web_sessions",
    "ga_traffic", "gads_daily", "fb_daily", "li_daily", "li_campaigns",
]


def duckdb_with_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    na, nb = normalise(a), normalise(b)
    if len(na) == len(nb) and all(len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y))
                                  for x, y in zip(na, nb)):
        return ""
    sa, sb = set(na), set(nb)
    only_a = [r for r in na if r not in sb][:limit]
    only_b = [r for r in nb if r not in sa][:limit]
    return f"rows {len(na)} vs {len(nb)}; only spark: {only_a}; only duckdb: {only_b}"
