"""Helpers that run reference SQL in DuckDB and compare it with a Spark result as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb

TABLES = ["pos_lines", "pos_payments", "fiscal_serials", "products", "stores", "payment_methods",
          "authority_codes", "known_customers", "new_customers", "document_changes", "json_documents",
          "till_arrivals", "invoice_emissions"]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return format(Decimal(v), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=_key)


def assert_same(df, con, sql, limit=5):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows (on the DataFrame's columns)."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:limit]
        only_b = [r for r in b if r not in sa][:limit]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows\nonly spark: {only_a}\nonly sql: {only_b}")
