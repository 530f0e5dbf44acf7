"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("tenants", "borrowers", "loans", "ledger", "ledger_feed", "loan_requests",
          "loan_payments", "settlements", "restructurings", "uploads", "record_changes")


def duck(book_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(book_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, norm(v)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows, else a short report."""
    names, expected = sql_rows(con, sql)
    if [n.lower() for n in names] != [n.lower() for n in df.columns]:
        return f"columns differ: spark {df.columns} sql {names}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(got)} sql {len(expected)}\n"
            f"  only in spark: {only_spark}\n  only in sql: {only_sql}")
