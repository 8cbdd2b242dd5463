"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

STORE_TABLES = (
    "feed_files", "position_records", "transaction_records", "load_ledger", "target_columns", "feed_mappings",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.{float_digits}g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, float_digits) for x in v))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x, float_digits) for x in v))
    return v


def normalized(rows, columns: list[str], all_columns: list[str]) -> Counter:
    idx = [all_columns.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, root: str, sql: str, ignore: tuple[str, ...] = ()) -> str | None:
    """None when equal; else a short description of the difference."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(root, sql)
    cols = [c for c in s_cols if c not in ignore]
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return f"columns missing from SQL result: {missing} (SQL has {d_cols})"
    a = normalized(s_rows, cols, s_cols)
    b = normalized(d_rows, cols, d_cols)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return (f"rows spark={sum(a.values())} sql={sum(b.values())}; only in spark (first 3): {only_spark}; "
            f"only in SQL (first 3): {only_sql}; columns {cols}")
