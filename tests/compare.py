"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_events", "order_items", "products", "stores", "order_item_changes", "erasure_requests")


def duck(root: str, *tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables or TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (columns by position), else a short report."""
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    if g == e:
        return None
    from collections import Counter

    cg, ce = Counter(g), Counter(e)
    only_g = list((cg - ce).elements())[:limit]
    only_e = list((ce - cg).elements())[:limit]
    return f"rows spark={len(g)} sql={len(e)}; only spark: {only_g}; only sql: {only_e}"
