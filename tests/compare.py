"""Comparing a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("raw_sales", "raw_international_sales", "raw_product_master", "sales_landings")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, bool):
        return int(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def differences(spark_rows, ref_rows, limit: int = 5) -> list:
    a, b = normalized(spark_rows), normalized(ref_rows)
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return [("spark", r) for r in only_spark] + [("reference", r) for r in only_ref]
