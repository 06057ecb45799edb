"""DuckDB twin of a Spark result: runs SQL over the same Parquet tables and
compares both results as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = (
    "erp_branch", "erp_activity", "erp_return_reason", "erp_person", "erp_staff", "erp_product",
    "erp_order", "erp_order_item", "erp_return", "erp_person_log", "erp_order_log", "dw_customer_prior",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> list[tuple]:
    con = connect(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows) -> tuple[Counter, Counter]:
    a, b = normalise(spark_rows), normalise(sql_rows)
    return a - b, b - a
