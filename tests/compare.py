"""Compare a Spark result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

LANDING = ("feed_files", "supplier_feed", "outlet_list", "product_snapshots", "sent_order_lines", "received_order_lines")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def normal(value):
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, int) and not isinstance(value, bool):
        return int(value)
    return value


def normal_rows(rows) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in rows]


def differences(spark_rows, sql_rows, ordered: bool = False) -> tuple[list, list]:
    a = normal_rows(spark_rows)
    b = normal_rows(sql_rows)
    if ordered:
        return ([r for r, s in zip(a, b) if r != s][:5], [s for r, s in zip(a, b) if r != s][:5]) if len(a) == len(b) else (a[:3], b[:3])
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:5], list((cb - ca).elements())[:5]
