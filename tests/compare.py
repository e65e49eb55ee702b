"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ["retailers", "lucky_draw", "retailer_ledger", "retailer_inventory",
                 "retailer_export_lines"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", value.astimezone(dt.timezone.utc).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value == value else "nan")
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value).normalize()))
    if isinstance(value, float):
        return ("float", float(f"{value:.10g}"))
    return ("v", value)


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
