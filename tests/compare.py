"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "bronze_overview",
    "bronze_time_series_daily",
    "api_responses",
    "landing_files",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return format(decimal.Decimal(repr(v)).normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (dt.date, bool, int, str)):
        return str(v) if not isinstance(v, str) else v
    return str(v)


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple("" if v is None else "\x01" + v for v in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duckdb={len(b)}\nonly spark: {only_a}\nonly duckdb: {only_b}"
