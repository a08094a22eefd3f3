"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["locations", "ingest_cursor", "api_responses", "raw_readings", "check_rules"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(_norm(v) for v in r))
    return out


def _key(row):
    def part(x):
        if isinstance(x, float):
            x = round(x, 3)
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(part(x) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df: DataFrame, folder: str, sql: str, columns: list[str] | None = None):
    if columns is not None:
        df = df.select(*columns)
    assert_same_rows(spark_rows(df), duck_rows(duck(folder), sql))
