"""Comparing Spark results with DuckDB results of the same SQL-stated query."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ["actor_films", "games", "game_details", "teams", "devices", "web_events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, parse_json: bool = False):
    """A hashable, type-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, parse_json)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, norm(x, parse_json)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, parse_json) for x in v)
    if isinstance(v, str) and parse_json and v[:1] in "{[":
        try:
            return norm(json.loads(v))
        except ValueError:
            return v
    return v


def rows_of_spark(df, parse_json=False):
    return Counter(tuple(norm(x, parse_json) for x in r) for r in df.collect())


def rows_of_duck(con, sql, parse_json=False):
    return Counter(tuple(norm(x, parse_json) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 3):
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    return list(only_spark.elements())[:limit], list(only_duck.elements())[:limit], (
        sum(only_spark.values()), sum(only_duck.values()))
