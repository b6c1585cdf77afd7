"""Comparison helpers: Spark results against DuckDB or against Python rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("snapshots", "feed_pages", "catalogue", "known_playlists", "known_users", "known_media", "known_artists")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, expected: Counter, label: str = "") -> None:
    if spark_rows != expected:
        extra = list((spark_rows - expected).items())[:5]
        missing = list((expected - spark_rows).items())[:5]
        raise AssertionError(f"{label}: {sum(spark_rows.values())} vs {sum(expected.values())} rows; "
                             f"unexpected {extra}; missing {missing}")
