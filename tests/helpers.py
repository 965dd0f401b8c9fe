"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("traffic_counts", "weather_log", "local_authorities", "ons_regions", "events", "delivery_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded to nine significant digits."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a = normalized(spark_rows)
    b = normalized(duck_rows)
    if a != b:
        only_spark = [r for r in a if r not in set(b)][:5]
        only_duck = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"{label}: {len(a)} Spark rows vs {len(b)} DuckDB rows; "
            f"only Spark {only_spark}; only DuckDB {only_duck}"
        )
