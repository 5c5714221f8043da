"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_customers",
    "products",
    "sellers",
    "category_translation",
    "geolocation",
    "order_exports",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (1, float(f"{value:.8g}"))
    if isinstance(value, decimal.Decimal):
        return (1, float(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return (1, value.isoformat())
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int,)):
        return (1, value)
    return (1, str(value))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(df: DataFrame, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert ``df`` and ``sql`` return the same columns and the same
    multiset of rows (in order when ``ordered``). Returns the row count."""
    names, expected = duckdb_rows(sql, folder)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: [_key(v) for v in r])
        expected = sorted(expected, key=lambda r: [_key(v) for v in r])
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for name, va, ve in zip(names, a, e):
            assert _same(va, ve), f"row {i} column {name}: {va!r} != {ve!r}\n{a}\n{e}"
    return len(actual)
