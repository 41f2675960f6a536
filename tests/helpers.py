"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def canonical(rows) -> list:
    """Rows as sorted tuples with numbers and times normalised, for set equality."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir: str, tables=("txn_feed", "txn_increment")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_same_rows(spark_rows, expected_rows) -> None:
    a, b = canonical(spark_rows), canonical(expected_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in result: {only_a}; only expected: {only_b}")
