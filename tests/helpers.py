"""Helpers shared by the tests: comparable rows and DuckDB views over log tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

LOG_TABLES = ("txn_log", "line_log", "pref_log", "user_log", "purchase_log")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def norm(value):
    """A value in a form that compares equal between Spark and DuckDB results."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return float(f"{value:.12g}")  # logarithms differ in their last digits
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each log table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOG_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
