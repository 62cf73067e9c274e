"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

VIEW_TABLES = (
    "jobs", "job_steps", "job_history", "sessions", "job_activity",
    "polls", "services", "excluded_jobs",
)


def duckdb_over(folder: str, tables=VIEW_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each landed table registered as a view."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of(df: DataFrame, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, columns=None) -> int:
    """Assert the multisets of rows are equal; returns the row count."""
    cols = list(columns or df.columns)
    got, want = rows_of(df, cols), sql_rows(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} reference={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}"
        )
    return sum(got.values())
