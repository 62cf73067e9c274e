"""Readers for the scheduler's landed tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema (see :mod:`runlens.schemas`), never an inferred one. Readers are
lazy: nothing is scanned until an action runs, and Catalyst pushes the column
lists and filters of later operators down into each Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from runlens.schemas import SOURCES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    try:
        schema = SOURCES[name]
    except KeyError:
        raise ValueError(f"unknown source table {name!r}; known: {sorted(SOURCES)}") from None
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several landed tables; all of them when ``names`` is None."""
    return {name: read_source(spark, root, name) for name in (names or SOURCES)}
