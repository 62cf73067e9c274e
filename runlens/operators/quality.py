"""Key and NOT NULL checks, reported rather than enforced.

Spark enforces no keys, so the mart's constraints are checked by a job that
counts violations per table and rule. The caller decides whether a finding
should stop a rebuild; a step that succeeded twice in the same second, for
instance, legitimately repeats a ``step_runs`` key.

Each check is two aggregates per table: one pass counting rows and NULLs,
and one grouped count of key values. Both aggregate map-side, so a table is
read without gathering any group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from runlens.schemas import MART_KEYS, SOURCE_KEYS

RESULT_COLUMNS = ("table_name", "rule", "violations")


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _duplicates(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Rows minus distinct key values, as one row ``violations``.

    NULL counts as a key value of its own here, as in ``GROUP BY``.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("violations"))


def _nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.agg(F.count_if(any_null(cols)).cast("bigint").alias("violations"))


def _labelled(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def key_violations(tables: Mapping[str, DataFrame], null_rows: Mapping[str, int] | None = None) -> DataFrame:
    """Duplicate keys and NULLs in the six history tables, twelve rows.

    ``duplicate_key`` is rows minus distinct key values; ``null_required``
    counts rows with a NULL in any column, since every column is required.
    ``null_rows`` has these counts if they are known already, for instance
    because they were taken while the tables were written.
    """
    parts = []
    for name, keys in MART_KEYS.items():
        df = tables[name]
        parts.append(_labelled(_duplicates(df, [F.col(k) for k in keys]), name, "duplicate_key"))
        if null_rows is None:
            parts.append(_labelled(_nulls(df, df.columns), name, "null_required"))
    found = reduce(DataFrame.unionByName, parts)
    if null_rows is None:
        return found
    known = [(name, "null_required", null_rows[name]) for name in MART_KEYS]
    return found.unionByName(found.sparkSession.createDataFrame(known, "table_name string, rule string, violations bigint"))


def source_key_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate and NULL natural keys in the landed inputs, twelve rows.

    Text keys compare ignoring case, so ``'ab'`` and ``'AB'`` are one key; an
    identical repeated row counts as a duplicate.
    """
    parts = []
    for name, keys in SOURCE_KEYS.items():
        df = sources[name]
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        canon = [F.upper(F.col(k)) if isinstance(types[k], StringType) else F.col(k) for k in keys]
        parts.append(_labelled(_duplicates(df, canon), name, "duplicate_key"))
        parts.append(_labelled(_nulls(df, keys), name, "null_key"))
    return reduce(DataFrame.unionByName, parts)
