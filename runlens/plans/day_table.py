"""Tables in Spark's catalog that are partitioned by day.

Each day's partition has a folder of its own, named by the catalog, so days are added,
replaced and dropped by changing the catalog alone: a reader finds a day's old rows or
its new ones, and no file is ever removed. Folders that no partition names any more may
be deleted by whoever owns the storage.

The catalog knows which folders count. To outlive the application it must be a
persistent one, such as a Hive metastore; Spark's built-in catalog ends with the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY = "day"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def create_database(spark: SparkSession, name: str, root: str) -> None:
    """Create a database whose own folder lies under ``root``, unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/database'")


def column_list(schema: StructType) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


class DayTable:
    """One table with the columns of ``schema`` and a ``day``, which may be null."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType, root: str):
        self.spark, self.name, self.schema, self._root = spark, name, schema, root
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({column_list(schema)}, {DAY} DATE) USING parquet PARTITIONED BY ({DAY}) LOCATION '{root}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def days(self) -> list[date | None]:
        """The days that have a partition."""
        values = [row["partition"].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        return [None if value == _NO_DAY else date.fromisoformat(value) for value in values]

    def append(self, rows: DataFrame, days: Iterable[date | None]) -> None:
        """Add rows, which must lie on one of ``days``."""
        self.place({day: self._new_folder() for day in set(days) - set(self.days())})
        # Rebalancing gives one file for a small refresh and several tasks for a large one.
        self._in_order(rows).hint("rebalance").write.mode("append").insertInto(self.name)

    def replace(self, rows: DataFrame, days: Iterable[date | None]) -> None:
        """Let ``rows`` take the place of all rows of ``days``; ``rows`` may come from these days."""
        folder = self._new_folder()
        self._in_order(rows).hint("rebalance").write.partitionBy(DAY).parquet(folder)
        # A day without rows gets an empty folder.
        self.place({day: f"{folder}/{DAY}={day or _NO_DAY}" for day in days})

    def place(self, folders: Mapping[date | None, str]) -> None:
        """Let each day be what its folder holds."""
        known = set(self.days())
        if new := " ".join(f"{_partition(day)} LOCATION '{folder}'" for day, folder in folders.items() if day not in known):
            self.spark.sql(f"ALTER TABLE {self.name} ADD {new}")
        for day in known & set(folders):
            self.spark.sql(f"ALTER TABLE {self.name} {_partition(day)} SET LOCATION '{folders[day]}'")

    def folders(self) -> dict[date | None, str]:
        """Where the rows of each day lie; days without rows are left out."""
        path = F.substring_index("_metadata.file_path", "/", -1)
        folder = F.expr("left(_metadata.file_path, length(_metadata.file_path) - length(file) - 1)")
        files = self.read().select(DAY, "_metadata", path.alias("file")).select(DAY, folder.alias("folder")).distinct()
        return {row[DAY]: row["folder"] for row in files.collect()}

    def scattered_days(self, before: date, small: int) -> set[date]:
        """Days earlier than ``before`` kept in several files of less than ``small`` bytes on average."""
        files = self.read().where(F.col(DAY) < F.lit(before)).select(DAY, "_metadata.file_path", "_metadata.file_size").distinct()
        sizes = files.groupBy(DAY).agg(F.count("*").alias("files"), F.avg("file_size").alias("size"))
        return {row[DAY] for row in sizes.where((F.col("files") > 1) & (F.col("size") < small)).collect()}

    def compact(self, before: date, small: int) -> set[date]:
        """Write the rows of each such day again in as few files as fit; the days that changed."""
        days = self.scattered_days(before, small)
        if days:
            self.replace(self.read().where(F.col(DAY).isin(*days)), days)
        return days

    def drop(self, days: Iterable[date | None]) -> None:
        """Remove all rows of these days."""
        if partitions := ", ".join(map(_partition, days)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partitions}")

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.fieldNames(), DAY)

    def _new_folder(self) -> str:
        return f"{self._root}/written-{uuid.uuid4().hex[:12]}"


def _partition(day: date | None) -> str:
    return f"PARTITION ({DAY} = {f"DATE '{day}'" if day else 'NULL'})"
