"""Stores for the history mart and the live snapshots.

The six history tables are replaced together. A rebuild writes them beside the old
ones and then publishes all with one small append, so a reader sees the old set or the
new set, never a mix; a failed run leaves a folder that no reader looks at:

    sets/<version>/<table>/part-*.parquet
    commits/part-*.parquet          (version, committed_at, table_name, row_count, null_rows)

Snapshots and the refresh log are tables in Spark's catalog, partitioned by the day of
the refresh (:mod:`runlens.plans.day_table`), and any SQL client can read them by name.
The newest job catalog is a table beside them. One writer is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from datetime import date
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from runlens.operators.quality import any_null
from runlens.plans.day_table import DAY, DayTable, column_list, create_database
from runlens.schemas import HISTORY_TABLES, JOB_CATALOG, MART_SCHEMAS, POLLS, REFRESH_LOG, SNAPSHOTS

# Files below this size, on average over a day, are worth putting together.
SMALL_FILE_BYTES = 4 << 20
COMMITS_SCHEMA = "version string, committed_at timestamp_ntz, table_name string, row_count bigint, null_rows bigint"


def new_version_id() -> str:
    """A fresh id that sorts by creation time: milliseconds, then a random tag."""
    return f"{time.time_ns() // 1_000_000:015d}-{uuid.uuid4().hex[:8]}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder under ``schema``; an absent folder reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def append_small(df: DataFrame, path: str) -> None:
    """Append a handful of rows as one file, so they appear together."""
    df.coalesce(1).write.mode("append").parquet(path)


# ------------------------------------------------------------ one table


class VersionedTable:
    """One table replaced as a whole: ``v=<version>/`` folders and a commit log.

    Replacing writes a new folder and then appends its commit row; readers
    read the newest committed folder, so they never see a half-written table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def current_version(self) -> str | None:
        commits = read_or_empty(self.spark, f"{self.root}/commits", "version string")
        return commits.agg(F.max("version").alias("v")).first()["v"]

    def replace(self, rows: DataFrame) -> str:
        version = new_version_id()
        rows.write.mode("errorifexists").parquet(f"{self.root}/v={version}")
        append_small(self.spark.createDataFrame([(version,)], "version string"), f"{self.root}/commits")
        return version

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")


# ------------------------------------------------------------------ history


class HistoryStore:
    """The six history tables, published together as one version.

    ``catalog_table`` names a table in Spark's catalog that always holds the newest job
    catalog, for SQL clients.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_table: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_table = catalog_table
        place = self.table_path(self.current_version() or "none", "job_catalog")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog_table} ({column_list(JOB_CATALOG)}) USING parquet LOCATION '{place}'")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.root}/sets/{version}/{name}"

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, self.commits_path, COMMITS_SCHEMA)

    def current_version(self) -> str | None:
        row = self.commits().agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise LookupError(f"no published history under {self.root}")
        return self.spark.read.schema(MART_SCHEMAS[name]).parquet(self.table_path(version, name))

    def write_set(self, build: Callable[[Callable[[str, DataFrame], DataFrame]], None]) -> str:
        """Write a new set of tables and publish it.

        ``build`` receives a ``put(name, frame)`` function that writes one
        table into the new version and returns it read back from storage, so
        each later table is computed from the stored earlier ones: lineage is
        cut at every table, and a lost executor costs one stage, not the run.
        ``put`` takes intermediate tables too, which lie beside the six but are not published.
        Row counts are read back from the written files before publishing; rows
        with a NULL, which no column may have, are counted as they are written.
        """
        version = new_version_id()
        written: dict[str, tuple[int, int]] = {}

        def put(name: str, frame: DataFrame) -> DataFrame:
            path, schema = self.table_path(version, name), MART_SCHEMAS.get(name, frame.schema)
            if name not in MART_SCHEMAS:
                frame.write.mode("errorifexists").parquet(path)
                return self.spark.read.schema(schema).parquet(path)
            columns, seen = schema.fieldNames(), Observation()
            rows = frame.select(*columns).observe(seen, F.count_if(any_null(columns)).alias("null_rows"))
            rows.write.mode("errorifexists").parquet(path)
            stored = self.spark.read.schema(schema).parquet(path)
            written[name] = stored.count(), seen.get["null_rows"]
            return stored

        build(put)
        missing = [t for t in HISTORY_TABLES if t not in written]
        if missing:
            raise RuntimeError(f"history set {version} lacks {missing}; not published")
        now = F.current_timestamp().cast("timestamp_ntz")
        rows = self.spark.createDataFrame([(version, t, *written[t]) for t in HISTORY_TABLES],
                                          "version string, table_name string, row_count bigint, null_rows bigint")
        append_small(rows.select("version", now.alias("committed_at"), "table_name", "row_count", "null_rows"), self.commits_path)
        self.spark.sql(f"ALTER TABLE {self.catalog_table} SET LOCATION '{self.table_path(version, 'job_catalog')}'")
        return version

    def row_counts(self, version: str | None = None) -> DataFrame:
        """``table_name, row_count`` of one published version, the newest by default."""
        version = version or self.current_version()
        return self.commits().where(F.col("version") == version).select("table_name", "row_count")

    def null_rows(self) -> dict[str, int]:
        """For each table of the newest version, its rows with a NULL in any column."""
        rows = self.commits().where(F.col("version") == self.current_version()).collect()
        return {row["table_name"]: row["null_rows"] for row in rows}


# ---------------------------------------------------------------- snapshots


class SnapshotStore:
    """Stored snapshots and the refresh log that makes them visible.

    Both are tables of ``database``. A snapshot row lies on the day of its log row, and
    on no day if its refresh was never logged.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        create_database(spark, database, self.root)
        self.snapshot_table = DayTable(spark, f"{database}.snapshots", SNAPSHOTS, f"{self.root}/snapshots")
        self.log_table = DayTable(spark, f"{database}.refresh_log", REFRESH_LOG, f"{self.root}/refresh_log")

    def snapshots(self) -> DataFrame:
        return self.snapshot_table.read().select(*SNAPSHOTS.fieldNames())

    def refresh_log(self) -> DataFrame:
        return self.log_table.read().select(*REFRESH_LOG.fieldNames())

    def newest_day(self) -> date | None:
        """The last day with a logged refresh."""
        return max(self.log_table.days(), default=None)

    def next_refresh_key(self) -> int:
        """One more than the largest key in the snapshots and the log, 1 when empty.

        Snapshot keys count too, so a key whose snapshot was written by a refresh that
        failed before logging is never handed out again. Keys rise with time, so only
        the newest day and snapshots without a day are read.
        """
        newest = self.newest_day()
        recent = F.col(DAY).isNull() if newest is None else F.col(DAY).isNull() | (F.col(DAY) >= F.lit(newest))
        keys = [table.read().where(recent).select("refresh_key") for table in (self.snapshot_table, self.log_table)]
        return int(keys[0].unionByName(keys[1]).agg(F.max("refresh_key")).first()[0] or 0) + 1

    def write_snapshots(self, rows: DataFrame, log: DataFrame, *, new_keys: bool = False) -> None:
        """Store the snapshot rows of the refreshes in ``log``, in place of earlier ones.

        Rows whose key is not in ``log`` are stored under no day. A day that is logged but
        has no snapshots partition has been purged, and nothing is stored there
        again. ``new_keys`` says that no stored row has any of these keys.
        """
        keys = log.select("refresh_key", F.to_date("refresh_date").alias(DAY)).distinct()
        purged = set(self.log_table.days()) - set(self.snapshot_table.days())
        days = {row[DAY] for row in keys.select(DAY).distinct().collect()} - purged
        rows = rows.select(*SNAPSHOTS.fieldNames()).join(keys, "refresh_key", "left")
        rows = rows.where(F.col(DAY).isNull() | F.col(DAY).isin(*days))
        if not new_keys:
            stored = self.snapshot_table.read().where(F.col(DAY).isin(*days))
            if not stored.join(keys, "refresh_key", "left_semi").isEmpty():
                others = stored.join(keys, "refresh_key", "left_anti")
                self.snapshot_table.replace(rows.where(F.col(DAY).isNotNull()).unionByName(others), days)
                rows, days = rows.where(F.col(DAY).isNull()), set()
        self.snapshot_table.append(rows, days | {None})

    def write_log(self, rows: DataFrame) -> None:
        """Log refreshes; keys that are in the log already stay as they are."""
        rows = rows.select(*REFRESH_LOG.fieldNames(), F.to_date("refresh_date").alias(DAY))
        days = {row[DAY] for row in rows.select(DAY).distinct().collect()}
        logged = self.log_table.read().where(F.col(DAY).isin(*days))
        self.log_table.append(rows.join(logged, "refresh_key", "left_anti"), days)

    def purge_before(self, day: date) -> None:
        """Delete the snapshots of refreshes logged before ``day`` by dropping their partitions.

        Rows on these days whose refresh was never logged are moved to no day first.
        """
        expired = {own for own in self.snapshot_table.days() if own and own < day}
        if not expired:
            return
        on_these_days = F.col(DAY).isin(*expired)
        stored = self.snapshot_table.read()
        unlogged = stored.where(on_these_days).join(self.log_table.read().where(on_these_days), "refresh_key", "left_anti")
        moved = stored.where(F.col(DAY).isNull()).select("refresh_key", "job_id")
        unlogged = unlogged.join(moved, ["refresh_key", "job_id"], "left_anti").withColumn(DAY, F.lit(None).cast("date"))
        if not unlogged.isEmpty():
            self.snapshot_table.append(unlogged, [None])
        self.snapshot_table.drop(expired)

    def compact_before(self, day: date, small: int = SMALL_FILE_BYTES) -> dict[str, set[date]]:
        """Put the small files of finished days together; the days changed in each table.

        Each refresh adds a file to its day, which slows down whoever reads many days.
        Only days before ``day`` are touched, so refreshes may go on meanwhile, and
        readers find a day's old files or its new ones.
        """
        return {table.name: table.compact(day, small) for table in (self.snapshot_table, self.log_table)}

    def replace_all(self, snapshots: DataFrame, refresh_log: DataFrame) -> None:
        """Let these refreshes take the place of everything stored."""
        log = refresh_log.withColumn(DAY, F.to_date("refresh_date"))
        rows = snapshots.select(*SNAPSHOTS.fieldNames()).join(log.select("refresh_key", DAY), "refresh_key", "left")
        days = {row[DAY] for row in log.select(DAY).distinct().collect()}
        for table, new in ((self.snapshot_table, rows), (self.log_table, log)):
            table.replace(new, days)
            table.drop(set(table.days()) - days)

    # The stream's journal of received poll rows lies beside the tables: it is the
    # stream's input, not a table readers query.

    @property
    def received_path(self) -> str:
        return f"{self.root}/received"

    def write_received(self, polls: DataFrame, batch_id: int) -> None:
        """Journal one micro-batch of poll rows; a replay repeats its rows, which count once."""
        rows = polls.select(*POLLS.fieldNames(), F.lit(batch_id).cast("bigint").alias("batch_id"), F.to_date("polled_at").alias(DAY))
        rows.hint("rebalance").write.mode("append").partitionBy(DAY).parquet(self.received_path)

    def received(self) -> DataFrame:
        """Journaled poll rows, with their day and the micro-batch that brought each."""
        schema = StructType([*POLLS.fields, StructField("batch_id", LongType()), StructField(DAY, DateType())])
        return read_or_empty(self.spark, self.received_path, schema)


def history_and_snapshots(spark: SparkSession, root: str, database: str | None = None) -> tuple[HistoryStore, SnapshotStore]:
    """The two stores kept side by side under one mart root.

    Their catalog tables are in ``database``; by default its name follows from ``root``.
    """
    base = root.rstrip("/")
    database = database or f"mart_{sha256(base.encode()).hexdigest()[:12]}"
    live = SnapshotStore(spark, f"{base}/live", database)
    return HistoryStore(spark, f"{base}/history", f"{database}.job_catalog"), live


def table_frames(store: HistoryStore, names: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """All six tables of the current history version, read lazily."""
    version = store.current_version()
    return {name: store.read(name, version) for name in (names or HISTORY_TABLES)}
