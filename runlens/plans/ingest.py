"""Landing the scheduler log as a typed table, and merging later extracts into it.

The typed log is stored partitioned by the month of ``start_time`` and, inside
a month, in files that each cover a contiguous stretch of time (the rows are
range-partitioned by start before writing). A merge of a recent extract then
reads only the months the extract touches, and lookups by time prune files by
their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from runlens.functions.timecodec import idiv, packed_start
from runlens.operators import history as H
from runlens.plans.store import VersionedTable, new_version_id, read_or_empty
from runlens.schemas import JOB_HISTORY, TYPED_HISTORY

MONTH = "start_month"
TYPED_COLUMNS = TYPED_HISTORY.fieldNames()
STORED_SCHEMA = StructType([*TYPED_HISTORY.fields, StructField(MONTH, IntegerType(), True)])
COMMITS_SCHEMA = "version string, committed_at timestamp_ntz, kind string"


# ------------------------------------------------------------- validation


def packed_field_problems(raw: DataFrame) -> Column:
    """An array naming every problem of a landed log row; empty when it is valid."""
    d, t, dur = F.col("run_date"), F.col("run_time"), F.col("run_duration")
    date_ok = packed_start(d, F.lit(0), strict=False).isNotNull()
    checks = [
        ("job_id is NULL", F.col("job_id").isNull()),
        ("step_id is NULL", F.col("step_id").isNull()),
        ("run_status is NULL", F.col("run_status").isNull()),
        ("run_date is not a calendar date", d.isNull() | ~date_ok),
        ("run_time is not a time of day",
         t.isNull() | (t < 0) | (idiv(t, 10000) > 23) | (idiv(t, 100) % 100 > 59) | (t % 100 > 59)),
        ("run_duration is not a duration",
         dur.isNull() | (dur < 0) | (idiv(dur, 100) % 100 > 59) | (dur % 100 > 59)),
    ]
    flagged = [F.when(cond, F.lit(label)) for label, cond in checks]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


class TypedLog:
    """The typed log under one root: ``v=<version>/start_month=<yyyyMM>/...``.

    A full load writes a new version and publishes it with one commit row; a
    merge appends the new rows into the current version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/commits", COMMITS_SCHEMA)

    def current_version(self) -> str | None:
        return self._commits().agg(F.max("version").alias("v")).first()["v"]

    def _path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def read(self) -> DataFrame:
        """The current typed log, with the columns of :data:`TYPED_HISTORY`."""
        version = self.current_version()
        if version is None:
            raise LookupError(f"no typed log under {self.root}")
        return self.spark.read.schema(STORED_SCHEMA).parquet(self._path(version)).select(*TYPED_COLUMNS)

    def _read_months(self, version: str, lo: int, hi: int) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self._path(version)).where(F.col(MONTH).between(lo, hi))

    @staticmethod
    def _prepared(typed: DataFrame) -> DataFrame:
        month = (F.year("start_time") * 100 + F.month("start_time")).cast("int")
        return typed.withColumn(MONTH, month)

    def replace(self, typed: DataFrame) -> str:
        """Write ``typed`` as a new version, then publish it."""
        version = new_version_id()
        self._prepared(typed).write.mode("errorifexists").partitionBy(MONTH).parquet(self._path(version))
        row = self.spark.createDataFrame([(version, "load")], "version string, kind string")
        row.select("version", F.current_timestamp().cast("timestamp_ntz").alias("committed_at"), "kind") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return version

    def merge(self, increment: DataFrame) -> int:
        """Insert the increment's rows whose ``instance_id`` is not stored yet.

        A known id keeps its stored row. Copies of one log row share their
        start, so only stored months inside the increment's time range can
        hold a known id; only those months are read. The increment may hold
        such copies, too, which are inserted once. Nothing is kept in memory
        between the steps: a log extract can be larger than that. Returns the
        number of rows inserted; merging the same increment again inserts none.
        """
        version = self.current_version()
        if version is None:
            raise LookupError(f"no typed log under {self.root} to merge into")
        inc = self._prepared(increment)
        bounds = inc.agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi")).first()
        if bounds["lo"] is None:
            return 0
        stored = self._read_months(version, bounds["lo"], bounds["hi"]).select(MONTH, "instance_id")
        new_rows = inc.join(stored, [MONTH, "instance_id"], "left_anti").select(*TYPED_COLUMNS, MONTH)
        # Few files per month, in time order; copies of a row lie together.
        ordered, inserted = new_rows.repartitionByRange(MONTH, "start_time", "instance_id").distinct(), Observation()
        counted = ordered.observe(inserted, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("append").partitionBy(MONTH).parquet(self._path(version))
        return inserted.get["rows"]


def normalized_for_storage(raw: DataFrame) -> DataFrame:
    """The normalized log, range-partitioned by start for time-clustered files.

    Range partitioning on ``(start_time, instance_id)`` also co-locates copies
    of a row, so the ``distinct`` that drops them needs no second shuffle.
    """
    typed = H.decode_history(raw).select(*TYPED_COLUMNS)
    return typed.repartitionByRange("start_time", "instance_id").distinct()


def quarantine_table(spark: SparkSession, root: str) -> VersionedTable:
    """Log rows that were rejected by the newest load, with the reasons."""
    return VersionedTable(spark, root, StructType([*JOB_HISTORY.fields, StructField("reason", StringType())]))


def load_job_history(spark: SparkSession, history_path: str, typed_root: str, quarantine_root: str) -> DataFrame:
    """Ingest a landed log: validate, quarantine bad rows, store the typed log.

    The landed Parquet is read with the declared log schema. Rows with an
    impossible packed date, time or duration, or without job, step or status,
    go to the quarantine table with the reasons; the others are stored as the
    normalized log, one row per ``instance_id``, ids upper-cased. Both outputs
    are written as new versions, so a rerun replaces them and adds no rows.

    Returns one row: ``rows_read``, ``distinct_instances``, ``repeated_rows``,
    ``rejected_rows`` and ``lower_case_ids`` (the last two count distinct
    instance ids).
    """
    raw = spark.read.schema(JOB_HISTORY).parquet(history_path)
    checked = raw.withColumn("_problems", packed_field_problems(raw))
    bad = F.size("_problems") > 0

    # One grouping by id gives every count, so no row is copied for a distinct count.
    instances = checked.groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(bad.cast("int")).alias("rejected"),
        F.max((F.col("job_id") != F.upper("job_id")).cast("int")).alias("lower_case"),
    )
    summary = instances.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
        F.count("instance_id").alias("distinct_instances"),
        F.coalesce(F.sum(F.when(F.col("instance_id").isNotNull(), F.col("rejected"))), F.lit(0)).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(F.col("instance_id").isNotNull(), F.col("lower_case"))), F.lit(0)).alias("lower_case_ids"),
    ).select(
        F.col("rows_read").cast("bigint"),
        F.col("distinct_instances").cast("bigint"),
        (F.col("rows_read") - F.col("distinct_instances")).cast("bigint").alias("repeated_rows"),
        F.col("rejected_rows").cast("bigint"),
        F.col("lower_case_ids").cast("bigint"),
    )

    TypedLog(spark, typed_root).replace(normalized_for_storage(checked.where(~bad).drop("_problems")))
    quarantine = checked.where(bad).select(*JOB_HISTORY.fieldNames(), F.array_join("_problems", "; ").alias("reason"))
    quarantine_table(spark, quarantine_root).replace(quarantine.distinct())
    return summary


def merge_history_increment(spark: SparkSession, typed_root: str, increment_raw: DataFrame) -> DataFrame:
    """Upsert a new log extract into the stored typed log by ``instance_id``.

    New ids are inserted and known ones keep their stored row, so extracts
    that overlap add no duplicates and merging the same extract twice changes
    nothing. Returns the merged log as stored.
    """
    log = TypedLog(spark, typed_root)
    log.merge(H.decode_history(increment_raw).select(*TYPED_COLUMNS))
    return log.read()
