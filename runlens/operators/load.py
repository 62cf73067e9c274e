"""Scheduler load: how many runs execute at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.timecodec import epoch_seconds, from_epoch_seconds

HOUR = 3600

# The same result in plain relational form: a peak is reached when a run starts or an hour begins.
CONCURRENT_RUNS_PEAK_SQL = """
WITH runs AS (
  SELECT DISTINCT instance_id, start_time, start_time + to_seconds(seconds) AS end_time FROM (
    SELECT instance_id, run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS seconds,
      make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100, run_time // 10000, run_time // 100 % 100, run_time % 100) AS start_time
    FROM job_history WHERE step_id = 0)),
moments AS (
  SELECT start_time AS moment FROM runs
  UNION SELECT unnest(generate_series(date_trunc('hour', min(start_time)), date_trunc('hour', max(end_time)), INTERVAL 1 HOUR)) FROM runs),
counted AS (
  SELECT moment, count(instance_id) AS running FROM moments LEFT JOIN runs ON start_time <= moment AND end_time >= moment GROUP BY moment)
SELECT date_trunc('hour', moment) AS bucket_start, max(running) AS peak_runs FROM counted GROUP BY ALL
"""


def concurrent_runs_peak(normalized: DataFrame) -> DataFrame:
    """For each clock hour of the log, the largest number of runs executing at one second.

    ``normalized`` is the typed log; every outcome row is a run, whatever its
    status, and executes from its start to its end, both included. Hours without
    a run show 0. Starts and ends are summed per second first, so a task holds at
    most 3,600 rows per hour, however many runs there are; only one total per
    hour is carried on to later hours.
    """
    runs = normalized.where("step_id = 0").select(
        epoch_seconds("start_time").cast("bigint").alias("begin"), epoch_seconds("end_time").cast("bigint").alias("end")
    )
    changes = runs.select(F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(False).alias("shown")),
        F.struct((F.col("end") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("shown")),
    )))
    span = runs.agg(F.min("begin").alias("first"), F.max("end").alias("last")).where("first is not null")
    hours = span.select(F.explode(F.expr(f"sequence(first - pmod(first, {HOUR}), last, {HOUR})")).alias("at"))
    changes = changes.unionByName(hours.select("at", F.lit(0).alias("change"), F.lit(True).alias("shown")))

    by_second = changes.groupBy((F.col("at") - F.pmod("at", F.lit(HOUR))).alias("hour"), "at").agg(
        F.sum("change").alias("change"), F.max("shown").alias("shown")
    )
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    by_hour = by_second.withColumn("running", running).groupBy("hour").agg(
        F.max("running").alias("peak"), F.sum("change").alias("change"), F.max("shown").alias("shown")
    )
    # One row per hour of the log: few enough for a single running sum.
    before = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    return by_hour.withColumn("peak_runs", F.coalesce(before, F.lit(0)) + F.col("peak")).where("shown").select(
        from_epoch_seconds("hour").alias("bucket_start"), "peak_runs"
    )
