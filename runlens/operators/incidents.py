"""Incidents in the run history: unbroken series of failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The same result in plain relational form, over the landed tables.
FAILURE_EPISODES_SQL = """
WITH runs AS (
  SELECT DISTINCT instance_id, upper(job_id) AS job_id, run_status,
    make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100, run_time // 10000, run_time // 100 % 100, run_time % 100)
      + to_seconds(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100) AS end_time
  FROM job_history WHERE step_id = 0 AND run_status IN (0, 1)),
marked AS (
  SELECT *, count(*) FILTER (run_status = 1) OVER (PARTITION BY job_id ORDER BY end_time, instance_id) AS series FROM runs),
episodes AS (
  SELECT job_id, series, count(*) AS failed_runs, min(end_time) AS failed_at, arg_min(instance_id, (end_time, instance_id)) AS first_instance_id
  FROM marked WHERE run_status = 0 GROUP BY job_id, series)
SELECT e.first_instance_id, e.job_id, j.name AS job_name, e.failed_runs, e.failed_at, r.end_time AS recovered_at,
  date_diff('second', e.failed_at, r.end_time) AS outage_seconds
FROM episodes e LEFT JOIN marked r ON r.job_id = e.job_id AND r.run_status = 1 AND r.series = e.series + 1
LEFT JOIN jobs j ON upper(j.job_id) = e.job_id
"""


def failure_episodes(normalized: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each longest unbroken series of failed runs of a job, and when the job succeeded again.

    ``normalized`` is the typed log. Cancelled runs neither extend nor end a
    series. Runs are looked at by job and day, and only the first and last
    success of each day are carried to other days, so a job that runs all the
    time is spread over as many tasks as the log has days.
    """
    place = F.struct("end_time", "instance_id")
    runs = normalized.where("step_id = 0 and run_status in (0, 1)").select(
        "job_id", F.to_date("end_time").alias("day"), place.alias("place"), (F.col("run_status") == 1).alias("succeeded")
    )
    success = F.when(F.col("succeeded"), F.col("place"))
    by_day = Window.partitionBy("job_id", "day").orderBy("place")
    runs = runs.withColumns({
        "before": F.max(success).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.min(success).over(by_day.rowsBetween(0, Window.unboundedFollowing)),
    })
    days = runs.groupBy("job_id", "day").agg(F.min(success).alias("first"), F.max(success).alias("last"))
    by_job = Window.partitionBy("job_id").orderBy("day")
    days = days.select(
        "job_id", "day",
        F.max("last").over(by_job.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("first").over(by_job.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    failed = runs.where("not succeeded").join(days, ["job_id", "day"])
    episodes = failed.groupBy("job_id", F.coalesce("before", "earlier").alias("last_success")).agg(
        F.min("place").alias("first"), F.count("*").alias("failed_runs"), F.min(F.coalesce("after", "later")).alias("next")
    )
    names = jobs.select(F.upper("job_id").alias("job_id"), F.col("name").alias("job_name"))
    seconds = F.timestamp_diff("SECOND", F.col("first.end_time"), F.col("next.end_time"))
    return episodes.join(names, "job_id", "left").select(
        F.col("first.instance_id").alias("first_instance_id"), "job_id", "job_name", "failed_runs",
        F.col("first.end_time").alias("failed_at"), F.col("next.end_time").alias("recovered_at"),
        seconds.cast("bigint").alias("outage_seconds"),
    )
