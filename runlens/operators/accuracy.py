"""How close each completion estimate would have come, replayed over the run history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.timecodec import idiv, second_boundaries
from runlens.operators import history_sql
from runlens.operators.history import OUTCOME_STEP

RUN = ["job_id", "job_instance"]
# Runs of one job whose running sums are made in one task.
RUNS_PER_BLOCK = 1024

# The same result in plain relational form: every run is compared with all earlier ones.
ESTIMATOR_ACCURACY_SQL = f"""
WITH runs AS (SELECT r.* FROM ({history_sql.JOB_RUNS}) r SEMI JOIN ({history_sql.COMPLETE_RUNS}) c USING (job_id, job_instance)),
steps AS (SELECT s.* FROM ({history_sql.STEP_RUNS}) s SEMI JOIN runs USING (job_id, job_instance)),
averages AS (
  SELECT r.job_id, r.job_instance, r.start_time, r.end_time, sum(p.duration_seconds) // count(*) AS mean
  FROM runs r JOIN runs p ON p.job_id = r.job_id AND p.job_instance < r.job_instance GROUP BY ALL),
means AS (
  SELECT r.job_id, r.job_instance, p.step_id, sum(p.duration_seconds) // count(*) AS mean
  FROM runs r JOIN steps p ON p.job_id = r.job_id AND p.job_instance < r.job_instance GROUP BY ALL),
remaining AS (
  SELECT job_id, job_instance, start_time, (
    SELECT sum(m.mean) FROM means m
    WHERE m.job_id = s.job_id AND m.job_instance = s.job_instance AND m.step_id >= s.step_id) AS seconds
  FROM steps s)
SELECT a.job_id, count(DISTINCT a.job_instance) AS judged_runs, count(*) AS checkpoints,
  sum(abs(date_diff('second', s.start_time, a.end_time) - s.seconds)) / count(*) AS step_error_seconds,
  sum(abs(date_diff('second', a.start_time, a.end_time) - a.mean)) / count(*) AS average_error_seconds
FROM remaining s JOIN averages a USING (job_id, job_instance) WHERE s.seconds IS NOT NULL GROUP BY a.job_id
"""


def _carried(rows: DataFrame) -> DataFrame:
    """For each block of a job's runs and each step known by then: seconds and number of executions in earlier blocks."""
    blocks = rows.groupBy("job_id", "block", "step_id").agg(F.sum("duration_seconds").alias("own_seconds"), F.count("*").alias("own_number"))
    blocks = blocks.withColumn("last", F.max("block").over(Window.partitionBy("job_id")))
    in_order = Window.partitionBy("job_id", "step_id").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    until = F.coalesce(F.lead("block").over(in_order) - 1, "last")

    def total(own: str) -> Column:
        # A step's totals also hold for the blocks up to the next one in which it ran.
        return F.coalesce(f"before_{own}", F.lit(0)) + F.when(F.col("at") > F.col("block"), F.col(own)).otherwise(0)

    blocks = blocks.withColumns({f"before_{own}": F.sum(own).over(earlier) for own in ("own_seconds", "own_number")} | {"until": until})
    blocks = blocks.withColumn("at", F.explode(F.sequence("block", "until")))
    return blocks.select(
        "job_id", F.col("at").alias("block"), F.col("step_id").alias("known_step"),
        total("own_seconds").alias("seconds"), total("own_number").alias("number"),
    )


def estimator_accuracy(runs: DataFrame, steps: DataFrame, complete: DataFrame) -> DataFrame:
    """Per job, the mean error of the step estimate and of the average estimate, in seconds.

    Each complete run is judged by its job's earlier complete runs alone, at the
    start of each of its steps: once by the mean durations of that and all later
    steps, once by the mean run duration. Steps without earlier history are left
    out. ``runs``, ``steps`` and ``complete`` are the history tables job_runs,
    step_runs and complete_runs.

    Runs and steps are shuffled once, by job and block of consecutive runs, and all sums
    run within a block. Only each block's totals, a row per step, are carried on to
    later blocks, so a job that runs all the time fills many tasks.
    """
    # A run counts as its own step 0, as in the log, and a row without a step marks it as complete.
    rows = steps.select(*RUN, "step_id", "start_time", "duration_seconds").unionByName(
        runs.select(*RUN, F.lit(OUTCOME_STEP).alias("step_id"), "start_time", "end_time", "duration_seconds"), allowMissingColumns=True
    ).unionByName(complete.select(*RUN), allowMissingColumns=True)
    rows = rows.withColumn("block", idiv("job_instance", RUNS_PER_BLOCK)).where("job_id is not null and block is not null")
    rows = rows.repartition("job_id", "block")
    same_run = Window.partitionBy("job_id", "block", "job_instance")
    is_run = F.col("step_id") == OUTCOME_STEP
    rows = rows.withColumns({
        "run": F.max(F.when(is_run, F.struct("start_time", "end_time"))).over(same_run),
        "complete": F.max(F.col("step_id").isNull()).over(same_run),
    }).where("complete and run is not null and step_id is not null")

    # Every run meets every step its job has had: a step it skipped still has earlier durations.
    rows = rows.join(_carried(rows), ["job_id", "block"]).where(is_run | (F.col("step_id") == F.col("known_step")))
    earlier = Window.partitionBy("job_id", "block", "known_step").orderBy("job_instance").rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("step_id") == F.col("known_step")
    seconds = F.col("seconds") + F.coalesce(F.sum(F.when(own, F.col("duration_seconds"))).over(earlier), F.lit(0))
    number = F.col("number") + F.count(F.when(own, F.lit(1))).over(earlier)
    rows = rows.withColumns({"seconds": seconds, "number": number})
    rows = rows.withColumn("mean", F.when(is_run, idiv("seconds", F.nullif("number", F.lit(0)))))
    of_step = F.col("known_step") > OUTCOME_STEP
    rows = rows.withColumns({
        "remaining": F.sum(F.when(of_step, F.col("mean"))).over(same_run.orderBy(F.desc("known_step"))),
        "average": F.max(F.when(~of_step, F.col("mean"))).over(same_run),
    })

    step_error = F.abs(second_boundaries("start_time", "run.end_time") - F.col("remaining"))
    average_error = F.abs(second_boundaries("run.start_time", "run.end_time") - F.col("average"))
    per_run = rows.where(~is_run & F.col("remaining").isNotNull()).groupBy("job_id", "block", "job_instance").agg(
        F.count("*").alias("checkpoints"), F.sum(step_error).alias("step"), F.sum(average_error).alias("average")
    )
    number = F.sum("checkpoints")
    return per_run.groupBy("job_id").agg(
        F.count("*").alias("judged_runs"), number.alias("checkpoints"),
        (F.sum("step") / number).cast("double").alias("step_error_seconds"),
        (F.sum("average") / number).cast("double").alias("average_error_seconds"),
    )
