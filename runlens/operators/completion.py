"""Which runs were complete when they ran, and the range of time in which a running job should finish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.timecodec import add_seconds, idiv
from runlens.operators.accuracy import RUNS_PER_BLOCK
from runlens.operators.activity import running_from_polls
from runlens.operators.diagnostics import seen_stops
from runlens.operators.history import distinct_steps

QUANTILES = (0.1, 0.9)


def complete_runs_at_time(log: DataFrame, runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Runs that had every step their job had at the time, whatever it has today.

    ``log`` is the typed log; copies of its rows change nothing. A step exists from its first logged attempt to its last
    one, so defining another step changes nothing until it first runs. A run should have as
    many distinct steps as the largest step that existed while it ran. The lifetimes of a
    job's steps are gathered into one short row per job before they meet its runs.
    """
    lifetimes = log.where("step_id > 0").groupBy("job_id", "step_id").agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    by_job = lifetimes.groupBy("job_id").agg(F.collect_list(F.struct("step_id", "first", "last")).alias("steps"))
    had = distinct_steps(steps).withColumnRenamed("distinct_steps", "had")
    existed = F.filter("steps", lambda step: (step["first"] <= F.col("end_time")) & (step["last"] >= F.col("start_time")))
    steps_then = F.array_max(F.transform(existed, lambda step: step["step_id"]))
    return (
        runs.join(had, ["job_id", "job_instance"]).join(by_job, "job_id").withColumn("steps_then", steps_then)
        .where("had = steps_then").select("job_id", "job_instance", "start_time", "duration_seconds", "steps_then")
    )


def completion_ranges(
    polls: DataFrame, excluded: DataFrame, steps: DataFrame, complete: DataFrame, quantiles: tuple[float, float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """For every poll and running job, between when and when it should finish, and whether it did.

    The bounds come from what complete past runs still had to do after the same step: two
    quantiles of it, added to the end of the last finished step, or to the start before
    there is one. They are sketched, so a job's past runs are never gathered in one place;
    up to ``accuracy`` runs they are exact. A job without such runs has no bounds.
    """
    running = running_from_polls(polls, excluded).withColumn("after", F.coalesce("last_executed_step_id", F.lit(0)))
    wanted = running.select("job_id", "after").distinct()
    # A job that runs all the time would fill one task with all its steps, so it is split into blocks of runs.
    block = idiv("job_instance", RUNS_PER_BLOCK).alias("block")
    wanted = wanted.join(steps.select("job_id", block).distinct(), "job_id")
    rows = steps.select("job_id", block, "job_instance", "step_id", "duration_seconds").unionByName(
        complete.select("job_id", block, "job_instance"), allowMissingColumns=True
    )
    left = rows.join(wanted, ["job_id", "block"]).where("step_id is null or step_id > after")
    left = left.groupBy("job_id", "block", "after", "job_instance").agg(
        F.sum("duration_seconds").alias("seconds"), F.max(F.col("step_id").isNull()).alias("complete")
    ).where("complete and seconds is not null")
    bounds = left.groupBy("job_id", "after").agg(
        F.count("*").alias("past_runs"), F.percentile_approx("seconds", list(quantiles), accuracy).alias("seconds")
    )
    since = F.coalesce("last_executed_step_date", "start_execution_date")
    ranges = running.join(bounds, ["job_id", "after"], "left").withColumns({
        "earliest_completion": add_seconds(since, F.col("seconds")[0]), "latest_completion": add_seconds(since, F.col("seconds")[1]),
    })
    return ranges.join(seen_stops(polls), ["job_id", "session_id", "start_execution_date"], "left").select(
        "refresh_key", "job_id", F.coalesce("past_runs", F.lit(0)).cast("bigint").alias("past_runs"),
        "earliest_completion", "latest_completion", "actual_stop",
        F.when(
            F.col("earliest_completion").isNotNull() & F.col("actual_stop").isNotNull(),
            F.col("actual_stop").between(F.col("earliest_completion"), F.col("latest_completion")),
        ).alias("in_range"),
    )
