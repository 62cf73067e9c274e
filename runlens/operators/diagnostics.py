"""Drill-downs and alternative views behind the baselines and the board.

These answer the questions a person asks when an estimate looks wrong: which
runs were left out of the baselines and why, which steps matched no run or
several, which jobs the catalog no longer knows, how robust a step's mean is,
and how the stored estimates compared with what actually happened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.ids import canon_id
from runlens.functions.timecodec import idiv, second_boundaries
from runlens.operators import history as H
from runlens.operators.intervals import INTERVAL_WIDTHS

FAILED, SUCCEEDED, RETRY, CANCELLED = 0, 1, 2, 3


# --------------------------------------------------------------- per job


def job_timeline(log: DataFrame, jobs: DataFrame, name: str) -> DataFrame:
    """Every log row of the job named exactly ``name``, newest first.

    ``log`` is a decoded log with messages; one from
    :func:`runlens.plans.timeline.read_timeline_log` is read only where the job occurs.
    Failures, retries and step names are included; repeated copies show once. No rows if
    no job has that name.
    """
    # The ids go into the scan as values; jobs that share a name are few.
    ids = [row["job_id"] for row in jobs.where(F.col("name") == F.lit(name)).select(canon_id("job_id").alias("job_id")).distinct().collect()]
    return (
        log.where(F.col("job_id").isin(ids))
        .select(
            "instance_id", "step_id", "step_name", "start_time", "end_time",
            "duration_seconds", "run_status", "retries_attempted", "message",
        )
        .distinct()
        .orderBy(F.desc("start_time"), F.asc("step_id"))
    )


def job_outcome_summary(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job in the log: run outcomes by status, retry rows and failed steps.

    ``log`` is the normalized log (one row per instance). The name comes from
    the job definitions, NULL for jobs no longer defined.
    """
    outcome = F.col("step_id") == H.OUTCOME_STEP
    step = F.col("step_id") > H.OUTCOME_STEP
    status = F.col("run_status")

    def count_where(cond):
        return F.count_if(cond).cast("bigint")

    summary = log.groupBy("job_id").agg(
        count_where(outcome & (status == SUCCEEDED)).alias("succeeded"),
        count_where(outcome & (status == FAILED)).alias("failed"),
        count_where(outcome & (status == CANCELLED)).alias("cancelled"),
        count_where(step & (status == RETRY)).alias("retry_rows"),
        count_where(step & (status == FAILED)).alias("failed_steps"),
    )
    names = jobs.select(canon_id("job_id").alias("job_id"), "name")
    return summary.join(names, "job_id", "left").select(
        "job_id", "name", "succeeded", "failed", "cancelled", "retry_rows", "failed_steps",
    )


def orphan_history_jobs(log: DataFrame, jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Jobs in the log but not in the catalog, whose history the rebuild ignores.

    ``in_jobs`` tells a job still defined without steps from a deleted one.
    """
    per_job = log.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    defined = jobs.select(canon_id("job_id").alias("job_id")).distinct().withColumn("_defined", F.lit(True))
    return (
        per_job.join(catalog.select("job_id"), "job_id", "left_anti")
        .join(defined, "job_id", "left")
        .select("job_id", "log_rows", "first_start", "last_start",
                F.coalesce("_defined", F.lit(False)).alias("in_jobs"))
    )


def job_history_coverage(catalog: DataFrame, runs: DataFrame, complete: DataFrame) -> DataFrame:
    """Per catalogued job: runs, complete runs and the span of time they cover."""
    run_stats = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("start_time").alias("first_run"),
        F.max("start_time").alias("last_run"),
    )
    complete_stats = complete.groupBy("job_id").agg(F.count(F.lit(1)).alias("complete"))
    return (
        catalog.join(run_stats, "job_id", "left")
        .join(complete_stats, "job_id", "left")
        .select(
            "job_id", "name", "step_count",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            F.coalesce("complete", F.lit(0)).cast("bigint").alias("complete"),
            "first_run", "last_run",
        )
    )


# ---------------------------------------------------------------- per run


def run_step_totals(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run with at least one matched step: executions and their total duration.

    A step shared by two runs counts once in each of them.
    """
    per_run = steps.groupBy("job_id", "job_instance").agg(
        F.count(F.lit(1)).alias("executed_steps"),
        F.sum("duration_seconds").cast("bigint").alias("duration_seconds"),
    )
    return per_run.join(catalog, "job_id").select(
        "job_id", "name", "job_instance", "step_count", "executed_steps", "duration_seconds",
    )


def strict_step_baselines(steps: DataFrame, totals: DataFrame) -> DataFrame:
    """Step baselines over runs whose step executions, repeats included, equal the step count.

    Unlike :func:`runlens.operators.history.complete_runs` this counts
    executions, not distinct steps: a run with a repeated step and a missing
    one can qualify, and a run with one step twice and all others once cannot.
    """
    qualifying = totals.where(F.col("executed_steps") == F.col("step_count")).select("job_id", "job_instance")
    return H.step_baselines(steps, qualifying)


def incomplete_runs(runs: DataFrame, steps: DataFrame, complete: DataFrame) -> DataFrame:
    """Successful runs left out of the baselines, with the steps they did have.

    ``first_step`` above 1 marks a restart from a later step; a run with no
    matched step at all has ``distinct_steps`` 0 and ``first_step`` NULL.
    """
    per_run = H.steps_by_run(steps).groupBy("job_id", "job_instance").agg(
        F.count_distinct("step_id").alias("distinct_steps"),
        F.min("step_id").alias("first_step"),
    )
    return (
        runs.join(complete, ["job_id", "job_instance"], "left_anti")
        .join(per_run, ["job_id", "job_instance"], "left")
        .select(
            "job_id", "job_instance", "step_count",
            F.coalesce("distinct_steps", F.lit(0)).cast("bigint").alias("distinct_steps"),
            "first_step",
        )
    )


def _successful_steps(log: DataFrame) -> DataFrame:
    return log.where((F.col("step_id") > H.OUTCOME_STEP) & (F.col("run_status") == H.SUCCEEDED)).select(
        "instance_id", "job_id", "step_id", "start_time", "duration_seconds",
    )


def unmatched_steps(log: DataFrame, catalog: DataFrame, runs: DataFrame, *, match_widths: Sequence[int] = INTERVAL_WIDTHS) -> DataFrame:
    """Successful steps of catalogued jobs whose start lies in no successful run.

    Typically the step belongs to a failed or cancelled run. The test is the
    same interval match as the step-to-run assignment, as an anti join.
    """
    steps = _successful_steps(log).join(catalog.select("job_id"), "job_id", "left_semi")
    return H.match_steps(steps, runs, match_widths=match_widths, how="left_anti").select(
        "instance_id", "job_id", "step_id", "start_time", "duration_seconds"
    )


def shared_step_starts(log: DataFrame, runs: DataFrame, *, match_widths: Sequence[int] = INTERVAL_WIDTHS) -> DataFrame:
    """Step executions whose start lies in two or more successful runs of their job.

    They count once in each run, so they inflate the baselines of overlapping
    or touching runs. Includes steps that start in the second one run ends
    and the next begins.
    """
    pairs = H.match_steps(_successful_steps(log), runs, match_widths=match_widths)
    return (
        pairs.groupBy("instance_id", "job_id", "step_id", "start_time")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("job_instance").alias("first_instance"),
            F.max("job_instance").alias("last_instance"),
        )
        .where(F.col("runs") >= 2)
    )


def step_duration_quantiles(steps: DataFrame, complete: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of step durations over complete runs.

    ``percentile_approx`` is a mergeable sketch, so it aggregates map-side and
    never gathers a step's durations in one place; with the default accuracy
    its rank error is at most one in ten thousand of the group. It returns a
    value of the group: the smallest whose rank reaches ``q`` of the count.
    """
    durations = steps.join(complete, ["job_id", "job_instance"], "left_semi")
    return durations.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).alias("execution_count"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).cast("bigint").alias("p50_seconds"),
        F.percentile_approx("duration_seconds", 0.9, accuracy).cast("bigint").alias("p90_seconds"),
    )


# ------------------------------------------------------------- polls


def _later_minimum(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int = 1024) -> DataFrame:
    """``min(value_col)`` over the rows with a larger ``order_col``, NULL for the last.

    Computed by blocks of ``order_col`` so no single task sees every row: a
    window inside each block, plus the minimum of all later blocks from a
    one-row-per-block table.
    """
    blocked = df.withColumn("_block", idiv(order_col, block))
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(1, Window.unboundedFollowing)
    per_block = blocked.groupBy("_block").agg(F.min(value_col).alias("_block_min"))
    after = Window.orderBy("_block").rowsBetween(1, Window.unboundedFollowing)
    later_blocks = per_block.select("_block", F.min("_block_min").over(after).alias("_after_min"))
    return (
        blocked.withColumn("_in_block", F.min(value_col).over(within))
        .join(later_blocks, "_block")
        .withColumn(out_col, F.least("_in_block", "_after_min"))
        .drop("_block", "_in_block", "_after_min")
    )


def poll_arrival_audit(polls: DataFrame) -> DataFrame:
    """Per poll: when it was taken and landed, redelivery and lateness.

    A poll is late when some poll with a larger key landed before it. It was
    redelivered when it holds more rows than distinct rows.
    """
    per_poll = polls.groupBy("refresh_key").agg(
        F.min("polled_at").alias("polled_at"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows_delivered"),
    )
    distinct_rows = polls.distinct().groupBy("refresh_key").agg(F.count(F.lit(1)).alias("distinct_rows"))
    audited = _later_minimum(per_poll, "refresh_key", "landed_at", "_later_landing")
    return audited.join(distinct_rows, "refresh_key").select(
        "refresh_key", "polled_at", "landed_at", "rows_delivered", "distinct_rows",
        (F.col("rows_delivered") > F.col("distinct_rows")).alias("redelivered"),
        F.coalesce(F.col("_later_landing") < F.col("landed_at"), F.lit(False)).alias("late"),
    )


def seen_stops(polls: DataFrame) -> DataFrame:
    """Per run, by job, session and start, the earliest stop that polls of its own session report."""
    return (
        polls.where(F.col("stop_execution_date").isNotNull() & (F.col("session_id") == F.col("current_session_id")))
        .groupBy(canon_id("job_id").alias("job_id"), "session_id", "start_execution_date")
        .agg(F.min("stop_execution_date").alias("actual_stop"))
    )


def estimate_backtest(snapshots: DataFrame, polls: DataFrame, excluded: DataFrame) -> DataFrame:
    """Each stored estimate next to the stop later seen for the same run.

    A run is identified by job, session and start. ``actual_stop`` is the
    earliest stop any poll of its own current session reports for it;
    ``error_seconds`` is actual minus estimate (negative: finished early).
    """
    from runlens.operators.activity import running_from_polls

    running = running_from_polls(polls, excluded).select("refresh_key", "job_id", "session_id", "start_execution_date")
    return (
        snapshots.join(running, ["refresh_key", "job_id"], "left")
        .join(seen_stops(polls), ["job_id", "session_id", "start_execution_date"], "left")
        .select(
            "refresh_key", "job_id", "estimated_completion", "actual_stop",
            second_boundaries("estimated_completion", "actual_stop").alias("error_seconds"),
        )
    )


def board_counts_per_refresh(snapshots: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Per logged refresh: jobs running, jobs with an estimate, jobs without history."""
    counts = snapshots.groupBy("refresh_key").agg(
        F.count(F.lit(1)).alias("running_jobs"),
        F.count("estimated_completion").alias("with_estimate"),
        F.count_if(F.col("execution_count").isNull()).alias("without_history"),
    )
    zero = F.lit(0).cast("bigint")
    return refresh_log.join(counts, "refresh_key", "left").select(
        "refresh_key", "refresh_date",
        F.coalesce("running_jobs", zero).cast("bigint").alias("running_jobs"),
        F.coalesce("with_estimate", zero).cast("bigint").alias("with_estimate"),
        F.coalesce("without_history", zero).cast("bigint").alias("without_history"),
    )


def step_failure_hotspots(log: DataFrame) -> DataFrame:
    """Per job step with any failed or retried execution: how often it fails.

    ``log`` is the normalized log. ``executions`` counts every logged step
    attempt (retries included); ``failed``, ``retried`` and ``cancelled``
    count attempts by status, and ``last_failure`` is the start of the newest
    failed one. These are the steps that keep runs from being complete and so
    from reaching the baselines. One aggregate, combined map-side.
    """
    status = F.col("run_status")
    steps = log.where(F.col("step_id") > H.OUTCOME_STEP)
    return (
        steps.groupBy("job_id", "step_id")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.count_if(status == FAILED).cast("bigint").alias("failed"),
            F.count_if(status == RETRY).cast("bigint").alias("retried"),
            F.count_if(status == CANCELLED).cast("bigint").alias("cancelled"),
            F.max(F.when(status == FAILED, F.col("start_time"))).alias("last_failure"),
        )
        .where((F.col("failed") > 0) | (F.col("retried") > 0))
    )


def run_duration_trend(runs: DataFrame, complete: DataFrame) -> DataFrame:
    """Per job and week: complete runs and their truncated mean, min and max duration.

    A baseline averages a job's whole retained history; this shows whether
    recent weeks drift from it before the board's estimates go wrong. Weeks
    start on Monday and are taken from the wall-clock start, so no session
    time zone can move a run into another week.
    """
    day = F.to_date("start_time")
    # dayofweek: Sunday 1 .. Saturday 7; days since Monday = (dayofweek + 5) % 7.
    monday = F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
    return (
        runs.join(complete, ["job_id", "job_instance"], "left_semi")
        .groupBy("job_id", monday.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("complete_runs"),
            idiv(F.sum("duration_seconds"), F.count("duration_seconds")).alias("average_duration_seconds"),
            F.min("duration_seconds").alias("min_duration_seconds"),
            F.max("duration_seconds").alias("max_duration_seconds"),
        )
    )
