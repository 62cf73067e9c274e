"""Live activity: what is running now, and when will it finish?

A refresh looks at the scheduler's activity table, keeps the jobs of the
newest service session that started and have not stopped, and estimates each
one's completion as *now + the mean durations of the steps still to come*,
the step now executing counted in full. Snapshots are stored under a rising
refresh key; the board shows the newest logged one.

The snapshot functions accept many refreshes at once: when the running frame
carries ``refresh_key`` and ``as_of`` columns (one poll per key), every join
and aggregate is keyed by the refresh too. A single batch refresh is the case
of one key and one literal ``as_of``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.ids import canon_id, upper_in, upper_startswith
from runlens.functions.timecodec import add_seconds, epoch_seconds, round_to_minute, second_boundaries

POLL_WINDOW_SECONDS = 90


def as_timestamp(value: str | Column) -> Column:
    """A wall-clock time given as text (``'2026-06-30 10:00:00'``) or a column."""
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def _refresh_keys(df: DataFrame) -> list[str]:
    return ["refresh_key", "job_id"] if "refresh_key" in df.columns else ["job_id"]


# ----------------------------------------------------------------- exclusions


def excluded_job_ids(jobs: DataFrame, names: Iterable[str]) -> DataFrame:
    """Ids of the jobs whose name equals one of ``names``, ignoring case only.

    Blanks are not trimmed, so a stored name with trailing blanks matches only
    a listed name with the same blanks. Names matching nothing add nothing.
    """
    return jobs.where(upper_in("name", list(names))).select(canon_id("job_id").alias("job_id")).distinct()


def _without_excluded(df: DataFrame, excluded: DataFrame) -> DataFrame:
    hidden = excluded.select(canon_id("job_id").alias("job_id"))
    return df.join(hidden, "job_id", "left_anti")


# ------------------------------------------------------------ running set


def current_session(sessions: DataFrame) -> Column:
    """The newest scheduler session, the largest ``session_id``, as a scalar.

    A scalar subquery: Spark computes it once and uses the value in place,
    with no join against the rows it filters.
    """
    return sessions.agg(F.max("session_id")).scalar()


def running_jobs(activity: DataFrame, sessions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Jobs of the newest session that started, have not stopped and are not hidden.

    Rows of older sessions are ignored even when left open by a service
    stop. Jobs missing from the catalog are kept; the board names them by id.
    """
    rows = activity.where(
        (F.col("session_id") == current_session(sessions))
        & F.col("start_execution_date").isNotNull()
        & F.col("stop_execution_date").isNull()
    ).select(
        canon_id("job_id").alias("job_id"),
        "start_execution_date", "last_executed_step_id", "last_executed_step_date",
    )
    return _without_excluded(rows, excluded)


def stale_activity(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Activity rows left open in earlier sessions, which the board must ignore."""
    return activity.where(
        (F.col("session_id") < current_session(sessions))
        & F.col("start_execution_date").isNotNull()
        & F.col("stop_execution_date").isNull()
    ).select("session_id", canon_id("job_id").alias("job_id"), "start_execution_date", "last_executed_step_id")


def capture_activity_poll(activity: DataFrame, sessions: DataFrame, as_of: str | Column, refresh_key: int) -> DataFrame:
    """One poll of the live activity, in the form the streaming refresh reads.

    A poll keeps every row, of any session, that has started and either is
    still open or stopped within the last 90 seconds, so a consumer can see
    both what runs and what just finished. The poll's key, time and current
    session are stamped on every row.
    """
    at = as_timestamp(as_of)
    recent = add_seconds(at, F.lit(-POLL_WINDOW_SECONDS))
    return activity.where(
        F.col("start_execution_date").isNotNull()
        & (F.col("stop_execution_date").isNull() | (F.col("stop_execution_date") >= recent))
    ).select(
        F.lit(refresh_key).cast("bigint").alias("refresh_key"),
        at.alias("polled_at"),
        current_session(sessions).cast("int").alias("current_session_id"),
        F.col("session_id").cast("int").alias("session_id"),
        canon_id("job_id").alias("job_id"),
        "start_execution_date", "stop_execution_date",
        "last_executed_step_id", "last_executed_step_date",
    )


def running_from_polls(polls: DataFrame, excluded: DataFrame) -> DataFrame:
    """The running set of every poll: one row per refresh key and running job.

    A poll's running jobs are its rows of its own current session that have
    started and not stopped, minus the hidden jobs. Copies of a row delivered
    twice count once. ``as_of`` is the poll's own time.
    """
    rows = (
        polls.where(
            (F.col("session_id") == F.col("current_session_id"))
            & F.col("start_execution_date").isNotNull()
            & F.col("stop_execution_date").isNull()
        )
        .select(
            "refresh_key",
            F.col("polled_at").alias("as_of"),
            "session_id",
            canon_id("job_id").alias("job_id"),
            "start_execution_date", "last_executed_step_id", "last_executed_step_date",
        )
        .dropDuplicates(["refresh_key", "session_id", "job_id"])
    )
    return _without_excluded(rows, excluded)


def refresh_log_from_polls(polls: DataFrame) -> DataFrame:
    """One log row per poll: its key and its time rounded to the minute."""
    return polls.groupBy("refresh_key").agg(round_to_minute(F.min("polled_at")).alias("refresh_date"))


# --------------------------------------------------------- the estimate


def running_job_steps(running: DataFrame, step_baselines: DataFrame) -> DataFrame:
    """Each step still to come for each running job, with its baseline.

    A step is still to come when its id is above the last executed step; a
    job with no finished step counts from step 0, so all its steps are left.
    """
    keys = _refresh_keys(running)
    last = F.coalesce(running["last_executed_step_id"], F.lit(0))
    joined = running.join(
        step_baselines, (running["job_id"] == step_baselines["job_id"]) & (step_baselines["step_id"] > last)
    )
    return joined.select(
        *[running[k] for k in keys], "step_id", "execution_count", "avg_duration_seconds"
    )


def remaining_work(running: DataFrame, step_baselines: DataFrame) -> DataFrame:
    """Per running job, the sum of the mean durations of the steps still to come.

    A running job with no such step (no baseline, or no step left) has no
    row here rather than 0, so its estimate stays unknown.
    """
    keys = _refresh_keys(running)
    return (
        running_job_steps(running, step_baselines)
        .groupBy(*keys)
        .agg(F.sum("avg_duration_seconds").cast("bigint").alias("remaining_seconds"))
    )


def active_snapshot(
    running: DataFrame,
    step_baselines: DataFrame,
    job_baselines: DataFrame,
    as_of: str | Column | None = None,
) -> DataFrame:
    """One row per running job: elapsed time, past complete runs, remaining time, estimate.

    ``elapsed_seconds`` counts the second boundaries from the start to
    ``as_of``. ``estimated_completion`` is start + elapsed + remaining, that
    is *now + remaining*, rounded to the nearest minute with 30 s going up;
    it is NULL when the remaining time is unknown. ``execution_count`` is the
    number of complete past runs, NULL for a job without history. ``as_of``
    may be omitted when ``running`` carries an ``as_of`` column per refresh.
    """
    keys = _refresh_keys(running)
    if as_of is not None:
        running = running.withColumn("as_of", as_timestamp(as_of))
    remaining = remaining_work(running, step_baselines)
    runs = job_baselines.select("job_id", "execution_count")
    elapsed = second_boundaries("start_execution_date", "as_of")
    estimate = round_to_minute(add_seconds("start_execution_date", elapsed + F.col("remaining_seconds")))
    return (
        running.join(remaining, keys, "left")
        .join(runs, "job_id", "left")
        .select(
            *keys,
            elapsed.alias("elapsed_seconds"),
            F.col("execution_count").cast("bigint").alias("execution_count"),
            F.col("remaining_seconds"),
            estimate.alias("estimated_completion"),
        )
    )


def eta_from_job_average(running: DataFrame, job_baselines: DataFrame) -> DataFrame:
    """The second estimate: start plus the job's mean complete-run duration.

    Rounded like the first; NULL without a baseline. An overdue job's
    estimate lies in the past and is not clamped.
    """
    keys = _refresh_keys(running)
    means = job_baselines.select("job_id", "average_duration_seconds")
    return running.join(means, "job_id", "left").select(
        *keys,
        round_to_minute(add_seconds("start_execution_date", "average_duration_seconds")).alias("estimated_completion"),
    )


def eta_comparison(snapshot: DataFrame, job_average: DataFrame, catalog: DataFrame) -> DataFrame:
    """Both completion estimates side by side, and the gap between them in minutes.

    ``gap_minutes`` is positive when the step-based estimate is the later one.
    """
    both = snapshot.select("job_id", F.col("estimated_completion").alias("step_estimate")).join(
        job_average.select("job_id", F.col("estimated_completion").alias("average_estimate")), "job_id", "left"
    )
    gap = F.call_function(
        "div", epoch_seconds("step_estimate") - epoch_seconds("average_estimate"), F.lit(60)
    )
    return both.join(catalog.select("job_id", "name"), "job_id", "left").select(
        "job_id",
        F.coalesce(F.col("name"), F.col("job_id")).alias("job_name"),
        "step_estimate",
        "average_estimate",
        gap.alias("gap_minutes"),
    )


def overdue_jobs(snapshot: DataFrame, job_baselines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Running jobs that have already run longer than their mean complete run."""
    means = job_baselines.select("job_id", "average_duration_seconds")
    return (
        snapshot.join(means, "job_id")
        .where(F.col("elapsed_seconds") > F.col("average_duration_seconds"))
        .join(catalog.select("job_id", "name"), "job_id", "left")
        .select(
            "job_id",
            F.coalesce(F.col("name"), F.col("job_id")).alias("job_name"),
            "elapsed_seconds",
            "average_duration_seconds",
            (F.col("elapsed_seconds") - F.col("average_duration_seconds")).alias("overdue_seconds"),
        )
    )


# ------------------------------------------------------------- the board

BOARD_COLUMNS = (
    "refresh_key", "job_name", "elapsed_seconds", "execution_count", "remaining_seconds", "estimated_completion",
)


def _with_names(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    names = catalog.select("job_id", "name")
    return snapshots.join(names, "job_id", "left").select(
        "refresh_key",
        F.coalesce(F.col("name"), canon_id("job_id")).alias("job_name"),
        "elapsed_seconds", "execution_count", "remaining_seconds", "estimated_completion",
    )


def current_board(snapshots: DataFrame, refresh_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of the newest logged refresh, each job shown by name.

    Newest is the largest key in the log, not in the snapshots, so snapshot
    rows written without a log row stay invisible, and an empty newest
    refresh gives an empty board. A job missing from the catalog is shown by
    its id.
    """
    # A scalar filter, so that Parquet statistics rule out files of other refreshes.
    newest = refresh_log.agg(F.max("refresh_key")).scalar()
    return _with_names(snapshots.where(F.col("refresh_key") == newest), catalog)


def board_history(snapshots: DataFrame, refresh_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The board of every logged refresh, not only the newest."""
    logged = refresh_log.select("refresh_key").distinct()
    return _with_names(snapshots.join(logged, "refresh_key", "left_semi"), catalog)


def last_refresh(refresh_log: DataFrame) -> DataFrame:
    """Exactly one row: the newest logged refresh time, NULL for an empty log."""
    return refresh_log.agg(F.max("refresh_date").alias("last_refresh"))


def service_status(services: DataFrame, prefix: str) -> DataFrame:
    """State of the services whose name starts with ``prefix``, ignoring case.

    Blanks are not trimmed and accents count, so ``' Scheduler Agent'`` and
    ``'Schedüler Agent'`` do not match the prefix ``'Scheduler Agent'``.
    """
    return services.where(upper_startswith("servicename", prefix)).select("servicename", "status_desc")
