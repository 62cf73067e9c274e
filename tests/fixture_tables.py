"""A small hand-made scheduler extract that holds every edge case at once.

All jobs, runs and times here are made up for the tests. Jobs: J1
nightly_load (3 steps), J2 backup (1), J3 empty (no steps), J4 new_job (2),
J5 monitor (1, hidden from the board); J9 has history but no definition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from runlens import schemas as S

AS_OF = "2024-01-05 10:00:00"

JOBS = [("J1", "nightly_load"), ("J2", "backup"), ("J3", "empty"), ("J4", "new_job"), ("J5", "monitor")]
STEPS = {"J1": 3, "J2": 1, "J4": 2, "J5": 1}

# job_id, step_id, run_date, run_time, run_duration, run_status, retries_attempted
HISTORY = [
    ("J1", 0, 20240101, 10000, 300, 1, 0),      # clean run
    ("J1", 1, 20240101, 10000, 100, 1, 0),
    ("J1", 2, 20240101, 10100, 200, 1, 0),
    ("J1", 3, 20240101, 10300, 0, 1, 0),        # starts exactly at the run's end
    ("J1", 0, 20240102, 10000, 130, 0, 0),      # failed run
    ("J1", 1, 20240102, 10000, 100, 1, 0),      # good step in a failed run
    ("J1", 2, 20240102, 10100, 30, 0, 0),
    ("J1", 0, 20240102, 20000, 210, 1, 0),      # restart from step 2
    ("J1", 2, 20240102, 20000, 200, 1, 0),
    ("J1", 3, 20240102, 20200, 10, 1, 0),
    ("J1", 0, 20240103, 235900, 412, 1, 1),     # crosses midnight
    ("J1", 1, 20240103, 235900, 101, 1, 0),     # mean of 60.5 truncates to 60
    ("J1", 2, 20240104, 1, 5, 2, 0),            # retry row; one-digit time
    ("J1", 2, 20240104, 6, 201, 1, 1),
    ("J1", 2, 20240104, 207, 100, 1, 0),        # step succeeds twice in one run
    ("J1", 3, 20240104, 307, 5, 1, 0),
    ("J2", 0, 20240101, 0, 253000, 1, 0),       # over 24 hours
    ("J2", 1, 20240101, 0, 253000, 1, 0),
    ("J2", 0, 20240102, 13000, 10, 1, 0),       # starts as the last run ends
    ("J2", 1, 20240102, 13000, 10, 1, 0),       # joins both runs
    ("J9", 0, 20240101, 50000, 10, 1, 0),       # unknown job
    ("J9", 1, 20240101, 50000, 10, 1, 0),
]


def _t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-05 {hms}")


# session_id, job_id, start, stop, last executed step
ACTIVITY = [
    (2, "J1", _t("09:58:30"), None, 1),         # mid-run
    (2, "J2", _t("09:00:00"), None, 1),         # no step left
    (2, "J3", _t("09:59:00"), None, None),      # not in the catalog
    (2, "J4", _t("09:00:00"), _t("09:10:00"), 2),  # finished
    (1, "J4", _t("08:00:00"), None, None),      # old session
    (2, "J5", _t("09:59:59"), None, None),      # hidden
    (2, "J9", None, None, None),                # never started
]

SERVICES = [("Scheduler Agent (A)", "Running"), ("scheduler agent (B)", "Stopped"), ("Database (A)", "Running")]


def tables(spark: SparkSession) -> dict:
    jobs = spark.createDataFrame(
        [(j, n, 1, "Test", "owner", None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)) for j, n in JOBS], S.JOBS
    )
    steps = spark.createDataFrame(
        [(j, k, f"step_{k}", "TSQL", "SELECT 1", 3, 2, 0, 0, None) for j, n in STEPS.items() for k in range(1, n + 1)],
        S.JOB_STEPS,
    )
    history = spark.createDataFrame(
        [
            (i + 1, j, s, "(Job outcome)" if s == 0 else f"step_{s}", 0, 0, None, st, d, t, dur, r)
            for i, (j, s, d, t, dur, st, r) in enumerate(HISTORY)
        ],
        S.JOB_HISTORY,
    )
    activity = spark.createDataFrame(
        [(s, j, None, None, None, start, last, None, stop, None) for s, j, start, stop, last in ACTIVITY],
        S.JOB_ACTIVITY,
    )
    sessions = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 3))], S.SESSIONS)
    excluded = spark.createDataFrame([("J5",)], S.EXCLUDED_JOBS)
    services = spark.createDataFrame([(n, s, "Automatic", None, None) for n, s in SERVICES], S.SERVICES)
    return {
        "jobs": jobs, "job_steps": steps, "job_history": history, "job_activity": activity,
        "sessions": sessions, "excluded_jobs": excluded, "services": services,
    }
