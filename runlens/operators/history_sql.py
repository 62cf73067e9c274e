"""Reference SQL for the history operators, written for DuckDB.

Each constant is one complete query over the landed tables registered as views
under their own names (``jobs``, ``job_steps``, ``job_history``). They state the
same results as :mod:`runlens.operators.history` in plain relational form: a
plain ``row_number`` instead of the bucketed numbering and a plain range join
instead of the bucketed interval join. The tests compare both.

Integer means use ``sum(x) // count(x)``, because DuckDB's ``CAST(avg(x) AS
INT)`` rounds where the scheduler truncates.
"""

from __future__ import annotations

# Typed log, one row per instance_id; packed fields decoded by arithmetic.
LOG_CTE = """
log AS (
    SELECT DISTINCT
        instance_id,
        upper(job_id) AS job_id,
        step_id,
        step_name,
        make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                       run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time,
        CAST((run_duration // 10000) * 3600 + ((run_duration % 10000) // 100) * 60
             + run_duration % 100 AS BIGINT) AS duration_seconds,
        run_status,
        retries_attempted
    FROM job_history
),
typed AS (
    SELECT instance_id, job_id, step_id, step_name, start_time,
           start_time + to_seconds(duration_seconds) AS end_time,
           duration_seconds, run_status, retries_attempted
    FROM log
)"""

CATALOG_CTE = """
catalog AS (
    SELECT upper(j.job_id) AS job_id, j.name, CAST(s.n AS INTEGER) AS step_count
    FROM jobs j
    JOIN (SELECT upper(job_id) AS job_id, count(*) AS n FROM job_steps GROUP BY 1) s
      ON s.job_id = upper(j.job_id)
)"""

RUNS_CTE = """
runs AS (
    SELECT t.job_id,
           CAST(row_number() OVER (PARTITION BY t.job_id
                ORDER BY t.start_time, t.duration_seconds, t.retries_attempted) AS BIGINT) AS job_instance,
           t.start_time, t.end_time, t.duration_seconds, t.run_status, t.retries_attempted, c.step_count
    FROM typed t JOIN catalog c ON c.job_id = t.job_id
    WHERE t.step_id = 0 AND t.run_status = 1
)"""

STEP_RUNS_CTE = """
step_runs AS (
    SELECT s.job_id, r.job_instance, s.step_id, s.start_time, s.end_time,
           s.duration_seconds, s.run_status, s.retries_attempted
    FROM typed s JOIN runs r
      ON r.job_id = s.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
    WHERE s.step_id > 0 AND s.run_status = 1
)"""

COMPLETE_CTE = """
complete_runs AS (
    SELECT d.job_id, d.job_instance
    FROM (SELECT job_id, job_instance, count(DISTINCT step_id) AS n
          FROM step_runs GROUP BY 1, 2) d
    JOIN catalog c ON c.job_id = d.job_id
    WHERE d.n = c.step_count
)"""

STEP_BASELINES_CTE = """
step_baselines AS (
    SELECT s.job_id, s.step_id, count(*) AS execution_count,
           CAST(sum(s.duration_seconds) // count(*) AS BIGINT) AS avg_duration_seconds
    FROM step_runs s SEMI JOIN complete_runs c
      ON c.job_id = s.job_id AND c.job_instance = s.job_instance
    GROUP BY 1, 2
)"""

JOB_BASELINES_CTE = """
job_baselines AS (
    SELECT r.job_id, count(*) AS execution_count,
           CAST(sum(r.duration_seconds) // count(*) AS BIGINT) AS average_duration_seconds,
           CAST(sum(r.retries_attempted) // count(*) AS BIGINT) AS average_retries_attempted
    FROM runs r SEMI JOIN complete_runs c
      ON c.job_id = r.job_id AND c.job_instance = r.job_instance
    GROUP BY 1
)"""

HISTORY_CTES = ",".join(
    [LOG_CTE, CATALOG_CTE, RUNS_CTE, STEP_RUNS_CTE, COMPLETE_CTE, STEP_BASELINES_CTE, JOB_BASELINES_CTE]
)


def _over_history(select: str) -> str:
    return f"WITH {HISTORY_CTES}\n{select}"


NORMALIZE_HISTORY = _over_history("SELECT * FROM typed")
JOB_CATALOG = _over_history("SELECT * FROM catalog")
JOB_RUNS = _over_history("SELECT * FROM runs")
STEP_RUNS = _over_history("SELECT * FROM step_runs")
COMPLETE_RUNS = _over_history("SELECT * FROM complete_runs")
STEP_BASELINES = _over_history("SELECT * FROM step_baselines")
JOB_BASELINES = _over_history("SELECT * FROM job_baselines")
