"""Reference SQL for the live-activity operators, written for DuckDB.

The queries run over the landed tables registered as views under their own
names and reuse the history CTEs of :mod:`runlens.operators.history_sql` for
the baselines. ``{as_of}`` is a timestamp literal filled in by
:func:`at`. Elapsed time uses DuckDB's ``date_diff('second', ...)``, which counts
second boundaries, and rounding adds 30 seconds to the time truncated to the
second and truncates to the minute.
"""

from __future__ import annotations

from runlens.operators.history_sql import HISTORY_CTES

RUNNING_CTE = """
current_session AS (SELECT max(session_id) AS session_id FROM sessions),
running AS (
    SELECT upper(a.job_id) AS job_id, a.start_execution_date, a.last_executed_step_id,
           a.last_executed_step_date
    FROM job_activity a
    WHERE a.session_id = (SELECT session_id FROM current_session)
      AND a.start_execution_date IS NOT NULL AND a.stop_execution_date IS NULL
      AND upper(a.job_id) NOT IN (SELECT upper(job_id) FROM excluded_jobs)
),
running_job_steps AS (
    SELECT r.job_id, b.step_id, b.execution_count, b.avg_duration_seconds
    FROM running r JOIN step_baselines b
      ON b.job_id = r.job_id AND b.step_id > coalesce(r.last_executed_step_id, 0)
),
remaining AS (
    SELECT job_id, CAST(sum(avg_duration_seconds) AS BIGINT) AS remaining_seconds
    FROM running_job_steps GROUP BY 1
),
snapshot AS (
    SELECT r.job_id,
           date_diff('second', r.start_execution_date, TIMESTAMP '{as_of}') AS elapsed_seconds,
           j.execution_count,
           w.remaining_seconds,
           date_trunc('minute', date_trunc('second', r.start_execution_date
               + to_seconds(date_diff('second', r.start_execution_date, TIMESTAMP '{as_of}')
                            + w.remaining_seconds)) + INTERVAL 30 SECOND) AS estimated_completion
    FROM running r
    LEFT JOIN remaining w ON w.job_id = r.job_id
    LEFT JOIN job_baselines j ON j.job_id = r.job_id
),
job_average AS (
    SELECT r.job_id,
           date_trunc('minute', date_trunc('second', r.start_execution_date
               + to_seconds(j.average_duration_seconds)) + INTERVAL 30 SECOND) AS estimated_completion
    FROM running r LEFT JOIN job_baselines j ON j.job_id = r.job_id
)"""


def _over_activity(select: str) -> str:
    return f"WITH {HISTORY_CTES},{RUNNING_CTE}\n{select}"


RUNNING_JOBS = _over_activity("SELECT * FROM running")
RUNNING_JOB_STEPS = _over_activity("SELECT * FROM running_job_steps")
REMAINING_WORK = _over_activity("SELECT * FROM remaining")
ACTIVE_SNAPSHOT = _over_activity("SELECT * FROM snapshot")
ETA_FROM_JOB_AVERAGE = _over_activity("SELECT * FROM job_average")
ETA_COMPARISON = _over_activity("""
SELECT s.job_id, coalesce(c.name, s.job_id) AS job_name,
       s.estimated_completion AS step_estimate, a.estimated_completion AS average_estimate,
       CAST(date_diff('second', a.estimated_completion, s.estimated_completion) // 60 AS BIGINT) AS gap_minutes
FROM snapshot s
LEFT JOIN job_average a ON a.job_id = s.job_id
LEFT JOIN catalog c ON c.job_id = s.job_id""")
OVERDUE_JOBS = _over_activity("""
SELECT s.job_id, coalesce(c.name, s.job_id) AS job_name, s.elapsed_seconds,
       j.average_duration_seconds, s.elapsed_seconds - j.average_duration_seconds AS overdue_seconds
FROM snapshot s
JOIN job_baselines j ON j.job_id = s.job_id
LEFT JOIN catalog c ON c.job_id = s.job_id
WHERE s.elapsed_seconds > j.average_duration_seconds""")
# The board right after one refresh at {as_of} into an empty store: key 1.
CURRENT_BOARD = _over_activity("""
SELECT CAST(1 AS BIGINT) AS refresh_key, coalesce(c.name, s.job_id) AS job_name, s.elapsed_seconds,
       s.execution_count, s.remaining_seconds, s.estimated_completion
FROM snapshot s LEFT JOIN catalog c ON c.job_id = s.job_id""")
REFRESH_ACTIVITY_SNAPSHOT = _over_activity("SELECT CAST(1 AS BIGINT) AS refresh_key, * FROM snapshot")

STALE_ACTIVITY = """
SELECT session_id, upper(job_id) AS job_id, start_execution_date, last_executed_step_id
FROM job_activity
WHERE session_id < (SELECT max(session_id) FROM sessions)
  AND start_execution_date IS NOT NULL AND stop_execution_date IS NULL"""

CAPTURE_ACTIVITY_POLL = """
SELECT CAST({refresh_key} AS BIGINT) AS refresh_key, TIMESTAMP '{as_of}' AS polled_at,
       (SELECT max(session_id) FROM sessions) AS current_session_id,
       session_id, upper(job_id) AS job_id, start_execution_date, stop_execution_date,
       last_executed_step_id, last_executed_step_date
FROM job_activity
WHERE start_execution_date IS NOT NULL
  AND (stop_execution_date IS NULL OR stop_execution_date >= TIMESTAMP '{as_of}' - INTERVAL 90 SECOND)"""

SERVICE_STATUS = """
SELECT servicename, status_desc FROM services
WHERE starts_with(upper(servicename), upper('{prefix}'))"""

EXCLUDED_JOB_IDS = """
SELECT DISTINCT upper(job_id) AS job_id FROM jobs WHERE upper(name) IN ({names})"""


def at(sql: str, **params: object) -> str:
    """Fill the ``{name}`` parameters of one of the queries above."""
    return sql.format(**params)


def names_list(names: list[str]) -> str:
    """A SQL list of upper-cased string literals."""
    return ", ".join("'" + n.upper().replace("'", "''") + "'" for n in names)
