"""Reference SQL for the drill-downs, quality checks and poll reports, for DuckDB.

Same conventions as :mod:`runlens.operators.history_sql`: landed tables are
views under their own names and the history CTEs provide the mart tables.
"""

from __future__ import annotations

from runlens.operators.activity_sql import RUNNING_CTE
from runlens.operators.history_sql import HISTORY_CTES


def _over_history(select: str) -> str:
    return f"WITH {HISTORY_CTES}\n{select}"


RUN_STEP_TOTALS = _over_history("""
SELECT s.job_id, c.name, s.job_instance, c.step_count, count(*) AS executed_steps,
       CAST(sum(s.duration_seconds) AS BIGINT) AS duration_seconds
FROM step_runs s JOIN catalog c ON c.job_id = s.job_id
GROUP BY s.job_id, c.name, s.job_instance, c.step_count""")

STRICT_STEP_BASELINES = _over_history("""
SELECT s.job_id, s.step_id, count(*) AS execution_count,
       CAST(sum(s.duration_seconds) // count(*) AS BIGINT) AS avg_duration_seconds
FROM step_runs s
WHERE (s.job_id, s.job_instance) IN (
    SELECT t.job_id, t.job_instance
    FROM step_runs t JOIN catalog c ON c.job_id = t.job_id
    GROUP BY t.job_id, t.job_instance, c.step_count
    HAVING count(*) = c.step_count)
GROUP BY 1, 2""")

INCOMPLETE_RUNS = _over_history("""
SELECT r.job_id, r.job_instance, r.step_count,
       CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_steps, d.first_step
FROM runs r
LEFT JOIN (SELECT job_id, job_instance, count(DISTINCT step_id) AS n, min(step_id) AS first_step
           FROM step_runs GROUP BY 1, 2) d
  ON d.job_id = r.job_id AND d.job_instance = r.job_instance
WHERE (r.job_id, r.job_instance) NOT IN (SELECT job_id, job_instance FROM complete_runs)""")

UNMATCHED_STEPS = _over_history("""
SELECT s.instance_id, s.job_id, s.step_id, s.start_time, s.duration_seconds
FROM typed s
WHERE s.step_id > 0 AND s.run_status = 1
  AND s.job_id IN (SELECT job_id FROM catalog)
  AND NOT EXISTS (SELECT 1 FROM runs r
                  WHERE r.job_id = s.job_id AND s.start_time BETWEEN r.start_time AND r.end_time)""")

SHARED_STEP_STARTS = _over_history("""
SELECT s.instance_id, s.job_id, s.step_id, s.start_time, count(*) AS runs,
       min(r.job_instance) AS first_instance, max(r.job_instance) AS last_instance
FROM typed s JOIN runs r
  ON r.job_id = s.job_id AND s.start_time BETWEEN r.start_time AND r.end_time
WHERE s.step_id > 0 AND s.run_status = 1
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2""")

ORPHAN_HISTORY_JOBS = _over_history("""
SELECT t.job_id, count(*) AS log_rows, min(t.start_time) AS first_start, max(t.start_time) AS last_start,
       t.job_id IN (SELECT upper(job_id) FROM jobs) AS in_jobs
FROM typed t
WHERE t.job_id NOT IN (SELECT job_id FROM catalog)
GROUP BY t.job_id""")

JOB_OUTCOME_SUMMARY = _over_history("""
SELECT t.job_id, j.name,
       count(*) FILTER (WHERE step_id = 0 AND run_status = 1) AS succeeded,
       count(*) FILTER (WHERE step_id = 0 AND run_status = 0) AS failed,
       count(*) FILTER (WHERE step_id = 0 AND run_status = 3) AS cancelled,
       count(*) FILTER (WHERE step_id > 0 AND run_status = 2) AS retry_rows,
       count(*) FILTER (WHERE step_id > 0 AND run_status = 0) AS failed_steps
FROM typed t LEFT JOIN jobs j ON upper(j.job_id) = t.job_id
GROUP BY t.job_id, j.name""")

JOB_TIMELINE = """
SELECT DISTINCT h.instance_id, h.step_id, h.step_name,
       make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                      run_time // 10000, (run_time // 100) % 100, run_time % 100) AS start_time,
       make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                      run_time // 10000, (run_time // 100) % 100, run_time % 100)
         + to_seconds((run_duration // 10000) * 3600 + ((run_duration % 10000) // 100) * 60
                      + run_duration % 100) AS end_time,
       CAST((run_duration // 10000) * 3600 + ((run_duration % 10000) // 100) * 60
            + run_duration % 100 AS BIGINT) AS duration_seconds,
       h.run_status, h.retries_attempted, h.message
FROM job_history h
WHERE upper(h.job_id) IN (SELECT upper(job_id) FROM jobs WHERE name = '{name}')
ORDER BY start_time DESC, step_id"""

JOB_HISTORY_COVERAGE = _over_history("""
SELECT c.job_id, c.name, c.step_count,
       CAST(coalesce(r.n, 0) AS BIGINT) AS runs, CAST(coalesce(k.n, 0) AS BIGINT) AS complete,
       r.first_run, r.last_run
FROM catalog c
LEFT JOIN (SELECT job_id, count(*) AS n, min(start_time) AS first_run, max(start_time) AS last_run
           FROM runs GROUP BY 1) r ON r.job_id = c.job_id
LEFT JOIN (SELECT job_id, count(*) AS n FROM complete_runs GROUP BY 1) k ON k.job_id = c.job_id""")


def _violations(table: str, keys: str, columns: str, null_rule: str) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in columns.split(", "))
    return (
        f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS BIGINT) AS violations "
        f"FROM {table}\nUNION ALL\n"
        f"SELECT '{table}', '{null_rule}', CAST(count(*) FILTER (WHERE {nulls}) AS BIGINT) FROM {table}"
    )


KEY_VIOLATIONS = _over_history("\nUNION ALL\n".join([
    _violations("catalog", "job_id", "job_id, name, step_count", "null_required"),
    _violations("runs", "job_id, job_instance",
                "job_id, job_instance, start_time, end_time, duration_seconds, run_status, retries_attempted, step_count",
                "null_required"),
    _violations("step_runs", "job_id, job_instance, step_id, start_time",
                "job_id, job_instance, step_id, start_time, end_time, duration_seconds, run_status, retries_attempted",
                "null_required"),
    _violations("complete_runs", "job_id, job_instance", "job_id, job_instance", "null_required"),
    _violations("step_baselines", "job_id, step_id",
                "job_id, step_id, execution_count, avg_duration_seconds", "null_required"),
    _violations("job_baselines", "job_id",
                "job_id, execution_count, average_duration_seconds, average_retries_attempted", "null_required"),
]).replace("'catalog'", "'job_catalog'").replace("'runs'", "'job_runs'"))

SOURCE_KEY_VIOLATIONS = "\nUNION ALL\n".join([
    _violations("jobs", "upper(job_id)", "job_id", "null_key"),
    _violations("job_steps", "upper(job_id), step_id", "job_id, step_id", "null_key"),
    _violations("job_history", "instance_id", "instance_id", "null_key"),
    _violations("sessions", "session_id", "session_id", "null_key"),
    _violations("job_activity", "session_id, upper(job_id)", "session_id, job_id", "null_key"),
    _violations("excluded_jobs", "upper(job_id)", "job_id", "null_key"),
])

REBUILD_RUN_HISTORY = _over_history("""
SELECT 'job_catalog' AS table_name, count(*) AS row_count FROM catalog
UNION ALL SELECT 'job_runs', count(*) FROM runs
UNION ALL SELECT 'step_runs', count(*) FROM step_runs
UNION ALL SELECT 'complete_runs', count(*) FROM complete_runs
UNION ALL SELECT 'step_baselines', count(*) FROM step_baselines
UNION ALL SELECT 'job_baselines', count(*) FROM job_baselines""")

LOAD_JOB_HISTORY = """
WITH checked AS (
    SELECT *,
        job_id IS NULL OR step_id IS NULL OR run_status IS NULL
        OR try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d') IS NULL
        OR run_time < 0 OR run_time // 10000 > 23 OR (run_time // 100) % 100 > 59 OR run_time % 100 > 59
        OR run_duration < 0 OR (run_duration // 100) % 100 > 59 OR run_duration % 100 > 59 AS bad
    FROM job_history
)
SELECT count(*) AS rows_read, count(DISTINCT instance_id) AS distinct_instances,
       count(*) - count(DISTINCT instance_id) AS repeated_rows,
       count(DISTINCT instance_id) FILTER (WHERE bad) AS rejected_rows,
       count(DISTINCT instance_id) FILTER (WHERE job_id <> upper(job_id)) AS lower_case_ids
FROM checked"""

# ----------------------------------------------------------------- polls

POLL_CTES = """
poll_running AS (
    SELECT DISTINCT p.refresh_key, p.polled_at AS as_of, p.session_id, upper(p.job_id) AS job_id,
           p.start_execution_date, p.last_executed_step_id, p.last_executed_step_date
    FROM polls p
    WHERE p.session_id = p.current_session_id
      AND p.start_execution_date IS NOT NULL AND p.stop_execution_date IS NULL
      AND upper(p.job_id) NOT IN (SELECT upper(job_id) FROM excluded_jobs)
),
poll_remaining AS (
    SELECT r.refresh_key, r.job_id, CAST(sum(b.avg_duration_seconds) AS BIGINT) AS remaining_seconds
    FROM poll_running r JOIN step_baselines b
      ON b.job_id = r.job_id AND b.step_id > coalesce(r.last_executed_step_id, 0)
    GROUP BY 1, 2
),
poll_snapshots AS (
    SELECT r.refresh_key, r.job_id,
           date_diff('second', r.start_execution_date, r.as_of) AS elapsed_seconds,
           j.execution_count, w.remaining_seconds,
           date_trunc('minute', date_trunc('second', r.start_execution_date
               + to_seconds(date_diff('second', r.start_execution_date, r.as_of) + w.remaining_seconds))
               + INTERVAL 30 SECOND) AS estimated_completion
    FROM poll_running r
    LEFT JOIN poll_remaining w ON w.refresh_key = r.refresh_key AND w.job_id = r.job_id
    LEFT JOIN job_baselines j ON j.job_id = r.job_id
),
poll_log AS (
    SELECT refresh_key,
           date_trunc('minute', date_trunc('second', min(polled_at)) + INTERVAL 30 SECOND) AS refresh_date
    FROM polls GROUP BY 1
)"""


def _over_polls(select: str) -> str:
    return f"WITH {HISTORY_CTES},{POLL_CTES}\n{select}"


STREAM_ACTIVITY_REFRESH = _over_polls("SELECT * FROM poll_snapshots")
BACKFILL_SNAPSHOTS_FROM_POLLS = _over_polls("""
SELECT l.refresh_key, l.refresh_date, CAST(count(s.job_id) AS BIGINT) AS snapshot_rows
FROM poll_log l LEFT JOIN poll_snapshots s ON s.refresh_key = l.refresh_key
GROUP BY 1, 2""")
BOARD_HISTORY = _over_polls("""
SELECT s.refresh_key, coalesce(c.name, s.job_id) AS job_name, s.elapsed_seconds, s.execution_count,
       s.remaining_seconds, s.estimated_completion
FROM poll_snapshots s LEFT JOIN catalog c ON c.job_id = s.job_id""")
STREAM_CURRENT_BOARD = _over_polls("""
SELECT s.refresh_key, coalesce(c.name, s.job_id) AS job_name, s.elapsed_seconds, s.execution_count,
       s.remaining_seconds, s.estimated_completion
FROM poll_snapshots s LEFT JOIN catalog c ON c.job_id = s.job_id
WHERE s.refresh_key = (SELECT max(refresh_key) FROM poll_log)""")
BOARD_COUNTS_PER_REFRESH = _over_polls("""
SELECT l.refresh_key, l.refresh_date, count(s.job_id) AS running_jobs,
       count(s.estimated_completion) AS with_estimate,
       count(s.job_id) FILTER (WHERE s.execution_count IS NULL) AS without_history
FROM poll_log l LEFT JOIN poll_snapshots s ON s.refresh_key = l.refresh_key
GROUP BY 1, 2""")
ESTIMATE_BACKTEST = _over_polls("""
SELECT s.refresh_key, s.job_id, s.estimated_completion, st.actual_stop,
       date_diff('second', s.estimated_completion, st.actual_stop) AS error_seconds
FROM poll_snapshots s
JOIN poll_running r ON r.refresh_key = s.refresh_key AND r.job_id = s.job_id
LEFT JOIN (SELECT upper(job_id) AS job_id, session_id, start_execution_date,
                  min(stop_execution_date) AS actual_stop
           FROM polls
           WHERE stop_execution_date IS NOT NULL AND session_id = current_session_id
           GROUP BY 1, 2, 3) st
  ON st.job_id = s.job_id AND st.session_id = r.session_id AND st.start_execution_date = r.start_execution_date""")
POLL_ARRIVAL_AUDIT = """
WITH per_poll AS (
    SELECT refresh_key, min(polled_at) AS polled_at, min(landed_at) AS landed_at, count(*) AS rows_delivered
    FROM polls GROUP BY 1
),
distinct_rows AS (SELECT refresh_key, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM polls) GROUP BY 1)
SELECT p.refresh_key, p.polled_at, p.landed_at, p.rows_delivered, d.distinct_rows,
       p.rows_delivered > d.distinct_rows AS redelivered,
       EXISTS (SELECT 1 FROM per_poll q WHERE q.refresh_key > p.refresh_key AND q.landed_at < p.landed_at) AS late
FROM per_poll p JOIN distinct_rows d ON d.refresh_key = p.refresh_key"""

# ------------------------------------------------ refreshes of the live state

# Three refreshes of the live state at {t1}, {t2} and {t3}, keys 1 to 3.
RECORD_REFRESH = f"""WITH {HISTORY_CTES},{RUNNING_CTE.replace("{as_of}", "{t3}")}
SELECT k AS refresh_key,
       date_trunc('minute', date_trunc('second', t) + INTERVAL 30 SECOND) AS refresh_date,
       (SELECT count(*) FROM running) AS snapshot_rows
FROM (VALUES (CAST(1 AS BIGINT), TIMESTAMP '{{t1}}'), (2, TIMESTAMP '{{t2}}'), (3, TIMESTAMP '{{t3}}')) v(k, t)"""

LAST_REFRESH = """
SELECT max(date_trunc('minute', date_trunc('second', t) + INTERVAL 30 SECOND)) AS last_refresh
FROM (VALUES (TIMESTAMP '{t1}'), (TIMESTAMP '{t2}'), (TIMESTAMP '{t3}')) v(t)"""

STEP_FAILURE_HOTSPOTS = _over_history("""
SELECT job_id, step_id, count(*) AS executions,
       count(*) FILTER (WHERE run_status = 0) AS failed,
       count(*) FILTER (WHERE run_status = 2) AS retried,
       count(*) FILTER (WHERE run_status = 3) AS cancelled,
       max(start_time) FILTER (WHERE run_status = 0) AS last_failure
FROM typed
WHERE step_id > 0
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE run_status = 0) > 0 OR count(*) FILTER (WHERE run_status = 2) > 0""")

RUN_DURATION_TREND = _over_history("""
SELECT r.job_id, CAST(date_trunc('week', r.start_time) AS DATE) AS week_start, count(*) AS complete_runs,
       CAST(sum(r.duration_seconds) // count(*) AS BIGINT) AS average_duration_seconds,
       min(r.duration_seconds) AS min_duration_seconds, max(r.duration_seconds) AS max_duration_seconds
FROM runs r SEMI JOIN complete_runs c ON c.job_id = r.job_id AND c.job_instance = r.job_instance
GROUP BY 1, 2""")
