"""Reference SQL for the schedule and completion operators, written for DuckDB over the landed tables.

Plain definitions: every due time is looked up in the runs, and every run in the
lifetimes of its job's steps.
"""

from __future__ import annotations

from runlens.operators.activity_sql import RUNNING_CTE
from runlens.operators.diagnostics_sql import POLL_CTES
from runlens.operators.history_sql import HISTORY_CTES, LOG_CTE

DUE_CTE = """
due AS (
    SELECT DISTINCT upper(s.job_id) AS job_id, day + to_minutes(CAST(minute AS BIGINT)) + to_seconds(s.active_start_time % 100) AS due
    FROM job_schedules s,
         generate_series(TIMESTAMP '2025-08-31', TIMESTAMP '2026-07-02', INTERVAL 1 DAY) d(day),
         generate_series(0, 1439) m(minute)
    WHERE s.enabled = 1
      AND CAST(strftime(day, '%Y%m%d') AS INTEGER) BETWEEN s.active_start_date AND s.active_end_date
      AND (s.freq_interval >> CAST(dayofweek(day) AS INTEGER)) & 1 = 1
      AND minute >= s.active_start_time // 10000 * 60 + s.active_start_time // 100 % 100
      AND (minute - (s.active_start_time // 10000 * 60 + s.active_start_time // 100 % 100))
          % CASE WHEN s.freq_subday_interval > 0 THEN s.freq_subday_interval ELSE 1440 END = 0
      AND minute * 60 + s.active_start_time % 100
          <= greatest(s.active_end_time // 10000 * 3600 + s.active_end_time // 100 % 100 * 60 + s.active_end_time % 100,
                      s.active_start_time // 10000 * 3600 + s.active_start_time // 100 % 100 * 60 + s.active_start_time % 100)
)"""

MISSED_RUNS = f"""WITH {LOG_CTE},{DUE_CTE},
starts AS (SELECT DISTINCT job_id, start_time FROM typed WHERE step_id = 0),
spans AS (SELECT job_id, min(start_time) AS first, max(start_time) AS last FROM starts GROUP BY 1),
judged AS (
    SELECT d.job_id, d.due, lead(d.due) OVER (PARTITION BY d.job_id ORDER BY d.due) AS next_due
    FROM due d JOIN spans s ON s.job_id = d.job_id AND d.due BETWEEN s.first AND s.last
),
next_starts AS (SELECT j.*, s.start_time FROM judged j ASOF LEFT JOIN starts s ON s.job_id = j.job_id AND s.start_time >= j.due),
marked AS (SELECT *, next_due IS NOT NULL AND start_time >= next_due AS missed FROM next_starts),
series AS (SELECT *, count(*) FILTER (NOT missed) OVER (PARTITION BY job_id ORDER BY due) AS series FROM marked)
SELECT job_id, min(due) AS first_missed, count(*) AS missed_runs, min(start_time) AS resumed_at
FROM series WHERE missed GROUP BY job_id, series"""

PLANNED_LOAD = f"""WITH {HISTORY_CTES},{RUNNING_CTE},{DUE_CTE},
work AS (
    SELECT d.due AS begins, d.due + to_seconds(coalesce(b.average_duration_seconds, 0)) AS ends, 1 AS planned
    FROM due d JOIN catalog c ON c.job_id = d.job_id
    JOIN jobs j ON upper(j.job_id) = d.job_id AND j.enabled = 1
    LEFT JOIN job_baselines b ON b.job_id = d.job_id
    WHERE d.due >= TIMESTAMP '{{as_of}}' AND d.due < TIMESTAMP '{{as_of}}' + INTERVAL 1 DAY
      AND d.job_id NOT IN (SELECT upper(job_id) FROM excluded_jobs)
    UNION ALL
    SELECT TIMESTAMP '{{as_of}}', TIMESTAMP '{{as_of}}' + to_seconds(coalesce(remaining_seconds, 0)), 0 FROM snapshot
),
hours AS (SELECT TIMESTAMP '{{as_of}}' + to_hours(CAST(h AS INTEGER)) AS hour_start FROM generate_series(0, 23) g(h))
SELECT hour_start,
       coalesce(sum(planned) FILTER (begins >= hour_start AND begins < hour_start + INTERVAL 1 HOUR), 0) AS planned_starts,
       coalesce(sum(greatest(0, date_diff('second', greatest(begins, hour_start), least(ends, hour_start + INTERVAL 1 HOUR)))), 0) AS busy_seconds
FROM hours LEFT JOIN work ON true GROUP BY 1"""

COMPLETE_RUNS_AT_TIME_CTE = """
lifetimes AS (SELECT job_id, step_id, min(start_time) AS first, max(start_time) AS last FROM typed WHERE step_id > 0 GROUP BY 1, 2),
had AS (SELECT job_id, job_instance, count(DISTINCT step_id) AS n FROM step_runs GROUP BY ALL),
then_defined AS (
    SELECT r.job_id, r.job_instance, r.start_time, r.duration_seconds, max(l.step_id) AS steps_then
    FROM runs r JOIN lifetimes l ON l.job_id = r.job_id AND l.first <= r.end_time AND l.last >= r.start_time
    GROUP BY ALL
),
complete_at_time AS (
    SELECT t.* FROM then_defined t JOIN had h ON h.job_id = t.job_id AND h.job_instance = t.job_instance AND h.n = t.steps_then
)"""
COMPLETE_RUNS_AT_TIME = f"WITH {HISTORY_CTES},{COMPLETE_RUNS_AT_TIME_CTE} SELECT * FROM complete_at_time"

COMPLETION_RANGES = f"""WITH {HISTORY_CTES},{POLL_CTES},
asked AS (SELECT *, coalesce(last_executed_step_id, 0) AS after FROM poll_running),
work AS (
    SELECT w.job_id, w.after, s.job_instance, sum(s.duration_seconds) AS seconds
    FROM (SELECT DISTINCT job_id, after FROM asked) w
    JOIN step_runs s ON s.job_id = w.job_id AND s.step_id > w.after
    SEMI JOIN complete_runs c ON c.job_id = s.job_id AND c.job_instance = s.job_instance
    GROUP BY ALL
),
bounds AS (
    SELECT job_id, after, count(*) AS n, list_sort(list(seconds)) AS sorted FROM work GROUP BY ALL
),
stops AS (
    SELECT upper(job_id) AS job_id, session_id, start_execution_date, min(stop_execution_date) AS actual_stop
    FROM polls WHERE stop_execution_date IS NOT NULL AND session_id = current_session_id GROUP BY ALL
),
ranges AS (
    SELECT a.refresh_key, a.job_id, coalesce(b.n, 0) AS past_runs, s.actual_stop,
           coalesce(a.last_executed_step_date, a.start_execution_date)
               + to_seconds(CAST(b.sorted[CAST(ceil(0.1 * b.n) AS BIGINT)] AS BIGINT)) AS earliest_completion,
           coalesce(a.last_executed_step_date, a.start_execution_date)
               + to_seconds(CAST(b.sorted[CAST(ceil(0.9 * b.n) AS BIGINT)] AS BIGINT)) AS latest_completion
    FROM asked a LEFT JOIN bounds b ON b.job_id = a.job_id AND b.after = a.after
    LEFT JOIN stops s ON s.job_id = a.job_id AND s.session_id = a.session_id AND s.start_execution_date = a.start_execution_date
)
SELECT *, actual_stop BETWEEN earliest_completion AND latest_completion AS in_range FROM ranges"""
