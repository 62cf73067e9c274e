"""Declared schemas of the scheduler's landed tables and of the mart tables.

Every reader in the package uses these schemas instead of inferring one, so a
changed or malformed landing fails at read time rather than deep inside a job.
Each schema is paired with its natural key, which the data-quality checks use.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS, B = StringType(), IntegerType(), LongType(), TimestampNTZType(), BooleanType()

# ---------------------------------------------------------------- landed inputs

JOBS = _struct(
    ("job_id", S), ("name", S), ("enabled", I), ("category_name", S),
    ("owner_login", S), ("description", S), ("date_created", TS), ("date_modified", TS),
)

JOB_STEPS = _struct(
    ("job_id", S), ("step_id", I), ("step_name", S), ("subsystem", S), ("command", S),
    ("on_success_action", I), ("on_fail_action", I), ("retry_attempts", I),
    ("retry_interval", I), ("database_name", S),
)

JOB_HISTORY = _struct(
    ("instance_id", L), ("job_id", S), ("step_id", I), ("step_name", S),
    ("sql_message_id", I), ("sql_severity", I), ("message", S), ("run_status", I),
    ("run_date", I), ("run_time", I), ("run_duration", I), ("retries_attempted", I),
)

SESSIONS = _struct(("session_id", I), ("agent_start_date", TS))

JOB_ACTIVITY = _struct(
    ("session_id", I), ("job_id", S), ("run_requested_date", TS), ("run_requested_source", S),
    ("queued_date", TS), ("start_execution_date", TS), ("last_executed_step_id", I),
    ("last_executed_step_date", TS), ("stop_execution_date", TS), ("next_scheduled_run_date", TS),
)

# A poll as it lands: the poll's own key, time and session, then one activity row.
# ``landed_at`` is stamped by the landing process and may be absent from files
# written by :func:`runlens.sources.landing.land_poll`.
POLLS = _struct(
    ("refresh_key", L), ("polled_at", TS), ("current_session_id", I), ("landed_at", TS),
    ("session_id", I), ("job_id", S), ("start_execution_date", TS),
    ("stop_execution_date", TS), ("last_executed_step_id", I), ("last_executed_step_date", TS),
)

SERVICES = _struct(
    ("servicename", S), ("status_desc", S), ("startup_type_desc", S),
    ("process_id", I), ("last_startup_time", TS),
)

EXCLUDED_JOBS = _struct(("job_id", S))

JOB_SCHEDULES = _struct(
    ("schedule_id", L), ("job_id", S), ("enabled", I), ("freq_interval", I), ("freq_subday_interval", I),
    ("active_start_date", I), ("active_end_date", I), ("active_start_time", I), ("active_end_time", I),
)

SOURCES: dict[str, StructType] = {
    "jobs": JOBS,
    "job_steps": JOB_STEPS,
    "job_history": JOB_HISTORY,
    "sessions": SESSIONS,
    "job_activity": JOB_ACTIVITY,
    "polls": POLLS,
    "services": SERVICES,
    "excluded_jobs": EXCLUDED_JOBS,
    "job_schedules": JOB_SCHEDULES,
}

# Natural keys of the landed inputs (text keys compare ignoring case).
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "jobs": ("job_id",),
    "job_steps": ("job_id", "step_id"),
    "job_history": ("instance_id",),
    "sessions": ("session_id",),
    "job_activity": ("session_id", "job_id"),
    "excluded_jobs": ("job_id",),
}

# ------------------------------------------------------------------ mart tables

TYPED_HISTORY = _struct(
    ("instance_id", L), ("job_id", S), ("step_id", I), ("step_name", S),
    ("start_time", TS), ("end_time", TS), ("duration_seconds", L),
    ("run_status", I), ("retries_attempted", I),
)

JOB_CATALOG = _struct(("job_id", S), ("name", S), ("step_count", I))

JOB_RUNS = _struct(
    ("job_id", S), ("job_instance", L), ("start_time", TS), ("end_time", TS),
    ("duration_seconds", L), ("run_status", I), ("retries_attempted", I), ("step_count", I),
)

STEP_RUNS = _struct(
    ("job_id", S), ("job_instance", L), ("step_id", I), ("start_time", TS), ("end_time", TS),
    ("duration_seconds", L), ("run_status", I), ("retries_attempted", I),
)

COMPLETE_RUNS = _struct(("job_id", S), ("job_instance", L))

STEP_BASELINES = _struct(
    ("job_id", S), ("step_id", I), ("execution_count", L), ("avg_duration_seconds", L),
)

JOB_BASELINES = _struct(
    ("job_id", S), ("execution_count", L), ("average_duration_seconds", L),
    ("average_retries_attempted", L),
)

SNAPSHOTS = _struct(
    ("refresh_key", L), ("job_id", S), ("elapsed_seconds", L), ("execution_count", L),
    ("remaining_seconds", L), ("estimated_completion", TS),
)

REFRESH_LOG = _struct(("refresh_key", L), ("refresh_date", TS))

HISTORY_TABLES: tuple[str, ...] = (
    "job_catalog", "job_runs", "step_runs", "complete_runs", "step_baselines", "job_baselines",
)

MART_SCHEMAS: dict[str, StructType] = {
    "job_catalog": JOB_CATALOG,
    "job_runs": JOB_RUNS,
    "step_runs": STEP_RUNS,
    "complete_runs": COMPLETE_RUNS,
    "step_baselines": STEP_BASELINES,
    "job_baselines": JOB_BASELINES,
}

# Keys of the history tables. ``step_runs`` may legitimately repeat its key when
# a step succeeded twice in the same second, which the quality check reports.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "job_catalog": ("job_id",),
    "job_runs": ("job_id", "job_instance"),
    "step_runs": ("job_id", "job_instance", "step_id", "start_time"),
    "complete_runs": ("job_id", "job_instance"),
    "step_baselines": ("job_id", "step_id"),
    "job_baselines": ("job_id",),
}
