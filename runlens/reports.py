"""Ready-made reports: each takes a session and a folder of landed tables.

Every function here reads the scheduler's tables from ``source_dir`` (one
``<name>.parquet`` per table) with their declared schemas and returns a lazy
``DataFrame``. Reports that store something (the rebuild, refreshes, the
exclusion list, a poll) write under ``store_root``, or under a fresh folder in
the cluster's shared checkpoint location when none is given, and return what
they read back.

Reports on live activity need the baselines of past runs. Given a ``mart_root``,
they read them from the mart that :func:`rebuild_run_history` published there;
otherwise they compute them from the whole log, which takes far longer.

The keyword defaults describe the sample extract the package is tested on,
whose live state was taken at :data:`EXTRACT_AS_OF`; production callers pass
their own moment, names and prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import accuracy
from runlens.operators import activity as A
from runlens.operators import diagnostics as D
from runlens.operators import history as H
from runlens.operators import breaks, completion, incidents, load, schedule
from runlens.operators import quality as Q
from runlens.plans import board_view, ingest, rebuild, refresh
from runlens.plans.store import HistoryStore, SnapshotStore, VersionedTable, history_and_snapshots, table_frames
from runlens.plans.timeline import read_timeline_log
from runlens.schemas import EXCLUDED_JOBS, POLLS
from runlens.session import shared_scratch
from runlens.sources.landing import land_poll
from runlens.sources.tables import read_source, read_sources, table_path

# The moment the sample extract's live activity was taken.
EXTRACT_AS_OF = "2026-06-30 10:00:00"
# The day retention runs on in the sample, and the refresh times of a day's
# worth of refreshes around it: one late afternoon, one just before midnight
# (it rounds into the next day) and the extract's own moment.
EXTRACT_TODAY = "2026-06-30"
SAMPLE_REFRESH_TIMES = ("2026-06-29 16:59:10", "2026-06-29 23:59:45", EXTRACT_AS_OF)
# The mart's own two jobs are hidden from the board; the third name matches nothing.
BOARD_EXCLUDED_NAMES = ("mart - activity snapshot", "MART - REBUILD RUN HISTORY", "No Such Job")
# The job whose log the timeline drill-down shows by default: the rebuild itself.
TIMELINE_JOB_NAME = "MART - REBUILD RUN HISTORY"
SERVICE_PREFIX = "Scheduler Agent"
SAMPLE_POLL_KEY = 70303


# ------------------------------------------------------------------ helpers


def _checkpointed(df: DataFrame) -> DataFrame:
    """Write a shared intermediate table once to the checkpoint folder and read it back."""
    return df.checkpoint(eager=True)


def _history(spark: SparkSession, source_dir: str, mart_root: str | None = None) -> H.HistoryFrames:
    """The history tables: as last published under ``mart_root``, or computed from the landed log."""
    if mart_root:
        return table_frames(_stores(spark, mart_root)[0])
    src = read_sources(spark, source_dir, ["jobs", "job_steps", "job_history"])
    return H.history_tables(src["jobs"], src["job_steps"], src["job_history"], materialize=_checkpointed)


def _normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.normalize_history(read_source(spark, source_dir, "job_history"))


def _running(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["job_activity", "sessions", "excluded_jobs"])
    return A.running_jobs(src["job_activity"], src["sessions"], src["excluded_jobs"])


def _stores(spark: SparkSession, store_root: str | None) -> tuple[HistoryStore, SnapshotStore]:
    return history_and_snapshots(spark, store_root or shared_scratch(spark, "mart"))


def rebuilt_stores(spark: SparkSession, source_dir: str, store_root: str | None = None) -> tuple[HistoryStore, SnapshotStore]:
    """Stores whose history has just been rebuilt from ``source_dir``."""
    history, live = _stores(spark, store_root)
    src = read_sources(spark, source_dir, ["jobs", "job_steps", "job_history"])
    rebuild.rebuild_run_history(history, src["jobs"], src["job_steps"], src["job_history"])
    return history, live


# ------------------------------------------------------------------ history


def normalize_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole log as typed rows, one per ``instance_id``."""
    return _normalized(spark, source_dir)


def load_job_history(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Validate and store the landed log; one summary row of what was read and rejected."""
    root = store_root or shared_scratch(spark, "typed-log")
    return ingest.load_job_history(spark, table_path(source_dir, "job_history"), f"{root}/typed", f"{root}/quarantine")


def failure_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken series of failed runs per job, with the time until the job succeeded again."""
    return incidents.failure_episodes(_normalized(spark, source_dir), read_source(spark, source_dir, "jobs"))


def concurrent_runs_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each hour of the log, the largest number of runs that executed at once."""
    return load.concurrent_runs_peak(_normalized(spark, source_dir))


def estimator_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job, how far each completion estimate would have been from the real end of past runs."""
    history = _history(spark, source_dir)
    return accuracy.estimator_accuracy(history["job_runs"], history["step_runs"], _checkpointed(history["complete_runs"]))


def job_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)["job_catalog"]


def job_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)["job_runs"]


def step_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)["step_runs"]


def complete_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)["complete_runs"]


def step_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)["step_baselines"]


def job_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _history(spark, source_dir)["job_baselines"]


def rebuild_run_history(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild and publish the six history tables; their row counts as written."""
    history, _ = _stores(spark, store_root)
    src = read_sources(spark, source_dir, ["jobs", "job_steps", "job_history"])
    return rebuild.rebuild_run_history(history, src["jobs"], src["job_steps"], src["job_history"])


def run_step_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.run_step_totals(t["step_runs"], t["job_catalog"])


def strict_step_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.strict_step_baselines(t["step_runs"], D.run_step_totals(t["step_runs"], t["job_catalog"]))


def incomplete_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.incomplete_runs(t["job_runs"], t["step_runs"], t["complete_runs"])


def unmatched_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.unmatched_steps(H.decode_history(read_source(spark, source_dir, "job_history")), t["job_catalog"], t["job_runs"])


def shared_step_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.shared_step_starts(H.decode_history(read_source(spark, source_dir, "job_history")), t["job_runs"])


def orphan_history_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.orphan_history_jobs(_normalized(spark, source_dir), read_source(spark, source_dir, "jobs"), t["job_catalog"])


def job_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.job_outcome_summary(_normalized(spark, source_dir), read_source(spark, source_dir, "jobs"))


def run_duration_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete-run durations per job and week, to spot drifting baselines."""
    t = _history(spark, source_dir)
    return D.run_duration_trend(t["job_runs"], t["complete_runs"])


def step_failure_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job steps with failed or retried executions, and how often."""
    return D.step_failure_hotspots(_normalized(spark, source_dir))


def complete_runs_at_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete runs by the steps their job had at the time."""
    t = _history(spark, source_dir)
    return completion.complete_runs_at_time(t.log, t["job_runs"], t["step_runs"])


def run_duration_breaks(spark: SparkSession, source_dir: str, level: float = breaks.LEVEL) -> DataFrame:
    """Lasting changes in how long the complete runs of a job take."""
    return breaks.run_duration_breaks(complete_runs_at_time(spark, source_dir), level)


def missed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series of scheduled starts at which a job did not run."""
    return schedule.missed_runs(read_source(spark, source_dir, "job_schedules"), _normalized(spark, source_dir))


def job_timeline(spark: SparkSession, source_dir: str, name: str = TIMELINE_JOB_NAME, log_path: str | None = None) -> DataFrame:
    """Every log row of one job, newest first.

    ``log_path`` names a log that :func:`runlens.plans.timeline.write_timeline_log` stored,
    of which only a small part is read; without it the whole landed log is.
    """
    log = read_timeline_log(spark, log_path) if log_path else H.decode_history(read_source(spark, source_dir, "job_history"))
    return D.job_timeline(log, read_source(spark, source_dir, "jobs"), name)


def key_violations(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Duplicate keys and NULLs in the history tables after a rebuild, which counts the NULLs as it writes."""
    history, _ = rebuilt_stores(spark, source_dir, store_root)
    return Q.key_violations(table_frames(history), history.null_rows())


def source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_key_violations(
        read_sources(spark, source_dir, ["jobs", "job_steps", "job_history", "sessions", "job_activity", "excluded_jobs"])
    )


def job_history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.job_history_coverage(t["job_catalog"], t["job_runs"], t["complete_runs"])


def step_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _history(spark, source_dir)
    return D.step_duration_quantiles(t["step_runs"], t["complete_runs"])


# ------------------------------------------------------------ live activity


def excluded_job_ids(
    spark: SparkSession, source_dir: str, names: Sequence[str] = BOARD_EXCLUDED_NAMES, store_root: str | None = None
) -> DataFrame:
    """Resolve job names to the ids hidden from the board, and store the list."""
    ids = A.excluded_job_ids(read_source(spark, source_dir, "jobs"), names)
    table = VersionedTable(spark, f"{store_root or shared_scratch(spark, 'exclusions')}/excluded_jobs", EXCLUDED_JOBS)
    table.replace(ids.coalesce(1))
    return table.read()


def running_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _running(spark, source_dir)


def stale_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = read_sources(spark, source_dir, ["job_activity", "sessions"])
    return A.stale_activity(src["job_activity"], src["sessions"])


def remaining_work(spark: SparkSession, source_dir: str, mart_root: str | None = None) -> DataFrame:
    return A.remaining_work(_running(spark, source_dir), _history(spark, source_dir, mart_root)["step_baselines"])


def running_job_steps(spark: SparkSession, source_dir: str, mart_root: str | None = None) -> DataFrame:
    return A.running_job_steps(_running(spark, source_dir), _history(spark, source_dir, mart_root)["step_baselines"])


def active_snapshot(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_AS_OF, mart_root: str | None = None) -> DataFrame:
    t = _history(spark, source_dir, mart_root)
    return A.active_snapshot(_running(spark, source_dir), t["step_baselines"], t["job_baselines"], as_of)


def eta_from_job_average(spark: SparkSession, source_dir: str, mart_root: str | None = None) -> DataFrame:
    return A.eta_from_job_average(_running(spark, source_dir), _history(spark, source_dir, mart_root)["job_baselines"])


def eta_comparison(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_AS_OF, mart_root: str | None = None) -> DataFrame:
    t = _history(spark, source_dir, mart_root)
    running = _running(spark, source_dir)
    snapshot = A.active_snapshot(running, t["step_baselines"], t["job_baselines"], as_of)
    return A.eta_comparison(snapshot, A.eta_from_job_average(running, t["job_baselines"]), t["job_catalog"])


def overdue_jobs(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_AS_OF, mart_root: str | None = None) -> DataFrame:
    t = _history(spark, source_dir, mart_root)
    snapshot = A.active_snapshot(_running(spark, source_dir), t["step_baselines"], t["job_baselines"], as_of)
    return A.overdue_jobs(snapshot, t["job_baselines"], t["job_catalog"])


def planned_load(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_AS_OF, mart_root: str | None = None) -> DataFrame:
    """Runs due and expected running time for each hour of the coming day."""
    src = read_sources(spark, source_dir, ["job_schedules", "jobs", "excluded_jobs"])
    t = _history(spark, source_dir, mart_root)
    snapshot = A.active_snapshot(_running(spark, source_dir), t["step_baselines"], t["job_baselines"], as_of)
    return schedule.planned_load(
        src["job_schedules"], src["jobs"], t["job_catalog"], t["job_baselines"], snapshot, src["excluded_jobs"], as_of
    )


def service_status(spark: SparkSession, source_dir: str, prefix: str = SERVICE_PREFIX) -> DataFrame:
    return A.service_status(read_source(spark, source_dir, "services"), prefix)


def capture_activity_poll(
    spark: SparkSession,
    source_dir: str,
    as_of: str = EXTRACT_AS_OF,
    refresh_key: int = SAMPLE_POLL_KEY,
    landing_dir: str | None = None,
) -> DataFrame:
    """Take one poll of the live activity and land it as one new file."""
    src = read_sources(spark, source_dir, ["job_activity", "sessions"])
    landing = landing_dir or shared_scratch(spark, "landing")
    land_poll(A.capture_activity_poll(src["job_activity"], src["sessions"], as_of, refresh_key), landing)
    landed = spark.read.schema(POLLS).parquet(landing).where(F.col("refresh_key") == refresh_key)
    # A poll that was landed before is there twice.
    return landed.drop("landed_at").distinct()


def _activity_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, ["job_activity", "sessions", "excluded_jobs"])


def refresh_activity_snapshot(
    spark: SparkSession, source_dir: str, as_of: str = EXTRACT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Rebuild the history, then take and store one snapshot at ``as_of``."""
    history, live = rebuilt_stores(spark, source_dir, store_root)
    src = _activity_inputs(spark, source_dir)
    return refresh.refresh_activity_snapshot(
        history, live, src["job_activity"], src["sessions"], src["excluded_jobs"], as_of
    )


def record_refresh(
    spark: SparkSession,
    source_dir: str,
    as_ofs: Sequence[str] = SAMPLE_REFRESH_TIMES,
    store_root: str | None = None,
) -> DataFrame:
    """Refresh at each of ``as_ofs`` in order; the refresh log with row counts."""
    history, live = rebuilt_stores(spark, source_dir, store_root)
    src = _activity_inputs(spark, source_dir)
    return refresh.record_refresh(history, live, src["job_activity"], src["sessions"], src["excluded_jobs"], as_ofs)


def current_board(spark: SparkSession, source_dir: str, as_of: str = EXTRACT_AS_OF, store_root: str | None = None) -> DataFrame:
    """The board after one refresh at ``as_of``."""
    history, live = rebuilt_stores(spark, source_dir, store_root)
    src = _activity_inputs(spark, source_dir)
    refresh.refresh_activity_snapshot(history, live, src["job_activity"], src["sessions"], src["excluded_jobs"], as_of)
    return A.current_board(live.snapshots(), live.refresh_log(), history.read("job_catalog"))


def publish_board_view(
    spark: SparkSession,
    source_dir: str,
    as_ofs: Sequence[str] = SAMPLE_REFRESH_TIMES[1:],
    store_root: str | None = None,
) -> DataFrame:
    """The board by its view name, published after the first refresh and read after the last."""
    history, live = rebuilt_stores(spark, source_dir, store_root)
    src = _activity_inputs(spark, source_dir)
    for place, as_of in enumerate(as_ofs):
        refresh.refresh_activity_snapshot(history, live, src["job_activity"], src["sessions"], src["excluded_jobs"], as_of)
        if place == 0:
            board_view.publish_board_view(history, live)
    return spark.table("vActiveJobs")


def last_refresh(
    spark: SparkSession,
    source_dir: str,
    as_ofs: Sequence[str] = SAMPLE_REFRESH_TIMES,
    store_root: str | None = None,
) -> DataFrame:
    """The newest logged refresh time after refreshing at each of ``as_ofs``."""
    history, live = rebuilt_stores(spark, source_dir, store_root)
    src = _activity_inputs(spark, source_dir)
    refresh.record_refresh(history, live, src["job_activity"], src["sessions"], src["excluded_jobs"], as_ofs)
    return A.last_refresh(live.refresh_log())


# -------------------------------------------------------------------- polls


def backfilled_stores(spark: SparkSession, source_dir: str, store_root: str | None = None) -> tuple[HistoryStore, SnapshotStore]:
    """Stores with rebuilt history and snapshots backfilled from every landed poll."""
    history, live = rebuilt_stores(spark, source_dir, store_root)
    src = read_sources(spark, source_dir, ["polls", "excluded_jobs"])
    refresh.backfill_snapshots_from_polls(history, live, src["polls"], src["excluded_jobs"])
    return history, live


def backfill_snapshots_from_polls(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the snapshot store from all polls; the refresh log with row counts."""
    _, live = backfilled_stores(spark, source_dir, store_root)
    return refresh.log_with_counts(live)


def board_history(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    history, live = backfilled_stores(spark, source_dir, store_root)
    return A.board_history(live.snapshots(), live.refresh_log(), history.read("job_catalog"))


def board_counts_per_refresh(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    _, live = backfilled_stores(spark, source_dir, store_root)
    return D.board_counts_per_refresh(live.snapshots(), live.refresh_log())


def estimate_backtest(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    _, live = backfilled_stores(spark, source_dir, store_root)
    src = read_sources(spark, source_dir, ["polls", "excluded_jobs"])
    return D.estimate_backtest(live.snapshots(), src["polls"], src["excluded_jobs"])


def completion_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per poll and running job, the range in which it should finish, and whether it did."""
    src = read_sources(spark, source_dir, ["polls", "excluded_jobs"])
    t = _history(spark, source_dir)
    return completion.completion_ranges(src["polls"], src["excluded_jobs"], t["step_runs"], t["complete_runs"])


def poll_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.poll_arrival_audit(read_source(spark, source_dir, "polls"))
