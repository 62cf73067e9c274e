"""Snapshot refreshes, the refresh log, retention and the batch backfill.

A refresh computes the running jobs' estimates at one ``as_of``, writes them
under a new refresh key and only then writes the log row that makes them
visible, even when nothing runs. The backfill does the same for every landed
poll in one batch job and puts the result in place of everything stored.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.timecodec import round_to_minute
from runlens.operators import activity as A
from runlens.plans.store import HistoryStore, SnapshotStore


def _baselines(history: HistoryStore) -> tuple[DataFrame, DataFrame]:
    version = history.current_version()
    return history.read("step_baselines", version), history.read("job_baselines", version)


def refresh_activity_snapshot(
    history: HistoryStore,
    live: SnapshotStore,
    activity: DataFrame,
    sessions: DataFrame,
    excluded: DataFrame,
    as_of: str,
) -> DataFrame:
    """Take one snapshot at ``as_of``, store it under a new key, then log it.

    The key is one more than any key in the snapshots or the log, so a key
    left by a failed earlier write is never reused. One ``as_of`` serves the
    whole refresh. Keys rise with time, so a refresh must not lie on an earlier day
    than the newest one in the log. Returns the stored snapshot rows of the new key.
    """
    newest = live.newest_day()
    if newest and date.fromisoformat(as_of[:10]) < newest - timedelta(days=1):
        raise ValueError(f"cannot refresh as of {as_of}: the log already reaches {newest}")
    key = live.next_refresh_key()
    step_b, job_b = _baselines(history)
    running = A.running_jobs(activity, sessions, excluded)
    snapshot = A.active_snapshot(running, step_b, job_b, as_of).withColumn("refresh_key", F.lit(key).cast("bigint"))
    log_row = live.spark.range(1).select(
        F.lit(key).cast("bigint").alias("refresh_key"),
        round_to_minute(A.as_timestamp(as_of)).alias("refresh_date"),
    )
    live.write_snapshots(snapshot, log_row, new_keys=True)
    live.write_log(log_row)
    return live.snapshots().where(F.col("refresh_key") == key)


def log_with_counts(live: SnapshotStore) -> DataFrame:
    """The refresh log with the number of snapshot rows stored under each key."""
    counts = live.snapshots().groupBy("refresh_key").agg(F.count(F.lit(1)).alias("snapshot_rows"))
    return (
        live.refresh_log()
        .join(counts, "refresh_key", "left")
        .select("refresh_key", "refresh_date", F.coalesce("snapshot_rows", F.lit(0)).cast("bigint").alias("snapshot_rows"))
    )


def record_refresh(
    history: HistoryStore,
    live: SnapshotStore,
    activity: DataFrame,
    sessions: DataFrame,
    excluded: DataFrame,
    as_ofs: Iterable[str],
) -> DataFrame:
    """Refresh once per ``as_of``, in order, and return the refresh log.

    Each row has ``refresh_key``, the rounded ``refresh_date`` and the number
    of snapshot rows stored under the key; empty refreshes keep their row.
    """
    for as_of in as_ofs:
        refresh_activity_snapshot(history, live, activity, sessions, excluded, as_of)
    return log_with_counts(live)


def purge_snapshots(live: SnapshotStore, today: str) -> DataFrame:
    """Remove snapshots whose logged refresh happened before ``today``.

    The log is left alone, and snapshot rows without a log row are kept. A second
    purge changes nothing. Returns the surviving snapshot rows.
    """
    live.purge_before(date.fromisoformat(today))
    return live.snapshots()


def snapshots_from_polls(polls: DataFrame, excluded: DataFrame, step_baselines: DataFrame,
                         job_baselines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows and log rows for every poll in ``polls``, computed together.

    Each poll is one refresh under its own key, at its own time and with its
    own current session. Returns ``(snapshots, refresh_log)``.
    """
    running = A.running_from_polls(polls, excluded)
    snapshots = A.active_snapshot(running, step_baselines, job_baselines)
    return snapshots, A.refresh_log_from_polls(polls)


def backfill_snapshots_from_polls(
    history: HistoryStore,
    live: SnapshotStore,
    polls: DataFrame,
    excluded: DataFrame,
) -> DataFrame:
    """Rebuild the snapshot store and log from all landed polls in one batch.

    The rebuilt rows replace the stored ones. Returns the refresh log with the
    number of snapshot rows under each key.
    """
    step_b, job_b = _baselines(history)
    snapshots, log = snapshots_from_polls(polls, excluded, step_b, job_b)
    live.replace_all(snapshots, log)
    return log_with_counts(live)
