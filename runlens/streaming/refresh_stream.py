"""The one-minute refresh as a Structured Streaming query.

Polls land in a folder as files (:mod:`runlens.sources.landing`). The stream
reads them with the declared poll schema and, for each micro-batch, computes
the snapshot of every poll it holds in one pass (a batch may hold several
polls; the refresh key is a grouping key throughout), writes the snapshots
and then the log rows of those keys.

Why this survives restarts and bad deliveries:

* The file source and the checkpoint record which files each batch read, so
  a restarted query resumes after the last committed batch and replays an
  unfinished one with the same files.
* Every batch is first journaled, and the snapshot of each poll to which it adds
  rows is recomputed from all rows journaled for that poll. A poll split over
  files therefore still gives the snapshot of the whole poll.
* A poll that is delivered again adds no new rows, so its stored estimates stay
  as they were shown, whatever baselines have been learned since.
* Writing a poll's snapshot again takes the place of its rows, and its log row is
  written once, so a replayed batch adds nothing.
* A poll that lands late is stored under its own, lower key; the board shows
  the largest logged key, so it never displaces a newer poll.
* The log row comes from the poll itself, not from its running jobs, so a
  poll in which nothing runs still logs a refresh and empties the board.

The only state carried across batches is the journal; each poll's snapshot
depends on that poll's rows alone, as a refresh does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.plans.refresh import snapshots_from_polls
from runlens.plans.store import HistoryStore, SnapshotStore
from runlens.schemas import POLLS
from runlens.sources.landing import stream_landed_polls


def polls_to_refresh(journal: DataFrame, batch_id: int) -> DataFrame:
    """All journaled rows of the polls to which a batch adds rows.

    A batch holds few polls, so their keys go to every task, and what is journaled for
    other polls is left out before anything is compared.
    """
    content = [name for name in POLLS.fieldNames() if name != "landed_at"]
    own = journal.where(F.col("batch_id") == batch_id)
    keys = F.broadcast(own.select("refresh_key").distinct())
    earlier = journal.where(F.col("batch_id") < batch_id).join(keys, "refresh_key", "left_semi")
    added = own.select(*content).subtract(earlier.select(*content)).select("refresh_key").distinct()
    return journal.join(F.broadcast(added), "refresh_key", "left_semi").select(*POLLS.fieldNames())


def refresh_batch(history: HistoryStore, live: SnapshotStore, excluded: DataFrame):
    """The ``foreachBatch`` function: store the snapshots and log rows of one batch.

    The batch's rows are journaled first. The polls to which it adds rows are
    then recomputed from everything journaled for them; only the days of those
    polls are read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        live.write_received(batch, batch_id)
        journal = live.received()
        # Few days at a time, however far apart a late poll and a new one lie.
        days = [row["day"] for row in journal.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        polls = polls_to_refresh(journal.where(F.col("day").isin(days)), batch_id).persist()
        try:
            version = history.current_version()
            step_b, job_b = history.read("step_baselines", version), history.read("job_baselines", version)
            snapshots, log = snapshots_from_polls(polls, excluded, step_b, job_b)
            live.write_snapshots(snapshots, log)
            live.write_log(log)
        finally:
            polls.unpersist()

    return handle


def start_refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    history: HistoryStore,
    live: SnapshotStore,
    excluded: DataFrame,
    *,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int = 100,
) -> StreamingQuery:
    """Start the streaming refresh; returns the running query.

    With ``available_now`` the query processes every landed file and stops,
    which is how a backlog is caught up or a test drives it to the end;
    otherwise it triggers every ``processing_time``.
    """
    polls = stream_landed_polls(spark, landing_dir, max_files_per_trigger)
    writer = polls.writeStream.foreachBatch(refresh_batch(history, live, excluded)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
