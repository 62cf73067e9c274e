"""The streaming refresh: late, repeated and split polls, restarts, and the batch backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixture_tables as FX
from runlens.operators import activity as A
from runlens.plans import rebuild, refresh
from runlens.plans.store import history_and_snapshots
from runlens.schemas import POLLS
from runlens.sources.landing import land_poll, read_landed_polls
from runlens.streaming.refresh_stream import start_refresh_stream


def t(hms):
    return dt.datetime.fromisoformat(f"2024-01-05 {hms}")


# Made-up polls of the hand-made extract: key, time, then (session, job, start, stop, last step).
POLLS_BY_KEY = {
    1: (t("09:59:00"), [(2, "J1", t("09:58:30"), None, None), (2, "j2", t("09:00:00"), None, 1),
                        (1, "J4", t("08:00:00"), None, None), (2, "J5", t("09:58:59"), None, None)]),
    2: (t("10:00:00"), [(2, "J1", t("09:58:30"), None, 1), (2, "J2", t("09:00:00"), t("09:59:40"), 1),
                        (2, "J3", t("09:59:00"), None, None)]),
    3: (t("10:01:00"), [(2, "J1", t("09:58:30"), t("10:00:45"), 3)]),
    4: (t("10:02:10"), [(2, "J3", t("09:59:00"), None, None), (2, "J9", t("10:01:50"), None, None),
                        (2, "J1", t("10:02:00"), None, None)]),
}


def poll(spark, key, rows=None):
    polled_at, activity = POLLS_BY_KEY[key]
    rows = activity if rows is None else rows
    data = [(key, polled_at, 2, polled_at + dt.timedelta(seconds=5), s, j, start, stop, last, None)
            for s, j, start, stop, last in rows]
    return spark.createDataFrame(data, POLLS)


@pytest.fixture()
def setup(spark, scratch):
    src = FX.tables(spark)
    history, live = history_and_snapshots(spark, f"{scratch}/mart")
    rebuild.rebuild_run_history(history, src["jobs"], src["job_steps"], src["job_history"], bucket_seconds=60)
    return src, history, live, f"{scratch}/landing", f"{scratch}/checkpoint"


def run(spark, setup):
    src, history, live, landing, checkpoint = setup
    query = start_refresh_stream(spark, landing, checkpoint, history, live, src["excluded_jobs"],
                                 available_now=True, max_files_per_trigger=1)
    query.awaitTermination()


def board(setup):
    _, history, live, _, _ = setup
    return sorted(map(tuple, A.current_board(live.snapshots(), live.refresh_log(), history.read("job_catalog"))
                      .select("refresh_key", "job_name").collect()))


def test_stream_handles_late_repeated_and_split_polls_and_restarts(spark, setup):
    src, history, live, landing, _ = setup
    land_poll(poll(spark, 1), landing)
    land_poll(poll(spark, 3), landing)
    run(spark, setup)
    assert board(setup) == [], "nothing runs in poll 3"

    land_poll(poll(spark, 2), landing)          # lands late, under a lower key
    land_poll(poll(spark, 1), landing)          # delivered a second time
    rows4 = POLLS_BY_KEY[4][1]
    land_poll(poll(spark, 4, rows4[:1]), landing)   # poll 4 split over two files
    run(spark, setup)                            # a restart from the checkpoint
    land_poll(poll(spark, 4, rows4[1:]), landing)
    run(spark, setup)

    assert board(setup) == [(4, "J3"), (4, "J9"), (4, "nightly_load")]
    snaps = sorted(map(tuple, live.snapshots().collect()))
    assert len(snaps) == len({(r[0], r[1]) for r in snaps}), "no key is stored twice"
    assert {(r[0], r[1]) for r in snaps} == {(1, "J1"), (1, "J2"), (2, "J1"), (2, "J3"),
                                             (4, "J1"), (4, "J3"), (4, "J9")}
    logged = sorted(map(tuple, live.refresh_log().collect()))
    assert [k for k, _ in logged] == [1, 2, 3, 4]

    # The batch backfill over the same landed polls stores the same rows.
    landed = read_landed_polls(spark, landing)
    step_b, job_b = history.read("step_baselines"), history.read("job_baselines")
    snapshots, log = refresh.snapshots_from_polls(landed, src["excluded_jobs"], step_b, job_b)
    assert sorted(map(tuple, snapshots.collect())) == snaps
    assert sorted(map(tuple, log.collect())) == logged


def test_poll_estimates(spark, setup):
    src, history, live, landing, _ = setup
    land_poll(poll(spark, 2), landing)
    run(spark, setup)
    got = {r["job_id"]: r for r in live.snapshots().collect()}
    assert got["J1"]["elapsed_seconds"] == 90 and got["J1"]["remaining_seconds"] == 102
    assert got["J1"]["estimated_completion"] == t("10:02:00")
    assert got["J3"]["execution_count"] is None and got["J3"]["estimated_completion"] is None

    # Delivered again after a rebuild from an empty log, the poll keeps the estimates that were shown.
    rebuild.rebuild_run_history(history, src["jobs"], src["job_steps"], src["job_history"].limit(0))
    land_poll(poll(spark, 2), landing)
    run(spark, setup)
    assert {r["job_id"]: r for r in live.snapshots().collect()} == got
    refresh.purge_snapshots(live, "2024-01-06")
    land_poll(poll(spark, 2), landing)
    run(spark, setup)
    assert live.snapshots().count() == 0, "a purged poll stays purged"


def test_capture_lands_a_poll_the_stream_reads(spark, setup):
    src, history, live, landing, _ = setup
    captured = A.capture_activity_poll(src["job_activity"], src["sessions"], FX.AS_OF, 7)
    land_poll(captured, landing)
    run(spark, setup)
    assert sorted(r["job_id"] for r in live.snapshots().collect()) == ["J1", "J2", "J3"]
    assert live.refresh_log().where(F.col("refresh_key") == 7).count() == 1
