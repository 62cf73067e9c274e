"""Refreshes, the board, retention and the rebuild's publish step, on the hand-made extract."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixture_tables as FX
from runlens.operators import activity as A
from runlens.plans import rebuild, refresh
from runlens.plans.board_view import publish_board_view
from runlens.plans.store import history_and_snapshots


@pytest.fixture(scope="module")
def stores(spark):
    from runlens.session import shared_scratch

    src = FX.tables(spark)
    history, live = history_and_snapshots(spark, shared_scratch(spark, "store-test"))
    counts = dict(map(tuple, rebuild.rebuild_run_history(history, src["jobs"], src["job_steps"],
                                                         src["job_history"], bucket_seconds=60, match_widths=(60,)).collect()))
    assert counts == {"job_catalog": 4, "job_runs": 5, "step_runs": 12, "complete_runs": 4,
                      "step_baselines": 4, "job_baselines": 2}
    return src, history, live


def test_refresh_sequence_board_purge(spark, stores):
    src, history, live = stores
    args = (src["job_activity"], src["sessions"], src["excluded_jobs"])
    log = refresh.record_refresh(history, live, *args,
                                 ["2024-01-04 16:59:10", "2024-01-04 23:59:45", "2024-01-05 10:00:00"])
    assert sorted(map(tuple, log.collect())) == [
        (1, dt.datetime(2024, 1, 4, 16, 59), 3),
        (2, dt.datetime(2024, 1, 5, 0, 0), 3),
        (3, dt.datetime(2024, 1, 5, 10, 0), 3),
    ]
    # Nothing runs at 10:01: the refresh still logs a row and empties the board.
    idle = src["job_activity"].withColumn("stop_execution_date", F.coalesce("stop_execution_date", "start_execution_date"))
    stored = refresh.refresh_activity_snapshot(history, live, idle, src["sessions"], src["excluded_jobs"], "2024-01-05 10:01:00")
    assert stored.count() == 0
    # A refresh that failed after its snapshot write leaves key 5 without a log row.
    assert live.next_refresh_key() == 5
    orphan = live.snapshots().where(F.col("refresh_key") == 3).withColumn("refresh_key", F.lit(5).cast("bigint"))
    live.write_snapshots(orphan, live.refresh_log().limit(0))
    assert live.next_refresh_key() == 6, "a key left by a failed write is never reused"

    catalog = history.read("job_catalog")
    assert A.current_board(live.snapshots(), live.refresh_log(), catalog).count() == 0
    assert A.last_refresh(live.refresh_log()).first()["last_refresh"] == dt.datetime(2024, 1, 5, 10, 1)

    survivors = refresh.purge_snapshots(live, "2024-01-05")
    assert sorted({r["refresh_key"] for r in survivors.collect()}) == [2, 3, 5]
    assert live.refresh_log().count() == 4, "the purge leaves the log alone"
    again = refresh.purge_snapshots(live, "2024-01-05")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, survivors.collect())), "a second purge changes nothing"

    # Writing a refresh again takes the place of its rows; a purged one stays away.
    log = live.refresh_log().where("refresh_key in (1, 2)")
    rows = survivors.where("refresh_key = 2").withColumn("elapsed_seconds", F.lit(1).cast("bigint"))
    live.write_snapshots(rows.unionByName(rows.withColumn("refresh_key", F.lit(1).cast("bigint"))), log)
    live.write_log(log)
    rewritten = live.snapshots().collect()
    assert sorted({r["refresh_key"] for r in rewritten}) == [2, 3, 5] and len(rewritten) == survivors.count() == 9
    assert {r["elapsed_seconds"] for r in rewritten if r["refresh_key"] == 2} == {1}
    assert live.refresh_log().count() == 4


def test_purge_drops_the_days_from_the_stored_table(spark, stores):
    src, history, _ = stores
    live = history_and_snapshots(spark, f"{history.root}-purge")[1]
    args = (src["job_activity"], src["sessions"], src["excluded_jobs"])
    refresh.record_refresh(history, live, *args, ["2024-01-04 12:00:00", "2024-01-05 12:00:00"])
    assert live.snapshot_table.read().count() == 6
    refresh.purge_snapshots(live, "2024-01-05")
    table = spark.sql(f"SELECT refresh_key, count(*) FROM {live.database}.snapshots GROUP BY refresh_key")
    assert [tuple(row) for row in table.collect()] == [(2, 3)]
    days = live.snapshot_table.days()
    refresh.purge_snapshots(live, "2024-01-05")
    assert live.snapshot_table.days() == days and live.refresh_log().count() == 2
    with pytest.raises(ValueError):
        refresh.refresh_activity_snapshot(history, live, *args, "2024-01-03 12:00:00")


def test_compaction_keeps_rows_and_joins_files_of_finished_days(spark, stores):
    src, history, _ = stores
    live = history_and_snapshots(spark, f"{history.root}-compact")[1]
    args = (src["job_activity"], src["sessions"], src["excluded_jobs"])
    times = ["2024-01-03 12:00:00", "2024-01-04 12:00:00", "2024-01-04 12:01:00", "2024-01-04 12:02:00", "2024-01-05 12:00:00", "2024-01-05 12:01:00"]
    refresh.record_refresh(history, live, *args, times)
    live.write_snapshots(live.snapshots().where("refresh_key = 1").withColumn("refresh_key", F.lit(9).cast("bigint")), live.refresh_log().limit(0))

    def rows() -> list[str]:
        return sorted(map(str, live.snapshots().collect() + live.refresh_log().collect()))

    def files(day: str) -> int:
        return live.snapshot_table.read().where(F.col("day") == day).select("_metadata.file_path").distinct().count()

    before = rows()
    assert (files("2024-01-04"), files("2024-01-05")) == (3, 2)
    changed = live.compact_before(dt.date(2024, 1, 5))
    assert changed == {live.snapshot_table.name: {dt.date(2024, 1, 4)}, live.log_table.name: {dt.date(2024, 1, 4)}}
    assert (files("2024-01-04"), files("2024-01-05")) == (1, 2) and rows() == before
    assert not any(live.compact_before(dt.date(2024, 1, 5)).values()), "a second compaction finds nothing to do"
    refresh.purge_snapshots(live, "2024-01-05")
    assert {row["refresh_key"] for row in live.snapshots().collect()} == {5, 6, 9}, "a compacted day can be purged"
    assert not any(live.compact_before(dt.date(2024, 1, 5)).values())


def test_board_view_of_an_empty_store_and_an_idle_scheduler(spark, stores):
    src, history, _ = stores
    empty, live = history_and_snapshots(spark, f"{history.root}-idle")
    publish_board_view(empty, live, "idle_board")
    assert spark.table("idle_board").count() == 0
    args = (src["sessions"], src["excluded_jobs"])
    refresh.refresh_activity_snapshot(history, live, src["job_activity"].limit(0), *args, "2024-01-05 10:00:00")
    assert spark.table("idle_board").count() == 0 and live.refresh_log().count() == 1
    refresh.refresh_activity_snapshot(history, live, src["job_activity"], *args, "2024-01-05 10:01:00")
    assert {row["job_name"] for row in spark.table("idle_board").collect()} == {"J1", "J2", "J3"}


def test_board_view_follows_the_store(spark, stores):
    src, history, live = stores

    def same_rows() -> int:
        rows = sorted(map(str, spark.sql("SELECT * FROM board_for_test").collect()))
        assert rows == sorted(map(str, A.current_board(live.snapshots(), live.refresh_log(), history.read("job_catalog")).collect()))
        return len(rows)

    args = (src["job_activity"], src["sessions"], src["excluded_jobs"])
    refresh.refresh_activity_snapshot(history, live, *args, "2024-01-05 10:02:00")
    publish_board_view(history, live, "board_for_test")
    assert same_rows() == 3
    refresh.refresh_activity_snapshot(history, live, *args, "2024-01-05 10:03:00")
    rebuild.rebuild_run_history(history, src["jobs"].limit(1), src["job_steps"], src["job_history"])
    assert same_rows() == 3
    refresh.purge_snapshots(live, "2024-01-06")
    assert same_rows() == 0
    rebuild.rebuild_run_history(history, src["jobs"], src["job_steps"], src["job_history"])


def test_failed_rebuild_publishes_nothing(spark, stores):
    src, history, _ = stores
    before = history.current_version()

    def broken(put):
        put("job_catalog", history.read("job_catalog"))
        raise RuntimeError("simulated failure in the middle of a rebuild")

    with pytest.raises(RuntimeError):
        history.write_set(broken)
    assert history.current_version() == before
    assert history.read("job_runs").count() == 5
