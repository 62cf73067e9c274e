"""Expected results on the hand-made edge-case extract, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixture_tables as FX
from runlens.operators import activity as A
from runlens.operators import diagnostics as D
from runlens.operators import history as H
from runlens.operators import quality as Q
from runlens.plans.store import history_and_snapshots, table_frames
from runlens.plans.timeline import read_timeline_log, write_timeline_log
from runlens.schemas import MART_KEYS


@pytest.fixture(scope="module")
def src(spark):
    return FX.tables(spark)


@pytest.fixture(scope="module")
def mart(src):
    # A one-minute bucket makes the interval join span many buckets here.
    return H.history_tables(src["jobs"], src["job_steps"], src["job_history"], bucket_seconds=60, match_widths=(60,))


@pytest.fixture(scope="module")
def running(src):
    return A.running_jobs(src["job_activity"], src["sessions"], src["excluded_jobs"])


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def at(hms):
    return dt.datetime.fromisoformat(f"2024-01-05 {hms}")


def test_stored_steps_of_complete_runs_give_the_same_tables(mart):
    complete = H.CompleteSteps(H.CompleteSteps.find(mart["step_runs"], mart["job_runs"]))
    for name in ("complete_runs", "step_baselines", "job_baselines"):
        expected = rows(mart[name], "*")
        assert expected and rows(getattr(complete, name)(), *mart[name].columns) == expected, name


def test_catalog(mart):
    assert rows(mart["job_catalog"], "job_id", "step_count") == [("J1", 3), ("J2", 1), ("J4", 2), ("J5", 1)]


def test_runs(mart):
    got = rows(mart["job_runs"], "job_id", "job_instance", "duration_seconds")
    assert got == [("J1", 1, 180), ("J1", 2, 130), ("J1", 3, 252), ("J2", 1, 91800), ("J2", 2, 10)]


def test_step_runs(mart):
    assert mart["step_runs"].count() == 12


def test_complete_runs(mart):
    assert rows(mart["complete_runs"], "*") == [("J1", 1), ("J1", 3), ("J2", 1), ("J2", 2)]


def test_step_baselines(mart):
    got = rows(mart["step_baselines"], "*")
    assert got == [("J1", 1, 2, 60), ("J1", 2, 3, 100), ("J1", 3, 2, 2), ("J2", 1, 3, 30606)]


def test_job_baselines(mart):
    assert rows(mart["job_baselines"], "*") == [("J1", 2, 216, 0), ("J2", 2, 45905, 0)]


def test_running_jobs(running):
    assert rows(running, "job_id") == [("J1",), ("J2",), ("J3",)]


def test_remaining_work(running, mart):
    assert rows(A.remaining_work(running, mart["step_baselines"]), "*") == [("J1", 102)]


def test_snapshot_and_board(running, mart):
    snap = A.active_snapshot(running, mart["step_baselines"], mart["job_baselines"], FX.AS_OF)
    got = rows(snap, "job_id", "elapsed_seconds", "execution_count", "remaining_seconds", "estimated_completion")
    assert got == [
        ("J1", 90, 2, 102, at("10:02:00")),
        ("J2", 3600, 2, None, None),
        ("J3", 60, None, None, None),
    ]
    stored = snap.withColumn("refresh_key", F.lit(1).cast("bigint"))
    log = snap.sparkSession.createDataFrame([(1, at("10:00:00"))], "refresh_key bigint, refresh_date timestamp_ntz")
    board = rows(A.current_board(stored, log, mart["job_catalog"]), "job_name", "elapsed_seconds")
    assert board == [("J3", 60), ("backup", 3600), ("nightly_load", 90)]


def test_eta_from_job_average(running, mart):
    got = rows(A.eta_from_job_average(running, mart["job_baselines"]), "*")
    assert got == [("J1", at("10:02:00")), ("J2", at("21:45:00")), ("J3", None)]


def test_run_step_totals(mart):
    got = rows(D.run_step_totals(mart["step_runs"], mart["job_catalog"]),
               "job_id", "job_instance", "executed_steps", "duration_seconds")
    assert got == [("J1", 1, 3, 180), ("J1", 2, 2, 130), ("J1", 3, 4, 247), ("J2", 1, 2, 91810), ("J2", 2, 1, 10)]


def test_strict_step_baselines(mart):
    totals = D.run_step_totals(mart["step_runs"], mart["job_catalog"])
    got = rows(D.strict_step_baselines(mart["step_runs"], totals), "*")
    assert got == [("J1", 1, 1, 60), ("J1", 2, 1, 120), ("J1", 3, 1, 0), ("J2", 1, 1, 10)]


def test_excluded_job_ids_ignore_case(src):
    assert rows(A.excluded_job_ids(src["jobs"], ["MONITOR", "no such job"]), "*") == [("J5",)]
    assert rows(A.excluded_job_ids(src["jobs"], ["mOnItOr"]), "*") == [("J5",)]


def test_job_timeline(src):
    got = D.job_timeline(H.decode_history(src["job_history"]), src["jobs"], "nightly_load").collect()
    assert len(got) == 16
    assert (got[0]["step_id"], got[0]["start_time"]) == (3, dt.datetime(2024, 1, 4, 0, 3, 7))


def test_service_status(src):
    got = rows(A.service_status(src["services"], "Scheduler Agent"), "servicename")
    assert got == [("Scheduler Agent (A)",), ("scheduler agent (B)",)]


def test_no_key_violations(mart):
    assert {r["violations"] for r in Q.key_violations(mart).collect()} == {0}


def test_planted_key_violations(spark, src, mart, scratch):
    planted = {name: mart[name] for name in MART_KEYS}
    runs = mart["job_runs"]
    planted["job_runs"] = runs.unionByName(runs.where("job_id = 'J2'")).unionByName(runs.limit(1).withColumn("run_status", F.lit(None).cast("int")))
    planted["job_baselines"] = mart["job_baselines"].withColumn("average_retries_attempted", F.lit(None).cast("bigint"))
    expected = {("job_runs", "duplicate_key"): 3, ("job_runs", "null_required"): 1, ("job_baselines", "null_required"): 2}

    def found(violations) -> dict:
        rows = violations.collect()
        assert len(rows) == 12
        return {(r["table_name"], r["rule"]): r["violations"] for r in rows if r["violations"]}

    assert found(Q.key_violations(planted)) == expected
    history, _ = history_and_snapshots(spark, scratch)
    history.write_set(lambda put: [put(name, frame) for name, frame in planted.items()])
    assert found(Q.key_violations(table_frames(history), history.null_rows())) == expected


def test_timeline_reads_little_of_the_stored_log(spark, scratch):
    # Made-up log rows of 4,000 jobs with unlike ids; one of them has three rows.
    rows = spark.range(200_000).selectExpr(
        "id AS instance_id", "md5(string(id % 4000)) AS job_id", "1 AS step_id", "'s' AS step_name", "0 AS sql_message_id", "0 AS sql_severity",
        "md5(string(id)) AS message", "1 AS run_status", "20240101 + int(id % 2) * 100 AS run_date", "int(id % 60) AS run_time", "1 AS run_duration",
        "0 AS retries_attempted",
    )
    rare = rows.where("instance_id < 3").withColumn("job_id", F.lit("rare")).withColumn("instance_id", F.col("instance_id") + 1_000_000)
    write_timeline_log(rows.unionByName(rare), scratch, row_group_bytes=64 << 10)
    jobs = spark.createDataFrame([("rare", "Rare job"), ("gone", "No rows")], "job_id string, name string")
    log = read_timeline_log(spark, scratch)
    assert [r["instance_id"] for r in D.job_timeline(log, jobs, "Rare job").collect()] == [1_000_001, 1_000_002, 1_000_000]
    assert D.job_timeline(log, jobs, "No rows").count() == D.job_timeline(log, jobs, "Unknown").count() == 0

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = log.where(F.col("job_id").isin(["RARE"]))._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    read = plan.collectLeaves().head().metrics().get("numOutputRows").get().value()
    assert 3 <= read <= 20_000, "of 200,003 rows, only row groups that may hold the job"


def test_incomplete_and_unmatched(src, mart):
    inc = rows(D.incomplete_runs(mart["job_runs"], mart["step_runs"], mart["complete_runs"]),
               "job_id", "job_instance", "distinct_steps", "first_step")
    assert inc == [("J1", 2, 2, 2)]
    log = H.decode_history(src["job_history"])
    unmatched = rows(D.unmatched_steps(log, mart["job_catalog"], mart["job_runs"]),
                     "job_id", "step_id", "start_time")
    assert unmatched == [("J1", 1, dt.datetime(2024, 1, 2, 1, 0, 0))]
    shared = rows(D.shared_step_starts(log, mart["job_runs"], match_widths=(60,)),
                  "job_id", "runs", "first_instance", "last_instance")
    assert shared == [("J2", 2, 1, 2)]


def test_orphans(src, mart):
    got = rows(D.orphan_history_jobs(H.normalize_history(src["job_history"]), src["jobs"], mart["job_catalog"]),
               "job_id", "log_rows", "in_jobs")
    assert got == [("J9", 2, False)]


@pytest.mark.parametrize("numbering, matching", [(1, (1,)), (86400, (86400,)), (3600, (60, 3600, 86400)), (7, (1, 200))])
def test_bucket_widths_do_not_change_results(src, mart, numbering, matching):
    other = H.history_tables(src["jobs"], src["job_steps"], src["job_history"],
                             bucket_seconds=numbering, match_widths=matching)
    for name in ("job_runs", "step_runs", "step_baselines", "job_baselines"):
        assert sorted(map(tuple, other[name].collect())) == sorted(map(tuple, mart[name].collect())), name
