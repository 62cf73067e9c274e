"""Missed starts, planned work, completeness at the time and completion ranges, by hand and against reference SQL."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from compare import assert_same_rows, duckdb_over
from runlens import reports as R
from runlens.operators import activity_sql as AS
from runlens.operators import schedule_sql as SS
from runlens.operators.completion import complete_runs_at_time, completion_ranges
from runlens.operators.schedule import missed_runs, planned_load
from runlens.schemas import COMPLETE_RUNS, EXCLUDED_JOBS, JOB_BASELINES, JOB_CATALOG, JOB_RUNS, JOB_SCHEDULES, POLLS, SNAPSHOTS, STEP_RUNS, TYPED_HISTORY

CASES = {
    "missed_runs": SS.MISSED_RUNS,
    "complete_runs_at_time": SS.COMPLETE_RUNS_AT_TIME,
    "planned_load": AS.at(SS.PLANNED_LOAD, as_of=R.EXTRACT_AS_OF),
    "completion_ranges": SS.COMPLETION_RANGES,
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_reference(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    tables = duckdb_over(source)
    tables.execute(f"CREATE VIEW job_schedules AS SELECT * FROM read_parquet('{source}/job_schedules.parquet')")
    assert assert_same_rows(getattr(R, name)(spark, source), tables, CASES[name]) > 0


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def log(spark, rows):
    """Made-up log rows: job, step and start; all last 10 seconds and succeed."""
    typed = [(i, j, s, "", at(t), at(t) + dt.timedelta(seconds=10), 10, 1, 0) for i, (j, s, t) in enumerate(rows)]
    return spark.createDataFrame(typed, TYPED_HISTORY)


def test_exactly_the_removed_runs_are_missed(spark):
    # J1 is due at 01:00, 01:30 and 02:00 on Mondays and Tuesdays; 1 January 2024 is a Monday.
    schedules = spark.createDataFrame([
        (1, "j1", 1, 2 + 4, 30, 20240101, 99991231, 10000, 20000),
        (2, "J1", 1, 4, 0, 20240101, 99991231, 13000, 13000),  # shares a start
        (3, "J1", 0, 127, 1, 20240101, 99991231, 0, 235959),   # switched off
    ], JOB_SCHEDULES)
    starts = ["01 01:00:03", "01 02:00:00", "08 01:29:59", "08 02:00:01"]  # 01:30 on the 1st and all of the 2nd are missing
    found = missed_runs(schedules, log(spark, [("J1", 0, t) for t in starts] + [("J1", 1, "02 01:00:00"), ("J2", 0, "01 00:00:00")]))
    assert sorted(map(tuple, found.collect())) == [
        ("J1", at("01 01:30:00"), 1, at("01 02:00:00")),
        ("J1", at("02 01:00:00"), 3, at("08 01:29:59")),
        ("J1", at("08 01:30:00"), 1, at("08 02:00:01")),
    ]


def test_planned_and_running_work_is_dealt_to_hours(spark):
    schedules = spark.createDataFrame([(1, "J1", 1, 127, 0, 20240101, 99991231, 105000, 105000)], JOB_SCHEDULES)
    jobs = spark.createDataFrame([("j1", 1)], "job_id string, enabled int")
    catalog = spark.createDataFrame([("J1", "load", 1)], JOB_CATALOG)
    baselines = spark.createDataFrame([("J1", 5, 1500, 0)], JOB_BASELINES)
    snapshot = spark.createDataFrame([(1, "J2", 0, None, 3700, None), (1, "J3", 0, None, None, None)], SNAPSHOTS)
    hidden = spark.createDataFrame([], EXCLUDED_JOBS)
    rows = planned_load(schedules, jobs, catalog, baselines, snapshot, hidden, "2024-01-02 10:00:00").orderBy("hour_start").collect()
    assert len(rows) == 24 and rows[0]["hour_start"] == at("02 10:00:00")
    assert [tuple(row)[1:] for row in rows[:3]] == [(1, 3600 + 600), (0, 100 + 900), (0, 0)]


def test_a_new_step_keeps_older_complete_runs(spark):
    # J1 has one step on the 1st and gains a second one, which first runs on the 3rd.
    runs = [("J1", n, at(f"0{n} 00:00:00"), at(f"0{n} 00:01:00"), 60, 1, 0, 2) for n in (1, 2, 3, 4)]
    steps = [("J1", 1, 1), ("J1", 2, 1), ("J1", 3, 1), ("J1", 3, 2), ("J1", 4, 1)]
    matched = [(j, n, s, at(f"0{n} 00:00:10"), at(f"0{n} 00:00:20"), 10, 1, 0) for j, n, s in steps]
    attempts = log(spark, [(j, s, f"0{n} 00:00:10") for j, n, s in steps] + [("J1", 2, "04 00:00:30")])  # the last attempt fails
    found = complete_runs_at_time(attempts, spark.createDataFrame(runs, JOB_RUNS), spark.createDataFrame(matched, STEP_RUNS))
    assert sorted((row["job_instance"], row["steps_then"]) for row in found.collect()) == [(1, 1), (2, 1), (3, 2)]


def test_steps_of_one_job_are_spread_over_tasks(spark):
    polls, excluded, steps, complete = (spark.createDataFrame([], schema) for schema in (POLLS, EXCLUDED_JOBS, STEP_RUNS, COMPLETE_RUNS))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = completion_ranges(polls, excluded, steps, complete)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The only rows dealt out by job alone are the wanted steps and the blocks of runs.
    assert re.search(r"SortMergeJoin \[job_id#\d+, block#\d+L\]", plan)
    assert not re.search(r"Exchange hashpartitioning\(job_id#\d+, job_instance", plan)
