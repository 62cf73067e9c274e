"""Physical plans: no Python in the hot path, no all-pairs join, filters at the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlens import reports as R
from runlens.operators import diagnostics as D
from runlens.operators import history as H
from runlens.schemas import COMPLETE_RUNS, JOB_RUNS, POLLS, STEP_RUNS
from runlens.sources.tables import read_sources
from runlens.streaming.refresh_stream import polls_to_refresh


@pytest.fixture(scope="module")
def lazy(spark, small_dir):
    src = read_sources(spark, small_dir, ["jobs", "job_steps", "job_history"])
    return H.history_tables(src["jobs"], src["job_steps"], src["job_history"])


def _executed(df) -> str:
    df.collect()  # the adaptive plan is final only after execution
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_runs_without_python_or_cartesian_joins(lazy):
    frames = {
        "job_runs": lazy.job_runs,
        "step_runs": lazy.step_runs,
        "step_baselines": lazy.step_baselines,
        "unmatched_steps": D.unmatched_steps(lazy.log, lazy.job_catalog, lazy.job_runs),
        "shared_step_starts": D.shared_step_starts(lazy.log, lazy.job_runs),
    }
    for name, df in frames.items():
        plan = _executed(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_status_and_step_filters_reach_the_parquet_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        # A fresh frame: a scan's description is rendered once and then kept.
        src = read_sources(spark, small_dir, ["jobs", "job_steps", "job_history"])
        runs = H.history_tables(src["jobs"], src["job_steps"], src["job_history"]).job_runs
        plan = runs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "job_history.parquet" in line]
    assert scans
    assert all("EqualTo(step_id,0)" in line and "EqualTo(run_status,1)" in line for line in scans)


def test_log_scan_reads_only_needed_columns(lazy):
    plan = lazy.job_runs._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "job_history.parquet" in line]
    assert scans and all("message" not in line and "sql_severity" not in line for line in scans)


def test_the_run_numbering_shuffle_runs_once(lazy):
    plan = _executed(lazy.job_runs)
    assert plan.count("job_history.parquet") == 1 or "ReusedExchange" in plan


def test_steps_are_shuffled_once_for_the_match(spark, lazy):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        runs = lazy.job_runs.checkpoint()
        plan = H.step_runs(lazy.log, runs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 2, "one for the steps and one for the runs"


def test_steps_are_shuffled_once_for_each_use(spark, capsys):
    steps = spark.createDataFrame([], "job_id string, start_time timestamp_ntz, step_id int")
    runs = spark.createDataFrame([], "job_id string, job_instance bigint, start_time timestamp_ntz, end_time timestamp_ntz")
    H.match_steps(steps, runs.hint("merge")).explain()
    plan = capsys.readouterr().out
    # Only runs are listed in several slots; they and the steps have one shuffle each.
    assert (plan.count("Generate explode("), plan.count("Exchange ")) == (1, 2)
    H.distinct_steps(steps.withColumn("job_instance", F.lit(1) + F.col("step_id"))).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    D.incomplete_runs(
        *(spark.createDataFrame([], schema).hint("merge") for schema in (JOB_RUNS, STEP_RUNS, COMPLETE_RUNS))
    ).explain()
    # One for each table: what the joins and the counts of steps need is the same.
    assert capsys.readouterr().out.count("Exchange ") == 3


def test_complete_runs_and_baselines_share_one_shuffle_of_steps_and_runs(spark, capsys):
    steps, runs = (spark.createDataFrame([], schema).hint("merge") for schema in (STEP_RUNS, JOB_RUNS))
    H.CompleteSteps.find(steps, runs).explain()
    assert capsys.readouterr().out.count("Exchange ") == 2


def test_job_ids_are_shuffled_in_their_short_form(spark, lazy, capsys):
    for frame in (H.job_runs(lazy.log, lazy.job_catalog), H.step_runs(lazy.log, spark.createDataFrame([], JOB_RUNS).hint("merge"))):
        frame.explain()
        below_shuffle = capsys.readouterr().out.split("REPARTITION_BY_COL", 1)[1]
        assert "unhex(" in below_shuffle


def test_ends_are_computed_after_the_shuffles(spark, lazy, capsys):
    runs = spark.createDataFrame([], JOB_RUNS)
    for frame in (H.job_runs(lazy.log, lazy.job_catalog), H.step_runs(lazy.log, runs.hint("merge"))):
        frame.explain()
        plan = capsys.readouterr().out
        assert " AS end_time#" not in plan.split("Exchange ", 1)[1]


def test_lifetimes_of_steps_need_no_log_without_copies(spark, small_dir, capsys):
    R.complete_runs_at_time(spark, small_dir).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "job_history.parquet" in line]
    assert scans and all("step_name" not in line and "instance_id" not in line for line in scans)


def test_a_batch_does_not_shuffle_the_journal_of_other_polls(spark):
    # Made-up polls: batch 2 repeats poll 1, adds a job to poll 2 and brings poll 3.
    rows = [(1, "J1", 1), (2, "J1", 1), (9, "J1", 1), (1, "J1", 2), (2, "J2", 2), (3, "J1", 2)]
    schema = "refresh_key bigint, job_id string, batch_id bigint"
    journal = spark.createDataFrame(rows, schema).withColumns({
        field.name: F.lit(None).cast(field.dataType) for field in POLLS if field.name not in ("refresh_key", "job_id")
    })
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        polls = polls_to_refresh(journal, 2)
        plan = polls._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["refresh_key"], r["job_id"]) for r in polls.collect()) == [(2, "J1"), (2, "J2"), (3, "J1")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin [refresh_key") == 2
