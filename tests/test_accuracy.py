"""The replay of completion estimates against plain SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duckdb_over
from runlens import reports as R
from runlens.operators.accuracy import ESTIMATOR_ACCURACY_SQL, estimator_accuracy


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_accuracy_matches_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert assert_same_rows(R.estimator_accuracy(spark, source), duckdb_over(source), ESTIMATOR_ACCURACY_SQL) > 0


def test_a_run_is_judged_by_earlier_runs_only(spark):
    # Made-up runs an hour apart, of one job with two steps; run 1500 lies in a later block of runs.
    runs, steps = [], []
    for hour, (number, first, second) in enumerate([(1, 10, 20), (2, 11, 30), (1500, 40, 50)]):
        start = dt.datetime(2026, 1, 1, hour)
        end = start + dt.timedelta(seconds=first + second)
        runs.append(("J", number, start, end, first + second))
        steps += [("J", number, 1, start, first), ("J", number, 2, start + dt.timedelta(seconds=first), second)]
    run_frame = spark.createDataFrame(runs, "job_id string, job_instance long, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds long")
    step_frame = spark.createDataFrame(steps, "job_id string, job_instance long, step_id int, start_time timestamp_ntz, duration_seconds long")
    rows = estimator_accuracy(run_frame, step_frame, run_frame.select("job_id", "job_instance")).collect()
    # Run 2: means 10 and 20 against 11 and 30; run 1500: 10 (of 10.5) and 25 against 40 and 50. Average: 30 of 41, 35 of 90.
    assert [tuple(row) for row in rows] == [("J", 2, 4, (11 + 10 + 55 + 25) / 4, (11 * 2 + 55 * 2) / 4)]


def test_steps_and_runs_are_shuffled_once(spark):
    runs = spark.createDataFrame([], "job_id string, job_instance long, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds long")
    steps = spark.createDataFrame([], "job_id string, job_instance long, step_id int, start_time timestamp_ntz, duration_seconds long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = estimator_accuracy(runs, steps, runs.select("job_id", "job_instance"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Scan ExistingRDD") == 3 and "ReusedExchange" in plan
