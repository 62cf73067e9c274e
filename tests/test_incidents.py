"""Failure series against the plain SQL statement, and by hand."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from runlens.operators.incidents import FAILURE_EPISODES_SQL, failure_episodes
from runlens.reports import failure_episodes as report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failure_episodes_match_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    con = duckdb.connect()
    for name in ("jobs", "job_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'")
    expected = sorted(con.execute(FAILURE_EPISODES_SQL).fetchall())
    assert sorted(map(tuple, report(spark, source).collect())) == expected
    assert expected


def test_a_series_ends_at_the_next_success(spark):
    # Made-up runs: two failures over midnight around a cancelled run, a success, an open failure.
    day = dt.datetime(2026, 1, 1, 23)
    log = [("J", 0, status, day + dt.timedelta(hours=hour), i) for i, (status, hour) in enumerate([(0, 0), (3, 1), (0, 2), (1, 5), (0, 9)])]
    runs = spark.createDataFrame(log, "job_id string, step_id int, run_status int, end_time timestamp_ntz, instance_id long")
    rows = failure_episodes(runs, spark.createDataFrame([("j", "n")], "job_id string, name string")).orderBy("first_instance_id").collect()
    assert [(r.first_instance_id, r.failed_runs, r.outage_seconds) for r in rows] == [(0, 2, 5 * 3600), (4, 1, None)]
