"""Concurrent runs against plain SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, duckdb_over
from runlens import reports as R
from runlens.operators.load import CONCURRENT_RUNS_PEAK_SQL, concurrent_runs_peak

TYPED = "instance_id long, step_id int, start_time timestamp_ntz, end_time timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_peaks_match_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same_rows(R.concurrent_runs_peak(spark, source), duckdb_over(source), CONCURRENT_RUNS_PEAK_SQL)


def test_both_ends_of_a_run_count(spark):
    def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
        return dt.datetime(2026, 1, 1, hour, minute, second)

    # Made-up runs: one that ends as the next begins, one of no length, an idle hour, one that ends an hour's last second.
    log = [
        (1, 0, at(1, 10), at(1, 20)), (2, 0, at(1, 20), at(2, 0)), (3, 0, at(1, 20), at(1, 20)),
        (4, 1, at(1, 20), at(1, 20)), (5, 0, at(4, 30), at(4, 59, 59)),
    ]
    rows = concurrent_runs_peak(spark.createDataFrame(log, TYPED)).orderBy("bucket_start").collect()
    assert [(r.bucket_start, r.peak_runs) for r in rows] == [(at(1), 3), (at(2), 1), (at(3), 0), (at(4), 1)]
    assert concurrent_runs_peak(spark.createDataFrame([], TYPED)).count() == 0
