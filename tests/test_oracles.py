"""Each report against its DuckDB reference query on the smallest sample extract."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over
from runlens import reports as R
from runlens.operators import activity_sql as AS
from runlens.operators import diagnostics_sql as DS
from runlens.operators import history_sql as HS

LIVE = {"as_of": R.EXTRACT_AS_OF}

LAZY_CASES = {
    "normalize_history": HS.NORMALIZE_HISTORY,
    "job_catalog": HS.JOB_CATALOG,
    "job_runs": HS.JOB_RUNS,
    "step_runs": HS.STEP_RUNS,
    "complete_runs": HS.COMPLETE_RUNS,
    "step_baselines": HS.STEP_BASELINES,
    "job_baselines": HS.JOB_BASELINES,
    "run_step_totals": DS.RUN_STEP_TOTALS,
    "strict_step_baselines": DS.STRICT_STEP_BASELINES,
    "incomplete_runs": DS.INCOMPLETE_RUNS,
    "unmatched_steps": DS.UNMATCHED_STEPS,
    "shared_step_starts": DS.SHARED_STEP_STARTS,
    "orphan_history_jobs": DS.ORPHAN_HISTORY_JOBS,
    "job_outcome_summary": DS.JOB_OUTCOME_SUMMARY,
    "job_timeline": AS.at(DS.JOB_TIMELINE, name=R.TIMELINE_JOB_NAME),
    "key_violations": DS.KEY_VIOLATIONS,
    "source_key_violations": DS.SOURCE_KEY_VIOLATIONS,
    "job_history_coverage": DS.JOB_HISTORY_COVERAGE,
    "running_jobs": AS.at(AS.RUNNING_JOBS, **LIVE),
    "remaining_work": AS.at(AS.REMAINING_WORK, **LIVE),
    "running_job_steps": AS.at(AS.RUNNING_JOB_STEPS, **LIVE),
    "active_snapshot": AS.at(AS.ACTIVE_SNAPSHOT, **LIVE),
    "eta_from_job_average": AS.at(AS.ETA_FROM_JOB_AVERAGE, **LIVE),
    "eta_comparison": AS.at(AS.ETA_COMPARISON, **LIVE),
    "overdue_jobs": AS.at(AS.OVERDUE_JOBS, **LIVE),
    "stale_activity": AS.STALE_ACTIVITY,
    "service_status": AS.at(AS.SERVICE_STATUS, prefix=R.SERVICE_PREFIX),
    "poll_arrival_audit": DS.POLL_ARRIVAL_AUDIT,
    "step_failure_hotspots": DS.STEP_FAILURE_HOTSPOTS,
    "run_duration_trend": DS.RUN_DURATION_TREND,
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_over(small_dir)


@pytest.mark.parametrize("name", sorted(LAZY_CASES))
def test_report_matches_reference(spark, small_dir, con, name):
    df = getattr(R, name)(spark, small_dir)
    assert_same_rows(df, con, LAZY_CASES[name])


def test_odd_extract_history_matches_reference(spark, data_root):
    folder = f"{data_root}/odd"
    odd = duckdb_over(folder)
    for name in ("job_runs", "step_baselines", "job_baselines"):
        assert_same_rows(getattr(R, name)(spark, folder), odd, getattr(HS, name.upper()))


def test_store_backed_reports_match_reference(spark, small_dir, con):
    t1, t2, t3 = R.SAMPLE_REFRESH_TIMES
    assert_same_rows(R.rebuild_run_history(spark, small_dir), con, DS.REBUILD_RUN_HISTORY)
    assert_same_rows(R.current_board(spark, small_dir), con, AS.at(AS.CURRENT_BOARD, **LIVE))
    assert_same_rows(R.record_refresh(spark, small_dir), con, AS.at(DS.RECORD_REFRESH, t1=t1, t2=t2, t3=t3))
    assert_same_rows(R.board_counts_per_refresh(spark, small_dir), con, DS.BOARD_COUNTS_PER_REFRESH)
    assert_same_rows(R.estimate_backtest(spark, small_dir), con, DS.ESTIMATE_BACKTEST)
    assert_same_rows(R.load_job_history(spark, small_dir), con, DS.LOAD_JOB_HISTORY)
    assert_same_rows(R.capture_activity_poll(spark, small_dir), con,
                     AS.at(AS.CAPTURE_ACTIVITY_POLL, refresh_key=R.SAMPLE_POLL_KEY, **LIVE))


def test_live_reports_read_a_published_mart(spark, small_dir, con, scratch):
    R.rebuild_run_history(spark, small_dir, scratch)
    for name in ("remaining_work", "active_snapshot", "overdue_jobs", "eta_comparison"):
        found = getattr(R, name)(spark, small_dir, mart_root=scratch)
        assert_same_rows(found, con, AS.at(getattr(AS, name.upper()), **LIVE))
        assert not any("job_history" in file for file in found.inputFiles())


def test_a_poll_landed_twice_counts_once(spark, small_dir, con, scratch):
    R.capture_activity_poll(spark, small_dir, landing_dir=scratch)
    assert_same_rows(R.capture_activity_poll(spark, small_dir, landing_dir=scratch), con,
                     AS.at(AS.CAPTURE_ACTIVITY_POLL, refresh_key=R.SAMPLE_POLL_KEY, **LIVE))


def test_quantiles_are_values_near_the_exact_rank(spark, small_dir):
    """Each quantile is a value of its group within max(1, n/100) ranks of ceil(q*n)."""
    import math

    from runlens.operators import history as H
    from runlens.sources.tables import read_sources

    src = read_sources(spark, small_dir, ["jobs", "job_steps", "job_history"])
    t = H.history_tables(src["jobs"], src["job_steps"], src["job_history"])
    got = {(r[0], r[1]): r for r in R.step_duration_quantiles(spark, small_dir).collect()}
    durations: dict = {}
    for r in t["step_runs"].join(t["complete_runs"], ["job_id", "job_instance"], "left_semi").collect():
        durations.setdefault((r["job_id"], r["step_id"]), []).append(r["duration_seconds"])
    assert set(got) == set(durations)
    for key, values in durations.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["execution_count"] == n
        for q, value in ((0.5, row["p50_seconds"]), (0.9, row["p90_seconds"])):
            exact = max(1, math.ceil(q * n))
            slack = max(1, n // 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack, (key, q, value)
        assert row["p50_seconds"] <= row["p90_seconds"]
