"""The packed-field codec and the time rules, including under a shifting time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.functions import timecodec as T

D = dt.datetime


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "packed, seconds",
    [(0, 0), (7, 7), (59, 59), (100, 60), (130, 90), (10000, 3600), (253000, 91800), (1000000, 360000)],
)
def test_packed_duration(spark, packed, seconds):
    assert _one(spark, T.packed_duration_seconds("d"), "d int", (packed,)) == seconds


@pytest.mark.parametrize(
    "date, time, expected",
    [
        (20240101, 0, D(2024, 1, 1, 0, 0, 0)),
        (20240104, 1, D(2024, 1, 4, 0, 0, 1)),
        (20240104, 207, D(2024, 1, 4, 0, 2, 7)),
        (20240103, 235900, D(2024, 1, 3, 23, 59, 0)),
        (20240229, 120000, D(2024, 2, 29, 12, 0, 0)),
    ],
)
def test_packed_start(spark, date, time, expected):
    assert _one(spark, T.packed_start("d", "t"), "d int, t int", (date, time)) == expected


def test_impossible_date_is_null_when_lenient(spark):
    assert _one(spark, T.packed_start("d", "t", strict=False), "d int, t int", (20230229, 0)) is None


def test_add_seconds_crosses_midnight(spark):
    got = _one(spark, T.add_seconds("t", F.lit(412)), "t timestamp_ntz", (D(2024, 1, 3, 23, 59, 0),))
    assert got == D(2024, 1, 4, 0, 5, 52)


@pytest.mark.parametrize(
    "start, end, boundaries",
    [
        (D(2024, 1, 1, 0, 0, 0, 900000), D(2024, 1, 1, 0, 0, 1, 100000), 1),
        (D(2024, 1, 1, 0, 0, 0, 100000), D(2024, 1, 1, 0, 0, 0, 900000), 0),
        (D(2024, 1, 5, 9, 58, 30), D(2024, 1, 5, 10, 0, 0), 90),
        (D(2023, 12, 31, 23, 59, 59), D(2024, 1, 1, 0, 0, 0), 1),
    ],
)
def test_second_boundaries(spark, start, end, boundaries):
    expr = T.second_boundaries("a", "b")
    assert _one(spark, expr, "a timestamp_ntz, b timestamp_ntz", (start, end)) == boundaries


@pytest.mark.parametrize(
    "value, rounded",
    [
        (D(2026, 6, 29, 23, 59, 30), D(2026, 6, 30, 0, 0)),
        (D(2026, 6, 29, 23, 59, 29, 999999), D(2026, 6, 29, 23, 59)),
        (D(2026, 6, 29, 16, 59, 10), D(2026, 6, 29, 16, 59)),
        (D(2026, 6, 29, 23, 59, 45), D(2026, 6, 30, 0, 0)),
        (D(2026, 6, 30, 10, 0, 0), D(2026, 6, 30, 10, 0)),
    ],
)
def test_round_to_minute(spark, value, rounded):
    assert _one(spark, T.round_to_minute("t"), "t timestamp_ntz", (value,)) == rounded


def test_rules_ignore_the_session_time_zone(spark):
    """Inside a daylight-saving gap of the session zone the results stay the same."""
    rows = [(D(2026, 3, 8, 1, 59, 59, 500000), D(2026, 3, 8, 3, 0, 0, 200000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    exprs = [T.second_boundaries("a", "b").alias("n"), T.round_to_minute("a").alias("r"),
             T.epoch_seconds("b").alias("e")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(tuple(df.select(*exprs).first()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(set(results)) == 1
    assert results[0][0] == 3601
    assert results[0][1] == D(2026, 3, 8, 2, 0)


def test_week_start_ignores_the_session_time_zone(spark):
    """Made-up runs either side of a Monday midnight keep their wall-clock week."""
    from runlens.operators.diagnostics import run_duration_trend

    runs = spark.createDataFrame(
        [("J", 1, D(2026, 3, 8, 23, 30), 60), ("J", 2, D(2026, 3, 9, 0, 10), 120)],
        "job_id string, job_instance bigint, start_time timestamp_ntz, duration_seconds bigint",
    )
    complete = runs.select("job_id", "job_instance")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for zone in ("UTC", "America/New_York", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.add(tuple(sorted((str(r["week_start"]), r["complete_runs"])
                                  for r in run_duration_trend(runs, complete).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen == {(("2026-03-02", 1), ("2026-03-09", 1))}
