"""Randomized checks of the skew-safe operators against brute-force versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlens.operators.intervals import number_by_time, point_in_interval_join

BASE = dt.datetime(2024, 1, 1)

# Made-up intervals and points: key, start offset and length in seconds.
intervals = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 20_000), st.integers(0, 9_000)),
    min_size=1, max_size=25,
)
points = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(0, 30_000)), min_size=1, max_size=40)
widths = st.sampled_from([1, 7, 60, 600, 3600, 86400])

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(intervals=intervals, points=points, width=st.sampled_from([(1,), (7,), (3600,), (60, 3600), (1, 60, 600), (60, 3600, 86400)]))
def test_interval_join_equals_brute_force(spark, intervals, points, width):
    ivs = [(k, i, BASE + dt.timedelta(seconds=s), BASE + dt.timedelta(seconds=s + n))
           for i, (k, s, n) in enumerate(intervals)]
    pts = [(k, j, BASE + dt.timedelta(seconds=s)) for j, (k, s) in enumerate(points)]
    idf = spark.createDataFrame(ivs, "key string, iid int, lo timestamp_ntz, hi timestamp_ntz")
    pdf = spark.createDataFrame(pts, "key string, pid int, t timestamp_ntz")
    got = sorted((r["pid"], r["iid"]) for r in
                 point_in_interval_join(pdf, idf, "key", "t", "lo", "hi", widths=width).collect())
    want = sorted((p[1], i[1]) for p in pts for i in ivs if p[0] == i[0] and i[2] <= p[2] <= i[3])
    assert got == want
    unmatched = sorted(r["pid"] for r in point_in_interval_join(
        pdf, idf, "key", "t", "lo", "hi", widths=width, how="left_anti").collect())
    assert unmatched == sorted({p[1] for p in pts} - {pid for pid, _ in want})


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 50_000), st.integers(0, 3)),
                     min_size=1, max_size=60),
       width=widths)
def test_numbering_equals_row_number(spark, rows, width):
    data = [(k, BASE + dt.timedelta(seconds=s), d, i) for i, (k, s, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, t timestamp_ntz, d int, rid int")
    got = {r["rid"]: r["n"] for r in number_by_time(df, "key", "t", ["d", "rid"], "n", bucket_seconds=width).collect()}
    want = {}
    for key in {k for k, *_ in data}:
        ordered = sorted((r for r in data if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        want.update({r[3]: n for n, r in enumerate(ordered, start=1)})
    assert got == want


def test_numbering_keeps_only_keys_of_the_dimension(spark):
    df = spark.createDataFrame([("A", BASE, 1), ("B", BASE, 2)], "key string, t timestamp_ntz, rid int")
    dim = spark.createDataFrame([("A", 5)], "key string, extra int")
    out = number_by_time(df, "key", "t", ["rid"], "n", dimension=dim).collect()
    assert [(r["key"], r["n"], r["extra"]) for r in out] == [("A", 1, 5)]
