"""Breaks in run durations against a direct comparison of all pairs, and a planted slowdown."""

from __future__ import annotations

import datetime as dt
import math
import random

from runlens.operators.breaks import run_duration_breaks

SCHEMA = "job_id string, job_instance bigint, start_time timestamp_ntz, duration_seconds bigint"
BASE = dt.datetime(2024, 1, 1)


def expected(series: list[tuple[int, int]], level: float = 0.01) -> list[tuple]:
    """Breaks of (job_instance, duration) pairs by the definition."""
    found, pieces, open_series = {}, [], [series]
    while open_series:
        own, scores = open_series.pop(), [0]
        for split in range(1, len(own)):
            scores.append(abs(sum((b > a) - (b < a) for _, a in own[:split] for _, b in own[split:])))
        best, n = max(scores), len(own)
        chance = 2 * math.exp(-6 * best**2 / (n**3 + n**2))
        if chance <= level:
            at = scores.index(best)
            found[own[at][0]] = chance
            open_series += [own[:at], own[at:]]
        else:
            pieces.append(own)
    pieces.sort()
    means = [sum(d for _, d in own) // len(own) for own in pieces]
    return [(own[0][0], round(found[own[0][0]], 12), means[i], means[i + 1]) for i, own in enumerate(pieces[1:])]


def test_breaks_equal_the_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    jobs = {"steady": [60] * 40, "one": [5], "slower": [draw.randint(50, 70) for _ in range(60)] + [draw.randint(80, 99) for _ in range(50)]}
    # Made-up durations with several levels, ties and gaps between run numbers.
    jobs |= {f"j{i}": [draw.choice(level) for level in ([1, 2, 3], [2, 3, 4], [9], [1, 2, 3]) for _ in range(draw.randint(5, 40))] for i in range(8)}
    series = {job: [(4090 + 3 * i, d) for i, d in enumerate(durations)] for job, durations in jobs.items()}
    rows = [(job, i, BASE + dt.timedelta(minutes=i), d) for job, own in series.items() for i, d in own]
    found: dict = {job: [] for job in jobs}
    for row in run_duration_breaks(spark.createDataFrame(rows, SCHEMA)).orderBy("job_instance").collect():
        assert row["start_time"] == BASE + dt.timedelta(minutes=row["job_instance"])
        found[row["job_id"]].append((row["job_instance"], round(row["chance"], 12), row["seconds_before"], row["seconds_after"]))
    assert found == {job: expected(own) for job, own in series.items()}
    assert [row[0] for row in found["slower"]] == [4090 + 3 * 60] and not found["steady"]


def test_no_runs_have_no_breaks(spark):
    assert run_duration_breaks(spark.createDataFrame([], SCHEMA)).count() == 0
