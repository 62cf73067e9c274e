"""Dates lasting changes in how long a job's runs take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.timecodec import idiv

LEVEL = 0.01
# Scores are summed up within blocks of this many run numbers, then over blocks.
BLOCK = 4096


def _best_splits(runs: DataFrame) -> DataFrame:
    """For each series, the earliest split with the largest score, and the chance of such a score.

    A split's score compares each run before it with each run after it: longer ones count 1,
    shorter ones -1. Pairs on the same side cancel out, so it is the sum, over the runs
    before the split, of how many runs of the series are longer less how many are shorter.
    That follows from counts per duration, and no run is compared with another.
    """
    series = ["job_id", "series"]
    counts = runs.groupBy(*series, "duration_seconds").agg(F.count("*").alias("same"))
    shorter = Window.partitionBy(*series).orderBy("duration_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"up_to": F.sum("same").over(shorter), "n": F.sum("same").over(Window.partitionBy(*series))})
    balance = counts.select(*series, "duration_seconds", "n", (F.col("n") - 2 * F.col("up_to") + F.col("same")).alias("balance"))

    scored = runs.join(balance, [*series, "duration_seconds"]).withColumn("block", idiv("job_instance", BLOCK))
    blocks = scored.groupBy(*series, "block").agg(F.sum("balance").alias("total"))
    before = Window.partitionBy(*series).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*series, "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*series, "block").orderBy("job_instance")
    scored = scored.withColumn("within", F.sum("balance").over(within)).join(blocks, [*series, "block"])
    score = F.struct(F.abs(F.col("before") + F.col("within")).cast("double").alias("score"), (-F.col("job_instance")).alias("at"))
    best = scored.groupBy(*series).agg(F.max(score).alias("best"), F.first("n").cast("double").alias("n"))
    chance = 2 * F.exp(-6 * F.pow("best.score", F.lit(2)) / (F.pow("n", F.lit(3)) + F.pow("n", F.lit(2))))
    return best.select(*series, (-F.col("best.at")).alias("split"), chance.alias("chance"))


def run_duration_breaks(runs: DataFrame, level: float = LEVEL) -> DataFrame:
    """Where the durations of a job's runs change for good.

    ``runs`` has ``job_id``, ``job_instance``, ``start_time`` and ``duration_seconds``. A
    series of runs is split where its two sides differ most, if such a difference has a
    chance of at most ``level``, and each side is then a series of its own. All series are
    split at once, round by round; those without a break are done. Returns, for each break,
    the first run after it, its chance, and the truncated mean durations between it and
    the breaks beside it.
    """
    open_runs = runs.select("job_id", "job_instance", "start_time", "duration_seconds", F.lit(0).cast("bigint").alias("series"))
    open_runs, breaks, pieces = open_runs.checkpoint(), [], []
    while not open_runs.isEmpty():
        splits = _best_splits(open_runs).where(F.col("chance") <= level).checkpoint()
        keys = ["job_id", "series"]
        done = open_runs.join(splits, keys, "left_anti").groupBy(*keys).agg(
            F.min("job_instance").alias("first"), F.max("job_instance").alias("last"), F.min("start_time").alias("start_time"),
            idiv(F.sum("duration_seconds"), F.count("*")).alias("seconds"),
        )
        pieces.append(done.drop("series").checkpoint())
        breaks.append(splits.select("job_id", "split", "chance"))
        # A series is named by the run before it.
        later = F.col("job_instance") > F.col("split")
        open_runs = open_runs.join(splits, keys).withColumn("series", F.when(later, F.col("split")).otherwise(F.col("series")))
        open_runs = open_runs.drop("split", "chance").checkpoint()
    if not pieces:
        return runs.select(
            "job_id", "job_instance", "start_time", F.lit(0.0).alias("chance"), F.lit(0).cast("bigint").alias("seconds_before"),
            F.lit(0).cast("bigint").alias("seconds_after"),
        )
    all_pieces, all_breaks = pieces[0], breaks[0]
    for more_pieces, more_breaks in zip(pieces[1:], breaks[1:]):
        all_pieces, all_breaks = all_pieces.unionByName(more_pieces), all_breaks.unionByName(more_breaks)
    order = Window.partitionBy("job_id").orderBy("first")
    beside = all_pieces.withColumns({"split": F.lag("last").over(order), "seconds_before": F.lag("seconds").over(order)})
    return beside.join(all_breaks, ["job_id", "split"]).select(
        "job_id", F.col("first").alias("job_instance"), "start_time", "chance", "seconds_before", F.col("seconds").alias("seconds_after")
    )
