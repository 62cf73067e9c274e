"""Skew-safe building blocks for per-job ordering and interval matching.

A scheduler's log is skewed by nature: one dispatch job that runs every few
minutes can own a large share of all rows. Partitioning work by job alone
would put that job in a single task. Both operators here therefore partition
by ``(key, time bucket)``, where the bucket is a slot of wall-clock
time. The number of buckets per key is bounded by the time span covered, not
by the volume of data, so a hot key is spread over many tasks.

Both operators can also drop repeated copies of their input rows. The copies
share every column, hence the bucket, so the ``distinct`` runs inside the
partitioning the operator needs anyway and adds no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.timecodec import epoch_seconds, time_bucket

# Slots of a day. Most jobs run a few times a day, so shorter slots would make as many counts as there are runs.
DEFAULT_BUCKET_SECONDS = 86400
BUCKET = "_bucket"
LEVEL = "_level"
# Slots of an hour. Runs of one job rarely overlap, so a slot holds at most a few hundred of them, and a run that
# lasts a day is listed 25 times. Each further width would add a copy of every point to the shuffle.
INTERVAL_WIDTHS = (3600,)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def bucketed(df: DataFrame, key: str, time_col: str, bucket_seconds: int, *, distinct: bool) -> DataFrame:
    """Hash-partition ``df`` by ``(key, bucket of time_col)``, optionally dropping copies."""
    # Rows with a NULL key or time can match nothing; dropping them here, not
    # only where the joins infer it, keeps every consumer's subplan identical,
    # so Spark reuses one shuffle for all of them.
    out = (
        df.withColumn(BUCKET, time_bucket(time_col, bucket_seconds))
        .where(F.col(key).isNotNull() & F.col(BUCKET).isNotNull())
        .repartition(key, BUCKET)
    )
    return out.distinct() if distinct else out


def number_by_time(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_breakers: Sequence[str | Column],
    out_col: str,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    dimension: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Number the rows of each ``key`` 1, 2, ... by ``time_col`` without gaps.

    This equals ``row_number()`` over ``partitionBy(key).orderBy(time_col,
    *tie_breakers)``, computed in three distributed steps:

    1. rows are hash-partitioned by ``(key, bucket)`` and numbered within
       their bucket;
    2. a per-``(key, bucket)`` count, one row per occupied slot, gives each
       bucket the number of rows in the earlier buckets of its key;
    3. the two are joined back on ``(key, bucket)``.

    The rows are shuffled once; steps 2 and 3 move only the small counts.
    When ``dimension`` is given (one row per key), only keys present in it
    are kept and its other columns are attached; that join, too, is made on
    the counts, not on the rows. With ``distinct`` repeated copies of a row
    are numbered once.
    """
    rows = bucketed(df, key, time_col, bucket_seconds, distinct=distinct)
    order = [F.col(time_col), *_cols(tie_breakers)]
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(*order)))

    # The counts come from the numbered rows, already partitioned by (key,
    # bucket), so they need no shuffle; and since filters that later joins
    # infer cannot pass the window, both branches keep the same shuffle
    # below it, which Spark then runs once.
    counts = local.groupBy(key, BUCKET).agg(F.max("_local").alias("_n"))
    if dimension is not None:
        counts = counts.join(dimension, key)
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")

    return (
        local.join(offsets, [key, BUCKET])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop(BUCKET, "_local", "_offset")
    )


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_col: str,
    start_col: str,
    end_col: str,
    *,
    widths: Sequence[int] = INTERVAL_WIDTHS,
    distinct_points: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Pair each point with every interval of the same key that holds it.

    The condition is ``start <= point <= end`` with both ends inclusive, so a
    point on the boundary of two touching intervals pairs with both. The join
    works like an index with one level for each of ``widths`` (seconds, rising):
    an interval is listed at the smallest width that holds its length, in the one
    or two slots it touches, and a point looks into its slot at every level. Only
    intervals longer than the largest width touch more slots. No pair is found twice,
    and any widths give the same pairs. More widths suit keys with very many long
    intervals, but a point is shuffled once for each of them.

    With ``how="left_anti"`` the result is the points no interval holds, each
    once; that takes another, pre-aggregated shuffle if there are several widths.

    ``points`` and ``intervals`` must not share column names other than
    ``key``; the result has the columns of both. With ``distinct_points``
    repeated copies of a pair count once.
    """
    slots = [F.struct(F.lit(level).alias("level"), time_bucket(point_col, width).alias("slot")) for level, width in enumerate(widths)]
    slot, together = F.explode(F.array(*slots)), [key, LEVEL, BUCKET]
    if len(widths) == 1:
        # Spark leaves a constant level out of the join, and would shuffle again what was dealt out by it.
        slot, together = slots[0], [key, BUCKET]
    p = points.where(F.col(key).isNotNull() & F.col(point_col).isNotNull()).withColumn(BUCKET, slot)
    p = p.select(*points.columns, F.col(f"{BUCKET}.level").alias(LEVEL), F.col(f"{BUCKET}.slot").alias(BUCKET)).repartition(*together)
    if how == "left_anti":
        p = p.distinct()

    length = epoch_seconds(end_col) - epoch_seconds(start_col)
    level = F.lit(len(widths) - 1)
    for smaller in reversed(range(len(widths) - 1)):
        level = F.when(length <= widths[smaller], smaller).otherwise(level)
    width = F.element_at(F.array(*map(F.lit, widths)), F.col("_ilevel") + 1)
    first, last = time_bucket(start_col, width), time_bucket(end_col, width)
    i = (
        intervals.withColumn("_ilevel", level)
        .withColumn("_ibucket", F.explode(F.sequence(first, F.greatest(first, last))))
        .withColumnRenamed(key, "_ikey")
    )
    cond = (
        (F.col(key) == F.col("_ikey"))
        & (F.col(LEVEL) == F.col("_ilevel"))
        & (F.col(BUCKET) == F.col("_ibucket"))
        & F.col(point_col).between(F.col(start_col), F.col(end_col))
    )
    if how == "left_anti":
        missed = p.join(i, cond, "left_anti")
        if len(widths) > 1:
            missed = missed.groupBy(*points.columns).agg(F.count("*").alias("_missed")).where(F.col("_missed") == len(widths))
        return missed.select(*points.columns)
    if how != "inner":
        raise ValueError(f"unsupported join type {how!r}")
    pairs = p.join(i, cond).drop("_ikey", "_ilevel", "_ibucket")
    # Copies of a point lie in one partition, and fewer rows are left than before the join.
    return (pairs.distinct() if distinct_points else pairs).drop(LEVEL, BUCKET)
