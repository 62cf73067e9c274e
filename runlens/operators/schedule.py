"""What the job schedules say should run: missed starts, and the work of the coming day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.ids import canon_id
from runlens.functions.timecodec import epoch_seconds, from_epoch_seconds, idiv, packed_duration_seconds, packed_start
from runlens.operators.activity import as_timestamp

HOUR, DAY = 3600, 86400


def due_times(schedules: DataFrame, spans: DataFrame) -> DataFrame:
    """When jobs are due to start, from the first to the last second of their span, both included.

    ``spans`` has one row per job: ``job_id``, ``first`` and ``last`` in seconds since
    1970. A schedule that is switched on makes its job due on the weekdays that add up to
    ``freq_interval`` (Sunday 1, Monday 2, Tuesday 4 ... Saturday 64), at its start time
    and then every ``freq_subday_interval`` minutes up to its end time; interval 0 means
    once a day. Returns ``job_id`` and ``due``, partitioned by job; times that several
    schedules share come once.
    """
    begin, end = (epoch_seconds(packed_start(name, F.lit(0))) for name in ("active_start_date", "active_end_date"))
    plans = schedules.where("enabled = 1").select(
        canon_id("job_id").alias("job_id"), "freq_interval", "freq_subday_interval",
        idiv(begin, DAY).alias("from_day"), idiv(end, DAY).alias("to_day"),
        packed_duration_seconds("active_start_time").alias("begin"), packed_duration_seconds("active_end_time").alias("end"),
    ).join(spans, "job_id")
    plans = plans.withColumns({
        "from_day": F.greatest("from_day", idiv("first", DAY)), "to_day": F.least("to_day", idiv("last", DAY))
    }).where("from_day <= to_day")
    days = plans.withColumn("day", F.explode(F.sequence("from_day", "to_day")))
    # 1970-01-01 was a Thursday, the fifth day of a week that begins on Sunday.
    weekday = F.pmod(F.col("day") + 4, F.lit(7)).cast("int")
    days = days.where(F.call_function("shiftright", F.col("freq_interval"), weekday) % 2 == 1)
    # Each row becomes up to 1,440, so the days of all jobs are spread over the tasks first.
    days = days.repartition(int(schedules.sparkSession.conf.get("spark.sql.shuffle.partitions")), "job_id", "day")
    step = F.when(F.col("freq_subday_interval") > 0, F.col("freq_subday_interval") * 60).otherwise(DAY).cast("bigint")
    times = days.withColumn("second", F.explode(F.sequence("begin", F.greatest("begin", "end"), step)))
    times = times.withColumn("due", F.col("day") * DAY + F.col("second")).where("due between first and last")
    return times.select("job_id", "due").repartition("job_id").distinct()


def missed_runs(schedules: DataFrame, log: DataFrame) -> DataFrame:
    """Each unbroken series of due times at which a job did not run, and when it ran again.

    ``log`` is the normalized log; every outcome row is a run, whatever its status. A due
    time is missed if no run starts from it up to the job's next due time. Only due times
    from a job's first to its last logged run are judged, so every series ends.

    One sort per job puts due times and starts in order: a due time is missed if the next
    event is due too. A job's rows are at most one start and one due time for each second.
    """
    starts = log.where("step_id = 0").select("job_id", epoch_seconds("start_time").alias("at")).distinct()
    spans = starts.groupBy("job_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    due = due_times(schedules, spans)
    events = due.select("job_id", F.col("due").alias("at"), F.lit(0).alias("run")).unionByName(
        starts.join(due.select("job_id").distinct(), "job_id", "left_semi").withColumn("run", F.lit(1))
    )
    # A run that starts when it is due comes after the due time.
    order = Window.partitionBy("job_id").orderBy("at", "run")
    judged = events.withColumns({"next_run": F.lead("run").over(order), "next_at": F.lead("at").over(order)}).where("run = 0")
    # A series and the due time at which the job ran again have the same number of kept due times before them.
    kept = F.sum("next_run").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("next_run")
    series = judged.withColumn("series", kept).groupBy("job_id", "series").agg(
        F.min("at").alias("first_missed"), F.count_if(F.col("next_run") == 0).alias("missed_runs"),
        F.max(F.when(F.col("next_run") == 1, F.col("next_at"))).alias("resumed_at"),
    )
    return series.where("missed_runs > 0").select(
        "job_id", from_epoch_seconds("first_missed").alias("first_missed"), "missed_runs", from_epoch_seconds("resumed_at").alias("resumed_at")
    )


def planned_load(
    schedules: DataFrame, jobs: DataFrame, catalog: DataFrame, job_baselines: DataFrame, snapshot: DataFrame, excluded: DataFrame, as_of: str
) -> DataFrame:
    """For each of the 24 clock hours from ``as_of`` on, the runs due and the seconds that runs will execute.

    Due runs of catalogued jobs that are switched on and not hidden last as long as the
    job's mean complete run, or no time without one. Jobs in ``snapshot`` run on for their
    remaining time. A run that spans several hours adds its part to each; work after the
    last hour is left out.
    """
    begin = F.floor(epoch_seconds(as_timestamp(as_of)) / HOUR) * HOUR
    start = epoch_seconds(as_timestamp(as_of))
    wanted = jobs.where("enabled = 1").select(canon_id("job_id").alias("job_id")).join(catalog, "job_id", "left_semi")
    wanted = wanted.join(excluded.select(canon_id("job_id").alias("job_id")), "job_id", "left_anti")
    spans = wanted.select("job_id", start.alias("first"), (start + DAY - 1).alias("last"))
    lasts = job_baselines.select("job_id", F.col("average_duration_seconds").alias("seconds"))
    planned = due_times(schedules, spans).join(lasts, "job_id", "left").select(F.col("due").alias("at"), "seconds", F.lit(1).alias("planned"))
    running = snapshot.select(start.alias("at"), F.col("remaining_seconds").alias("seconds"), F.lit(0).alias("planned"))
    work = planned.unionByName(running).fillna({"seconds": 0}).select(
        ((F.col("at") - begin) / HOUR).cast("int").alias("first_hour"), (F.col("at") - begin).alias("from"),
        (F.col("at") - begin + F.col("seconds")).alias("to"), "planned",
    )
    last_hour = F.least(F.lit(23), F.greatest(F.col("first_hour"), ((F.col("to") - 1) / HOUR).cast("int")))
    parts = work.where("first_hour < 24").withColumn("hour", F.explode(F.sequence("first_hour", last_hour)))
    inside = F.least("to", (F.col("hour") + 1) * HOUR) - F.greatest("from", F.col("hour") * HOUR)
    totals = parts.groupBy("hour").agg(
        F.sum(F.when(F.col("hour") == F.col("first_hour"), F.col("planned"))).alias("planned_starts"), F.sum(inside).alias("busy_seconds")
    )
    hours = schedules.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(totals, "hour", "left").fillna(0, ["planned_starts", "busy_seconds"]).select(
        from_epoch_seconds(begin + F.col("hour") * HOUR).alias("hour_start"), F.col("planned_starts").cast("bigint"), F.col("busy_seconds").cast("bigint")
    )
