"""Run history: from the scheduler's flat log to per-step duration baselines.

The log has no run id. A run is recovered from its outcome row (step 0), which
starts with the first step and ends with the last one; a step belongs to every
successful run of its job whose interval holds the step's start. Runs in which
every currently defined step succeeded are "complete", and only those feed
the baselines that the live estimate uses.

All functions are lazy ``DataFrame -> DataFrame`` transformations. Log inputs
may still hold repeated copies of a row (same ``instance_id``); every function
that reads the log counts such copies once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.ids import canon_id, pack_id, unpack_id
from runlens.functions.timecodec import add_seconds, idiv, packed_duration_seconds, packed_start
from runlens.operators.intervals import DEFAULT_BUCKET_SECONDS, INTERVAL_WIDTHS, number_by_time, point_in_interval_join
from runlens.schemas import TYPED_HISTORY

TYPED_COLUMNS = [f.name for f in TYPED_HISTORY.fields]

SUCCEEDED = 1
OUTCOME_STEP = 0


def decode_history(job_history: DataFrame) -> DataFrame:
    """Typed view of every landed log row, copies included.

    ``start_time`` comes from the packed date and time, ``duration_seconds``
    from the packed duration, and ``end_time`` is their sum; a run crossing
    midnight keeps its start date and durations over 24 hours are kept. An
    impossible packed date raises under ANSI mode. ``job_id`` is upper-cased.
    ``message`` is kept for drill-downs; column pruning drops it elsewhere.
    """
    start = packed_start("run_date", "run_time")
    duration = packed_duration_seconds("run_duration")
    return job_history.select(
        F.col("instance_id").cast("bigint").alias("instance_id"),
        canon_id("job_id").alias("job_id"),
        F.col("step_id").cast("int").alias("step_id"),
        F.col("step_name"),
        start.alias("start_time"),
        add_seconds(start, duration).alias("end_time"),
        duration.alias("duration_seconds"),
        F.col("run_status").cast("int").alias("run_status"),
        F.col("retries_attempted").cast("int").alias("retries_attempted"),
        F.col("message"),
    )


def normalize_history(job_history: DataFrame) -> DataFrame:
    """One typed row per ``instance_id``; nothing else is filtered.

    Repeated copies are identical in every column, so ``distinct`` over the
    typed columns keeps one per ``instance_id``. Because every column is a
    grouping key of that aggregate, later filters on any column (status,
    step) still push through it into the Parquet scan.
    """
    return decode_history(job_history).select(*TYPED_COLUMNS).distinct()


def job_catalog(jobs: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Defined jobs with their number of defined steps (today's definition).

    Jobs without steps have no row, and step rows naming no job are ignored.
    The name is kept exactly as stored; the id is upper-cased.
    """
    steps = job_steps.groupBy(canon_id("job_id").alias("job_id")).agg(F.count(F.lit(1)).cast("int").alias("step_count"))
    defined = jobs.select(canon_id("job_id").alias("job_id"), "name")
    return defined.join(steps, "job_id").select("job_id", "name", "step_count")


def _successful(log: DataFrame, outcome: bool) -> DataFrame:
    step = F.col("step_id") == OUTCOME_STEP if outcome else F.col("step_id") > OUTCOME_STEP
    return log.where(step & (F.col("run_status") == SUCCEEDED))


def _packed(df: DataFrame) -> DataFrame:
    """The same rows with short job ids, which make up most of a row that is shuffled."""
    return df.withColumn("job_id", pack_id())


def _with_end_and_status(successful: DataFrame) -> DataFrame:
    """Give successful rows the columns that follow from the others, which need not be shuffled."""
    return successful.withColumns({
        "end_time": add_seconds("start_time", "duration_seconds"), "run_status": F.lit(SUCCEEDED),
    })


def job_runs(log: DataFrame, catalog: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Successful runs of catalogued jobs, numbered 1, 2, ... per job by start.

    Ties on the start are broken by duration, then retries; rows still tied
    are identical in every output column. ``job_instance`` is not a durable
    id: it shifts when older log rows are gone. ``log`` is a typed log as
    :func:`decode_history` or :func:`normalize_history` give it.
    """
    outcomes = _successful(log, outcome=True).select("instance_id", "job_id", "start_time", "duration_seconds", "retries_attempted")
    numbered = number_by_time(
        _packed(outcomes),
        "job_id",
        "start_time",
        ["duration_seconds", "retries_attempted"],
        "job_instance",
        bucket_seconds=bucket_seconds,
        dimension=_packed(catalog.select("job_id", "step_count")),
        distinct=True,
    )
    return _with_end_and_status(numbered).select(
        unpack_id().alias("job_id"), "job_instance", "start_time", "end_time", "duration_seconds",
        "run_status", "retries_attempted", "step_count",
    )


def match_steps(
    steps: DataFrame, runs: DataFrame, *, match_widths: Sequence[int] = INTERVAL_WIDTHS, how: str = "inner"
) -> DataFrame:
    """Match step rows to the runs of their job whose interval holds the step's start.

    ``steps`` needs ``job_id`` and ``start_time``; copies of a step row are
    matched once. With ``how="inner"`` the result has the step columns plus
    ``job_instance`` (one row per pair); with ``how="left_anti"`` it is the
    steps in no run. ``match_widths`` are the slots of time the match uses.
    """
    spans = runs.select(
        "job_id", "job_instance",
        F.col("start_time").alias("_run_start"), F.col("end_time").alias("_run_end"),
    )
    return point_in_interval_join(
        steps, spans, "job_id", "start_time", "_run_start", "_run_end", widths=match_widths, distinct_points=True, how=how
    )


def step_runs(log: DataFrame, runs: DataFrame, *, match_widths: Sequence[int] = INTERVAL_WIDTHS) -> DataFrame:
    """Each successful step paired with every run of its job that holds its start.

    Only the step's start is tested, and both ends are inclusive: a step that
    starts in the second one run ends and the next begins belongs to both,
    and a zero-length last step at the run's end is kept. A step inside no
    successful run is dropped. The match looks runs up by time slots, so
    its cost per task stays bounded for a job that runs every few seconds as for
    one that runs for a day.
    """
    steps = _successful(log, outcome=False).select(
        "instance_id", "job_id", "step_id", "start_time", "duration_seconds", "retries_attempted",
    )
    pairs = _with_end_and_status(match_steps(_packed(steps), _packed(runs), match_widths=match_widths))
    return pairs.select(
        unpack_id().alias("job_id"), "job_instance", "step_id", "start_time", "end_time",
        "duration_seconds", "run_status", "retries_attempted",
    )


def steps_by_run(steps: DataFrame) -> DataFrame:
    """job_id, job_instance and step_id of all steps, with those of a run brought together.

    Counts of a run's distinct steps start from this; left to itself, Spark would shuffle
    the steps by run and step, and then once more by run.
    """
    return steps.select("job_id", "job_instance", "step_id").repartition("job_id", "job_instance")


def distinct_steps(steps: DataFrame) -> DataFrame:
    """How many different steps each run had: job_id, job_instance and distinct_steps."""
    return steps_by_run(steps).groupBy("job_id", "job_instance").agg(F.count_distinct("step_id").alias("distinct_steps"))


def complete_runs(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs whose number of distinct successful steps equals today's step count.

    Only the count is compared: a run restarted from step 2 is not complete,
    and runs from before a step was added to the job are not complete.
    """
    return (
        distinct_steps(steps).join(catalog.select("job_id", "step_count"), "job_id")
        .where(F.col("distinct_steps") == F.col("step_count"))
        .select("job_id", F.col("job_instance").cast("bigint").alias("job_instance"))
    )


def _truncated_mean(col: str) -> Column:
    """Mean of an integer column that truncates, as the scheduler's ``AVG`` does."""
    return idiv(F.sum(col), F.count(col))


def _mean_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).alias("execution_count"),
        _truncated_mean("duration_seconds").alias("avg_duration_seconds"),
    )


def _mean_runs(runs: DataFrame) -> DataFrame:
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("execution_count"),
        _truncated_mean("duration_seconds").alias("average_duration_seconds"),
        _truncated_mean("retries_attempted").alias("average_retries_attempted"),
    )


def step_baselines(steps: DataFrame, complete: DataFrame) -> DataFrame:
    """Per job step: executions over complete runs and their truncated mean.

    A step that succeeded twice in one run counts twice. 60 and 61 average 60.
    """
    return _mean_steps(steps.join(complete, ["job_id", "job_instance"], "left_semi"))


def job_baselines(runs: DataFrame, complete: DataFrame) -> DataFrame:
    """Per job: number of complete runs, truncated mean duration and retries.

    Durations and retries come from the runs' outcome rows. Jobs without a
    complete run have no row.
    """
    return _mean_runs(runs.join(complete, ["job_id", "job_instance"], "left_semi"))


class CompleteSteps:
    """Complete runs and both baselines from one table, which :meth:`find` gives and the caller stores.

    Finding the complete runs brings the steps of a run together with its outcome. Keeping
    the rows that it finds saves two more joins of all steps and all runs.
    """

    def __init__(self, rows: DataFrame):
        self._steps = rows
        self._runs = rows.where("last_of_run").select(
            "job_id", "job_instance", F.col("run_seconds").alias("duration_seconds"), "retries_attempted"
        )

    @staticmethod
    def find(steps: DataFrame, runs: DataFrame) -> DataFrame:
        """The steps of complete runs, with packed job ids; one row of each run is marked as its last.

        Each row also has the duration and retries of the run's outcome.
        """
        run = ["job_id", "job_instance"]
        together = _packed(steps.select(*run, "step_id", "duration_seconds")).repartition(*run)
        in_order = Window.partitionBy(*run).orderBy("step_id")
        ranked = together.withColumns({"nth_step": F.dense_rank().over(in_order), "nth_row": F.row_number().over(in_order)})
        whole = Window.partitionBy(*run)
        counted = ranked.withColumns({"distinct_steps": F.max("nth_step").over(whole), "rows": F.max("nth_row").over(whole)})
        outcomes = _packed(runs.select(*run, "step_count", F.col("duration_seconds").alias("run_seconds"), "retries_attempted"))
        # Written as an equation of the two columns, Spark would join by them too and shuffle all steps again.
        complete = F.col("distinct_steps") - F.col("step_count") == 0
        return counted.join(outcomes, run).where(complete).select(
            *run, "step_id", "duration_seconds", "run_seconds", "retries_attempted",
            (F.col("nth_row") == F.col("rows")).alias("last_of_run"),
        )

    def complete_runs(self) -> DataFrame:
        return self._runs.select(unpack_id().alias("job_id"), "job_instance")

    def step_baselines(self) -> DataFrame:
        return _mean_steps(self._steps).withColumn("job_id", unpack_id())

    def job_baselines(self) -> DataFrame:
        return _mean_runs(self._runs).withColumn("job_id", unpack_id())


class HistoryFrames:
    """The six history tables over the landed inputs, each built on first use.

    Only the tables a caller touches are planned. ``materialize`` is applied
    to the tables that several others are built from (the catalog, runs and
    step runs), so each is computed once; pass e.g. ``DataFrame.checkpoint``
    to cut their lineage in the shared checkpoint folder. The log is decoded
    once; each consumer filters it, so the status and step filters reach
    the Parquet scan, and copies are dropped inside the partitioning each
    consumer needs anyway.
    """

    def __init__(self, jobs: DataFrame, job_steps: DataFrame, job_history: DataFrame, *,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, match_widths: Sequence[int] = INTERVAL_WIDTHS,
                 materialize=None):
        self._jobs, self._steps, self._history = jobs, job_steps, job_history
        self._bucket = bucket_seconds
        self._match = match_widths
        self._materialize = materialize or (lambda df: df)
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def log(self) -> DataFrame:
        return self._get("log", lambda: decode_history(self._history))

    @property
    def job_catalog(self) -> DataFrame:
        return self._get("job_catalog", lambda: self._materialize(job_catalog(self._jobs, self._steps)))

    @property
    def job_runs(self) -> DataFrame:
        return self._get("job_runs", lambda: self._materialize(
            job_runs(self.log, self.job_catalog, bucket_seconds=self._bucket)))

    @property
    def step_runs(self) -> DataFrame:
        return self._get("step_runs", lambda: self._materialize(
            step_runs(self.log, self.job_runs, match_widths=self._match)))

    @property
    def complete_runs(self) -> DataFrame:
        return self._get("complete_runs", lambda: complete_runs(self.step_runs, self.job_catalog))

    @property
    def step_baselines(self) -> DataFrame:
        return self._get("step_baselines", lambda: step_baselines(self.step_runs, self.complete_runs))

    @property
    def job_baselines(self) -> DataFrame:
        return self._get("job_baselines", lambda: job_baselines(self.job_runs, self.complete_runs))

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def history_tables(
    jobs: DataFrame,
    job_steps: DataFrame,
    job_history: DataFrame,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    match_widths: Sequence[int] = INTERVAL_WIDTHS,
    materialize=None,
) -> HistoryFrames:
    """The six history tables as lazy frames over the landed inputs.

    ``bucket_seconds`` is the time slot used to number runs, ``match_widths`` are
    those used to match steps to runs.
    """
    return HistoryFrames(jobs, job_steps, job_history, bucket_seconds=bucket_seconds,
                         match_widths=match_widths, materialize=materialize)
