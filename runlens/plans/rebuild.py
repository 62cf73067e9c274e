"""The daily full rebuild of the history mart.

Reads the job definitions and the whole log with their declared schemas,
recomputes the six history tables and publishes them as one new version of
the history store. Each table is written and read back before the next one is
computed from it, as the scheduler's own six-step job does with its tables;
here that also bounds what a lost executor costs to one stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runlens.operators import history as H
from runlens.operators.intervals import DEFAULT_BUCKET_SECONDS, INTERVAL_WIDTHS
from runlens.plans.store import HistoryStore


def rebuild_run_history(
    store: HistoryStore,
    jobs: DataFrame,
    job_steps: DataFrame,
    job_history: DataFrame,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    match_widths: Sequence[int] = INTERVAL_WIDTHS,
) -> DataFrame:
    """Recompute and publish the six history tables; return their row counts.

    ``bucket_seconds`` is the time slot used to number runs, and ``match_widths``
    are those used to match steps to runs. The result has one row per table,
    ``table_name`` and ``row_count``, read back from the written files. Readers of the store keep seeing the previous
    version until the new one is complete; a failed run publishes nothing.
    """
    log = H.decode_history(job_history)

    def build(put):
        catalog = put("job_catalog", H.job_catalog(jobs, job_steps))
        runs = put("job_runs", H.job_runs(log, catalog, bucket_seconds=bucket_seconds))
        steps = put("step_runs", H.step_runs(log, runs, match_widths=match_widths))
        complete = H.CompleteSteps(put("complete_steps", H.CompleteSteps.find(steps, runs)))
        put("complete_runs", complete.complete_runs())
        put("step_baselines", complete.step_baselines())
        put("job_baselines", complete.job_baselines())

    version = store.write_set(build)
    return store.row_counts(version)
