"""The live board as a named SQL view over the stored tables."""

from __future__ import annotations

from runlens.plans.store import HistoryStore, SnapshotStore

_VIEW = """CREATE OR REPLACE VIEW {name} AS
WITH newest AS (SELECT max(refresh_key) AS refresh_key, max_by(day, refresh_key) AS day FROM {refresh_log})
SELECT refresh_key, coalesce(name, upper(shown.job_id)) AS job_name,
       elapsed_seconds, execution_count, remaining_seconds, estimated_completion
FROM {snapshots} AS shown LEFT JOIN {job_catalog} AS catalog ON shown.job_id = catalog.job_id
WHERE refresh_key = (SELECT refresh_key FROM newest) AND day = (SELECT day FROM newest)"""


def publish_board_view(history: HistoryStore, live: SnapshotStore, name: str = "vActiveJobs") -> None:
    """Create the view ``name``, which always shows what ``current_board`` would.

    It needs to be published once, at any time, and follows every later refresh, purge
    and rebuild.
    """
    tables = {"snapshots": live.snapshot_table.name, "refresh_log": live.log_table.name, "job_catalog": history.catalog_table}
    live.spark.sql(_VIEW.format(name=name, **tables))
