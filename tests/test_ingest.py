"""Landing the log: validation and quarantine, and merging overlapping extracts."""

from __future__ import annotations

import pyspark.sql.functions as F

import fixture_tables as FX
from runlens.operators import history as H
from runlens.plans import ingest
from runlens.schemas import JOB_HISTORY


def test_load_quarantines_bad_rows_and_reruns_cleanly(spark, scratch):
    history = FX.tables(spark)["job_history"]
    # Made-up corrupt rows: an impossible date, hour, duration minutes, a missing
    # status, and a lower-case id; plus an exact copy of a good row.
    bad = spark.createDataFrame(
        [
            (901, "J1", 1, "step_1", 0, 0, None, 1, 20230229, 0, 10, 0),
            (902, "J1", 1, "step_1", 0, 0, None, 1, 20240101, 250000, 10, 0),
            (903, "J1", 1, "step_1", 0, 0, None, 1, 20240101, 0, 7000, 0),
            (904, "J1", 1, "step_1", 0, 0, None, None, 20240101, 0, 10, 0),
            (905, "j2", 1, "step_1", 0, 0, None, 1, 20240105, 0, 10, 0),
        ],
        JOB_HISTORY,
    )
    landed = history.unionByName(bad).unionByName(history.limit(1))
    landed_path = f"{scratch}/landed"
    landed.write.parquet(landed_path)

    summary = ingest.load_job_history(spark, landed_path, f"{scratch}/typed", f"{scratch}/quarantine").first()
    assert tuple(summary) == (28, 27, 1, 4, 1)
    typed = ingest.TypedLog(spark, f"{scratch}/typed")
    assert typed.read().count() == 23
    assert typed.read().where(F.col("job_id") == "J2").count() == 5
    quarantine = ingest.quarantine_table(spark, f"{scratch}/quarantine")
    quarantined = quarantine.read().collect()
    assert sorted(r["instance_id"] for r in quarantined) == [901, 902, 903, 904]
    assert all(r["reason"] for r in quarantined)

    ingest.load_job_history(spark, landed_path, f"{scratch}/typed", f"{scratch}/quarantine").collect()
    assert typed.read().count() == 23, "a rerun replaces the typed log"
    assert sorted(quarantine.read().collect()) == sorted(quarantined), "a rerun replaces the quarantine"


def test_merge_overlapping_extracts(spark, scratch):
    history = FX.tables(spark)["job_history"]
    stored = history.where(F.col("run_date") < 20240103)
    increment = history.where(F.col("run_date") >= 20240102)
    log = ingest.TypedLog(spark, f"{scratch}/typed")
    log.replace(ingest.normalized_for_storage(stored))
    merged = ingest.merge_history_increment(spark, f"{scratch}/typed", increment)
    expected = sorted(map(tuple, H.normalize_history(history).collect()))
    assert sorted(map(tuple, merged.collect())) == expected
    again = ingest.merge_history_increment(spark, f"{scratch}/typed", increment)
    assert sorted(map(tuple, again.collect())) == expected


def test_merge_inserts_a_repeated_row_once(spark, scratch):
    typed = H.decode_history(FX.tables(spark)["job_history"]).select(*ingest.TYPED_COLUMNS)
    log = ingest.TypedLog(spark, f"{scratch}/typed")
    log.replace(typed.where("start_time < '2024-01-03'").distinct())
    assert log.merge(typed.unionByName(typed)) == typed.where("start_time >= '2024-01-03'").distinct().count()
    assert sorted(log.read().collect()) == sorted(typed.distinct().collect())
    assert log.merge(typed) == 0
