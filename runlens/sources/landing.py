"""Landing activity polls as files that a file-stream source picks up.

A poll is one moment's view of the scheduler's activity. Each poll is
appended to the landing folder as one new Parquet file, so a stream reading
the folder sees a poll whole or not at all. A poll holds the jobs running or
just stopped at one moment, so it stays small however long the log grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.schemas import POLLS


def land_poll(poll: DataFrame, landing_dir: str) -> None:
    """Append one poll to the landing folder as a single new file."""
    poll.coalesce(1).write.mode("append").parquet(landing_dir)


def read_landed_polls(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed poll, read in one batch with the declared poll schema."""
    return spark.read.schema(POLLS).parquet(landing_dir)


def stream_landed_polls(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed polls as a stream, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(POLLS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
