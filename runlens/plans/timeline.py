"""The log stored for drill-downs: one job's rows can be read without scanning the others.

A month of the log is sorted by job, so the statistics of a row group name a short range
of jobs, and a Bloom filter tells whether a job in that range is there at all. A filter on
the job id then reads only the row groups that hold the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from runlens.operators.history import TYPED_COLUMNS, decode_history
from runlens.schemas import TYPED_HISTORY

MONTH = "month"
ROW_GROUP_BYTES = 16 << 20
_STORED = StructType([*TYPED_HISTORY, StructField("message", StringType()), StructField(MONTH, DateType())])


def write_timeline_log(job_history: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store the typed log with its messages, repeated copies once, in the new folder ``path``.

    Rows are dealt by month and job over all tasks; a job with very many rows in a month
    takes several of them.
    """
    rows = decode_history(job_history).select(*TYPED_COLUMNS, "message").distinct().withColumn(MONTH, F.trunc("start_time", "month"))
    order = [MONTH, "job_id", "start_time"]
    (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .write.option("parquet.bloom.filter.enabled#job_id", "true").option("parquet.block.size", row_group_bytes)
        .partitionBy(MONTH).parquet(path)
    )


def read_timeline_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path).drop(MONTH)
