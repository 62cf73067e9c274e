"""Shared plumbing of the corpus operators: Arrow batches in, stored tables out."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import runlens
from runlens.session import shared_scratch

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Text handed to Python at a time; bounds the working memory of one task.
SLICE_BYTES = 2_000_000


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``text``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that it need not be installed there."""
    context = spark.sparkContext
    folder = os.path.dirname(runlens.__file__)
    if os.path.isdir(folder) and "runlens.zip" not in context._python_includes:
        name = os.path.join(tempfile.mkdtemp(prefix="runlens-"), "runlens")
        context.addPyFile(shutil.make_archive(name, "zip", os.path.dirname(folder), "runlens"))


def map_batches(df: DataFrame, mapper: BatchMapper, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on every executor."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(mapper, schema)


def map_text(df: DataFrame, text: str, mapper: BatchMapper, schema: str, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """:func:`map_batches` over batches that hold about ``max_bytes`` of the column ``text``."""
    return map_batches(df, lambda batches: mapper(slices(batches, text, max_bytes)), schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, cutting its lineage."""
    path = shared_scratch(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_table(spark, source_dir: str, name: str) -> DataFrame:
    """One landed table of the corpus: ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
