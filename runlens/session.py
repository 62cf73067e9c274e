"""Session settings the package relies on, and the shared scratch location.

On a cluster the session comes from the platform; :func:`configure` only sets
what the operators need to be correct and fast, and :func:`local_session` is a
convenience for tests and single-machine runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that change results or plans the operators depend on.
REQUIRED_CONF = {
    # The operators assume ANSI semantics: impossible packed dates raise.
    "spark.sql.ansi.enabled": "true",
    # Runtime re-planning: broadcast small sides by measured size, split
    # skewed join partitions (the dispatch job), coalesce tiny partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Snapshot and log writes replace only the partitions they write.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in :data:`REQUIRED_CONF` to a running session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "runlens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the cluster's shared checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the one location every
    executor and the driver can reach, so stores and stream checkpoints made
    for a one-off run go there. Each call returns a new, unused name; nothing
    is created or removed here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass explicit paths instead")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/runlens-{purpose}-{uuid.uuid4().hex[:12]}"
