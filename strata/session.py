"""Session settings the reports rely on.

Reports compare zone-less timestamps and bucket them on the epoch, so the
session runs in UTC.  Adaptive execution coalesces small shuffle
partitions, turns joins against small runtime results into broadcasts
after measuring them, and splits skewed join partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle output to the advisory partition size rather than to the
    # cluster's parallelism, as recommended for shared clusters.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Keys and counts compress well: 64 MB of them, the usual size, take gigabytes
    # once a task sorts or groups them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Streams keep the rows they compare new ones with on disk, in bounded memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job expects and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, so an unset value is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/strata/{name}/{uuid.uuid4().hex}"

