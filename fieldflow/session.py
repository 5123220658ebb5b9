"""Session-level helpers: where jobs put the tables they write for themselves."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
"""Settings the jobs are designed for: AQE re-plans joins by measured size and splits skewed keys."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job-owned tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory); the
    caller configures it, so that every executor can reach what is written there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for a table a job writes for itself."""
    return f"{shared_dir(spark)}/fieldflow/{name}-{uuid.uuid4().hex}"


def limit_listing_tasks(spark: SparkSession) -> None:
    """From now on, let each task of a file listing look up many files in this session.

    Spark takes a task for every path that a glob matches, up to 10,000, and each of them sends the
    driver far more about itself than about its file. A stream lists its files by the settings that
    its session has at the time, so the limit stays.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(setting, str(min(int(spark.conf.get(setting)), 4 * spark.sparkContext.defaultParallelism)))
