"""SparkSession builders for the CLI and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python call site for every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job plans dozens of queries that share most of their generated code; compile it once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Local mode: use the throughput-oriented GC, and reduce the cost of spawning the ``chmod``
# process that Hadoop's local file system runs for every file.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tenorbook").config(
        map=SPARK_CONFIG | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def build_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    local_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "256k",
        # Parquet has its own checksums, so skip the .crc sidecar files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
    }
    return build_session(f"local[{cores}]", local_config | (settings or {}))
