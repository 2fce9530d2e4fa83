"""SparkSession factories for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid the pre-write sort for tasks that write a single bucket or only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Use the parallel GC for batch throughput. Codegen for wide rows produces methods that exceed
    # the JVM's default size limit for JIT compilation, so lift that limit.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:-DontCompileHugeMethods",
    # Keep all cores busy on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Short tasks would otherwise spend much of their time zeroing 64 MB memory pages.
    "spark.buffer.pageSize": "2m",
    # Incremental loads and iterative algorithms rerun the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Hadoop forks a process for each local file it creates, so skip .crc and _SUCCESS files.
    # Parquet has its own checksums, and a load is committed only when it is published.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session that takes its master and resources from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**resource_settings, **_LOCAL_SETTINGS, **(settings or {})}
    )
