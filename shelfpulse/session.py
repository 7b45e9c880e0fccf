"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect only performance and file compatibility with other tools, not results.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew is measured in bytes, and a hot key's rows are so similar that they compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few hundred date partitions on the driver is faster than a job with one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shelfpulse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    One action's tasks can use the cores that another leaves idle. All actions finish before the
    first error is raised, so a retry never overlaps with an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
