"""Retry the nightly run and report its status through a heartbeat file."""

import itertools
import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer
from pyspark.sql.types import MapType

from shelfpulse.jobs.ingest import RunReport
from shelfpulse.schemas import LONG, STRING, schema
from shelfpulse.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

MAX_RETRIES = 3
INITIAL_BACKOFF = timedelta(minutes=2)
OPERATOR_ZONE = timezone(timedelta(hours=5, minutes=30))

HEARTBEAT_SCHEMA = schema(
    timestamp=STRING,
    run_status=STRING,
    total_rows_committed=LONG,
    platform_breakdown=MapType(STRING, LONG),
)


def _write_heartbeat(
    spark: SparkSession, path: str, status: str, platform_counts: Mapping[str, int]
) -> None:
    values = (
        datetime.now(OPERATOR_ZONE).isoformat(),
        status,
        sum(platform_counts.values()),
        platform_counts,
    )
    HadoopFileSystem(spark).write_json(path, dict(zip(HEARTBEAT_SCHEMA.names, values)))


def run_with_retries(
    spark: SparkSession,
    job: Callable[[], RunReport],
    heartbeat_path: str,
    max_retries: int = MAX_RETRIES,
    initial_backoff: timedelta = INITIAL_BACKOFF,
    sleep: Callable[[float], None] = time.sleep,
) -> RunReport:
    """Run ``job``, retrying up to ``max_retries`` times with exponential backoff.

    Each attempt writes a JSON heartbeat. If the final attempt fails, its exception is re-raised.
    """
    for attempt in itertools.count():
        try:
            report = job()
        except Exception:
            log.exception("Attempt %d of %d failed", attempt + 1, max_retries + 1)
            _write_heartbeat(spark, heartbeat_path, "FAILED", {})
            if attempt >= max_retries:
                raise
            sleep(initial_backoff.total_seconds() * 2**attempt)
        else:
            _write_heartbeat(spark, heartbeat_path, "SUCCESS", report.platform_rows)
            return report


def read_heartbeat(spark: SparkSession, path: str) -> DataFrame:
    """Read the heartbeat as one row per platform. A failed run yields a single row with a null platform."""
    return spark.read.json(path, HEARTBEAT_SCHEMA).select(
        explode_outer("platform_breakdown").alias("platform_name", "platform_rows"),
        "total_rows_committed",
        "run_status",
        col("timestamp").alias("heartbeat_at"),
    )
