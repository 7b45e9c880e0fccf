"""Point-in-time views for backtests without look-ahead bias, and the impact of late-arriving records."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import point_in_time
from shelfpulse.plans.common import read_history
from shelfpulse.sources.tables import read_tables

BACKTEST_TIME = datetime(2026, 3, 5, 1, 30, tzinfo=UTC)
FIRST_DECISION = datetime(2025, 12, 8, 1, 30, tzinfo=UTC)
DECISION_WEEKS = 13


def history_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = BACKTEST_TIME
) -> DataFrame:
    """Return the history as of ``moment``, excluding rows and corrections that arrived later."""
    return point_in_time.get_records_as_of(
        *read_tables(spark, data_dir, "catalog_history", "catalog_updates"), moment
    )


def backtest_shelf_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_DECISION,
    weeks: int = DECISION_WEEKS,
) -> DataFrame:
    """Return the last known price and stock status of every listing at each weekly decision time."""
    return point_in_time.build_shelf_snapshots(
        read_history(spark, data_dir), first, weeks, timedelta(weeks=1)
    )


def point_in_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inflation feed as of each morning's delivery deadline, alongside its current values."""
    return point_in_time.compute_index_vintages(read_history(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand stockout feed rows revised by late-arriving records after the initial delivery."""
    return point_in_time.find_stockout_revisions(read_history(spark, data_dir))


def delivery_sla_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commit lag and how many records missed the 01:30 UTC deadline, per date and platform."""
    return point_in_time.compute_lateness(read_history(spark, data_dir))
