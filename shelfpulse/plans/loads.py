"""Plans for ingesting scan data into the catalog history."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs import heartbeat, ingest
from shelfpulse.operators import records
from shelfpulse.operators.reports import daily_totals, compute_platform_totals
from shelfpulse.plans.common import (
    LOAD_ID,
    read_history,
    read_tickers,
    create_trial_warehouse,
)
from shelfpulse.schemas import RECORD
from shelfpulse.sources.tables import read_payloads, read_table
from shelfpulse.sources.warehouse import Warehouse


def _run_daily(warehouse: Warehouse, data_dir: str) -> ingest.RunReport:
    spark = warehouse.spark
    return ingest.run_daily(
        warehouse,
        read_payloads(spark, data_dir),
        read_tickers(spark, data_dir),
        LOAD_ID,
    )


def daily_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest, from raw payloads to feed delivery, and return the updated history."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history", "hot_prices")
    _run_daily(warehouse, data_dir)
    return warehouse.history.read().select(*RECORD.names)


def ingest_quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest and return the rejection log, including the statistics used for validation."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history", "hot_prices")
    _run_daily(warehouse, data_dir)
    return ingest.read_rejection_log(warehouse)


def scheduled_run_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest with retries and return its heartbeat, one row per platform."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history", "hot_prices")
    heartbeat.run_with_retries(
        spark, lambda: _run_daily(warehouse, data_dir), warehouse.heartbeat_path
    )
    return heartbeat.read_heartbeat(spark, warehouse.heartbeat_path)


def parsed_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed items and return the updated history with each row's load action."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    items = read_table(spark, data_dir, "parsed_items")
    ingest.load_items(warehouse, items, read_tickers(spark, data_dir), LOAD_ID)
    return ingest.with_load_action(warehouse.history.read(), LOAD_ID).select(
        *RECORD.names, "load_action"
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest and report each run's drop-off by stage, from payloads to history rows."""
    payloads = read_payloads(spark, data_dir)
    history = read_history(spark, data_dir)
    validated = records.validate_against_history(
        history,
        lambda: records.parse_and_resolve_products(
            payloads, read_tickers(spark, data_dir)
        ),
    )
    return records.compute_ingest_funnel(
        validated, records.filter_to_run_range(history, payloads)
    )


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, in-stock count and mean price per platform."""
    return compute_platform_totals(daily_totals(read_history(spark, data_dir)))
