"""Plans for validating incoming items and computing price baselines for outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.ingest import validate_and_route_items
from shelfpulse.operators import baselines, outliers
from shelfpulse.operators.guardrails import Guardrails, passed, count_by_reason
from shelfpulse.operators.replay import replay_backlog
from shelfpulse.plans.common import LOAD_ID, read_history, create_trial_warehouse
from shelfpulse.sources.tables import read_table, read_tables


def guardrail_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each parsed item and report its first failed rule: missing field, price format, bounds or outlier."""
    items, history = read_tables(spark, data_dir, "parsed_items", "catalog_history")
    validated = Guardrails().judge(items, baselines.compute_price_baselines(history))
    return validated.select("item_id", passed().alias("is_valid"), "reason").distinct()


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed items as accepted or quarantined, and count them by run, platform and reason."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    return count_by_reason(
        validate_and_route_items(
            warehouse, read_table(spark, data_dir, "parsed_items"), LOAD_ID
        )
    )


def quarantine_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected item with its rejection reason, raw price and product baseline for triage."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    validate_and_route_items(
        warehouse, read_table(spark, data_dir, "parsed_items"), LOAD_ID
    )
    item_columns = ["item_id", "run_ts", "product_id", "product_name", "discount_price"]
    return warehouse.rejected_items.read().select(
        *item_columns, "reason", "median_price", "std_price", "z_score"
    )


def guardrail_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a backlog run by run, including accepted prices in the next run's outlier baseline."""
    return replay_backlog(
        *read_tables(spark, data_dir, "parsed_items", "catalog_history")
    )


def sku_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and standard deviation of each product's prices over the full history."""
    return baselines.compute_price_statistics(read_history(spark, data_dir))


def clipped_price_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price baseline, iteratively removing outliers until none remain."""
    return baselines.compute_clipped_baselines(read_history(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming prices that are z-score outliers relative to the product's historical median."""
    items, history = read_tables(spark, data_dir, "parsed_items", "catalog_history")
    return outliers.find_incoming_outliers(
        items, baselines.compute_price_baselines(history)
    )


def rolling_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that are z-score outliers relative to the product's median over the previous 30 days."""
    return outliers.find_rolling_outliers(read_history(spark, data_dir))
