"""Queries for customer feeds and analyst dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.literals import is_in_strings
from shelfpulse.jobs import dashboard, export, ingest
from shelfpulse.operators.stockouts import brand_rates
from shelfpulse.operators.tiers import hot_cutoff
from shelfpulse.plans.common import (
    LOAD_ID,
    NOW,
    read_areas,
    read_history,
    create_trial_warehouse,
)
from shelfpulse.sources.feeds import FeedDelivery
from shelfpulse.sources.salvage import read_tiers
from shelfpulse.sources.scratch import new_scratch_path
from shelfpulse.sources.tables import read_table, read_tables


def signal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both customer feeds, partitioned by date, and return an audit of the delivery."""
    delivery = FeedDelivery(spark, new_scratch_path(spark, "delivery"))
    export.export_feeds(read_history(spark, data_dir), delivery)
    return export.audit_feeds(delivery)


def feed_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the brand stockout feed, refresh only the date partitions with updates, and return the feed."""
    history, updates = read_tables(
        spark, data_dir, "catalog_history", "catalog_updates"
    )
    feed = FeedDelivery(spark, new_scratch_path(spark, "delivery")).stockouts
    feed.deliver(brand_rates(history))
    refreshed_dates = export.refresh_stockouts(history, updates, feed)
    return feed.read().withColumn(
        "refreshed", is_in_strings("observed_date", refreshed_dates)
    )


def nightly_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both feeds, merge the updates, refresh the feeds from the changed dates, and return daily totals."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    warehouse.history.create()
    export.export_changes(warehouse)
    updated_dates = ingest.load_updates(
        warehouse, read_table(spark, data_dir, "catalog_updates"), LOAD_ID
    )
    return export.build_daily_summary(warehouse.delivery).withColumn(
        "has_updates", is_in_strings("observed_date", updated_dates)
    )


def alpha_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest 100 records with their daily staples index and drift as JSON, and return them."""
    return export.publish_subscriber_feed(
        read_history(spark, data_dir), new_scratch_path(spark, "subscriber-feed")
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Materialize every analyst view, overall and per city, and return the headline metrics."""
    hot, cold = read_tiers(spark, data_dir, dashboard.REQUIRED_COLUMNS)
    areas = read_areas(spark, data_dir)
    output_dir = new_scratch_path(spark, "dashboard")
    return dashboard.get_headline_metrics(
        dashboard.refresh_views(hot, cold, areas, hot_cutoff(now), output_dir)
    )
