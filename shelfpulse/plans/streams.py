"""Streaming jobs that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from shelfpulse.plans.common import read_areas, read_tickers, create_trial_warehouse
from shelfpulse.schemas import RECORD, RECORD_KEY
from shelfpulse.sources.scratch import new_scratch_path
from shelfpulse.sources.tables import stream_table
from shelfpulse.streaming.dedup import DeduplicationConsumer
from shelfpulse.streaming.history import PayloadConsumer, UpdateConsumer
from shelfpulse.streaming.shelf import LatestShelfConsumer, SpreadAlertConsumer
from shelfpulse.streaming.zones import (
    ClosingVelocityConsumer,
    DeadlineRateConsumer,
    ZoneVelocityConsumer,
)


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "catalog_updates")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw payload stream and return the history rows it inserted or replaced."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    consumer = PayloadConsumer(warehouse, read_tickers(spark, data_dir))
    consumer.drain(stream_table(spark, data_dir, "raw_payloads"))
    return (
        warehouse.history.read()
        .filter(isnotnull("payload_id"))
        .select(*RECORD.names, "payload_id")
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the history and hot tables, and return the history."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history", "hot_prices")
    UpdateConsumer(warehouse).drain(_read_update_stream(spark, data_dir))
    return warehouse.history.read().select(*RECORD.names, "last_update_id")


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates by record key, excluding those that arrive too late for the hot tier."""
    consumer = DeduplicationConsumer(spark, new_scratch_path(spark, "first-sightings"))
    consumer.drain(_read_update_stream(spark, data_dir))
    return consumer.output.read().select(
        *RECORD_KEY, "update_id", "effective_at", "discount_price", "stock_status"
    )


def stream_zone_stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily stockout rate as of the delivery deadline, counting late records separately."""
    consumer = DeadlineRateConsumer(
        spark, new_scratch_path(spark, "deadline-rates"), read_areas(spark, data_dir)
    )
    consumer.drain(_read_update_stream(spark, data_dir))
    return consumer.rates.read()


def stream_stockout_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's stockout velocity, incorporating corrections and late-arriving rows."""
    consumer = ZoneVelocityConsumer(
        spark, new_scratch_path(spark, "zone-velocity"), read_areas(spark, data_dir)
    )
    consumer.drain(_read_update_stream(spark, data_dir))
    return consumer.series.read()


def stream_latest_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and stock status for each listing in the update stream."""
    consumer = LatestShelfConsumer(spark, new_scratch_path(spark, "latest-shelf"))
    consumer.drain(_read_update_stream(spark, data_dir))
    return consumer.shelf.read()


def stream_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-city price spread alerts still active after all updates have been processed."""
    consumer = SpreadAlertConsumer(
        spark, new_scratch_path(spark, "standing-alerts"), read_areas(spark, data_dir)
    )
    consumer.drain(_read_update_stream(spark, data_dir))
    return consumer.alerts.read()


def stream_closed_zone_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone stockout velocity, finalizing dates two days after they end and counting late updates separately."""
    consumer = ClosingVelocityConsumer(
        spark, new_scratch_path(spark, "closing-velocity"), read_areas(spark, data_dir)
    )
    consumer.drain(_read_update_stream(spark, data_dir))
    return consumer.series.read().drop("last_effective_date")
