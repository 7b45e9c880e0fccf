"""Plans for maintaining the catalog history, hot price table and cold archive."""

import functools
import warnings
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.jobs import archive, storage
from shelfpulse.operators import tiers
from shelfpulse.operators.records import to_price_rows
from shelfpulse.plans.common import (
    LOAD_ID,
    NOW,
    read_federated,
    read_history,
    create_trial_warehouse,
)
from shelfpulse.schemas import HISTORY, RECORD
from shelfpulse.sources.scratch import new_scratch_path
from shelfpulse.sources.tables import list_existing_tables, read_table, read_tables

_SINGLE_LOOKUPS = {
    "dates": {
        "since": datetime(2026, 2, 20, tzinfo=UTC),
        "before": datetime(2026, 2, 22, tzinfo=UTC),
    },
    "store": {"store_id": "tarrop_VLM_KET"},
    "ticker": {"ticker": "TARROPHLD"},
}
LOOKUPS = {
    **_SINGLE_LOOKUPS,
    "combined": functools.reduce(dict.__or__, _SINGLE_LOOKUPS.values()),
}


def storage_initialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables, then backfill the hot table from the history and return it."""
    warehouse = create_trial_warehouse(
        spark,
        data_dir,
        *list_existing_tables(spark, data_dir, "catalog_history", "hot_prices")
    )
    storage.initialize(warehouse)
    return warehouse.hot.read()


def history_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate history files from older schemas to the current schema and return the migrated history."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    storage.upgrade_history(warehouse)
    return warehouse.history.read().select(*HISTORY.names)


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates, including corrections and replays, and return the updated history."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history")
    latest_updates = storage.get_latest_updates(
        read_table(spark, data_dir, "catalog_updates")
    )
    storage.merge_into_history(warehouse, latest_updates, LOAD_ID)
    return warehouse.history.read().select(*RECORD.names, "ts")


def prices_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync pending updates to the hot price table and return the updated table."""
    warehouse = create_trial_warehouse(spark, data_dir, "hot_prices")
    storage.sync_hot(
        warehouse,
        storage.get_latest_updates(read_table(spark, data_dir, "catalog_updates")),
    )
    return warehouse.hot.read()


def prices_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the full history to the price rows that the hot and cold tiers should contain together."""
    return to_price_rows(read_history(spark, data_dir))


def backfill_missing(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill the hot table's missing rows for the last 30 days from the history and return the inserted rows."""
    warehouse = create_trial_warehouse(spark, data_dir, "catalog_history", "hot_prices")
    return storage.backfill(warehouse, tiers.hot_cutoff(now))


def cold_archive_offload(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Move hot rows older than 30 days to the compressed archive and return the union of both tiers."""
    warehouse = create_trial_warehouse(spark, data_dir, "hot_prices", "cold_prices")
    archive.archive_hot_rows(warehouse, tiers.hot_cutoff(now))
    return tiers.union_tiers(warehouse.hot.read(), warehouse.cold.read())


def storage_reclaim(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Sync updates, archive old rows and vacuum superseded data, then return each tier's daily totals."""
    warehouse = create_trial_warehouse(spark, data_dir, "hot_prices", "cold_prices")
    storage.sync_hot(
        warehouse,
        storage.get_latest_updates(read_table(spark, data_dir, "catalog_updates")),
    )
    archive.archive_and_vacuum(warehouse, tiers.hot_cutoff(now))
    return archive.tier_inventory(warehouse)


def hot_price_lookup(
    spark: SparkSession, data_dir: str, lookups: Mapping[str, Mapping] = LOOKUPS
) -> DataFrame:
    """Write the hot price table once and query it by date range, store, ticker and all three combined."""
    warehouse = create_trial_warehouse(spark, data_dir, "hot_prices")
    warehouse.hot.create()
    lookup_results = (
        storage.look_up_prices(warehouse, **conditions).select(
            lit(name).alias("lookup"), "*"
        )
        for name, conditions in lookups.items()
    )
    return functools.reduce(DataFrame.union, lookup_results)


def history_compaction(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compact the history into weekly partitions, compress those older than 14 days and return weekly totals."""
    return storage.compact_history(
        read_history(spark, data_dir), new_scratch_path(spark, "weekly-history"), now
    )


def federate_tiers(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the deduplicated union of the hot table's last 30 days and the full cold archive."""
    return read_federated(spark, data_dir, now)


def federate_sources(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the keys per day that are served by each tier, present in both or served by neither."""
    hot, cold = read_tables(spark, data_dir, "hot_prices", "cold_prices")
    return tiers.count_daily_keys_by_tier(hot, cold, tiers.hot_cutoff(now))


def tier_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale or orphaned hot rows and records missing from both tiers, per day and platform."""
    passed, report = archive.check_tiers(
        *read_tables(spark, data_dir, "catalog_history", "hot_prices", "cold_prices")
    )
    if not passed:
        warnings.warn(
            "Tier check failed: the hot price table is empty",
            RuntimeWarning,
            stacklevel=2,
        )
    return report
