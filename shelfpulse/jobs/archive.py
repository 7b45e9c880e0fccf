"""Archive old price rows from the hot table, reclaim their storage and reconcile the tiers."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from shelfpulse.errors import CheckFailedError
from shelfpulse.functions.dates import utc_date
from shelfpulse.operators.tiers import union_tiers, is_hot, reconcile
from shelfpulse.schemas import PRICE_KEY, PRICES
from shelfpulse.session import run_concurrently
from shelfpulse.sources.matching import split_by_batch_keys
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _hash_rows(prices: DataFrame) -> DataFrame:
    """Select each row's key and a hash of all its values, so comparisons avoid shuffling full rows."""
    return prices.select(*PRICE_KEY, xxhash64(*PRICES.names).alias("digest"))


def _compute_checksum(digests: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the row hashes."""
    return digests.agg(count("*").alias("row_count"), bit_xor("digest")).first()


def archive_hot_rows(warehouse: Warehouse, cutoff: datetime) -> int:
    """Move hot rows older than the cutoff to the archive and return the number of rows moved.

    Rows are purged from the hot table only after all of them are verified in the archive. An interruption
    before the purge leaves them in both tiers, and the next run upserts them again idempotently.
    """
    hot, cold = warehouse.hot, warehouse.cold
    partitions = hot.partitions_of(hot.read().filter(~is_hot(cutoff)))
    if not partitions:
        log.info("No hot row is older than %s; nothing to archive", cutoff)
        return 0

    expired_df = hot.read(partitions).filter(~is_hot(cutoff))
    cold.upsert(expired_df, PRICE_KEY)
    candidates = split_by_batch_keys(
        cold.read(partitions), expired_df, PRICE_KEY, sum(partitions.values())
    ).candidates
    # Use an inner join: Spark would push a semi join below the hash projection and run it on full rows.
    archived_df = _hash_rows(candidates).join(
        expired_df.select(*PRICE_KEY).distinct(), PRICE_KEY
    )
    expected, actual = run_concurrently(
        warehouse.spark,
        lambda: _compute_checksum(_hash_rows(expired_df)),
        lambda: _compute_checksum(archived_df),
    )
    if actual != expected:
        raise CheckFailedError(
            f"The archive does not hold the {expected.row_count} moved rows; nothing was purged"
        )

    hot.rewrite(partitions, lambda df: df.filter(is_hot(cutoff)))
    log.info("Archived %d rows of %d dates", expected.row_count, len(partitions))
    return expected.row_count


class SupersededFolder(NamedTuple):
    """A folder that is no longer referenced by its table."""

    path: str
    file_count: int
    byte_count: int
    freed: bool = False


SUPERSEDED_SCHEMA = "path string, file_count bigint, byte_count bigint, freed boolean"


def superseded(*tables: StoredTable) -> list[SupersededFolder]:
    """List the unreferenced folders left by purges, replaced versions and interrupted writes."""
    return [
        SupersededFolder(f"{table.path}/{folder}", *table.size_of(folder))
        for table in tables
        for folder in table.superseded_folders()
    ]


def archive_and_vacuum(
    warehouse: Warehouse, cutoff: datetime
) -> list[SupersededFolder]:
    """Archive old rows, vacuum both tiers once the archive is verified, and return all superseded folders.

    Only folders written through this ``warehouse`` instance are deleted. Folders from earlier runs are
    reported with ``freed=False`` and can be removed manually while no job is running.
    """
    tiers = warehouse.hot, warehouse.cold
    archive_hot_rows(warehouse, cutoff)
    run_concurrently(warehouse.spark, *(table.create for table in tiers))
    superseded_folders = superseded(*tiers)
    deleted_paths = {
        f"{table.path}/{folder}" for table in tiers for folder in table.reclaim()
    }
    report = [
        folder._replace(freed=folder.path in deleted_paths)
        for folder in superseded_folders
    ]
    freed_bytes, remaining_bytes = (
        sum(f.byte_count for f in report if f.freed == freed) for freed in (True, False)
    )
    log.info(
        "Of %d superseded folders, %d bytes were freed and %d are left",
        len(report),
        freed_bytes,
        remaining_bytes,
    )
    return report


def tier_inventory(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per tier and date. ``stored_rows`` also counts rows in superseded files."""

    def read_all_files(table: StoredTable) -> DataFrame:
        superseded_df = table.read_folders(table.superseded_folders())
        return (
            table.read()
            .withColumn("in_use", lit(True))
            .union(superseded_df.withColumn("in_use", lit(False)))
        )

    in_use = col("in_use")
    prices = union_tiers(read_all_files(warehouse.hot), read_all_files(warehouse.cold))
    return prices.groupBy("tier", utc_date("ts").alias("observed_date")).agg(
        count_if(in_use).alias("record_count"),
        count_if(in_use & ~col("stock_status")).alias("oos_count"),
        coalesce(F.sum(when(in_use, col("discount_price"))), lit(0))
        .cast("decimal(24,2)")
        .alias("price_sum"),
        count("*").alias("stored_rows"),
    )


def check_tiers(
    history: DataFrame, hot: DataFrame, cold: DataFrame
) -> tuple[bool, DataFrame]:
    """Check that the hot table is not empty, and return the result along with the reconciliation report."""
    passed = not hot.isEmpty()
    if not passed:
        log.error("Tier check failed: the hot price table is empty")
    return passed, reconcile(history, hot, cold)
