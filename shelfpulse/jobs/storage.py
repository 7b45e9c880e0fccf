"""Maintain the history and hot price tables: initialization, upserts, backfills and compaction."""

import operator
from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnull,
    lit,
    when,
)

from shelfpulse.errors import CheckFailedError
from shelfpulse.functions.dates import utc_date, week_start
from shelfpulse.operators import tickers
from shelfpulse.operators.records import latest_updates, to_price_rows
from shelfpulse.operators.tiers import is_hot
from shelfpulse.schemas import PRICE_KEY, RECORD_KEY
from shelfpulse.session import run_concurrently
from shelfpulse.sizing import bounded_scan
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.sources.warehouse import Warehouse, upgraded

COMPRESS_AFTER = timedelta(days=14)


def upgrade_history(warehouse: Warehouse, dates: Collection[str] | None = None) -> None:
    """Create the history table, or migrate partitions in ``dates`` (default: all) that have old-schema rows."""
    table = warehouse.history
    if table.exists():
        table.rewrite(
            table.partitions_of(table.read(dates).filter(isnull("ts"))), upgraded
        )
    else:
        table.create()


def initialize(warehouse: Warehouse) -> None:
    """Create or upgrade the history and hot tables, and insert any missing keys into the hot table."""
    history_prices = to_price_rows(warehouse.history.read())
    run_concurrently(
        warehouse.spark,
        lambda: upgrade_history(warehouse),
        lambda: warehouse.hot.insert_missing(history_prices, PRICE_KEY),
    )


def backfill(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Backfill the hot table with missing history rows since ``cutoff`` and return the inserted rows.

    Older rows are excluded; otherwise every backfill would undo the last archival run.
    """
    recent_df = to_price_rows(warehouse.history.read_since(cutoff)).filter(
        is_hot(cutoff)
    )
    missing_df = recent_df.join(
        warehouse.hot.read_since(cutoff), PRICE_KEY, "left_anti"
    )
    backfill_df = materialize(missing_df.select(*recent_df.columns), "backfill")
    warehouse.hot.append(backfill_df)
    return backfill_df


def look_up_prices(
    warehouse: Warehouse,
    since: datetime | None = None,
    before: datetime | None = None,
    store_id: str | None = None,
    ticker: str | None = None,
) -> DataFrame:
    """Return the hot table rows that match all given filters. String filters require an exact match.

    Date partitions outside the range are pruned. Files are sorted by store and ticker, so Parquet
    statistics let the reader skip non-matching row groups and pages.
    """
    prices = warehouse.hot.read_since(since, before)
    for column, compare, value in (
        ("ts", operator.ge, since),
        ("ts", operator.lt, before),
        ("store_id", operator.eq, store_id),
        ("parent_ticker", operator.eq, ticker),
    ):
        if value is not None:
            prices = prices.filter(compare(col(column), value))
    return prices


def merge_into_history(
    warehouse: Warehouse,
    records: DataFrame,
    load_id: str,
    counts_by_date: Mapping[str, int] | None = None,
) -> None:
    """Upsert records (one per key) into the history table, rewriting only the affected date partitions.

    Updated rows retain columns absent from ``records``. Each written row gets the ``load_id`` and a
    ``load_action`` of 'inserted' or 'updated'; rerunning a load with the same ID changes neither.
    ``counts_by_date`` optionally provides precomputed record counts per UTC date.
    """
    action = (
        when(isnull("before"), "inserted")
        .when(col("before.load_id") == load_id, col("before.load_action"))
        .otherwise("updated")
    )
    overrides = {
        "ts": coalesce("before.ts", "observed_at"),
        "price_index_value": col("before.price_index_value"),
        "daily_drift_velocity": col("before.daily_drift_velocity"),
        "payload_id": coalesce("payload_id", "before.payload_id"),
        "last_update_id": coalesce("last_update_id", "before.last_update_id"),
        "load_id": lit(load_id),
        "load_action": action,
    }
    warehouse.history.upsert(records, RECORD_KEY, overrides, counts_by_date)


def sync_hot(
    warehouse: Warehouse,
    records: DataFrame,
    counts_by_date: Mapping[str, int] | None = None,
) -> None:
    """Upsert records (one per key) into the hot table, regardless of their age."""
    warehouse.hot.upsert(to_price_rows(records), PRICE_KEY, counts=counts_by_date)


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    load_id: str,
    counts_by_date: Mapping[str, int] | None = None,
) -> None:
    """Upsert records into the history and hot tables. Rerunning an interrupted load completes both writes."""
    counts_by_date = (
        warehouse.history.partitions_of(records)
        if counts_by_date is None
        else counts_by_date
    )
    run_concurrently(
        warehouse.spark,
        lambda: merge_into_history(warehouse, records, load_id, counts_by_date),
        lambda: sync_hot(warehouse, records, counts_by_date),
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per key as a record with ``last_update_id``, materialized for downstream reuse."""
    with bounded_scan(updates):
        return materialize(
            latest_updates(updates).withColumnRenamed("update_id", "last_update_id"),
            "updates",
        )


def restate_history(history: StoredTable, rules: tickers.TickerRules) -> DataFrame:
    """Reapply the current ticker rules to the history table and return the rows whose ticker changed."""
    restated_df = tickers.restate(history.read(), rules)
    history.overwrite(restated_df)
    return tickers.find_ticker_changes(restated_df)


def is_aged(now: datetime, compress_after: timedelta = COMPRESS_AFTER) -> Column:
    """Return an ``aged`` column that is true if the record's week ended at least ``compress_after`` before ``now``."""
    return (date_add(week_start(), 7) <= utc_date(lit(now - compress_after))).alias(
        "aged"
    )


def compute_weekly_totals(history: DataFrame, aged_flag: Column) -> DataFrame:
    """Compute control totals for each week of the history."""
    return history.groupBy(week_start(), aged_flag).agg(
        count("*").alias("record_count"),
        count_if(~col("stock_status")).alias("oos_count"),
        coalesce(F.sum("discount_price"), lit(0))
        .cast("decimal(24,2)")
        .alias("price_sum"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )


def compact_history(
    history: DataFrame,
    path: str,
    now: datetime,
    compress_after: timedelta = COMPRESS_AFTER,
) -> DataFrame:
    """Write the history to ``path`` partitioned by week, compressing aged weeks with zstd.

    The staged partitions are published only if each week's row count matches the input.
    Returns the control totals of the written data.
    """
    spark = history.sparkSession
    aged_flag = is_aged(now, compress_after)
    table = StoredTable(spark, path, history.schema, week_start())

    def count_rows_by_week(df: DataFrame) -> list[Row]:
        return sorted(df.groupBy(week_start()).count().collect())

    aged_dirs, recent_dirs, expected_counts = run_concurrently(
        spark,
        lambda: table.stage(history.filter(aged_flag), "zstd"),
        lambda: table.stage(history.filter(~aged_flag)),
        lambda: count_rows_by_week(history),
    )
    if (
        count_rows_by_week(table.read_folders(aged_dirs + recent_dirs))
        != expected_counts
    ):
        raise CheckFailedError(
            "The compacted weeks do not hold the rows of the history"
        )
    table.publish(aged_dirs + recent_dirs)
    return compute_weekly_totals(table.read(), aged_flag)
