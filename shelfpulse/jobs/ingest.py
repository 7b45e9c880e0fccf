"""Ingest scans into the warehouse, from raw responses (the nightly run) or from parsed items.

Each load has an ID, such as its scheduled date. Its price baselines and validation results are staged under
that ID before any merge. A restart reuses them and validates only newly landed data against the same
baselines, so a load's own rows never affect the baselines used to validate it.
"""

import functools
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit, when
from pyspark.sql.types import StructType

from shelfpulse.errors import NoDataError
from shelfpulse.jobs import export, storage
from shelfpulse.operators.baselines import compute_price_baselines
from shelfpulse.operators.guardrails import (
    OUTLIER_STAT_COLUMNS,
    OUTLIER,
    PASSED,
    Guardrails,
    passed,
)
from shelfpulse.operators.records import (
    get_accepted_records,
    parse_and_resolve_products,
)
from shelfpulse.operators.reports import compute_platform_totals
from shelfpulse.operators.tickers import TickerRules, resolve_scanned
from shelfpulse.session import run_concurrently
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.sources.warehouse import VALIDATED_ITEMS, VALIDATED_PRODUCTS, Warehouse

log = logging.getLogger(__name__)

PRODUCT_KEY = ["payload_id", "product_id"]
ITEM_KEY = ["item_id"]


@dataclass(frozen=True)
class RunReport:
    """Result of a nightly run: one summary row per platform and each feed's row count for the changed dates."""

    platforms: list[Row]
    delivered_rows: dict[str, int]

    @property
    def platform_rows(self) -> dict[str, int]:
        """History row count per platform."""
        return {row.platform_name: row.total_records for row in self.platforms}

    @property
    def total_rows(self) -> int:
        """Total row count of the history table."""
        return sum(self.platform_rows.values())


def _validate_and_stage(
    staging_path: str,
    schema: StructType,
    incoming_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    history: DataFrame,
    guardrails: Guardrails,
) -> DataFrame:
    """Transform, validate and stage new rows, keyed by the first ``schema`` column. Return all staged results."""
    spark = incoming_df.sparkSession
    baseline_stats = compute_price_baselines(history)
    baselines_table = StoredTable(
        spark, f"{staging_path}-baselines", baseline_stats.schema, seed=baseline_stats
    )
    results_table = StoredTable(spark, staging_path, schema)
    unvalidated_df = incoming_df.join(
        results_table.read(), schema.names[0], "left_anti"
    )
    transformed_df, _ = run_concurrently(
        spark, lambda: transform(unvalidated_df), baselines_table.create
    )
    results_table.append(guardrails.judge(transformed_df, baselines_table.read()))
    return results_table.read()


def quarantine(
    table: StoredTable, validated_df: DataFrame, key_cols: list[str]
) -> None:
    """Idempotently append rejected rows with their rejection reason, statistics and quarantine timestamp."""
    rejected_df = validated_df.filter(~passed()).distinct()
    table.insert_missing(
        rejected_df.withColumn("quarantined_at", current_timestamp()), key_cols
    )


def read_rejection_log(warehouse: Warehouse) -> DataFrame:
    """Return records rejected by nightly runs, with their price and, for outliers, the baseline used by that run."""
    price_col, *baseline_cols = OUTLIER_STAT_COLUMNS
    return warehouse.rejected_products.read().select(
        *PRODUCT_KEY,
        col("run_ts").alias("observed_at"),
        "platform_name",
        "store_id",
        "product_name",
        "reason",
        price_col,
        *(
            when(col("reason") == OUTLIER, col(name)).alias(name)
            for name in baseline_cols
        ),
        "quarantined_at",
    )


def _quarantine_and_merge(
    warehouse: Warehouse,
    validated_df: DataFrame,
    quarantine_table: StoredTable,
    key_cols: list[str],
    load_id: str,
) -> None:
    """Quarantine rejected rows and merge accepted rows. The first key column defines arrival order."""

    def merge_accepted() -> None:
        records = materialize(
            get_accepted_records(validated_df, key_cols[0]), "accepted"
        )
        counts_by_date = warehouse.history.partitions_of(records)
        if not counts_by_date:
            raise NoDataError(
                f"No record of load {load_id} passed validation; nothing was merged"
            )
        storage.load_records(warehouse, records, load_id, counts_by_date)

    run_concurrently(
        warehouse.spark,
        lambda: quarantine(quarantine_table, validated_df, key_cols),
        merge_accepted,
    )


def run_daily(
    warehouse: Warehouse,
    payloads: DataFrame,
    tickers: TickerRules,
    load_id: str,
    guardrails: Guardrails = Guardrails(),
    baselines_since: datetime | None = None,
) -> RunReport:
    """Parse and validate landed responses, merge the accepted records, deliver the feeds and return a report.

    The outlier baselines scan two history columns starting at the date of ``baselines_since`` (default:
    the full history). All other steps read only changed date partitions. A missing table is created
    by the merge itself, so its initial rows are written only once.
    """
    spark = warehouse.spark
    if warehouse.history.exists():
        storage.upgrade_history(warehouse, export.get_undelivered_dates(warehouse))
    history = (
        warehouse.history.read_since(baselines_since)
        if baselines_since
        else warehouse.history.read()
    )

    def extract_products(unvalidated_df: DataFrame) -> DataFrame:
        return parse_and_resolve_products(unvalidated_df, tickers).filter(
            isnotnull("position")
        )

    staging_path = f"{warehouse.root}/loads/{load_id}/products"
    validated_df = _validate_and_stage(
        staging_path,
        VALIDATED_PRODUCTS,
        payloads,
        extract_products,
        history,
        guardrails,
    )
    try:
        _quarantine_and_merge(
            warehouse, validated_df, warehouse.rejected_products, PRODUCT_KEY, load_id
        )
    except NoDataError:
        run_concurrently(spark, warehouse.history.create, warehouse.hot.create)
        raise

    changed_dates = export.export_changes(warehouse)
    platform_totals, delivered_counts = run_concurrently(
        spark,
        compute_platform_totals(warehouse.daily_totals.read()).collect,
        export.audit_feeds(warehouse.delivery, changed_dates)
        .groupBy("feed")
        .sum("row_count")
        .collect,
    )
    report = RunReport(sorted(platform_totals), dict(delivered_counts))
    log.info(
        "Load %s: %d rows in the history, delivered %s",
        load_id,
        report.total_rows,
        report.delivered_rows,
    )
    for platform in report.platforms:
        log.info("Load %s: %s", load_id, platform.asDict())
    return report


def load_items(
    warehouse: Warehouse,
    items: DataFrame,
    tickers: TickerRules,
    load_id: str,
    guardrails: Guardrails = Guardrails(),
) -> None:
    """Resolve, validate and merge items that are already parsed."""
    staging_path = f"{warehouse.root}/loads/{load_id}/items"
    history = warehouse.history.read()
    resolve = functools.partial(resolve_scanned, tickers=tickers)
    validated_df = _validate_and_stage(
        staging_path, VALIDATED_ITEMS, items, resolve, history, guardrails
    )
    _quarantine_and_merge(
        warehouse, validated_df, warehouse.rejected_items, ITEM_KEY, load_id
    )


def load_updates(warehouse: Warehouse, updates: DataFrame, load_id: str) -> set[str]:
    """Merge validated records and corrections, update both feeds and return the changed dates."""
    storage.load_records(warehouse, storage.get_latest_updates(updates), load_id)
    return export.export_changes(warehouse)


def with_load_action(history: DataFrame, load_id: str) -> DataFrame:
    """Set each history row's ``load_action`` for the given load: 'inserted', 'updated' or 'kept'."""
    action = when(col("load_id") == load_id, col("load_action")).otherwise("kept")
    return history.withColumn("load_action", action)


def validate_and_route_items(
    warehouse: Warehouse,
    items: DataFrame,
    load_id: str,
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Route each item, unmodified, to the accepted or quarantine table and return their union with reasons.

    An item already in either table stays there, even if its validation result would now differ.
    """
    staging_path = f"{warehouse.root}/loads/{load_id}/unresolved-items"
    history = warehouse.history.read()
    unrouted_df = _validate_and_stage(
        staging_path, VALIDATED_ITEMS, items, lambda df: df, history, guardrails
    )
    dates = warehouse.accepted_items.partitions_of(unrouted_df)
    for table in (warehouse.accepted_items, warehouse.rejected_items):
        unrouted_df = unrouted_df.join(table.read(dates), ITEM_KEY, "left_anti")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.accepted_items.append(
            unrouted_df.filter(passed()).distinct()
        ),
        lambda: quarantine(warehouse.rejected_items, unrouted_df, ITEM_KEY),
    )
    accepted_df = warehouse.accepted_items.read().withColumn("reason", lit(PASSED))
    return accepted_df.unionByName(
        warehouse.rejected_items.read(), allowMissingColumns=True
    )
