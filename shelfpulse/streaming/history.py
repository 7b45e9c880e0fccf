"""Streaming upserts into the history and hot price tables."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from shelfpulse.functions.dates import observed_date
from shelfpulse.jobs.ingest import PRODUCT_KEY, quarantine
from shelfpulse.jobs.storage import merge_into_history, sync_hot
from shelfpulse.operators.baselines import compute_price_baselines
from shelfpulse.operators.guardrails import Guardrails
from shelfpulse.operators.records import (
    get_accepted_records,
    latest_updates,
    parse_and_resolve_products,
)
from shelfpulse.operators.tickers import TickerRules
from shelfpulse.schemas import RECORD, RECORD_KEY, conform_to_schema
from shelfpulse.session import run_concurrently
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.sources.tables import repartition_payloads
from shelfpulse.sources.warehouse import VALIDATED_PRODUCTS, Warehouse
from shelfpulse.streaming.consumer import StreamConsumer


def _read_versioned_rows(
    history: StoredTable, arrivals: DataFrame, version_col: str
) -> DataFrame:
    """Read history rows with a non-null ``version_col`` from the date partitions present in ``arrivals``.

    An uncommitted history usually has no such rows, which Spark can determine from its columns alone. In that
    case, scanning ``arrivals`` for its dates is skipped.
    """
    has_version = isnotnull(version_col)
    is_unversioned = (
        not history.exists() and history.read().filter(has_version).isEmpty()
    )
    return history.read(
        [] if is_unversioned else history.partitions_of(arrivals)
    ).filter(has_version)


def _count_records_by_date(
    df: DataFrame, should_upsert: Column
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the upsert and total record counts per UTC date in one scan, omitting zero counts."""
    daily_df = df.groupBy(observed_date()).agg(
        count_if(should_upsert).alias("won"), count("*").alias("total")
    )
    counts = daily_df.select(
        col("observed_date").cast("string"), "won", "total"
    ).collect()
    return {day: upserts for day, upserts, _ in counts if upserts}, {
        day: total for day, _, total in counts
    }


def _upsert_by_version(
    warehouse: Warehouse,
    records_df: DataFrame,
    version_col: str,
    supersedes: Callable[[Column, Column], Column],
    load_id: str,
    arrivals: DataFrame | None = None,
) -> None:
    """Upsert records whose key has no stored version, or whose ``version_col`` ``supersedes`` the stored one.

    A stored row retains its version even after another writer replaces its values, so replaying a record
    is a no-op. The hot table is synced with the history row for every key in the batch, which recovers
    a batch that was committed to only one of the two tables. ``arrivals`` optionally provides rows that
    cover the same dates as ``records_df`` but are cheaper to scan.
    """
    history = warehouse.history
    record_struct = struct(*RECORD.names)
    versioned_df = _read_versioned_rows(
        history, records_df if arrivals is None else arrivals, version_col
    )
    existing_df = versioned_df.select(
        *RECORD_KEY, col(version_col).alias("rival"), record_struct.alias("stored")
    )
    joined_df = materialize(
        records_df.join(existing_df, RECORD_KEY, "left"), "contested-records"
    )
    should_upsert = isnull("rival") | supersedes(col(version_col), col("rival"))
    current_df = joined_df.select(
        when(should_upsert, record_struct).otherwise(col("stored")).alias("row")
    ).select("row.*")
    upsert_counts, total_counts = _count_records_by_date(joined_df, should_upsert)
    run_concurrently(
        warehouse.spark,
        lambda: merge_into_history(
            warehouse, joined_df.filter(should_upsert), load_id, upsert_counts
        ),
        lambda: sync_hot(warehouse, current_df, total_counts),
    )


class UpdateConsumer(StreamConsumer):
    """Upserts validated records and corrections, keeping the highest ``update_id`` per key in any arrival order."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/updates")
        self.warehouse = warehouse

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = latest_updates(batch_df).withColumnRenamed(
            "update_id", "last_update_id"
        )
        _upsert_by_version(
            self.warehouse,
            records_df,
            "last_update_id",
            operator.gt,
            f"updates-{batch_id}",
            arrivals=batch_df,
        )


class PayloadConsumer(StreamConsumer):
    """Filters, flattens, resolves, validates and upserts payloads as they arrive.

    Outliers are detected against baselines snapshotted on the stream's first run, and the lowest ``payload_id``
    is kept per key. The result is therefore independent of arrival order and micro-batch boundaries.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tickers: TickerRules,
        guardrails: Guardrails = Guardrails(),
    ) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/payloads")
        self.warehouse = warehouse
        self._tickers = tickers
        self._guardrails = guardrails
        baselines_df = compute_price_baselines(warehouse.history.read())
        self._baselines = StoredTable(
            self.spark, f"{self.root}/baselines", baselines_df.schema, seed=baselines_df
        )

    def renew_baselines(self) -> None:
        """Recompute the baselines for future payloads from the current history. Call only while the stream is drained."""
        self._baselines.overwrite(
            compute_price_baselines(self.warehouse.history.read())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        products_df, _ = run_concurrently(
            self.spark,
            lambda: parse_and_resolve_products(
                repartition_payloads(batch_df), self._tickers
            ),
            self._baselines.create,
        )
        results_df = self._guardrails.judge(
            products_df.filter(isnotnull("position")), self._baselines.read()
        )
        validated_df = materialize(
            conform_to_schema(results_df, VALIDATED_PRODUCTS), "verdicts"
        )
        accepted_df = get_accepted_records(validated_df, "payload_id")
        run_concurrently(
            self.spark,
            lambda: quarantine(
                self.warehouse.rejected_products, validated_df, PRODUCT_KEY
            ),
            lambda: _upsert_by_version(
                self.warehouse,
                accepted_df,
                "payload_id",
                operator.lt,
                f"payloads-{batch_id}",
            ),
        )
