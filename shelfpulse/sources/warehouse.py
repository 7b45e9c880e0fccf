"""Warehouse tables maintained by the jobs under a single root folder."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from shelfpulse.functions.dates import utc_date
from shelfpulse.schemas import (
    DATE,
    HISTORY,
    LONG,
    PARSED_ITEMS,
    PRICES,
    DOUBLE,
    SCANNED_PRODUCTS,
    STRING,
    TIMESTAMP,
    conform_to_schema,
    schema,
    select_fields,
    fill_missing_ts,
)
from shelfpulse.sources.feeds import FeedDelivery
from shelfpulse.sources.stored_table import StoredTable

# Lineage columns record which load wrote each row, the action taken, and the source payload or update.
# They make loads idempotent and let a stream be replayed in any order with the same result.
STORED_HISTORY = schema(
    HISTORY, load_id=STRING, load_action=STRING, payload_id=LONG, last_update_id=LONG
)
# Product names dominate the history's size. Sorting clusters identical and same-brand names for much better compression.
HISTORY_SORT_KEY = ["product_name", "product_id", "observed_at"]

# Rejected rows store the statistics they were validated against, so these survive later changes to the history.
_VALIDATION_RESULT = schema(
    reason=STRING, price=DOUBLE, median_price=DOUBLE, std_price=DOUBLE, z_score=DOUBLE
)
VALIDATED_PRODUCTS = schema(
    schema(payload_id=LONG), SCANNED_PRODUCTS, _VALIDATION_RESULT
)
VALIDATED_ITEMS = schema(PARSED_ITEMS, _VALIDATION_RESULT)
REJECTED_PRODUCTS = schema(VALIDATED_PRODUCTS, quarantined_at=TIMESTAMP)
REJECTED_ITEMS = schema(VALIDATED_ITEMS, quarantined_at=TIMESTAMP)

# Each row also records the history version up to which the totals and feeds are complete.
DAILY_TOTALS = schema(
    select_fields(HISTORY, "platform_name", "stock_status", "category"),
    observed_date=DATE,
    record_count=LONG,
    priced_count=LONG,
    price_sum=DecimalType(20, 2),
    history_version=LONG,
)


def upgraded(history: DataFrame) -> DataFrame:
    """Conform history rows from any earlier schema to ``STORED_HISTORY``, filling missing ``ts`` from ``observed_at``."""
    return fill_missing_ts(conform_to_schema(history, STORED_HISTORY))


class Warehouse:
    """The history, hot and cold price tiers, quarantine tables and feed delivery, partitioned by UTC date.

    The optional DataFrames seed the tables of the same name if those do not exist yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_history: DataFrame | None = None,
        hot_prices: DataFrame | None = None,
        cold_prices: DataFrame | None = None,
    ) -> None:
        def make_table(
            name: str, table_schema: StructType, partition: Column, **options: Any
        ) -> StoredTable:
            return StoredTable(
                spark, f"{root}/{name}", table_schema, partition, **options
            )

        history_seed = None if catalog_history is None else upgraded(catalog_history)
        observed_date, price_date, run_date = map(
            utc_date, ("observed_at", "ts", "run_ts")
        )
        self.spark = spark
        self.root = root
        self.history = make_table(
            "catalog_history",
            STORED_HISTORY,
            observed_date,
            seed=history_seed,
            compression="zstd",
            order=HISTORY_SORT_KEY,
        )
        self.hot = make_table(
            "hot_prices",
            PRICES,
            price_date,
            seed=hot_prices,
            order=["store_id", "parent_ticker"],
        )
        self.cold = make_table(
            "cold_prices",
            PRICES,
            price_date,
            seed=cold_prices,
            compression="gzip",
            deduplicate_seed=True,
        )
        self.rejected_products = make_table(
            "rejected_products", REJECTED_PRODUCTS, run_date
        )
        self.rejected_items = make_table("rejected_items", REJECTED_ITEMS, run_date)
        self.accepted_items = make_table("accepted_items", PARSED_ITEMS, run_date)
        self.daily_totals = StoredTable(spark, f"{root}/daily_totals", DAILY_TOTALS)
        self.delivery = FeedDelivery(spark, f"{root}/delivery")
        self.heartbeat_path = f"{root}/heartbeat.json"

    def tables(self) -> list[StoredTable]:
        """Return all stored tables in the warehouse."""
        return [
            table for table in vars(self).values() if isinstance(table, StoredTable)
        ]
