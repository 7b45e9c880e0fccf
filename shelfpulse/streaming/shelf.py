"""Incrementally maintained views of each listing's latest state and the active price alerts.

Both keep the maximum row per key, so arrival order and duplicates do not affect the result. A micro-batch appends
only its own latest row per key, so shuffle and write volume scale with the batch rather than the view.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from shelfpulse.operators.areas import AreaRules
from shelfpulse.operators.keyed import last_per_key
from shelfpulse.operators.spreads import (
    CITIES,
    PRODUCT_KEY,
    RECENCY_ORDER,
    compute_city_spreads,
    filter_comparable,
    is_alert,
)
from shelfpulse.schemas import (
    LISTING_KEY,
    LONG,
    PRICE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    UPDATES,
    conform_to_schema,
    schema,
    select_fields,
)
from shelfpulse.sources.matching import split_by_batch_keys
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.streaming.consumer import StreamConsumer

_LATEST_VALUE_COLUMNS = [
    "observed_at",
    "update_id",
    "product_name",
    "discount_price",
    "stock_status",
]
SHELF = schema(
    select_fields(UPDATES, *LISTING_KEY, *_LATEST_VALUE_COLUMNS),
    first_observed_at=TIMESTAMP,
)
CITY_PRICES = schema(
    select_fields(UPDATES, *PRODUCT_KEY, *RECENCY_ORDER, "update_id", "discount_price"),
    city=STRING,
)
ALERTS = schema(
    select_fields(UPDATES, *PRODUCT_KEY),
    cheapest_city=STRING,
    cheapest_price=PRICE,
    dearest_city=STRING,
    dearest_price=PRICE,
    spread=PRICE,
    spread_pct=DOUBLE,
    revision=LONG,
)


class _CompactedLog(StoredTable):
    """A merge-on-read table whose appends may repeat a key. ``combine`` deduplicates on read and during compaction."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        folders = self.folders()
        df = self.read_folders(folders)
        return (
            conform_to_schema(self.combine(df), self.schema) if len(folders) > 1 else df
        )


class _ShelfLog(_CompactedLog):
    def combine(self, df: DataFrame) -> DataFrame:
        latest = F.max(struct(*_LATEST_VALUE_COLUMNS))
        first_observed = F.min("first_observed_at")
        listings_df = df.groupBy(*LISTING_KEY).agg(
            latest.alias("newest"), first_observed.alias("first_observed_at")
        )
        return listings_df.select("*", "newest.*")


class _CityPriceLog(_CompactedLog):
    def combine(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, [*PRODUCT_KEY, "city"], *RECENCY_ORDER, "update_id")


class _AlertLog(_CompactedLog):
    """Keeps the latest ``revision`` per product. A revision with a null spread is a tombstone that clears the alert."""

    def combine(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, PRODUCT_KEY, "revision")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return super().read().filter(isnotnull("spread")).drop("revision")


class LatestShelfConsumer(StreamConsumer):
    """Maintains ``shelf``: each listing's latest price and stock status, and when it was first observed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.shelf = _ShelfLog(spark, f"{root}/shelf", SHELF)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.shelf.append(batch_df.withColumn("first_observed_at", col("observed_at")))


class SpreadAlertConsumer(StreamConsumer):
    """Maintains ``alerts``: the products whose current cross-city spread exceeds the alert threshold.

    Only products in the current batch are re-evaluated. Their stored prices are selected with a filtered scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        areas: AreaRules,
        cities: Sequence[str] = CITIES,
    ) -> None:
        super().__init__(spark, root)
        self._prices = _CityPriceLog(spark, f"{root}/prices", CITY_PRICES)
        self._areas = areas
        self._cities = cities
        self.alerts = _AlertLog(spark, f"{root}/alerts", ALERTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self._areas.with_city(filter_comparable(batch_df)).filter(
            col("city").isin(*self._cities)
        )
        self._prices.append(incoming_df)
        batch_keys_df = materialize(
            incoming_df.select(*PRODUCT_KEY).distinct(), "touched-products"
        )
        price_log_df = self._prices.read_folders(self._prices.folders())
        prices_df = split_by_batch_keys(
            price_log_df, batch_keys_df, PRODUCT_KEY, batch_keys_df.count()
        ).candidates
        alerts_df = compute_city_spreads(
            self._prices.combine(prices_df), self._cities
        ).filter(is_alert())
        self.alerts.append(
            batch_keys_df.join(alerts_df, PRODUCT_KEY, "left").withColumn(
                "revision", lit(self.alerts.version())
            )
        )
