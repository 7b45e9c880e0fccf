"""Summary reports on the history table: per-platform totals and the latest records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from shelfpulse.functions.dates import observed_date
from shelfpulse.operators.price_index import (
    compute_category_totals,
    mean_price_where,
    staples_index,
)
from shelfpulse.schemas import HISTORY, LISTING_KEY, RECORD_KEY, fill_missing_ts

SPOT_CHECK_ROWS = 20
FEED_ROWS = 100


def daily_totals(history: DataFrame) -> DataFrame:
    """Aggregate the history into counts and price sums per date, platform, category and stock status."""
    return compute_category_totals(history, "platform_name", "stock_status")


def compute_platform_totals(totals: DataFrame) -> DataFrame:
    """Roll up ``daily_totals`` to record count, in-stock count and mean price per platform, plus the overall count."""
    record_count = col("record_count")
    platform_totals = totals.groupBy("platform_name").agg(
        F.sum(record_count).alias("total_records"),
        F.sum(when(col("stock_status"), record_count).otherwise(0)).alias(
            "in_stock_count"
        ),
        mean_price_where(lit(True)).alias("avg_discount_price"),
    )
    return platform_totals.withColumn(
        "all_records", F.sum("total_records").over(Window.partitionBy())
    )


def latest_first_order(*timestamp_columns: str) -> list[Column | str]:
    """Return a deterministic sort order: the given timestamps and ``observed_at`` descending, then the listing key."""
    return [*(desc(name) for name in (*timestamp_columns, "observed_at")), *LISTING_KEY]


def get_latest_ticker_tags(
    history: DataFrame, count: int = SPOT_CHECK_ROWS
) -> DataFrame:
    """Return the product name, brand and ticker of the ``count`` most recently observed records."""
    tags = history.select(*RECORD_KEY, "product_name", "brand_name", "parent_ticker")
    return tags.orderBy(*latest_first_order()).limit(count)


def build_subscriber_feed(history: DataFrame, count: int = FEED_ROWS) -> DataFrame:
    """Return the latest ``count`` records by ``ts``, joined with the staples index and drift for their date."""
    columns = ["ts", *RECORD_KEY, "category"]
    latest_records = (
        fill_missing_ts(history)
        .select(*columns)
        .orderBy(*latest_first_order("ts"))
        .limit(count)
    )
    signal_sources = {
        "price_index_value": "index_value",
        "daily_drift_velocity": "drift_dod",
    }
    signal_columns = [
        col(source).try_cast(HISTORY[name].dataType).alias(name)
        for name, source in signal_sources.items()
    ]
    latest_with_date = latest_records.select("*", observed_date())
    return latest_with_date.join(
        staples_index(history), "observed_date", "left"
    ).select(*columns, *signal_columns)
