"""Export the customer feeds."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfpulse.errors import NoDataError
from shelfpulse.functions.dates import observed_date, is_on_dates
from shelfpulse.operators.price_index import (
    inflation_index,
    compute_inflation_from_totals,
)
from shelfpulse.operators.records import latest_updates, upsert_records
from shelfpulse.operators.reports import (
    daily_totals,
    latest_first_order,
    build_subscriber_feed,
)
from shelfpulse.operators.series import replace_dates
from shelfpulse.operators.stockouts import brand_rates
from shelfpulse.schemas import RECORD_KEY
from shelfpulse.session import run_concurrently
from shelfpulse.sources.feeds import FeedDelivery, Feed
from shelfpulse.sources.warehouse import Warehouse

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def export_feeds(history: DataFrame, delivery: FeedDelivery) -> None:
    """Compute both feeds from the full history and deliver all date partitions."""
    if history.isEmpty():
        raise NoDataError("The history is empty; nothing was delivered")
    run_concurrently(
        history.sparkSession,
        lambda: delivery.stockouts.deliver(brand_rates(history)),
        lambda: delivery.inflation.deliver(inflation_index(history)),
    )


def get_undelivered_dates(warehouse: Warehouse) -> set[str]:
    """Return the history dates written by any job since ``export_changes`` last completed."""
    checkpoint = warehouse.daily_totals.read().select("history_version").first()
    return warehouse.history.changed_since(
        checkpoint.history_version if checkpoint else 0
    )


def export_changes(warehouse: Warehouse) -> set[str]:
    """Incrementally update both feeds, reading only changed history partitions, and return their dates.

    A change can also affect inflation values on other dates, so that feed is recomputed from the daily
    totals and the affected dates are redelivered. All other files are left untouched. The totals are
    committed last, so an interrupted run picks up the same dates on restart.
    """
    delivery = warehouse.delivery
    history_version = warehouse.history.version()
    changed_dates = get_undelivered_dates(warehouse)
    changed_df = warehouse.history.read(changed_dates)

    def deliver_inflation() -> list[str]:
        totals = replace_dates(
            daily_totals(changed_df), warehouse.daily_totals.read(), changed_dates
        )
        staged_dirs = warehouse.daily_totals.stage(
            totals.withColumn("history_version", lit(history_version))
        )
        delivery.inflation.deliver_changes(
            compute_inflation_from_totals(
                warehouse.daily_totals.read_folders(staged_dirs)
            ),
            changed_dates,
        )
        return staged_dirs

    staged_totals, _ = run_concurrently(
        warehouse.spark,
        deliver_inflation,
        lambda: delivery.stockouts.deliver(brand_rates(changed_df), changed_dates),
    )
    warehouse.daily_totals.publish(staged_totals)
    return changed_dates


def audit_feeds(
    delivery: FeedDelivery, dates: Collection[str] | None = None
) -> DataFrame:
    """Return the path, row count, control total and size of each feed partition for ``dates`` (default: all)."""
    stockout_files = delivery.stockouts.files(
        F.sum("oos_rate").alias("value_sum"), dates=dates
    )
    inflation_files = delivery.inflation.files(
        F.sum("index_value").alias("value_sum"), dates=dates
    )
    files_by_partition = stockout_files.union(inflation_files).groupBy(
        "feed", "observed_date", "partition_path"
    )
    return files_by_partition.agg(
        *(F.sum(name).alias(name) for name in ("row_count", "value_sum", "size_kb"))
    )


def build_daily_summary(delivery: FeedDelivery) -> DataFrame:
    """Join daily stockout totals to the inflation feed, keeping dates present in either feed."""
    stockouts_by_date = delivery.stockouts.read().groupBy("observed_date")
    totals = stockouts_by_date.agg(
        count("*").alias("brand_rows"),
        F.sum("total_products").alias("total_products"),
        F.sum("oos_products").alias("oos_products"),
        F.sum("oos_rate").alias("oos_rate_sum"),
    )
    return totals.join(delivery.inflation.read(), "observed_date", "full").fillna(
        0, totals.columns
    )


def refresh_stockouts(history: DataFrame, updates: DataFrame, feed: Feed) -> list[str]:
    """Redeliver the brand stockout feed for the dates affected by ``updates`` and return those dates.

    The result is the same whether or not the updates were already merged into the history.
    """
    dates = sorted(
        day
        for (day,) in updates.select(observed_date().cast("string"))
        .distinct()
        .collect()
    )
    required_cols = [*RECORD_KEY, "brand_name", "stock_status"]
    deduplicated_updates = latest_updates(updates.select("update_id", *required_cols))
    merged_df = upsert_records(
        history.filter(is_on_dates("observed_at", dates)).select(*required_cols),
        deduplicated_updates,
    )
    feed.deliver(brand_rates(merged_df), dates)
    return dates


def publish_subscriber_feed(history: DataFrame, path: str) -> DataFrame:
    """Write the subscriber feed to a new directory as one JSON Lines file, newest first, and read it back."""
    feed = build_subscriber_feed(history)
    feed.repartition(1).sortWithinPartitions(*latest_first_order("ts")).write.options(
        **_JSON_OPTIONS
    ).json(path)
    return (
        history.sparkSession.read.schema(feed.schema)
        .options(**_JSON_OPTIONS)
        .json(path)
    )
