"""Stockout rates and their velocity (rate of change)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    when,
)

from shelfpulse.functions.dates import observed_date, with_observed_at
from shelfpulse.functions.numbers import percent
from shelfpulse.operators.areas import AreaRules
from shelfpulse.operators.series import daily_change, forward_fill_dates, with_ema

EMA_SPAN = 3
WATCHED_ZONES = ("Ketmoor Park", "Jubrin Cross", "Fazgate Docks")


def stock_count_aggregates() -> list[Column]:
    """Return aggregate expressions counting all rows (``total_products``) and out-of-stock rows (``oos_products``)."""
    return [
        count("*").alias("total_products"),
        count_if(~col("stock_status")).alias("oos_products"),
    ]


def stockout_rate() -> Column:
    """Return ``oos_products`` as a percentage of ``total_products``."""
    return percent("oos_products", "total_products")


def filter_branded(records: DataFrame) -> DataFrame:
    """Keep records with a non-null brand. '' and 'Unknown' are treated as regular brands."""
    return with_observed_at(records).filter(isnotnull("brand_name"))


def brand_rates(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the daily stockout rate per platform and brand, counting each product once per store and observation."""
    grouped = filter_branded(records).groupBy(
        *by, observed_date(), "platform_name", "brand_name"
    )
    return grouped.agg(*stock_count_aggregates()).withColumn(
        "oos_rate", stockout_rate()
    )


def compute_distinct_brand_rates(records: DataFrame) -> DataFrame:
    """Compute daily brand stockouts over distinct products, counting those out of stock in any and in all records."""
    product_groups = filter_branded(records).groupBy(
        observed_date(), "platform_name", "brand_name", "product_id"
    )
    is_oos = ~col("stock_status")
    return (
        product_groups.agg(
            bool_or(is_oos).alias("out_somewhere"),
            bool_and(is_oos).alias("out_everywhere"),
        )
        .groupBy("observed_date", "platform_name", "brand_name")
        .agg(
            count("*").alias("total_products"),
            count_if("out_somewhere").alias("oos_products"),
            count_if("out_everywhere").alias("sold_out_products"),
        )
        .withColumn("oos_rate", stockout_rate())
    )


def with_velocity(
    daily_counts: DataFrame, series_key: Sequence[str], span: float = EMA_SPAN
) -> DataFrame:
    """Add the stockout rate (``sr``), its daily change (``svv``) and the EMA of that change (``svv_ema``)."""
    rates = daily_counts.withColumn("sr", stockout_rate()).withColumn(
        "svv", daily_change("sr", series_key)
    )
    return with_ema(rates, "svv", "svv_ema", span, series_key)


def count_stock_by_zone(
    records: DataFrame, areas: AreaRules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute stock counts per date and zone, pre-aggregating by store so zone rules run once per store and day."""
    store_counts = (
        with_observed_at(records)
        .groupBy(*by, observed_date(), "store_id")
        .agg(*stock_count_aggregates())
    )
    return (
        areas.with_zone(store_counts)
        .groupBy(*by, "observed_date", "zone")
        .agg(
            F.sum("total_products").alias("total_products"),
            (F.sum("total_products") - F.sum("oos_products")).alias(
                "in_stock_products"
            ),
            F.sum("oos_products").alias("oos_products"),
        )
    )


def zone_velocity(
    records: DataFrame,
    areas: AreaRules,
    by: Sequence[str] = (),
    span: float = EMA_SPAN,
    every_day: bool = False,
) -> DataFrame:
    """Compute the depletion signal per zone: daily stockout rate, velocity and smoothed velocity.

    If ``every_day`` is set, missing dates between a zone's first and last scan are forward-filled so the EMA
    decays by calendar day. These rows are flagged as ``filled``, have zero counts and keep the last observed rate.
    """
    zone_counts = count_stock_by_zone(records, areas, by)
    series_key = [*by, "zone"]
    if not every_day:
        return with_velocity(zone_counts, series_key, span)
    filled_counts = forward_fill_dates(
        zone_counts.withColumn("scanned_on", col("observed_date")), series_key
    )
    is_filled = col("scanned_on") < col("observed_date")
    count_columns = ("total_products", "in_stock_products", "oos_products")
    observed_counts = {
        name: when(is_filled, 0).otherwise(col(name)) for name in count_columns
    }
    return (
        with_velocity(filled_counts, series_key, span)
        .withColumns({**observed_counts, "filled": is_filled})
        .drop("scanned_on")
    )


def compute_store_brand_velocity(
    records: DataFrame, span: float = EMA_SPAN
) -> DataFrame:
    """Compute the daily stockout rate, velocity and smoothed velocity per store and brand."""
    series_key = ["store_id", "brand_name"]
    return with_velocity(
        filter_branded(records)
        .groupBy(*series_key, observed_date())
        .agg(*stock_count_aggregates()),
        series_key,
        span,
    )


def filter_watched_zones(
    velocity: DataFrame, by: Sequence[str], zones: Sequence[str] = WATCHED_ZONES
) -> DataFrame:
    """Filter daily zone rows to the watched zones. A ``by`` group with no watched zones keeps all its rows."""
    is_watched = col("zone").isin(*zones)
    flagged = velocity.withColumn(
        "has_watched", bool_or(is_watched).over(Window.partitionBy(*by))
    )
    return flagged.filter(is_watched | ~col("has_watched")).drop("has_watched")
