"""Plans for store locations and price comparisons across cities and platforms."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import spreads
from shelfpulse.operators.areas import build_store_directory
from shelfpulse.plans.common import read_history_with_city, read_areas, read_history


def _listings_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_areas(spark, data_dir).with_city(
        spreads.get_latest_listing_prices(read_history(spark, data_dir))
    )


def store_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store ID with its zone, city, record count and product count."""
    return build_store_directory(
        read_history(spark, data_dir), read_areas(spark, data_dir)
    )


def regional_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's latest prices into one column per city."""
    return spreads.build_price_matrix(_listings_with_city(spark, data_dir))


def regional_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cheapest and most expensive city by latest price, and the spread between them."""
    return spreads.compute_city_spreads(_listings_with_city(spark, data_dir))


def spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose cross-city spread exceeds 15 percent, with display labels."""
    return spreads.build_spread_alerts(regional_spreads(spark, data_dir))


def top_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 products with the largest cross-city percentage spread."""
    return spreads.get_top_spreads(regional_spreads(spark, data_dir))


def daily_spread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cross-city spreads as of each historical date to track their size and persistence."""
    return spreads.compute_spread_history(read_history_with_city(spark, data_dir))


def cross_platform_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap between platforms per product, city and date."""
    return spreads.compute_platform_gaps(read_history_with_city(spark, data_dir))
