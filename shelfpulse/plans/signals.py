"""Plans for daily market signals: stockouts, price indexes and indicators that combine them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfpulse.operators import anomalies, price_index, stockouts
from shelfpulse.operators.areas import OTHER_AREA, explode_regions
from shelfpulse.plans.common import NOW, read_areas, read_federated, read_history
from shelfpulse.sources.tables import read_table


def brand_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-stock rate per platform and brand from record counts."""
    return stockouts.brand_rates(read_history(spark, data_dir))


def brand_stockouts_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-stock rate per platform and brand from distinct product counts."""
    return stockouts.compute_distinct_brand_rates(read_history(spark, data_dir))


def stockout_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily stockout rate, day-over-day velocity and smoothed velocity."""
    return stockouts.zone_velocity(
        read_history(spark, data_dir), read_areas(spark, data_dir)
    )


def calendar_filled_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's stockout velocity per calendar day, forward-filling and flagging days without a scan."""
    return stockouts.zone_velocity(
        read_history(spark, data_dir), read_areas(spark, data_dir), every_day=True
    )


def store_brand_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stockout velocity, smoothed separately for each store and brand."""
    return stockouts.compute_store_brand_velocity(read_history(spark, data_dir))


def target_zone_velocity(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute stockout velocity for each region's watched zones, or for all its zones if none are watched."""
    areas = read_areas(spark, data_dir)
    regional_records = explode_regions(
        areas.with_city(read_federated(spark, data_dir, now, ["stock_status"]))
    )
    watched_zone_velocity = stockouts.filter_watched_zones(
        stockouts.zone_velocity(regional_records, areas, ["region"]), ["region"]
    )
    return watched_zone_velocity.select(
        "region", "zone", "observed_date", "sr", "svv", "svv_ema"
    )


def sector_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean prices for each basket sector and for products outside the basket."""
    return price_index.compute_sector_prices(read_history(spark, data_dir))


def food_inflation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weighted daily price index of dairy, produce and staples, with its day-over-day change."""
    return price_index.inflation_index(read_history(spark, data_dir))


def staples_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted price index of in-stock essentials, with its daily drift and rolling volatility."""
    return price_index.staples_index(read_history(spark, data_dir))


def latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staples index level, drift and volatility for the latest date."""
    return staples_index(spark, data_dir).orderBy(desc("observed_date")).limit(1)


def city_staples_index(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute the staples index, drift and volatility per city from the hot and cold tiers."""
    prices = read_federated(
        spark, data_dir, now, ["category", "discount_price", "stock_status"]
    )
    records = read_areas(spark, data_dir).with_city(prices)
    return price_index.staples_index(
        records.filter(col("city") != OTHER_AREA), ["city"]
    )


def basket_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily basket-weighted average price of essentials, with its drift."""
    return price_index.compute_basket_vwap(
        read_history(spark, data_dir), read_table(spark, data_dir, "basket_weights")
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per sector from listings matched across consecutive observation dates."""
    return price_index.matched_index(read_history(spark, data_dir))


def drift_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which the staples index drift falls outside its recent volatility band."""
    return anomalies.detect_drift_spikes(staples_index(spark, data_dir))


def macro_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and zones where both prices and stockouts rise, indicating a supply anomaly."""
    return anomalies.detect_breakouts(
        staples_index(spark, data_dir), stockout_velocity(spark, data_dir)
    )


def drift_velocity_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each zone's stockout velocity with the price drift 0 to 7 days later."""
    return anomalies.compute_lead_lag(
        staples_index(spark, data_dir), stockout_velocity(spark, data_dir)
    )


def price_response_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress next-day price changes on zone stockout velocity for each sector."""
    return anomalies.fit_price_response(
        read_history(spark, data_dir), read_areas(spark, data_dir)
    )
