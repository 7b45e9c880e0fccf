"""Queries that track listings and products over time."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import listings
from shelfpulse.operators.identity import build_identity_groups
from shelfpulse.plans.common import read_history


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's stockout periods with their time to restock."""
    return listings.find_stockout_periods(read_history(spark, data_dir))


def listing_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history with a validity interval per price (SCD Type 2)."""
    return listings.build_price_versions(read_history(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and dropped products per store and week."""
    return listings.compute_weekly_churn(read_history(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same product across platforms, renames and relaunches."""
    return build_identity_groups(read_history(spark, data_dir))
