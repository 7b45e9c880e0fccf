"""Queries for approximate statistics and model predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import brand_model, sector_model, stockout_model
from shelfpulse.operators import sketches
from shelfpulse.plans.common import read_history_with_city, read_history, read_tickers

NEW_PRODUCTS_FROM = datetime(2026, 2, 1, tzinfo=UTC)
FORECAST_FROM = date(2026, 2, 15)


def approx_sku_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per product in a single pass, with an approximate median."""
    return sketches.estimate_product_price_stats(read_history(spark, data_dir))


def approx_brand_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct counts of products, listings and out-of-stock listings per brand."""
    return sketches.estimate_weekly_brand_counts(read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price quantiles per city and sector, which are robust to a few outliers."""
    return sketches.estimate_price_quantiles(read_history_with_city(spark, data_dir))


def sector_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = NEW_PRODUCTS_FROM
) -> DataFrame:
    """Predict each product's sector from its name, alongside the sector derived from its category."""
    return sector_model.classify_products(read_history(spark, data_dir), test_from)


def stockout_forecast(
    spark: SparkSession, data_dir: str, test_from: date = FORECAST_FROM
) -> DataFrame:
    """Predict the stockout probability of each test-period record using the data available that morning."""
    return stockout_model.forecast(read_history(spark, data_dir), test_from)


def ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tickers for unresolved and misspelled brands, with supporting evidence for manual review."""
    return brand_model.suggest_tickers(
        read_history(spark, data_dir), read_tickers(spark, data_dir)
    )
