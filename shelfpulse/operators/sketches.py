"""Single-pass approximate statistics using mergeable sketches, with fixed-size state per group even for hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    stddev_pop,
    when,
    xxhash64,
)

from shelfpulse.functions.dates import observed_date, week_start
from shelfpulse.functions.sectors import classify_sector
from shelfpulse.operators.price_index import filter_purchasable
from shelfpulse.operators.stockouts import filter_branded
from shelfpulse.schemas import LISTING_KEY

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PRICE_BANDS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2^14 HyperLogLog registers give a standard error of 0.8%. Estimates are near-exact at low cardinality.
HLL_REGISTER_BITS = 14


def _price() -> Column:
    return col("discount_price").cast("double")


def estimate_product_price_stats(
    history: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the count, population standard deviation and approximate median of non-null prices per product."""
    return (
        history.filter(isnotnull("discount_price"))
        .groupBy("product_id")
        .agg(
            count("*").alias("price_count"),
            stddev_pop(_price()).alias("std_price"),
            percentile_approx(_price(), 0.5, accuracy).alias("approx_median"),
        )
    )


def estimate_weekly_brand_counts(
    history: DataFrame, register_bits: int = HLL_REGISTER_BITS
) -> DataFrame:
    """Estimate distinct counts of products, listings and out-of-stock listings per week and brand."""

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, register_bits))

    listing_hash = xxhash64(*LISTING_KEY)
    return (
        filter_branded(history)
        .groupBy(week_start(), "brand_name")
        .agg(
            count("*").alias("record_count"),
            estimate_distinct(xxhash64("product_id")).alias("approx_products"),
            estimate_distinct(listing_hash).alias("approx_listings"),
            estimate_distinct(when(~col("stock_status"), listing_hash)).alias(
                "approx_oos_listings"
            ),
        )
    )


def estimate_price_quantiles(
    records: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate price quantiles of purchasable records per date, city and sector. Requires a ``city`` column."""
    grouped = filter_purchasable(records).groupBy(
        observed_date(), "city", classify_sector()
    )
    quantiles = grouped.agg(
        count("*").alias("price_count"),
        percentile_approx(_price(), list(PRICE_BANDS.values()), accuracy).alias(
            "bands"
        ),
    )
    return quantiles.withColumns(
        {name: col("bands")[i] for i, name in enumerate(PRICE_BANDS)}
    ).drop("bands")
