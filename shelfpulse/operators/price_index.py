"""Daily price indexes of the essentials basket."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    exp,
    isnotnull,
    lag,
    lit,
    log,
    try_divide,
    when,
)

from shelfpulse.functions.dates import observed_date, with_observed_at
from shelfpulse.functions.numbers import is_finite, mean_price
from shelfpulse.functions.sectors import BASKET, OTHER_SECTOR, Sector, classify_sector
from shelfpulse.operators.series import (
    date_ordered_window,
    daily_drift,
    filled,
    forward_fill_dates,
    previous_distinct_date,
    rolling_volatility,
    cumulative_window,
    full_series_window,
)
from shelfpulse.schemas import LISTING_KEY, LISTING_SORT_KEY

VOLATILITY_WINDOW_ROWS = 7

# The additive measures from which every mean price is derived.
TOTAL_COLUMNS = ["record_count", "priced_count", "price_sum"]


def compute_category_totals(records: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate counts and exact price sums per date, category and ``by``.

    This is the only step of an index that scans every record; categories are mapped to sectors afterwards.
    """
    return (
        with_observed_at(records)
        .groupBy(*by, observed_date(), "category")
        .agg(
            count("*").alias("record_count"),
            count("discount_price").alias("priced_count"),
            F.sum("discount_price").alias("price_sum"),
        )
    )


def mean_price_where(condition: Column) -> Column:
    """Return an aggregate expression for the mean price over the totals that match ``condition``."""
    price_sum, priced_count = (
        F.sum(when(condition, col(name))) for name in ("price_sum", "priced_count")
    )
    return try_divide(price_sum.cast("double"), priced_count)


def compute_sector_prices(
    records: DataFrame, basket: Sequence[Sector] = BASKET
) -> DataFrame:
    """Compute each sector's daily mean price over all records and over in-stock records."""
    return (
        compute_category_totals(records, "stock_status")
        .groupBy("observed_date", classify_sector(basket=basket))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("priced_count").alias("priced_count"),
            mean_price_where(lit(True)).alias("avg_price"),
            mean_price_where(col("stock_status")).alias("in_stock_avg_price"),
        )
    )


def compute_weighted_index(
    totals: DataFrame,
    by: Sequence[str] = (),
    basket: Sequence[Sector] = BASKET,
    fallback: bool = True,
) -> DataFrame:
    """Compute gap-filled daily sector means and their weighted sum ``index_value`` from totals with a sector.

    Only dates with a basket record get a row. With ``fallback``, a series that has no basket record
    at all assigns every record to the last sector. A sector without any price contributes 0: the
    weights are never renormalized.
    """
    sector = col("sector")
    daily_means = totals.groupBy(*by, "observed_date").agg(
        *(
            mean_price_where(sector == component.label).alias(component.price_column)
            for component in basket
        ),
        mean_price_where(lit(True)).alias("overall_price"),
        bool_or(sector != OTHER_SECTOR).alias("in_basket"),
    )
    use_fallback = col("falls_back")
    fallback_column = basket[-1].price_column
    index_rows = (
        daily_means.withColumn(
            "falls_back", ~bool_or("in_basket").over(full_series_window(by)) & fallback
        )
        .filter(col("in_basket") | use_fallback)
        .withColumn(
            fallback_column,
            when(use_fallback, col("overall_price")).otherwise(col(fallback_column)),
        )
    )
    filled_means = [
        filled(component.price_column, by).alias(component.price_column)
        for component in basket
    ]
    index = functools.reduce(
        operator.add,
        (col(component.price_column) * component.weight for component in basket),
    )
    return index_rows.select(*by, "observed_date", *filled_means).withColumn(
        "index_value", index
    )


def inflation_index(
    records: DataFrame,
    by: Sequence[str] = (),
    basket: Sequence[Sector] = BASKET,
    fallback: bool = True,
) -> DataFrame:
    """Compute the inflation feed: the basket index over all records, with its day-over-day change."""
    return compute_inflation_from_totals(
        compute_category_totals(records, *by), by, basket, fallback
    )


def compute_inflation_from_totals(
    totals: DataFrame,
    by: Sequence[str] = (),
    basket: Sequence[Sector] = BASKET,
    fallback: bool = True,
) -> DataFrame:
    """Compute the inflation feed from ``compute_category_totals`` output, which can be updated incrementally by date."""
    index = compute_weighted_index(
        totals.select("*", classify_sector(basket=basket)), by, basket, fallback
    )
    return index.withColumn("inflation_dod", daily_drift("index_value", by))


def staples_index(
    records: DataFrame,
    by: Sequence[str] = (),
    basket: Sequence[Sector] = BASKET,
    fallback: bool = True,
    volatility_rows: int = VOLATILITY_WINDOW_ROWS,
    every_day: bool = False,
) -> DataFrame:
    """Compute the drift signal: the basket index over in-stock records, with its drift and rolling volatility.

    With ``every_day``, the index is forward-filled over days without a scan, so the volatility spans calendar days.
    """
    in_stock_sector = when(
        col("stock_status"), classify_sector(basket=basket)
    ).otherwise(OTHER_SECTOR)
    totals = compute_category_totals(records, *by, "stock_status").withColumn(
        "sector", in_stock_sector
    )
    index = compute_weighted_index(totals, by, basket, fallback)
    return (
        (forward_fill_dates(index, by) if every_day else index)
        .withColumn("drift_dod", daily_drift("index_value", by))
        .withColumn(
            "volatility_7d", rolling_volatility("drift_dod", volatility_rows, by)
        )
    )


def compute_basket_vwap(
    records: DataFrame, weights: DataFrame, basket: Sequence[Sector] = BASKET
) -> DataFrame:
    """Compute the daily weighted average price of the basket products, with its drift.

    Prices are averaged per product and day before joining the weights, so frequently polled products
    neither gain weight nor skew the join.
    """
    priced_records = with_observed_at(records).filter(
        isnotnull("discount_price") & (classify_sector(basket=basket) != OTHER_SECTOR)
    )
    daily_prices = priced_records.groupBy(observed_date(), "product_id").agg(
        mean_price("discount_price").alias("price")
    )
    weight = col("basket_weight")
    return (
        daily_prices.join(
            weights.filter((weight > 0) & is_finite(weight)), "product_id"
        )
        .groupBy("observed_date")
        .agg(
            count("*").alias("product_count"),
            F.sum(weight).alias("weight_sum"),
            (F.sum(weight * col("price")) / F.sum(weight)).alias("vwap"),
        )
        .withColumn("drift_dod", daily_drift("vwap"))
    )


def filter_purchasable(records: DataFrame) -> DataFrame:
    """Return the in-stock records with a positive price."""
    return with_observed_at(records).filter(
        col("stock_status") & (col("discount_price") > 0)
    )


def compute_listing_price_changes(
    records: DataFrame, basket: Sequence[Sector] = BASKET
) -> DataFrame:
    """Compute the previous purchasable date and the log price ratio since then, per sector, listing and date."""
    series_key = [*LISTING_SORT_KEY, "sector"]
    daily_groups = filter_purchasable(records).groupBy(
        classify_sector(basket=basket), *LISTING_KEY, observed_date()
    )
    return daily_groups.agg(mean_price("discount_price").alias("price")).select(
        *series_key,
        "observed_date",
        lag("observed_date")
        .over(date_ordered_window(series_key))
        .alias("previous_date"),
        log(col("price") / lag("price").over(date_ordered_window(series_key))).alias(
            "log_ratio"
        ),
    )


def matched_index(records: DataFrame, basket: Sequence[Sector] = BASKET) -> DataFrame:
    """Compute a chained Jevons index per sector, starting at 100.

    Each link is the geometric mean of the price ratios of the listings purchasable both on a date and on
    the sector's previous date, so assortment changes are not mistaken for price changes.
    """
    price_changes = (
        compute_listing_price_changes(records, basket)
        .groupBy("sector", "observed_date", "previous_date")
        .agg(count("*").alias("listings"), avg("log_ratio").alias("log_link"))
    )
    is_matched = col("previous_date") == col("sector_previous_date")
    links = (
        price_changes.withColumn(
            "sector_previous_date", previous_distinct_date("observed_date", ["sector"])
        )
        .groupBy("sector", "observed_date")
        .agg(
            F.sum(when(is_matched, col("listings")).otherwise(0)).alias(
                "matched_listings"
            ),
            F.sum(when(is_matched, col("log_link")).otherwise(0.0)).alias("log_link"),
        )
    )
    return links.select(
        "sector",
        "observed_date",
        "matched_listings",
        exp("log_link").alias("daily_link"),
        (100 * exp(F.sum("log_link").over(cumulative_window(["sector"])))).alias(
            "index_value"
        ),
    )
