"""Price outlier detection, with supporting statistics for each outlier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    try_divide,
    unix_date,
)

from shelfpulse.functions.dates import observed_date
from shelfpulse.functions.numbers import parse_number
from shelfpulse.functions.zscore import OutlierRule, median_price, std_price, z_score
from shelfpulse.operators.baselines import (
    moment_aggregates,
    build_price_histogram,
    scatter,
    summarize_histogram,
)
from shelfpulse.operators.keyed import lookup
from shelfpulse.schemas import RECORD_KEY
from shelfpulse.sources.scratch import materialize

LOOKBACK_DAYS = 30

# Loosens the prefilter threshold so that rounding errors cannot exclude a candidate date.
_PREFILTER_MARGIN = 0.999


def _outlier_stat_columns(price: Column) -> list[Column]:
    return [
        col("price_count").alias("history_count"),
        median_price(),
        std_price(),
        z_score(price),
    ]


def find_incoming_outliers(
    items: DataFrame, baselines: DataFrame, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Return the parsed items whose sale price is an outlier against their product's baseline."""
    prices = items.select(
        "item_id", "product_id", parse_number("discount_price").alias("price")
    )
    price = col("price")
    outliers = lookup(prices, baselines, ["product_id"], "inner").filter(
        rule.flags(price)
    )
    return outliers.select(*prices.columns, *_outlier_stat_columns(price)).distinct()


def _find_candidate_dates(
    histogram: DataFrame, rule: OutlierRule, lookback_days: int
) -> DataFrame:
    """Prefilter to the dates on which a product could have an outlier, with its min and max price.

    The median lies within one standard deviation of the mean, so a price more than z deviations from
    the median is more than z - 1 from the mean. Unlike a rolling median, a rolling mean is cheap to compute.
    """
    daily_stats = histogram.groupBy("product_id", "observed_date").agg(
        (F.min("cents") / 100).alias("lowest"),
        (F.max("cents") / 100).alias("highest"),
        *(moment.alias(name) for name, moment in moment_aggregates().items()),
    )
    # Subtract two cumulative sums so that the cost is independent of the lookback length.
    product_window = Window.partitionBy("product_id").orderBy("day")
    prior_window, expired_window = (
        product_window.rangeBetween(Window.unboundedPreceding, -offset)
        for offset in (1, lookback_days + 1)
    )
    rolling_stats = daily_stats.withColumn(
        "day", unix_date("observed_date")
    ).withColumns(
        {
            name: F.sum(name).over(prior_window)
            - coalesce(F.sum(name).over(expired_window), lit(0))
            for name in moment_aggregates()
        }
    )
    mean = try_divide(col("total").cast("double"), "price_count") / 100
    max_deviation = greatest(col("highest") - mean, mean - col("lowest"))
    return (
        rolling_stats.select(
            "*", scatter(col("price_count"), col("total"), col("squares"))
        )
        .filter(
            (max_deviation >= std_price() * (rule.max_z - 1) * _PREFILTER_MARGIN)
            & rule.testable()
        )
        .select("product_id", "observed_date", "lowest", "highest")
    )


def _compute_lookback_baselines(
    candidates: DataFrame, histogram: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute the baseline over the ``lookback_days`` days before each candidate date.

    The range join bins dates into blocks of ``lookback_days`` days, so each lookback window spans
    at most its date's block and the previous one.
    """
    block = floor(unix_date("observed_date") / lookback_days)
    binned_histogram = histogram.withColumn("block", block).withColumnRenamed(
        "observed_date", "price_date"
    )
    lookback_histogram = (
        candidates.withColumn("block", explode(array(block - 1, block)))
        .join(binned_histogram, ["product_id", "block"])
        .filter(datediff("observed_date", "price_date").between(1, lookback_days))
        .groupBy(*candidates.columns, "cents")
        .agg(F.sum("n").alias("n"))
    )
    return summarize_histogram(lookback_histogram, candidates.columns)


def find_rolling_outliers(
    history: DataFrame,
    rule: OutlierRule = OutlierRule(),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return stored prices that are outliers against their product's previous ``lookback_days`` days."""
    priced_records = history.filter(isnotnull("discount_price")).select(
        *RECORD_KEY, "discount_price", observed_date()
    )
    histogram = materialize(
        build_price_histogram(priced_records, "observed_date"), "daily-prices"
    )
    baselines = _compute_lookback_baselines(
        _find_candidate_dates(histogram, rule, lookback_days), histogram, lookback_days
    )
    outlier_dates = baselines.filter(
        rule.flags(col("lowest")) | rule.flags(col("highest"))
    )

    price = col("discount_price").cast("double")
    with_baselines = lookup(
        priced_records,
        materialize(outlier_dates, "outlier-days"),
        ["product_id", "observed_date"],
        "inner",
    )
    return with_baselines.filter(rule.flags(price)).select(
        *RECORD_KEY, "discount_price", *_outlier_stat_columns(price)
    )
