"""Exact price statistics per product.

Prices are first aggregated into a histogram. A product that is polled all day has many rows but few
distinct prices, so after that first, map-side combined step the data is small and evenly distributed.
"""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, lit, struct, when

from shelfpulse.functions.arrow import map_values
from shelfpulse.functions.numbers import cents
from shelfpulse.functions.zscore import (
    INTEGER_DECIMAL_TYPE,
    OutlierRule,
    compute_baseline,
    median_price,
    std_price,
)
from shelfpulse.operators.keyed import last_per_key, lookup, split_skewed_keys
from shelfpulse.sources.scratch import materialize

# A product with more histogram entries than this is processed by repeated Spark jobs instead of in one task.
MAX_ENTRIES_PER_TASK = 200_000


def build_price_histogram(records: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the occurrences ``n`` of each price in ``cents``, per product and ``group_cols``.

    Null prices produce a row with ``n`` = 0, so that a product without prices is not dropped.
    """
    counts = records.groupBy("product_id", *group_cols, "discount_price").agg(
        count("discount_price").alias("n")
    )
    return counts.withColumn("cents", cents("discount_price")).drop("discount_price")


def moment_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the count, sum and sum of squares of a histogram's prices."""
    weighted = col("cents").cast(INTEGER_DECIMAL_TYPE) * col("n")
    return {
        "price_count": F.sum("n"),
        "total": F.sum(weighted),
        "squares": F.sum(weighted * col("cents")),
    }


def scatter(price_count: Column, total: Column, squares: Column) -> Column:
    """Compute a baseline's ``scatter`` (population variance times the squared count) from its moments."""
    return (price_count * squares - total * total).alias("scatter")


def twice_median(
    value_col: str, cumulative_count_col: str, total_count_col: str
) -> Column:
    """Return an aggregate expression for the sum of the two middle values, given each value's cumulative count."""
    mid_offset = col(cumulative_count_col) * 2 - col(total_count_col)
    return F.min(when(mid_offset >= 0, col(value_col))) + F.min(
        when(mid_offset > 0, col(value_col))
    )


def summarize_histogram(
    histogram: DataFrame,
    key: Sequence[str] = ("product_id",),
    extremes: Sequence[Column] = (),
) -> DataFrame:
    """Compute the baseline columns and the ``extremes`` aggregates for each key of a histogram."""
    price_window = Window.partitionBy(*key).orderBy("cents")
    cumulative = histogram.select(
        "*",
        F.sum("n")
        .over(price_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("through"),
        F.sum("n")
        .over(
            price_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("of"),
    )
    return cumulative.groupBy(*key).agg(
        F.sum("n").alias("price_count"),
        twice_median("cents", "through", "of").alias("twice_median"),
        scatter(**moment_aggregates()),
        *extremes,
    )


def compute_price_baselines(history: DataFrame) -> DataFrame:
    """Compute each product's baseline across all stores, platforms and times."""
    return summarize_histogram(build_price_histogram(history))


def compute_price_statistics(
    history: DataFrame, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Return each product's price count, median and standard deviation, and whether the outlier test applies."""
    return compute_price_baselines(history).select(
        "product_id",
        "price_count",
        median_price(),
        std_price(),
        rule.testable().alias("testable"),
    )


def _clip_in_tasks(histogram: DataFrame, rule: OutlierRule) -> DataFrame:
    def clip_outliers(prices: list[int], counts: list[int]) -> tuple:
        price_counts = dict(zip(prices, counts))
        for rounds in itertools.count():
            baseline = compute_baseline(price_counts)
            is_outlier = rule.against(*baseline)
            inliers = {
                price: n
                for price, n in price_counts.items()
                if not is_outlier(price / 100)
            }
            if len(inliers) == len(price_counts):
                return rounds, *baseline
            price_counts = inliers

    return_type = f"struct<rounds:int,price_count:bigint,twice_median:bigint,scatter:{INTEGER_DECIMAL_TYPE}>"
    products = histogram.groupBy("product_id").agg(
        collect_list(struct("cents", "n")).alias("prices"),
        F.sum("n").alias("original_count"),
    )
    clipped = products.withColumn(
        "outcome", map_values(clip_outliers, return_type, "prices.cents", "prices.n")
    )
    return clipped.select("product_id", "original_count", "outcome.*")


def _clip_in_jobs(histogram: DataFrame, rule: OutlierRule) -> DataFrame:
    original_counts = histogram.groupBy("product_id").agg(
        F.sum("n").alias("original_count")
    )
    round_baselines = []
    while not histogram.isEmpty():
        baselines = materialize(summarize_histogram(histogram), "clip-baselines")
        round_baselines.append(
            baselines.withColumn("rounds", lit(len(round_baselines)))
        )
        flagged = lookup(histogram, baselines, ["product_id"]).withColumn(
            "out", rule.flags(col("cents") / 100)
        )
        unconverged = flagged.filter("out").select("product_id").distinct()
        inliers = flagged.filter("NOT out").join(unconverged, "product_id", "left_semi")
        histogram = materialize(inliers.select(*histogram.columns), "clip-survivors")
    final_baselines = last_per_key(
        functools.reduce(DataFrame.union, round_baselines), ["product_id"], "rounds"
    )
    return original_counts.join(final_baselines, "product_id")


def compute_clipped_baselines(
    history: DataFrame,
    rule: OutlierRule = OutlierRule(),
    max_per_task: int = MAX_ENTRIES_PER_TASK,
) -> DataFrame:
    """Compute baselines, iteratively removing outliers until a pass finds none.

    Most products converge in the first pass. Of the rest, those with at most ``max_per_task`` distinct prices
    run all their passes within a task, and the others take one distributed step per pass.
    """
    histogram = materialize(
        build_price_histogram(history.filter(isnotnull("discount_price"))),
        "price-counts",
    )
    # The minimum and maximum prices are the farthest from the median, so only those need testing.
    initial = summarize_histogram(
        histogram,
        extremes=[F.min("cents").alias("lowest"), F.max("cents").alias("highest")],
    )
    has_outlier = rule.flags(col("lowest") / 100) | rule.flags(col("highest") / 100)
    initial = materialize(initial.withColumn("has_outlier", has_outlier), "first-pass")
    converged = initial.filter("NOT has_outlier").withColumns(
        {"original_count": col("price_count"), "rounds": lit(0)}
    )

    unconverged = histogram.join(
        initial.filter("has_outlier"), "product_id", "left_semi"
    )
    non_skewed, skewed = split_skewed_keys(unconverged, "product_id", max_per_task)
    clipped = _clip_in_tasks(non_skewed, rule)
    clipped = clipped.union(converged.select(*clipped.columns))
    if skewed is not None:
        clipped = clipped.unionByName(_clip_in_jobs(skewed, rule))
    return clipped.select(
        "product_id",
        "rounds",
        col("price_count").alias("kept_count"),
        (col("original_count") - col("price_count")).alias("removed_count"),
        median_price(),
        std_price(),
    )
