"""Listing lifecycle analysis: stockout periods, price history and assortment churn."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    floor,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    unix_seconds,
    when,
)

from shelfpulse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    week_start,
)
from shelfpulse.functions.numbers import cents, percent
from shelfpulse.operators.series import previous_distinct_date
from shelfpulse.schemas import LISTING_KEY, LISTING_SORT_KEY
from shelfpulse.sizing import get_task_count

# Each listing's observations are partitioned into time slices of this length to bound per-task sorts.
TIME_SLICE = timedelta(days=7)


def _find_runs_within_slices(
    records: DataFrame, column: str, time_slice: timedelta, num_partitions: int
) -> DataFrame:
    """Find runs of equal values per time slice. ``previous`` or ``next_at`` is null at a slice boundary."""
    slice_window = Window.partitionBy(*LISTING_SORT_KEY, "slice").orderBy("observed_at")
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sliced = records.withColumn(
        "slice", floor(unix_seconds("observed_at") / time_slice.total_seconds())
    )
    numbered = sliced.repartition(num_partitions, *LISTING_SORT_KEY, "slice").select(
        *LISTING_KEY,
        "slice",
        "observed_at",
        column,
        lag(column).over(slice_window).alias("previous"),
        lag("observed_at").over(slice_window).alias("previous_at"),
        row_number().over(slice_window).alias("position"),
        count("*").over(full_slice_window).alias("slice_rows"),
        F.max("observed_at").over(full_slice_window).alias("slice_end"),
    )
    next_position = coalesce(lead("position").over(slice_window), col("slice_rows") + 1)
    return numbered.filter(~equal_null("previous", column)).select(
        *LISTING_KEY,
        "slice",
        column,
        "previous",
        col("observed_at").alias("first_at"),
        coalesce(lead("previous_at").over(slice_window), "slice_end").alias("last_at"),
        (next_position - col("position")).alias("observations"),
        lead("observed_at").over(slice_window).alias("next_at"),
    )


def find_value_runs(
    records: DataFrame, column: str, time_slice: timedelta = TIME_SLICE
) -> DataFrame:
    """Find each listing's runs of consecutive equal values in a non-null column (gaps and islands).

    A run has ``first_at``, ``last_at``, ``observations``, the ``previous`` run's value and the next
    run's start ``next_at``. Runs are found per time slice first. Only a slice's first and last runs
    can cross its boundaries, so only those are merged per listing; interior runs stay partitioned
    by slice. This avoids sending all rows of a skewed listing to one task.
    The records are counted first, so that both steps sort a bounded number of rows per task.
    """
    num_partitions = get_task_count(records.sparkSession, records.count())
    is_interior = isnotnull("previous") & isnotnull("next_at")
    slice_runs = _find_runs_within_slices(
        records, column, time_slice, num_partitions
    ).withColumn("lane", when(is_interior, col("slice")))
    merge_window = Window.partitionBy(*LISTING_SORT_KEY, "lane").orderBy("first_at")
    adjacent_run_columns = {
        "previous": coalesce("previous", lag(column).over(merge_window)),
        "next_at": coalesce("next_at", lead("first_at").over(merge_window)),
    }
    return (
        slice_runs.repartition(num_partitions, *LISTING_SORT_KEY, "lane")
        .withColumns(adjacent_run_columns)
        .withColumn("run", count_if(~equal_null("previous", column)).over(merge_window))
        .groupBy(*LISTING_KEY, "lane", "run", column)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("observations").alias("observations"),
            min_by("previous", "first_at").alias("previous"),
            max_by("next_at", "first_at").alias("next_at"),
        )
        .drop("lane", "run")
    )


def find_stockout_periods(
    records: DataFrame, time_slice: timedelta = TIME_SLICE
) -> DataFrame:
    """Return each listing's runs of consecutive out-of-stock observations, with the time to restock."""
    hours_to_restock = micros_between("first_at", "next_at") / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return (
        find_value_runs(records, "stock_status", time_slice)
        .filter(~col("stock_status"))
        .select(
            *LISTING_KEY,
            col("first_at").alias("started_at"),
            col("last_at").alias("last_out_at"),
            "observations",
            col("next_at").alias("restocked_at"),
            hours_to_restock.alias("hours_to_restock"),
        )
    )


def build_price_versions(
    records: DataFrame, time_slice: timedelta = TIME_SLICE
) -> DataFrame:
    """Build each listing's price history, with a validity interval per price (SCD Type 2)."""
    return find_value_runs(
        records.filter(isnotnull("discount_price")), "discount_price", time_slice
    ).select(
        *LISTING_KEY,
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        "discount_price",
        "observations",
        percent(cents("discount_price") - cents("previous"), cents("previous")).alias(
            "change_pct"
        ),
    )


def compute_weekly_churn(records: DataFrame) -> DataFrame:
    """Count active, new, returned and dropped products per store and scanned week.

    Each week is compared with the store's previous scanned week, so a week without scans causes no churn.
    """
    store_key = ["platform_name", "store_id"]
    last_seen = col("last_seen")
    listing_window = Window.partitionBy(*LISTING_SORT_KEY).orderBy("week_start")

    def count_products_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    weekly_counts = (
        records.select(*LISTING_KEY, week_start())
        .distinct()
        .withColumn("last_seen", lag("week_start").over(listing_window))
        .groupBy(*store_key, "week_start", "last_seen")
        .count()
        .withColumn("previous_week", previous_distinct_date("week_start", store_key))
        .groupBy(*store_key, "week_start")
        .agg(
            F.sum("count").alias("active_products"),
            count_products_where(last_seen.isNull()).alias("new_products"),
            count_products_where(last_seen < col("previous_week")).alias(
                "returned_products"
            ),
        )
    )
    retained_count = (
        col("active_products") - col("new_products") - col("returned_products")
    )
    previous_active_count = lag("active_products", 1, 0).over(
        Window.partitionBy(*store_key).orderBy("week_start")
    )
    return weekly_counts.withColumn(
        "dropped_products", previous_active_count - retained_count
    )
