"""Window calculations on daily time series.

A series has one row per ``observed_date`` within each ``by`` group. Callers aggregate first, so a
window partition holds at most one row per calendar day, regardless of the raw record count. "Previous
row" means the previous date present in the series: gaps are only filled by ``forward_fill_dates``.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    signum,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from shelfpulse.functions.literals import is_in_strings
from shelfpulse.functions.numbers import is_finite

# Maximum orders of magnitude spanned by the weights within one EMA block.
_EMA_BLOCK_DECADES = 100


def replace_dates(
    recomputed: DataFrame, existing: DataFrame, dates: Iterable[str]
) -> DataFrame:
    """Replace the existing rows for ``dates`` (YYYY-MM-DD) with the recomputed rows, keeping all other dates."""
    return recomputed.union(
        existing.filter(~is_in_strings("observed_date", dates)).select(
            *recomputed.columns
        )
    )


def date_ordered_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*by).orderBy("observed_date")


def cumulative_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window from the start of each series through the current row."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over each entire series, ordered by date so it shares a sort with the other windows."""
    return date_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_distinct_date(column: str, by: Sequence[str]) -> Column:
    """Return the group's latest date strictly before the current row's date. Dates may have multiple rows."""
    prior_dates_window = (
        Window.partitionBy(*by)
        .orderBy(unix_date(column))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.max(column).over(prior_dates_window)


def forward_fill_dates(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill missing calendar days within each series by repeating the preceding row."""
    day_before_next = date_sub(lead("observed_date").over(date_ordered_window(by)), 1)
    intervals = series.withColumn(
        "held_until", coalesce(day_before_next, "observed_date")
    )
    return intervals.withColumn(
        "observed_date", explode(sequence("observed_date", "held_until"))
    ).drop("held_until")


def filled(column: str, by: Sequence[str] = ()) -> Column:
    """Forward-fill nulls, then back-fill leading nulls. Use 0 if the whole series is null."""
    forward_filled = last(column, ignorenulls=True).over(cumulative_window(by))
    first_non_null = first(column, ignorenulls=True).over(full_series_window(by))
    return coalesce(forward_filled, first_non_null, lit(0.0))


def daily_change(column: str, by: Sequence[str] = ()) -> Column:
    """Return the difference from the previous row, or 0 for the first row."""
    return coalesce(col(column) - lag(column).over(date_ordered_window(by)), lit(0.0))


def daily_drift(column: str, by: Sequence[str] = ()) -> Column:
    """Return the relative change from the previous row, as defined by ``drift``."""
    return drift(col(column), lag(column).over(date_ordered_window(by)))


def drift(current: Column, previous: Column) -> Column:
    """Return the relative change ``current / previous - 1``.

    The result is 0 for a null previous value and for 0/0, and signed infinity if only the previous value is 0.
    """
    drift_from_zero = when((previous == 0) & (current != 0), signum(current) * math.inf)
    return coalesce(try_divide(current, previous) - 1, drift_from_zero, lit(0.0))


def rolling_volatility(column: str, window_size: int, by: Sequence[str] = ()) -> Column:
    """Return the sample standard deviation of finite values in the last ``window_size`` rows; 0 if fewer than two."""
    rolling_window = date_ordered_window(by).rowsBetween(
        1 - window_size, Window.currentRow
    )
    return coalesce(
        stddev_samp(when(is_finite(column), col(column))).over(rolling_window), lit(0.0)
    )


def with_ema(
    series: DataFrame,
    column: str,
    output_column: str,
    span: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exponential moving average seeded with the first value, using alpha = 2 / (span + 1).

    The recurrence is unrolled into a cumulative sum of terms scaled by ``decay ** -step``. That factor
    would overflow on a long series, so it resets at each block, and each block carries over the final
    value of the previous one. The weights of older blocks are negligible at double precision.
    """
    if span < 1:
        raise ValueError(f"span must be at least 1, not {span}")
    if span == 1:
        return series.withColumn(output_column, col(column))
    alpha = 2 / (span + 1)
    decay = lit(1 - alpha)
    block_size = math.ceil(-_EMA_BLOCK_DECADES / math.log10(1 - alpha))

    row_index = col("ema_index")
    block_ema = col("ema_own_block")
    step = row_index % block_size
    scaled_term = (
        when(row_index == 0, 1.0).otherwise(alpha) * col(column) * F.pow(decay, -step)
    )
    block_end_ema = when(step == block_size - 1, block_ema)
    carryover = last(block_end_ema, ignorenulls=True).over(
        date_ordered_window(by).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        series.withColumn("ema_index", row_number().over(date_ordered_window(by)) - 1)
        .withColumn("ema_block", row_index - step)
        .withColumn(
            "ema_own_block",
            F.pow(decay, step)
            * F.sum(scaled_term).over(cumulative_window([*by, "ema_block"])),
        )
        .withColumn(
            output_column,
            block_ema + F.pow(decay, step + 1) * coalesce(carryover, lit(0.0)),
        )
        .drop("ema_index", "ema_block", "ema_own_block")
    )
