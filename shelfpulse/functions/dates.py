"""UTC date and delivery deadline expressions, independent of the session time zone."""

import functools
import operator
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from shelfpulse.functions.literals import is_in_strings

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Each day's feeds are finalized at 01:30 UTC the next day.
DEADLINE_SECOND_OF_DAY = 5_400

# Maximum number of time range predicates to push down to a scan.
_MAX_RANGES = 32


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def observed_date() -> Column:
    """Return the UTC date of ``observed_at``, aliased as ``observed_date``."""
    return utc_date("observed_at").alias("observed_date")


def with_observed_at(df: DataFrame) -> DataFrame:
    """Add ``observed_at`` if it is missing, copying it from the price tiers' ``ts`` column."""
    return (
        df if "observed_at" in df.columns else df.withColumn("observed_at", col("ts"))
    )


def is_on_dates(instant: str, dates: Iterable[str]) -> Column:
    """Check whether a timestamp column falls on one of the given UTC dates (YYYY-MM-DD).

    Consecutive dates are merged into literal time ranges to enable Parquet predicate pushdown.
    """
    dates, one_day = sorted(dates), timedelta(days=1)
    midnights = {
        datetime.fromisoformat(date_str).replace(tzinfo=UTC) for date_str in dates
    }
    starts = sorted(
        midnight for midnight in midnights if midnight - one_day not in midnights
    )
    ends = sorted(
        midnight + one_day
        for midnight in midnights
        if midnight + one_day not in midnights
    )
    if len(starts) > _MAX_RANGES:
        return (
            (col(instant) >= starts[0])
            & (col(instant) < ends[-1])
            & is_in_strings(utc_date(instant), dates)
        )
    predicates = (
        (col(instant) >= start) & (col(instant) < end)
        for start, end in zip(starts, ends)
    )
    return functools.reduce(operator.or_, predicates, lit(False))


def week_start(instant: Column | str = "observed_at") -> Column:
    """Return the Monday of a timestamp's UTC week, aliased as ``week_start``."""
    return trunc(utc_date(instant), "week").alias("week_start")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def first_delivery_date(effective_at: Column | str = "effective_at") -> Column:
    """Return the earliest date whose delivery deadline is at or after ``effective_at``."""
    offset_micros = DEADLINE_SECOND_OF_DAY * MICROS_PER_SECOND + 1
    return utc_date(timestamp_micros(unix_micros(effective_at) - offset_micros))


def is_on_time() -> Column:
    """Check whether a record took effect by the delivery deadline for its observation date."""
    return first_delivery_date() <= utc_date("observed_at")
