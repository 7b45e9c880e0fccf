"""Federate the hot price table with the cold archive, and reconcile both against the history."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from shelfpulse.functions.dates import utc_date
from shelfpulse.operators.records import to_price_rows
from shelfpulse.schemas import PRICE_KEY, PRICES, RECORD, RECORD_KEY

HOT_WINDOW = timedelta(days=30)

VALUE_COLUMNS = tuple(
    name for name in RECORD.names if name in PRICES.names and name not in PRICE_KEY
)


def hot_cutoff(now: datetime, window: timedelta = HOT_WINDOW) -> datetime:
    """Return the start of the hot retention window in UTC. Older rows belong in the archive."""
    if now.tzinfo is None:
        raise ValueError("now must carry a time zone")
    return now.astimezone(UTC) - window


def is_hot(cutoff: datetime) -> Column:
    """Return a predicate for price rows with a timestamp at or after the cutoff."""
    return col("ts") >= cutoff


def union_tiers(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Union both tiers, adding ``tier`` as the first column."""
    return hot.select(lit("hot").alias("tier"), "*").unionByName(
        cold.withColumn("tier", lit("cold"))
    )


def federate(
    hot: DataFrame,
    cold: DataFrame,
    cutoff: datetime,
    value_columns: Sequence[str] = VALUE_COLUMNS,
    cold_is_unique: bool = False,
) -> DataFrame:
    """Merge hot rows since the cutoff with the full archive into one record per key, preferring the hot row.

    Only archived rows since the cutoff can overlap with hot rows, so most of the archive skips the join.
    Deduplicating the archive requires a shuffle, which is skipped if ``cold_is_unique`` (true of a stored archive).
    """
    recent_hot = hot.filter(is_hot(cutoff)).select(*PRICE_KEY, *value_columns)
    cold = cold.select(*PRICE_KEY, *value_columns)
    recent_cold_only = cold.filter(is_hot(cutoff)).join(
        recent_hot, PRICE_KEY, "left_anti"
    )
    archived = cold.filter(~is_hot(cutoff)).union(recent_cold_only)
    archived = archived if cold_is_unique else archived.distinct()
    return (
        union_tiers(recent_hot, archived)
        .withColumnRenamed("ts", "observed_at")
        .select(*RECORD_KEY, *value_columns, "tier")
    )


def source_label() -> Column:
    """Return the ``source_label`` column, naming the contributing tiers based on ``hot_rows`` and ``cold_rows``."""
    has_hot = col("hot_rows") > 0
    has_cold = col("cold_rows") > 0
    label = (
        when(has_hot & has_cold, "federated")
        .when(has_hot, "hot_only")
        .when(has_cold, "cold_only")
        .otherwise("none")
    )
    return label.alias("source_label")


def count_daily_keys_by_tier(
    hot: DataFrame, cold: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count, per date, keys served by each tier, overlapping keys, and unarchived keys older than the cutoff."""
    grouped = union_tiers(hot, cold).groupBy(*PRICE_KEY)
    tier_flags = grouped.agg(
        *(bool_or(col("tier") == tier).alias(tier) for tier in ("hot", "cold"))
    )
    is_served_hot = col("hot") & is_hot(cutoff)
    is_archived = col("cold")
    daily = tier_flags.groupBy(utc_date("ts").alias("observed_date")).agg(
        count_if(is_served_hot).alias("hot_rows"),
        count_if(is_archived & ~is_served_hot).alias("cold_rows"),
        count_if(is_archived & is_served_hot).alias("overlap_rows"),
        count_if(~is_archived & ~is_served_hot).alias("hidden_rows"),
    )
    return daily.select("*", source_label())


def reconcile(history: DataFrame, hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Reconcile the hot table with the history per date and platform, and count rows missing from both tiers."""
    history_rows = to_price_rows(history).select(
        *PRICE_KEY, struct(*VALUE_COLUMNS).alias("stored")
    )
    archived_keys = cold.select(*PRICE_KEY).distinct().withColumn("archived", lit(True))
    hot_rows = hot.select(*PRICE_KEY, struct(*VALUE_COLUMNS).alias("mirrored"))
    # Run the full outer join last because it does not preserve the partitioning that both joins share.
    joined = history_rows.join(archived_keys, PRICE_KEY, "left").join(
        hot_rows, PRICE_KEY, "full"
    )
    values_match = col("stored") == col("mirrored")
    return joined.groupBy(utc_date("ts").alias("observed_date"), "platform_name").agg(
        count("stored").alias("history_rows"),
        count("mirrored").alias("hot_rows"),
        count_if(values_match).alias("equal_rows"),
        count_if(~values_match).alias("differing_rows"),
        count_if(isnull("mirrored")).alias("history_only"),
        count_if(isnull("stored")).alias("hot_only"),
        count_if(isnull("mirrored") & isnull("archived")).alias("unarchived"),
    )
