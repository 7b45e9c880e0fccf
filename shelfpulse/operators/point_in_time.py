"""Point-in-time views for backtests without look-ahead bias, and metrics on late-arriving records."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from shelfpulse.functions.dates import (
    MICROS_PER_SECOND,
    first_delivery_date,
    is_on_time,
    micros_between,
    observed_date,
)
from shelfpulse.functions.numbers import percent
from shelfpulse.functions.sectors import BASKET, OTHER_SECTOR, classify_sector
from shelfpulse.operators.baselines import twice_median
from shelfpulse.operators.keyed import last_per_key
from shelfpulse.operators.price_index import (
    TOTAL_COLUMNS,
    compute_category_totals,
    compute_weighted_index,
)
from shelfpulse.operators.series import daily_drift, drift, cumulative_window
from shelfpulse.operators.stockouts import filter_branded
from shelfpulse.schemas import LISTING_KEY, LISTING_SORT_KEY, RECORD, RECORD_KEY
from shelfpulse.sources.matching import broadcast_if_small, split_by_batch_keys
from shelfpulse.sources.scratch import materialize

# Commit lags are first counted in buckets of 2^20 microseconds, about a second.
_LAG_BUCKET_BITS = 20

_ALL_SECTORS = "All sectors"


def get_records_as_of(
    history: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest version of each record effective at or before ``as_of``.

    On a tie, updates take precedence over the stored row, and later updates over earlier ones.
    """
    is_effective = col("effective_at") <= as_of
    stored = history.filter(is_effective).select(*RECORD.names)
    effective_updates = updates.filter(is_effective)
    matched, unmatched, _ = split_by_batch_keys(
        stored, effective_updates, RECORD_KEY, effective_updates.count()
    )
    # Stored rows get a null update_id, which sorts before any other value.
    versions = effective_updates.unionByName(matched, allowMissingColumns=True)
    return unmatched.union(
        last_per_key(versions, RECORD_KEY, "effective_at", "update_id").select(
            *RECORD.names
        )
    )


def build_shelf_snapshots(
    history: DataFrame, start: datetime, num_snapshots: int, step: timedelta
) -> DataFrame:
    """Return each listing's latest known observation at ``num_snapshots`` times, ``step`` apart from ``start``.

    Records are pre-aggregated by the first snapshot in which they are visible, so the forward-fill
    window processes at most ``num_snapshots`` rows per listing.
    """
    step_micros = step // timedelta(microseconds=1)
    snapshot_index = col("decision")
    observation = struct(
        "observed_at", "discount_price", "stock_status", "parent_ticker"
    )
    first_visible_index = greatest(
        ceil(micros_between(lit(start), "effective_at") / step_micros), lit(0)
    )
    latest_per_snapshot = (
        history.withColumn("decision", first_visible_index)
        .filter(snapshot_index < num_snapshots)
        .groupBy(*LISTING_KEY, "decision")
        .agg(F.max(observation).alias("newest"))
    )
    listing_window = Window.partitionBy(*LISTING_SORT_KEY).orderBy("decision")
    snapshot_ranges = latest_per_snapshot.select(
        *LISTING_KEY,
        F.max("newest").over(listing_window).alias("newest"),
        sequence(
            snapshot_index,
            lead(snapshot_index, 1, num_snapshots).over(listing_window) - 1,
        ).alias("decisions"),
    )
    as_of = timestamp_micros(
        unix_micros(lit(start)) + snapshot_index * step_micros
    ).alias("as_of")
    return snapshot_ranges.withColumn("decision", explode("decisions")).select(
        as_of, *LISTING_KEY, "newest.*"
    )


def find_stockout_revisions(history: DataFrame) -> DataFrame:
    """Return the brand stockout feed rows that late-arriving records revised after the first delivery."""
    on_time = is_on_time()
    out_of_stock = ~col("stock_status")
    return (
        filter_branded(history)
        .groupBy(observed_date(), "platform_name", "brand_name")
        .agg(
            count_if(on_time).alias("first_total"),
            count("*").alias("final_total"),
            percent(count_if(on_time & out_of_stock), count_if(on_time)).alias(
                "first_oos_rate"
            ),
            percent(count_if(out_of_stock), count("*")).alias("final_oos_rate"),
        )
        .filter(col("first_total") < col("final_total"))
        .withColumn("revision", col("final_oos_rate") - col("first_oos_rate"))
    )


def _find_median_buckets(lags: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the one or two lag buckets that contain each group's median, along with the group's totals."""
    buckets = lags.groupBy(*group_keys, "bucket").agg(
        count("*").alias("records"),
        count_if(~is_on_time()).alias("late"),
        F.max("lag").alias("lag"),
        F.max("effective_at").alias("effective_at"),
    )
    group_window = Window.partitionBy(*group_keys)
    with_totals = buckets.withColumns(
        {
            "below": F.sum("records").over(group_window.orderBy("bucket"))
            - col("records"),
            "record_count": F.sum("records").over(group_window),
            "late_count": F.sum("late").over(group_window),
            "max_lag": F.max("lag").over(group_window),
            "complete_at": F.max("effective_at").over(group_window),
        }
    )
    contains_median = col("record_count").between(
        col("below") * 2, (col("below") + col("records")) * 2
    )
    return with_totals.filter(contains_median).drop(
        "records", "late", "lag", "effective_at"
    )


def compute_lateness(history: DataFrame) -> DataFrame:
    """Count the records that missed the delivery deadline and summarize commit lag, per date and platform.

    The median is exact even if every lag is distinct. The first pass finds the buckets that contain
    the median, and the second sorts only the lags in those buckets.
    """
    group_keys = ["observed_date", "platform_name"]
    lags = history.select(
        "*", observed_date(), micros_between("observed_at", "effective_at").alias("lag")
    )
    lags = lags.withColumn("bucket", shiftright("lag", _LAG_BUCKET_BITS))
    median_buckets = materialize(_find_median_buckets(lags, group_keys), "middle-lags")
    bucket_window = Window.partitionBy(*group_keys, "bucket").orderBy("lag")
    return (
        lags.join(
            broadcast_if_small(median_buckets, median_buckets.count()),
            [*group_keys, "bucket"],
        )
        .groupBy(*median_buckets.columns, "lag")
        .count()
        .withColumn("through", col("below") + F.sum("count").over(bucket_window))
        .groupBy(*group_keys, "record_count", "late_count", "max_lag", "complete_at")
        .agg((twice_median("lag", "through", "record_count") / 2).alias("median_lag"))
        .select(
            *group_keys,
            "record_count",
            "late_count",
            percent("late_count", "record_count").alias("late_pct"),
            (col("median_lag") / MICROS_PER_SECOND).alias("median_lag_seconds"),
            (col("max_lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
            "complete_at",
        )
    )


def _compute_mean_vintages(totals: DataFrame) -> DataFrame:
    """Compute each date's ``mean`` price, per sector and overall, as of every delivery that added records to it."""
    vintage_window = Window.partitionBy("observed_date", "sector").orderBy("known_from")
    mean = try_divide(
        F.sum("price_sum").over(vintage_window).cast("double"),
        F.sum("priced_count").over(vintage_window),
    )
    return totals.withColumn(
        "sector", explode(array("sector", lit(_ALL_SECTORS)))
    ).withColumn("mean", mean)


def _compute_first_vintage(totals: DataFrame) -> DataFrame:
    """Compute each date's index and drift using only the data available at its first delivery.

    A delivery needs only three known means per sector: the latest up to its date (current), the latest
    before it (previous), and the earliest, which is the fallback for both. A version of a mean is eligible
    for each role from a given delivery onward, so a running maximum over dates selects the version to use.
    """
    day = col("observed_date")
    sector = col("sector")
    roles = {
        "current": (greatest(day, "known_from"), unix_date(day)),
        "previous": (greatest(day + 1, "known_from"), unix_date(day)),
        "earliest": (col("known_from"), -unix_date(day)),
    }
    role_candidates = (
        struct(
            lit(role).alias("role"), eligible_from.alias("delivery"), rank.alias("rank")
        )
        for role, (eligible_from, rank) in roles.items()
    )
    # "any" and "basket" determine which dates are in the index; the other series supply prices.
    series_filters = {
        "any": lit(True),
        "basket": ~sector.isin(OTHER_SECTOR, _ALL_SECTORS),
    }
    labels = {
        "overall": _ALL_SECTORS,
        **{component.price_column: component.label for component in BASKET},
    }
    series_filters |= {
        name: (sector == label) & isnotnull("mean") for name, label in labels.items()
    }
    role_aggregates = {
        f"{role}_{name}": F.max(
            when(
                (col("role") == role) & in_series, struct("rank", "known_from", "mean")
            )
        )
        for role in roles
        for name, in_series in series_filters.items()
    }
    deliveries = (
        _compute_mean_vintages(totals)
        .select("sector", "known_from", "mean", inline(array(*role_candidates)))
        .groupBy(col("delivery").alias("observed_date"))
        .agg(*(aggregate.alias(name) for name, aggregate in role_aggregates.items()))
        .withColumns(
            {name: F.max(name).over(cumulative_window()) for name in role_aggregates}
        )
    )
    use_fallback = isnull("earliest_basket")

    def get_index_day(role: str) -> Column:
        return when(use_fallback, col(f"{role}_any.rank")).otherwise(
            col(f"{role}_basket.rank")
        )

    def compute_index(role: str) -> Column:
        def get_price(name: str) -> Column:
            return coalesce(f"{role}_{name}.mean", f"earliest_{name}.mean", lit(0.0))

        weighted_sum = sum(
            get_price(component.price_column) * component.weight for component in BASKET
        )
        index_value = when(
            use_fallback, get_price("overall") * BASKET[-1].weight
        ).otherwise(weighted_sum)
        return when(get_index_day(role).isNotNull(), index_value)

    return deliveries.filter(get_index_day("current") == unix_date(day)).select(
        day,
        compute_index("current").alias("first_index"),
        drift(compute_index("current"), compute_index("previous")).alias("first_dod"),
    )


def compute_index_vintages(history: DataFrame) -> DataFrame:
    """Compute the first (next-morning delivery) and latest vintages of each date's inflation figures.

    The history is pre-aggregated by date, sector and first delivery date, so the later steps
    scale with the number of these groups.
    """
    totals = (
        compute_category_totals(history, first_delivery_date().alias("known_from"))
        .groupBy("known_from", "observed_date", classify_sector())
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )
    totals = materialize(totals, "sector-totals")
    final_vintage = compute_weighted_index(totals).select(
        "observed_date",
        col("index_value").alias("final_index"),
        daily_drift("index_value").alias("final_dod"),
    )
    return _compute_first_vintage(totals).join(final_vintage, "observed_date", "left")
