"""Joint analysis of the price and stockout signals: spikes, breakouts and lead-lag correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    lag,
    least,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from shelfpulse.functions.numbers import FLOAT_TOLERANCE, is_finite, has_variation
from shelfpulse.operators.areas import AreaRules
from shelfpulse.operators.price_index import compute_listing_price_changes
from shelfpulse.operators.series import date_ordered_window
from shelfpulse.operators.stockouts import zone_velocity

BAND_WIDTH = 2
MAX_LAG_DAYS = 7
MIN_CORRELATION_PAIRS = 3


def detect_drift_spikes(index: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Flag the days whose absolute drift exceeds ``band_width`` times the previous day's volatility."""
    drift, band = col("drift_dod"), col("band")
    with_band = index.select(
        "observed_date",
        "drift_dod",
        (lag("volatility_7d").over(date_ordered_window()) * band_width).alias("band"),
    )
    spike = (
        when(drift - band > FLOAT_TOLERANCE, "up")
        .when(drift + band < -FLOAT_TOLERANCE, "down")
        .otherwise("none")
    )
    return with_band.withColumn("spike", spike)


def detect_breakouts(index: DataFrame, velocity: DataFrame) -> DataFrame:
    """Return the dates and zones where prices and stockouts rise together."""
    breakouts = index.filter(col("drift_dod") > FLOAT_TOLERANCE).join(
        velocity.filter(col("svv") > FLOAT_TOLERANCE), "observed_date"
    )
    return breakouts.select(
        "observed_date", "zone", "index_value", "drift_dod", "sr", "svv", "svv_ema"
    )


def compute_lead_lag(
    index: DataFrame, velocity: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Correlate stockout velocity with the price drift ``lag_days`` later, per zone and lag."""
    lagged = velocity.withColumn(
        "lag_days", explode(sequence(lit(0), lit(max_lag_days)))
    )
    pairs = lagged.withColumn(
        "observed_date", date_add("observed_date", "lag_days")
    ).join(index.filter(is_finite("drift_dod")), "observed_date", "left")
    drift = col("drift_dod")
    svv = when(drift.isNotNull(), col("svv"))
    pearson = try_divide(covar_pop(svv, drift), stddev_pop(svv) * stddev_pop(drift))
    is_defined = (
        (count(drift) >= MIN_CORRELATION_PAIRS)
        & has_variation(svv)
        & has_variation(drift)
    )
    return pairs.groupBy("zone", "lag_days").agg(
        count(drift).alias("pair_count"),
        when(is_defined, greatest(lit(-1.0), least(lit(1.0), pearson))).alias(
            "correlation"
        ),
    )


def _aggregate_next_day_changes(records: DataFrame, areas: AreaRules) -> DataFrame:
    """Compute the moments of next-day listing price changes, in log percent, per sector, zone and start date."""
    changes = compute_listing_price_changes(records).filter(
        datediff("observed_date", "previous_date") == 1
    )
    response = col("log_ratio") * 100
    return (
        areas.with_zone(changes)
        .groupBy("sector", "zone", col("previous_date").alias("observed_date"))
        .agg(
            count("*").alias("pairs"),
            avg(response).alias("response"),
            var_pop(response).alias("response_variance"),
            F.min(response).alias("lowest"),
            F.max(response).alias("highest"),
        )
    )


def fit_price_response(records: DataFrame, areas: AreaRules) -> DataFrame:
    """Fit a least-squares regression per sector of next-day price changes on the zone's stockout velocity.

    All pairs in a zone and date have the same velocity, so they are pre-aggregated to their moments
    before the join and the regression is fitted to those.
    """

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("pairs") * value)

    def sector_mean(column: str) -> Column:
        sector_window = Window.partitionBy("sector")
        return weighted_sum(col(column)).over(sector_window) / F.sum("pairs").over(
            sector_window
        )

    moments = _aggregate_next_day_changes(records, areas).join(
        zone_velocity(records, areas), ["zone", "observed_date"]
    )
    dx = col("svv") - col("mean_x")
    dy = col("response") - col("mean_y")
    sxx = weighted_sum(dx * dx)
    sxy = weighted_sum(dx * dy)
    syy = weighted_sum(dy * dy + col("response_variance"))
    slope = when(has_variation("svv"), try_divide(sxy, sxx))
    return (
        moments.withColumns(
            {"mean_x": sector_mean("svv"), "mean_y": sector_mean("response")}
        )
        .groupBy("sector")
        .agg(
            F.sum("pairs").alias("pair_count"),
            slope.alias("slope"),
            (first("mean_y") - slope * first("mean_x")).alias("intercept"),
            when(
                F.max("highest") - F.min("lowest") > FLOAT_TOLERANCE,
                slope * try_divide(sxy, syy),
            ).alias("r_squared"),
        )
    )
