"""Predict one day ahead, without look-ahead bias, whether a listing will be out of stock.

Stockouts persist and some listings are prone to them, so a listing's start-of-day features are its last
known stock flag, the age of that flag, its historical stockout rate and whether it is polled intraday.
The model is the training stockout rate for each feature combination, shrunk towards the rate of the
next coarser combination so that rare and unseen ones get a sensible estimate.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    shiftright,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from shelfpulse.functions.dates import observed_date, utc_date
from shelfpulse.operators.keyed import lookup
from shelfpulse.operators.series import cumulative_window
from shelfpulse.schemas import LISTING_KEY, LISTING_SORT_KEY, RECORD_KEY
from shelfpulse.sources.scratch import materialize

# Ordered from most to least predictive. Together they have fewer than 200 combinations.
FEATURES = ["last_out", "polled", "staleness", "proneness"]

# Pseudo-count, in rows, that shrinks a feature combination's rate towards that of the next coarser one.
SHRINKAGE = 20
DEFAULT_PROBABILITY = 0.5

_MAX_STALENESS = 3
_MAX_PRONENESS = 4
_POLLED_ROWS_PER_DAY = 1.5


def _aggregate_daily_events(history: DataFrame, test_from: date) -> DataFrame:
    """Aggregate, per listing and date, the records newly available at start of day and those observed that day."""
    known_from = col("known_from")
    is_oos = col("out")
    is_arrival = col("event") == 0
    is_train = ~is_arrival & (known_from <= test_from)
    # Pack the flag into the lowest bit, below the timestamp, so that max() finds the latest observation's flag.
    packed_flag = unix_micros("observed_at") * 2 + is_oos.cast("long")
    return (
        history.withColumn("out", ~col("stock_status"))
        .withColumn(
            "known_from", date_add(utc_date(greatest("observed_at", "effective_at")), 1)
        )
        .select(
            "*",
            posexplode(array(known_from, utc_date("observed_at"))).alias(
                "event", "observed_date"
            ),
        )
        .groupBy(*LISTING_KEY, "observed_date")
        .agg(
            count_if(is_arrival).alias("news"),
            count_if(is_arrival & is_oos).alias("news_out"),
            F.max(when(is_arrival, packed_flag)).alias("stamped_flag"),
            count_if(~is_arrival).alias("observed"),
            count_if(is_train).alias("train_rows"),
            count_if(is_train & is_oos).alias("train_out"),
        )
    )


def build_daily_features(history: DataFrame, test_from: date) -> DataFrame:
    """Compute each listing's ``FEATURES`` as of the start of each observed date; null until data is available."""
    window = cumulative_window(LISTING_SORT_KEY)
    latest_packed = F.max("stamped_flag").over(window)
    row_count = F.sum("news").over(window)
    age_days = datediff(
        "observed_date", utc_date(timestamp_micros(shiftright(latest_packed, 1)))
    )
    oos_rate = try_divide(F.sum("news_out").over(window), row_count)
    features = {
        "last_out": pmod(latest_packed, 2) == 1,
        "polled": try_divide(row_count, count("stamped_flag").over(window))
        > _POLLED_ROWS_PER_DAY,
        "staleness": least(ceil(log2(age_days)), lit(_MAX_STALENESS)),
        "proneness": least(floor(oos_rate * 10), lit(_MAX_PRONENESS)),
    }
    daily_features = (
        _aggregate_daily_events(history, test_from)
        .withColumns(features)
        .filter(col("observed") > 0)
    )
    return daily_features.select(
        *LISTING_KEY, "observed_date", *FEATURES, "train_rows", "train_out"
    )


def fit(daily_features: DataFrame) -> DataFrame:
    """Estimate ``oos_probability`` for every feature combination in the input, using only training rows."""
    counts = daily_features.groupBy(*FEATURES).agg(
        F.sum("train_rows").alias("n"), F.sum("train_out").alias("out")
    )
    overall = Window.partitionBy()
    rate = coalesce(
        try_divide(F.sum("out").over(overall), F.sum("n").over(overall)),
        lit(DEFAULT_PROBABILITY),
    )
    for depth in range(1, len(FEATURES) + 1):
        group_window = Window.partitionBy(*FEATURES[:depth])
        rate = (F.sum("out").over(group_window) + rate * SHRINKAGE) / (
            F.sum("n").over(group_window) + SHRINKAGE
        )
    return counts.select(*FEATURES, rate.alias("oos_probability"))


def forecast(history: DataFrame, test_from: date) -> DataFrame:
    """Train on the data available before ``test_from`` and predict every record on or after that date."""
    daily_features = materialize(build_daily_features(history, test_from), "mornings")
    is_test = col("observed_date") >= test_from
    probabilities = lookup(
        daily_features.filter(is_test), broadcast(fit(daily_features)), FEATURES
    )
    outcomes = history.select(
        *RECORD_KEY, observed_date(), (~col("stock_status")).alias("is_oos")
    )
    predictions = lookup(
        outcomes.filter(is_test), probabilities, [*LISTING_KEY, "observed_date"]
    )
    return predictions.select(*RECORD_KEY, "is_oos", "oos_probability")
