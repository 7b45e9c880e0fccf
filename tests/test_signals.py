"""Tests for price indexes, stockout velocities and spreads, using series small enough to verify by hand."""

import functools
import math
import random
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfpulse.functions.dates import is_on_time
from shelfpulse.functions.sectors import classify_sector
from shelfpulse.operators import spreads
from shelfpulse.operators.anomalies import detect_drift_spikes
from shelfpulse.operators.point_in_time import compute_index_vintages
from shelfpulse.operators.price_index import (
    inflation_index,
    matched_index,
    staples_index,
)
from shelfpulse.operators.series import with_ema
from shelfpulse.operators.stockouts import brand_rates, zone_velocity
from shelfpulse.plans import backtests_sql
from shelfpulse.plans.common import read_areas
from shelfpulse.schemas import PRICES
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    to_price_decimal,
    record,
    values,
    write_tables,
)


def collect_series(df, column):
    return [value for _, value in values(df, "observed_date", column)]


def test_sector_keywords_match_as_substrings(spark):
    cases = {
        "Cut Veggies": "Dairy & Bread",
        "FRUIT oil": "Fruits & Vegetables",
        "Half Price Bin": "Groceries",
        "Groceries": "Other",
        None: "Other",
    }
    assert (
        dict(
            values(
                make_df(spark, [record(category=text) for text in cases]),
                "category",
                classify_sector(),
            )
        )
        == cases
    )


def test_missing_sectors_are_not_reweighted(spark):
    listings = [
        ("Dairy & Bread", True),
        ("Fruits & Vegetables", False),
        ("Groceries", True),
    ]
    rows = [
        record(day, 48, category=category, stock_status=in_stock)
        for day in range(10)
        for category, in_stock in listings
    ]
    metrics = values(
        staples_index(make_df(spark, rows)), "index_value", "drift_dod", "volatility_7d"
    )
    assert metrics == [(pytest.approx(19.2), 0.0, 0.0)] * 10


def test_missing_means_are_forward_filled_then_backfilled(spark):
    fruit_rows = [
        record(day, price, category="Fruit")
        for day, price in enumerate([None, 4, None, 6])
    ]
    assert collect_series(
        inflation_index(make_df(spark, fruit_rows)), "produce_avg_price"
    ) == [4.0, 4.0, 4.0, 6.0]


def test_staples_fallback_applies_only_to_series_without_basket_rows(spark):
    df = make_df(
        spark,
        [
            record(0, 10, platform_name="basket"),
            record(1, 99, platform_name="basket", category="Toys"),
            record(0, 10, platform_name="none", stock_status=False),
            record(0, 30, platform_name="none", category="Toys"),
        ],
    )
    columns = ("platform_name", "dairy_avg_price", "staples_avg_price")
    assert values(staples_index(df, ["platform_name"]), *columns) == [
        ("basket", 10.0, 0.0),
        ("none", 0.0, 20.0),
    ]
    assert values(staples_index(df, ["platform_name"], fallback=False), *columns) == [
        ("basket", 10.0, 0.0)
    ]


def test_drift_from_zero_is_infinite_and_excluded_from_volatility(spark):
    index_df = staples_index(
        make_df(
            spark, [record(day, price) for day, price in enumerate([0, 0, 10, 0, -10])]
        )
    )
    assert collect_series(index_df, "drift_dod") == [
        0.0,
        0.0,
        math.inf,
        -1.0,
        -math.inf,
    ]
    assert collect_series(index_df, "volatility_7d") == pytest.approx(
        [0, 0, 0, math.sqrt(1 / 3), math.sqrt(1 / 3)]
    )
    assert collect_series(detect_drift_spikes(index_df), "spike") == [
        "none",
        "none",
        "up",
        "down",
        "down",
    ]


@pytest.mark.parametrize("span", [1, 1.01, 3, 40])
def test_ema_matches_pandas_on_multi_year_series(spark, span):
    rng = random.Random(1)
    samples = [rng.uniform(-100, 100) for _ in range(2500)]
    rows = [
        (date(2020, 1, 1) + timedelta(days=2 * i), sample)
        for i, sample in enumerate(samples)
    ]
    ema_df = with_ema(
        spark.createDataFrame(rows, "observed_date date, x double"), "x", "ema", span
    )
    expected = pd.Series(samples).ewm(span=span, adjust=False).mean()
    assert collect_series(ema_df, "ema") == pytest.approx(list(expected), abs=1e-10)


def test_date_gaps_are_filled_only_when_every_day_is_set(spark, awkward_dir):
    df = make_df(
        spark,
        [
            record(0, 10),
            record(1, 20, stock_status=False),
            record(3, 20, stock_status=False),
        ],
    )
    areas = read_areas(spark, awkward_dir)
    assert collect_series(zone_velocity(df, areas), "svv_ema") == [0, 50, 25]
    assert collect_series(zone_velocity(df, areas, every_day=True), "svv_ema") == [
        0,
        50,
        25,
        12.5,
    ]
    index_df = staples_index(
        make_df(spark, [record(0, 10), record(2, 20)]), every_day=True
    )
    assert collect_series(index_df, "drift_dod") == [0, 0, 1]


def test_new_expensive_listing_does_not_affect_matched_index(spark):
    rows = [
        record(0, 10),
        record(3, 11),
        record(3, 500, product_id="new"),
        record(4, 7, product_id="newer"),
    ]
    assert collect_series(
        matched_index(make_df(spark, rows)), "index_value"
    ) == pytest.approx([100, 110, 110])


def test_on_time_deadline_is_inclusive(spark):
    rows = [
        record(effective_at=at(hours=7.5, microseconds=offset)) for offset in (0, 1)
    ]
    assert [
        on_time
        for _, on_time in values(make_df(spark, rows), "effective_at", is_on_time())
    ] == [True, False]


def test_first_vintage_drift_uses_point_in_time_value_of_previous_date(spark):
    rows = [
        record(0, 10),
        record(0, 30, product_id="late", effective_at=at(1)),
        record(1, 22),
    ]
    vintages_df = compute_index_vintages(make_df(spark, rows))
    assert collect_series(vintages_df, "first_index") == pytest.approx([4.0, 8.8])
    assert collect_series(vintages_df, "first_dod") == pytest.approx([0.0, 0.1])
    assert collect_series(vintages_df, "final_index") == pytest.approx([8.0, 8.8])


@pytest.mark.parametrize("seed", range(6))
def test_index_vintages_match_reference_for_sparse_early_and_late_rows(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    rows = [
        record(
            day,
            rng.choice([None, 0, 5, 12, 30]),
            product_id=str(i),
            category=rng.choice(["Dairy", "Fruit", "Rice", *["Toys"] * (1 + 3 * seed)]),
            effective_at=at(day + rng.choice([-6, -1, 0, 0, 0, 1, 3, 9])),
        )
        for i, day in enumerate(rng.choices(range(25), k=70))
    ]
    input_dir = write_tables(tmp_path, catalog_history=rows)
    assert_matches_sql(
        compute_index_vintages(make_df(spark, rows)),
        input_dir,
        backtests_sql.POINT_IN_TIME_INDEX,
    )


def test_signals_accept_price_rows_that_have_only_ts(spark, awkward_dir):
    rows = [
        record(0, 10),
        record(0, 12, product_id="other", stock_status=False),
        record(3, 20),
    ]
    daily_zone_velocity = functools.partial(
        zone_velocity, areas=read_areas(spark, awkward_dir), every_day=True
    )
    for signal in (
        staples_index,
        inflation_index,
        matched_index,
        brand_rates,
        daily_zone_velocity,
    ):
        assert values(signal(make_df(spark, rows, PRICES))) == values(
            signal(make_df(spark, rows))
        )


def spreads_of(spark, offers):
    rows = [
        record(day, price, product_name=name, store_id=city)
        for day, (name, city, price) in enumerate(offers)
    ]
    return spreads.compute_city_spreads(
        make_df(spark, rows).withColumn("city", col("store_id"))
    )


def test_spread_ties_resolve_to_first_city_and_zero_price_supersedes_older_prices(
    spark,
):
    offers = [
        ("a", "Velmora", 1),
        ("a", "Velmora", 0),
        ("a", "Druvane", 5),
        ("a", "Oshkari", 5),
        ("a", "Other", 9),
    ]
    actual = values(
        spreads_of(spark, [*offers, ("alone", "Velmora", 5)]),
        "cheapest_city",
        "dearest_city",
        "spread",
    )
    assert actual == [("Oshkari", "Oshkari", to_price_decimal(0))]


def test_alert_labels_round_half_to_even(spark):
    max_prices = {"exactly 15": 2300, "half down": 2302.5, "half up": 2302.7}
    offers = [
        (name, *offer)
        for name, price in max_prices.items()
        for offer in [("Oshkari", 2000), ("Velmora", price)]
    ]
    assert values(
        spreads.build_spread_alerts(spreads_of(spark, offers)).drop(
            "brand_name", "spread_pct"
        )
    ) == [
        ("half down", "Oshkari (₹2000.00)", "Velmora (₹2302.50)", "₹302.50", "15.12%"),
        ("half up", "Oshkari (₹2000.00)", "Velmora (₹2302.70)", "₹302.70", "15.14%"),
    ]


def test_top_spreads_rank_ratios_beyond_double_precision(spark):
    prices = {"a": ("99999999.98", "49999999.98"), "b": ("99999999.96", "49999999.97")}
    offers = [
        (name, *offer)
        for name, pair in prices.items()
        for offer in zip(spreads.CITIES, pair)
    ]
    assert values(
        spreads.get_top_spreads(spreads_of(spark, offers), count=1), "product_name"
    ) == [("b",)]
