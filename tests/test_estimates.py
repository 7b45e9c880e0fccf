"""Tests that sketches stay within their error bounds and models beat naive baselines on held-out data."""

import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, greatest

from shelfpulse.models.brand_model import suggest_tickers
from shelfpulse.models.sector_model import classify_products
from shelfpulse.models.stockout_model import forecast
from shelfpulse.operators.tickers import (
    MANUFACTURER_RULE_KINDS,
    TickerRules,
    find_unmatched_brands,
)
from shelfpulse.plans import estimates, estimates_sql
from shelfpulse.plans.common import read_history, read_tickers
from shelfpulse.schemas import TICKER_RULES
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    record,
    collect_rows,
    run_sql,
    read_table_rows,
    values,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_results(df, data_dir, sql, *key_columns):
    """Pair each approximate result row with the exact SQL result for the same key."""
    exact_by_key = {
        tuple(map(row.get, key_columns)): row
        for row in run_sql(data_dir, sql).to_pylist()
    }
    pairs = [
        (row, exact_by_key.pop(tuple(map(row.get, key_columns))))
        for row in collect_rows(df)
    ]
    assert pairs and not exact_by_key
    return pairs


def assert_is_quantile(value, prices, quantile):
    assert sum(price < value for price in prices) <= (quantile + 0.01) * len(prices)
    assert sum(price > value for price in prices) <= (1 - quantile + 0.01) * len(prices)


def test_approximate_median_is_within_one_percent_rank_error(spark, folder):
    approx_stats = estimates.approx_sku_stats(spark, folder)
    for row, exact in pair_with_exact_results(
        approx_stats, folder, estimates_sql.PRODUCT_PRICES, "product_id"
    ):
        assert (row["price_count"], row["std_price"]) == (
            len(exact["prices"]),
            pytest.approx(exact["std"]),
        )
        assert_is_quantile(row["approx_median"], exact["prices"], 0.5)


def test_price_quantiles_are_within_one_percent_rank_error(spark, folder):
    quantiles = estimates.approx_price_quantiles(spark, folder)
    for row, exact in pair_with_exact_results(
        quantiles,
        folder,
        estimates_sql.CITY_SECTOR_PRICES,
        "observed_date",
        "city",
        "sector",
    ):
        assert row["price_count"] == len(exact["prices"])
        for percentile in (10, 50, 90):
            assert_is_quantile(row[f"p{percentile}"], exact["prices"], percentile / 100)


def test_distinct_counts_are_within_five_percent(spark, folder):
    approx_counts = estimates.approx_brand_stockouts(spark, folder)
    for row, exact in pair_with_exact_results(
        approx_counts,
        folder,
        estimates_sql.WEEKLY_BRAND_COUNTS,
        "week_start",
        "brand_name",
    ):
        assert row["record_count"] == exact["records"]
        for metric in ("products", "listings", "oos_listings"):
            assert row[f"approx_{metric}"] == pytest.approx(exact[metric], rel=0.05)


def test_products_are_labelled_by_latest_row_and_split_by_first_row(spark, folder):
    labels = estimates.sector_classifier(spark, folder).drop("predicted_sector")
    assert_matches_sql(labels, folder, estimates_sql.PRODUCT_LABELS)


def test_sector_model_meets_accuracy_threshold_on_held_out_products(spark, large_dir):
    held_out = (
        estimates.sector_classifier(spark, large_dir)
        .filter("data_split = 'test'")
        .collect()
    )
    assert len(held_out) >= 200
    assert (
        statistics.mean(row.predicted_sector == row.known_sector for row in held_out)
        >= 0.9
    )


def test_sector_model_does_not_train_on_held_out_products(spark):
    history = make_df(
        spark,
        [record(5, product_id="new"), record(5, product_id="blank", product_name="")],
    )
    assert (
        values(classify_products(history, at(0)), "data_split", "predicted_sector")
        == [("test", "Other")] * 2
    )


def test_forecast_covers_every_recent_record(spark, folder):
    predictions = estimates.stockout_forecast(spark, folder).filter(
        "oos_probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        predictions.drop("oos_probability"), folder, estimates_sql.FORECAST_OUTCOMES
    )


def test_forecast_outperforms_base_rate_baseline(spark, large_dir):
    probabilities = [
        col("oos_probability"),
        run_sql(large_dir, estimates_sql.TRAINING_STOCKOUT_SHARE)["share"][0].as_py(),
    ]
    brier_scores = [
        avg((col("is_oos").cast("int") - probability) ** 2)
        for probability in probabilities
    ]
    model_score, baseline_score = (
        estimates.stockout_forecast(spark, large_dir).agg(*brier_scores).first()
    )
    assert model_score <= 0.8 * baseline_score


def test_forecast_does_not_leak_future_data(spark, small_dir):
    cutoff = at(18, hours=6)
    history = read_history(spark, small_dir)
    is_future = greatest("observed_at", "effective_at") >= cutoff
    flipped_history = history.withColumn(
        "stock_status", col("stock_status") != is_future
    )

    def collect_predictions(df):
        within_horizon = col("observed_at") < at(19, hours=6)
        return values(
            forecast(df, estimates.FORECAST_FROM).filter(within_horizon).drop("is_oos")
        )

    assert collect_predictions(flipped_history) == collect_predictions(history) != []


def test_forecast_defaults_to_one_half_without_training_data(spark):
    history = make_df(spark, [record(day, stock_status=False) for day in range(3)])
    assert values(forecast(history, at(0).date()), "oos_probability") == [(0.5,)] * 3


def test_suggests_tickers_for_misspelt_and_extended_brands(spark, awkward_dir):
    brands = [
        "Acme",
        "Big Co. Mills",
        "Acme Foods",
        "BigCo Mils",
        "Acne",
        "Stranger",
        "Unknown",
    ]
    rows = [record(product_id=brand, brand_name=brand) for brand in brands]
    rows += [
        record(1, product_id="Acme", brand_name=brand, store_id=brand)
        for brand in ("Relaunch", "Unknown")
    ]
    suggestions = suggest_tickers(
        make_df(spark, rows), read_tickers(spark, awkward_dir)
    )
    assert values(
        suggestions,
        "brand_key",
        "suggested_ticker",
        "similar_brand",
        "supporting_products",
    ) == [
        ("acme foods", "ACME", "acme", 0),
        ("bigco mils", "BIG", "big co. mills", 0),
        ("relaunch", "ACME", None, 1),
    ]


def test_ticker_suggestions_recover_held_out_brand_rules(spark, large_dir):
    rules = read_table_rows(large_dir, "ticker_rules")
    phrase_counts = Counter(
        rule["phrase"] for rule in rules if rule["rule_kind"] in MANUFACTURER_RULE_KINDS
    )
    held_out = [
        rule
        for rule in rules
        if rule["rule_kind"] == "brand" and phrase_counts[rule["phrase"]] == 2
    ][::2]
    remaining_rules = TickerRules(
        make_df(spark, [rule for rule in rules if rule not in held_out], TICKER_RULES)
    )
    history = read_history(spark, large_dir)
    # A brand needs no suggestion if all of its rows still match a rule by product name.
    unmatched_brands = {
        key
        for (key,) in values(
            find_unmatched_brands(history, remaining_rules), "brand_key"
        )
    }
    expected = {
        rule["phrase"]: rule["ticker"]
        for rule in held_out
        if rule["phrase"] in unmatched_brands
    }
    suggestions = dict(
        values(
            suggest_tickers(history, remaining_rules), "brand_key", "suggested_ticker"
        )
    )
    is_correct = [
        suggestions[brand] == ticker
        for brand, ticker in expected.items()
        if brand in suggestions
    ]
    assert len(expected) >= 20
    assert len(is_correct) >= 0.6 * len(expected)
    assert statistics.mean(is_correct) >= 0.9
