"""Tests for validation rules and their boundary conditions."""

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.functions.numbers import parse_price
from shelfpulse.functions.zscore import OutlierRule, compute_baseline
from shelfpulse.operators.baselines import (
    compute_price_baselines,
    compute_price_statistics,
)
from shelfpulse.operators.guardrails import OUTLIER, PASSED, Guardrails
from shelfpulse.operators.outliers import find_rolling_outliers
from shelfpulse.operators.replay import replay_backlog
from shelfpulse.schemas import PARSED_ITEMS
from tests import brute_force
from tests.support import at, make_df, make_item, to_price_decimal, record, values

INVALID_PRICE_REASON = "Price must be a valid float"


def get_rejection_reasons(
    spark, item_overrides, history_prices=(), guardrails=Guardrails()
):
    items = make_df(
        spark,
        [make_item(n, **overrides) for n, overrides in enumerate(item_overrides)],
        PARSED_ITEMS,
    )
    history = make_df(
        spark, [record(day, price) for day, price in enumerate(history_prices)]
    )
    return [
        reason
        for _, reason in values(
            guardrails.judge(items, compute_price_baselines(history)),
            "item_id",
            "reason",
        )
    ]


def test_first_failed_rule_determines_rejection_reason(spark):
    cases = [
        ({}, PASSED),
        (
            {"product_name": " ", "parent_ticker": None},
            "Null or missing mandatory field: parent_ticker",
        ),
        (
            {"store_id": None, "price": None},
            "Null or missing mandatory field: store_id",
        ),
        ({"product_name": " \n", "product_id": ""}, "Empty product_name"),
        ({"product_id": None, "price": "0"}, "Empty product_id"),
        ({"product_id": " "}, PASSED),
        *[
            ({"price": text}, INVALID_PRICE_REASON)
            for text in ("NaN", "inf", "1d", "12,50", "0x1F", "", "٣", "1\n2")
        ],
        ({"listed_price": None, "price": "0"}, INVALID_PRICE_REASON),
        *[
            ({"price": text}, PASSED)
            for text in (" 54.0\t", "5.4e1", "+.5", "38.", "5000")
        ],
        ({"price": "-0.0"}, "Price floor violation"),
        ({"price": "5000.001"}, "Price ceiling violation"),
    ]
    assert get_rejection_reasons(spark, [overrides for overrides, _ in cases]) == [
        reason for _, reason in cases
    ]


def test_z_score_of_exactly_three_is_not_an_outlier(spark):
    # The median is 10.20 and the stddev is 0.10. In double precision, 10.50 would have a z-score just above 3.
    item_overrides = [{"price": text} for text in ("10.5", "9.9", "10.500001", "9.89")]
    assert get_rejection_reasons(
        spark, item_overrides, [10.1, 10.1, 10.3, 10.3, None]
    ) == [PASSED, PASSED, OUTLIER, OUTLIER]


def test_thresholds_are_configurable(spark):
    guardrails = Guardrails(floor=1, ceiling=50_000, outliers=OutlierRule(min_count=5))
    item_overrides = [{"price": "1"}, {"price": "6000"}]
    assert get_rejection_reasons(spark, item_overrides, [10, 11, 12], guardrails) == [
        "Price floor violation",
        PASSED,
    ]


def test_baseline_requires_three_prices_and_stddev_above_five_cents(spark):
    prices_by_product = {
        "at": [10, 10, 10.1, 10.1],
        "above": [10, 10, 10.1, 10.11],
        "few": [1, 9],
        "none": [None],
    }
    rows = [
        record(day, price, product_id=product_id)
        for product_id, prices in prices_by_product.items()
        for day, price in enumerate(prices)
    ]
    actual = values(
        compute_price_statistics(make_df(spark, rows)),
        "product_id",
        "median_price",
        "testable",
    )
    assert actual == [
        ("above", 10.05, True),
        ("at", 10.05, False),
        ("few", 5.0, False),
        ("none", None, False),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 6).map(lambda step: step * 10), max_size=8),
    st.integers(-200, 300),
)
def test_executor_outlier_predicate_matches_brute_force(
    history_cents, price_half_cents
):
    price = Decimal(price_half_cents) / 200
    expected = brute_force.build_outlier_predicate(
        [Decimal(amount) / 100 for amount in history_cents]
    )(price)
    assert (
        OutlierRule().against(*compute_baseline(Counter(history_cents)))(float(price))
        == expected
    )


def test_parse_price_rounds_to_cents_half_away_from_zero(spark):
    cases = {
        "45.505": "45.51",
        "-1.005": "-1.01",
        "2.674999": "2.67",
        "1e12": None,
        "1e-999999999": "0",
        "x": None,
    }
    raw_prices = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(values(raw_prices, "text", parse_price("text"))) == {
        text: to_price_decimal(price) for text, price in cases.items()
    }


def test_rolling_baseline_uses_preceding_thirty_days(spark):
    baseline = [record(0, price, store_id=f"s{price}") for price in (9, 10, 11)]
    outlier_counts = {
        day: find_rolling_outliers(make_df(spark, [*baseline, record(day, 50)])).count()
        for day in (0, 30, 31)
    }
    assert outlier_counts == {0: 0, 30: 1, 31: 0}


def test_accepted_prices_update_baseline_for_later_runs_only(spark):
    first_run = [
        make_item(n, str(price), day=1, zone_code=f"Z{n}")
        for n, price in enumerate([9, 10, 11])
    ]
    duplicate_key_item = make_item(3, "50", day=1, zone_code="Z0")
    items = make_df(
        spark, [*first_run, duplicate_key_item, make_item(4, "50", day=2)], PARSED_ITEMS
    )
    assert values(replay_backlog(items, make_df(spark, [])))[3:] == [
        (3, at(1), PASSED, 0),
        (4, at(2), OUTLIER, 3),
    ]
