"""Tests for ticker and area rules. All brands and companies are fictional."""

import pytest

from shelfpulse.operators.areas import AreaRules, explode_regions
from shelfpulse.operators.tickers import TickerRules, restate, find_ticker_changes
from shelfpulse.sources.tables import read_table
from tests.support import make_df, record, values

TICKER_CASES = [
    ({"brand_name": " ACME "}, "ACME"),
    ({"brand_name": "Big\tCo.\n Mills"}, "BIG"),
    ({"brand_name": "Acme Foods"}, "UNLISTED"),
    ({"brand_name": "Acme", "product_name": "Big Co. Mills Rice"}, "ACME"),
    ({"brand_name": "Café", "product_name": "CAFÉ Latte"}, "CAFE"),
    ({"product_name": "Cafe Latte"}, "UNLISTED"),
    ({"product_name": "Tea (by Acme)"}, "ACME"),
    ({"product_name": "Acmeé acme2 _acme"}, "UNLISTED"),
    ({"product_name": "Acmes and then acme"}, "ACME"),
    ({"product_name": "filler " * 500 + "Acme"}, "ACME"),
    ({"product_name": "Acme gift, Big Co. Mills"}, "BIG"),
    ({"product_name": "Big Co. Millstone"}, "BIGGER"),
    ({"product_name": "Big Co.Mills"}, "UNLISTED"),
    ({"product_name": "Big Cox Mills aab"}, "UNLISTED"),
    ({"product_name": "Vitamin A+B"}, "PLUS"),
    (
        {"product_name": None, "brand_name": None, "platform_name": "New TARROP"},
        "TARROPHLD",
    ),
    ({"store_id": "nimbel_pantry_VLM_KET"}, "NIMBELGRP"),
    ({"store_id": "Z"}, "ZED"),
]

AREA_CASES = [
    ("quivvo_VLM_KET", "Ketmoor Park", "Velmora"),
    ("quivvo_vlm_abc", "Velmora", "Velmora"),
    ("OSK Market", "Ketmoor Park", "Oshkari"),
    ("goz", "Gozhill Rise", "Other"),
    ("k_f", "Other", "Other"),
    ("", "Other", "Other"),
]

parametrize_rule_strategy = pytest.mark.parametrize(
    "max_compiled", [1000, 0], ids=["compiled", "joined"]
)


@parametrize_rule_strategy
def test_ticker_resolves_to_matching_rule_with_lowest_rank(
    spark, awkward_dir, max_compiled
):
    rules = TickerRules(read_table(spark, awkward_dir, "ticker_rules"), max_compiled)
    df = make_df(
        spark,
        [record(day, **overrides) for day, (overrides, _) in enumerate(TICKER_CASES)],
    )
    resolved = values(rules.resolve(df), "observed_at", "parent_ticker")
    assert [ticker for _, ticker in resolved] == [ticker for _, ticker in TICKER_CASES]


@parametrize_rule_strategy
def test_zone_and_city_are_resolved_independently(spark, awkward_dir, max_compiled):
    rules = AreaRules(read_table(spark, awkward_dir, "area_rules"), max_compiled)
    stores_df = make_df(
        spark, [record(store_id=store_id) for store_id, _, _ in AREA_CASES]
    )
    assert values(
        rules.with_city(rules.with_zone(stores_df)), "store_id", "zone", "city"
    ) == sorted(AREA_CASES)


def test_unknown_city_counts_only_towards_all_cities(spark):
    df = spark.createDataFrame([("Velmora",), ("Other",)], "city string")
    assert values(explode_regions(df)) == [
        ("Other", "All Cities"),
        ("Velmora", "All Cities"),
        ("Velmora", "Velmora"),
    ]


def test_restate_is_idempotent(spark, awkward_dir):
    rules = TickerRules(read_table(spark, awkward_dir, "ticker_rules"))
    restated_df = restate(read_table(spark, awkward_dir, "catalog_history"), rules)
    assert not find_ticker_changes(restated_df).isEmpty()
    assert find_ticker_changes(restate(restated_df, rules)).isEmpty()
