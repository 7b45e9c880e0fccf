"""Tests for stockout periods, price versions and product identity resolution."""

import random
from datetime import timedelta

import pytest

from shelfpulse.operators.identity import connected_components, build_identity_groups
from shelfpulse.operators.listings import find_stockout_periods, build_price_versions
from shelfpulse.plans import assortment_sql
from shelfpulse.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    record,
    session_settings,
    values,
)


def test_observation_gap_does_not_end_stockout_period(spark):
    stock_by_day = {0: False, 30: False, 60: False, 61: True, 62: False}
    periods = find_stockout_periods(
        make_df(
            spark,
            [
                record(day, stock_status=in_stock)
                for day, in_stock in stock_by_day.items()
            ],
        )
    )
    expected = [(at(0), at(60), 3, at(61), 61 * 24.0), (at(62), at(62), 1, None, None)]
    assert values(periods, *periods.columns[3:]) == expected


@pytest.mark.parametrize(
    "time_slice",
    [timedelta(hours=1), timedelta(days=3), timedelta(days=10_000)],
    ids=str,
)
def test_price_versions_are_independent_of_time_slice(spark, small_dir, time_slice):
    versions = build_price_versions(
        read_table(spark, small_dir, "catalog_history"), time_slice
    )
    assert_matches_sql(versions, small_dir, assortment_sql.LISTING_PRICE_VERSIONS)


@pytest.mark.parametrize("chunk_edges", [5, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(spark, chunk_edges):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        roots = dict(
            values(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), chunk_edges
                )
            )
        )
    assert roots == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys(range(1001, 2001), 1000),
    }


def test_blank_names_do_not_link_products(spark):
    names = [
        ("a", "Old Tea"),
        ("b", "old  TEA"),
        ("b", "New Tea"),
        ("c", "new tea "),
        ("c", " "),
        ("d", "\t"),
    ]
    rows = [
        record(day, product_id=product_id, product_name=name)
        for day, (product_id, name) in enumerate(names)
    ]
    expected = [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 0)]
    assert values(build_identity_groups(make_df(spark, rows))) == expected
