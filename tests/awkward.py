"""A small synthetic dataset of edge cases: ties, nulls, duplicates and boundary values."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import make_item, to_price_decimal, payload, record, write_tables

PLATFORMS = ["Quivvo", "Tarrop", "Nimbel Pantry"]
ZONES = ["VLM_KET", "VLM_ABC", "OSK_FAZ", "DRV_GOZ", "HZR_RIZ"]
PRODUCTS = ["p1", "P1", "p1 ", "p2", "17", "p4", "é5", "🌿"]
NAMES = [
    "Acme Milk",
    "ACME  milk ",
    "Acmeé Bread",
    "x_acme Tea",
    "Big\nCo. Mills Rice",
    "Big Co.Mills (a+b)",
    "(Café) aab",
    "Cafe Oil",
    " \t",
    "",
]
BRANDS = ["Acme", " acme ", "Big\tCo.  Mills", "CAFÉ", "Cafe", "Unknown", "", None]
CATEGORIES = [
    "Dairy",
    "Cut Veggies",
    "FRUIT",
    "Groceries",
    "Toiletries",
    "General",
    "",
    None,
]
PRICES = [10, 10, 10, 10.1, 10.1, 11.5, 11.51, 9.99, 8, 0, -2, None]
PRICE_STRINGS = [
    "10",
    " 10.1 ",
    "1.01e1",
    "10.005",
    "+.5",
    "11.",
    "5000",
    "5000.01",
    "0",
    "-1",
    "NaN",
    "1d",
    "",
]

TICKER_RULES = [
    ("brand", "acme", "ACME"),
    ("brand", "acme", "RIVAL"),
    ("brand", "big co. mills", "BIG"),
    ("name", "café", "CAFE"),
    ("brand", "café", "UNLISTED"),
    ("name", "big co. mills", "BIG"),
    ("name", "big co.", "BIGGER"),
    ("name", "a+b", "PLUS"),
    ("name", "acme", "ACME"),
    ("colour", "milk", "NEVER"),
    ("platform", "tarrop", "TARROPHLD"),
    ("store", "y_v", "NIMBELGRP"),
    ("store", "z", "ZED"),
]
AREA_RULES = [
    ("zone", "ket", "Ketmoor Park"),
    ("zone", "goz", "Gozhill Rise"),
    ("zone", "vlm", "Velmora"),
    ("zone", "k.f", "Never"),
    ("city", "vlm", "Velmora"),
    ("city", "osk", "Oshkari"),
    ("city", "drv", "Druvane"),
]

MICROSECOND = timedelta(microseconds=1)
MIDNIGHTS = [
    datetime(2026, *day, tzinfo=UTC)
    for day in [(1, 1), (1, 30), (1, 31), (2, 9), (2, 15), (3, 1)]
]
TIMESTAMPS = [
    midnight + offset
    for midnight in MIDNIGHTS
    for offset in (-MICROSECOND, timedelta(0), timedelta(hours=18))
]
LAGS = [
    timedelta(hours=hours) + offset
    for hours in (0, 0, 7.5, 25.5, 97.5, -50)
    for offset in (timedelta(0), MICROSECOND)
]

JSON_FIELD_KEYS = """id id productId skuId name name title displayName brand brandName category mrp mrp price offerPrice
    sellingPrice discount_price original_price units nanos value outOfStock out_of_stock inStock status storeId
    merchant_id""".split()
JSON_CONTAINER_KEYS = "product info data data items cards card categories variations gridElements extra tabs store".split()


def _generate_json_object(rng, depth):
    node = {}
    for key in rng.sample(JSON_FIELD_KEYS + JSON_CONTAINER_KEYS, rng.randint(2, 14)):
        if key in JSON_FIELD_KEYS:
            node[key] = rng.choice(
                [
                    "p1",
                    "p2",
                    17,
                    1000,
                    "1010",
                    100,
                    9.5,
                    "0",
                    0,
                    "",
                    None,
                    "OUT_OF_STOCK",
                ]
            )
        elif depth:
            children = [
                _generate_json_object(rng, depth - 1) for _ in range(rng.randint(1, 2))
            ]
            node[key] = rng.choice([children, children[0], [None, *children], "leaf"])
    if rng.random() < 0.3:
        node["stock"] = rng.choice([0, 3, -1, None])
    if rng.random() < 0.2:
        node["finalPrice"] = {"value": _generate_json_object(rng, 0)}
    return node


def _generate_payload_body(rng):
    document = _generate_json_object(rng, 2)
    text = json.dumps(
        rng.choice([document, document, [document, 7, _generate_json_object(rng, 1)]])
    )
    # Deliberately include malformed and irrelevant bodies.
    return rng.choice(
        [
            *[text] * 20,
            text[:-1],
            text + " x",
            '{"data": NaN}',
            "[]",
            "{}",
            '"price"',
            "",
            None,
        ]
    )


def _generate_record(rng):
    platform = rng.choice(PLATFORMS)
    zone = rng.choice(ZONES)
    observed_at = rng.choice(TIMESTAMPS)
    product_index = rng.randrange(len(PRODUCTS))
    return record(
        observed_at=observed_at,
        effective_at=observed_at + rng.choice(LAGS),
        ts=rng.choice([None, observed_at, observed_at + timedelta(hours=7)]),
        platform_name=platform,
        store_id=f"{platform.lower().replace(' ', '_')}_{zone}",
        product_id=PRODUCTS[product_index],
        product_name=rng.choice([NAMES[product_index]] * 8 + NAMES[-2:]),
        brand_name=rng.choice(BRANDS),
        category=rng.choice(CATEGORIES),
        listed_price=to_price_decimal(rng.choice(PRICES)),
        discount_price=to_price_decimal(rng.choice(PRICES * 4 + [60, 400])),
        stock_status=rng.random() < 0.7,
        parent_ticker=rng.choice(["ACME", "UNLISTED", None]),
    )


def _generate_distinct_records(rng, count):
    rows = [_generate_record(rng) for _ in range(count)]
    return list(
        {
            (row["observed_at"], row["store_id"], row["product_id"]): row
            for row in rows
        }.values()
    )


def _generate_item(rng, item_id):
    attributes = {
        name: _generate_record(rng)[name]
        for name in ("platform_name", "product_name", "brand_name", "category")
    }
    return make_item(
        item_id,
        price=rng.choice([*PRICE_STRINGS, *PRICE_STRINGS[:4] * 3, "150", "210", None]),
        listed_price=rng.choice([*["12"] * 8, "1e12", "-5.005", "n/a", None]),
        run_ts=rng.choice(TIMESTAMPS[-4:]),
        zone_code=rng.choice(ZONES[:2]),
        product_id=rng.choice([*PRODUCTS, "new", "", None]),
        store_id=rng.choice([*["own"] * 15, " ", None]),
        parent_ticker=rng.choice([*["OWN"] * 15, " ", None]),
        **attributes,
    )


def _generate_price_tier(rng, history):
    rows_by_key = {}
    for row in rng.sample(history, len(history) // 2) + _generate_distinct_records(
        rng, 100
    ):
        rows_by_key[row["observed_at"], row["store_id"], row["product_id"]] = {
            **row,
            "ts": row["observed_at"],
        }
    return list(rows_by_key.values())


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    history = _generate_distinct_records(rng, 1500)
    coordinates = [
        0.0,
        0.05,
        0.0501,
        -0.004,
        0.03,
        0.02,
        -0.05,
        999.0,
        math.nan,
        math.inf,
        None,
    ]
    clusters = [
        ("density", None, 0.0, 0.0),
        ("density", None, 0.04, 0.0),
        ("density", None, 0.04, 0.0),
    ]
    clusters += [
        ("scan", zone, 0.05, 0.05) for zone in ("VLM_KET", "VLM_KET", "NO_SCAN", None)
    ]
    return write_tables(
        output_dir,
        catalog_history=history,
        catalog_updates=add_duplicates(
            [
                {**_generate_record(rng), "update_id": n}
                for n in rng.sample(range(900), 900)
            ]
        ),
        hot_prices=_generate_price_tier(rng, history),
        cold_prices=add_duplicates(_generate_price_tier(rng, history)),
        parsed_items=add_duplicates(
            [_generate_item(rng, n) for n in rng.sample(range(900), 900)]
        ),
        raw_payloads=add_duplicates(
            [
                payload(
                    n,
                    _generate_payload_body(rng),
                    rng.choice([*PLATFORMS * 4, "quivvo"]),
                    run_ts=rng.choice(TIMESTAMPS[-2:]),
                    zone_code=rng.choice([*ZONES[:2], "Unknown"]),
                    http_status=rng.choice([*[200] * 12, 201, 429, 500, None]),
                    content_type=rng.choice(
                        [
                            *["Application/JSON"] * 12,
                            "text/javascript",
                            "text/html",
                            None,
                        ]
                    ),
                )
                for n in rng.sample(range(400), 400)
            ]
        ),
        basket_weights=[
            {"product_id": product_id, "basket_weight": weight}
            for product_id, weight in zip(
                PRODUCTS, [1.5, 0.0, -1.0, math.nan, math.inf, None, 4.0]
            )
        ],
        scan_candidates=add_duplicates(
            [
                {
                    "point_id": n,
                    **{
                        name: rng.choice(coordinates)
                        for name in ("latitude", "longitude", "lat", "lng")
                    },
                }
                for n in range(300)
            ]
        ),
        ticker_rules=[
            {"rule_rank": rank, "rule_kind": kind, "phrase": phrase, "ticker": ticker}
            for rank, (kind, phrase, ticker) in reversed(list(enumerate(TICKER_RULES)))
        ],
        area_rules=[
            {
                "rule_rank": rank,
                "rule_kind": kind,
                "needle": substring,
                "area_name": area,
            }
            for rank, (kind, substring, area) in reversed(list(enumerate(AREA_RULES)))
        ],
        geo_clusters=[
            {
                "cluster_id": n,
                "cluster_kind": kind,
                "zone_code": zone,
                "lat": lat,
                "lng": lng,
            }
            for n, (kind, zone, lat, lng) in enumerate(clusters)
        ],
        density_grid=[
            {
                "cell_row": row,
                "cell_col": col,
                "people_per_km2": rng.choice([500.0, 499.9, -9999.0, math.nan, None]),
            }
            for row in range(-7, 5)
            for col in range(-7, 7)
        ],
    )
