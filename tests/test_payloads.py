"""Tests for payload screening and flattening. All payloads are synthetic, and some are intentionally malformed."""

import dataclasses
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.functions import deep_json
from shelfpulse.operators.flatten import flatten_payloads, screen_and_flatten
from shelfpulse.operators.payload_profile import (
    profile_key_paths,
    extract_product_like_objects,
)
from shelfpulse.operators.screening import screen_payloads
from shelfpulse.platforms import (
    CARD_ENVELOPE_LAYOUT,
    TAB_SECTION_LAYOUT,
    WIDGET_TREE_LAYOUT,
)
from shelfpulse.schemas import PAYLOADS
from tests.support import make_df, payload, values

PRICE_COLUMNS = ("product_id", "listed_price", "discount_price")


def product(product_id, **fields):
    return {"id": product_id, "name": f"Name of {product_id}", **fields}


def flatten_document(spark, layout, document, *columns):
    return values(
        flatten_payloads(
            make_df(spark, [payload(1, json.dumps(document))] * 2, PAYLOADS), layout
        ),
        *columns,
    )


def test_first_failed_check_determines_verdict(spark):
    cases = [
        ("bad_status", "<html>", {"http_status": None}),
        ("bad_type", "<html>", {"content_type": "text/html"}),
        *[
            ("bad_json", body, {})
            for body in (
                None,
                "{'items': 1}",
                '{"items": NaN}',
                '{"items": 1} x',
                '"items"',
            )
        ],
        ("irrelevant", '{"data": 1}', {}),
        ("unknown_layout", '{"Items": 1}', {}),
        ("unknown_layout", '["items"]', {"platform": "Orbelo Go"}),
        (
            "usable",
            ' ["PRICE"] ',
            {"http_status": 201, "content_type": "Text/JavaScript"},
        ),
        ("usable", '{"items": null}', {}),
    ]
    payloads = make_df(
        spark,
        [payload(n, body, **overrides) for n, (_, body, overrides) in enumerate(cases)],
        PAYLOADS,
    )
    assert [verdict for _, _, verdict in values(screen_payloads(payloads))] == [
        verdict for verdict, _, _ in cases
    ]


def test_amounts_above_100_are_parsed_as_cents(spark):
    items = [
        product("a", mrp=100, sellingPrice=101),
        product("b", mrp="600000", sellingPrice="n/a"),
        product("c", mrp=0, price=4550, sellingPrice="0"),
        product("d", mrp="₹45", price=4550),
    ]
    expected = [
        ("a", 100.0, 1.01),
        ("b", 6000.0, 6000.0),
        ("c", 45.5, 0.0),
        ("d", 0.0, 0.0),
    ]
    assert (
        flatten_document(spark, WIDGET_TREE_LAYOUT, items, *PRICE_COLUMNS) == expected
    )


def test_traversal_visits_known_keys_first(spark):
    document = {
        "header": [product(7, mrp=1)],
        "data": [product("7", mrp=2)],
        "layout": [product(7, mrp=3)],
    }
    assert flatten_document(spark, WIDGET_TREE_LAYOUT, document, *PRICE_COLUMNS) == [
        ("7", 3.0, 3.0)
    ]


def test_traversal_descends_into_duplicate_products_but_not_new_ones(spark):
    document = [
        product("a", similar=product("hidden")),
        product("a", similar=product("shown")),
    ]
    assert flatten_document(spark, WIDGET_TREE_LAYOUT, document, "product_id") == [
        ("a",),
        ("shown",),
    ]


def test_traversal_does_not_descend_into_product_tiles(spark):
    section = product(
        "section",
        products=[
            product("a", mrp=9200, price=9000),
            product(None, mrp=1, x=product("b")),
        ],
    )
    assert flatten_document(
        spark, TAB_SECTION_LAYOUT, {"tabs": [section]}, *PRICE_COLUMNS
    ) == [("a", 92.0, 92.0)]


def test_falls_back_to_widgets_only_when_envelopes_have_no_products(spark):
    def make_document(prefix, cards):
        return {
            "data": {"widgets": [product(f"{prefix}-widget", price=5)], "cards": cards}
        }

    card = {
        "card": {
            "gridElements": product(
                "card", price={"value": {"units": "45", "nanos": 500_000_000}}
            )
        }
    }
    documents = [
        make_document("first", [card]),
        make_document("second", [product("no price")]),
    ]
    assert flatten_document(spark, CARD_ENVELOPE_LAYOUT, documents, *PRICE_COLUMNS) == [
        ("card", 45.5, 45.5),
        ("second-widget", 5.0, 5.0),
    ]


def test_availability_flag_is_respected_when_not_stocked_by_default(spark):
    items = [product("a", price=5, inStock=False)]
    strict_layout = dataclasses.replace(CARD_ENVELOPE_LAYOUT, stocked_by_default=False)
    assert flatten_document(spark, CARD_ENVELOPE_LAYOUT, items, "stock_status") == [
        (True,)
    ]
    assert flatten_document(spark, strict_layout, items, "stock_status") == [(False,)]


def test_extracts_deeply_nested_products(spark):
    body = '{"data": [' * 1000 + json.dumps(product("deep", mrp=5)) + "]}" * 1000
    payloads = make_df(spark, [payload(1, body)], PAYLOADS)
    assert values(screen_and_flatten(payloads), "product_id") == [("deep",)]
    assert values(extract_product_like_objects(payloads), "depth") == [(2000,)]


def test_extracts_products_beyond_recursion_and_integer_digit_limits(spark):
    nested_body = (
        '{"data": [' * 10_000 + json.dumps(product("deep", mrp=5)) + "]}" * 10_000
    )
    digits = "7" * 5_000
    large_int_body = (
        '{"items": [{"id": %s, "name": "x", "mrp": 5, "checksum": %s}]}'
        % (digits, digits)
    )
    payloads = make_df(
        spark,
        [
            payload(n, body)
            for n, body in enumerate([nested_body, large_int_body, nested_body + "]"])
        ],
        PAYLOADS,
    )
    actual = values(screen_and_flatten(payloads), "payload_id", "product_id", "verdict")
    assert actual == [
        (0, "deep", "usable"),
        (1, digits, "usable"),
        (2, None, "bad_json"),
    ]
    assert values(extract_product_like_objects(payloads), "depth") == [(2,), (20_000,)]


def outcome(parse, text):
    try:
        return json.dumps(parse(text))
    except ValueError:
        return "refused"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=3),
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(st.text(max_size=2), children, max_size=3),
    ),
    st.sampled_from(["", " ", *'{}[],:"1']),
)
def test_deep_json_matches_standard_library(document, replacement):
    text = json.dumps(document)
    stdlib_decode = json.JSONDecoder(parse_constant=deep_json.refuse_constant).decode
    assert deep_json.dumps(document) == text
    for index in range(len(text) + 1):
        mutated_text = text[:index] + replacement + text[index + 1 :]
        assert outcome(deep_json.loads, mutated_text) == outcome(
            stdlib_decode, mutated_text
        )


def test_malformed_payloads_do_not_fail_the_job(spark):
    bodies = [
        r'{"items": [{"id": "a\ud800", "name": {"en": "x"}, "mrp": 1e999, "\udc00": 1}]}',
        '{"items": [{"id": "b", "name": "x", "mrp": %s, "stock": "many"}]}'
        % ("9" * 400),
        "[" * 200_000,
    ]
    payloads = make_df(
        spark, [payload(n, body) for n, body in enumerate(bodies)], PAYLOADS
    )
    flattened = screen_and_flatten(payloads)
    assert values(flattened, "product_id", "verdict") == [
        ("a?", "usable"),
        ("b", "usable"),
        (None, "bad_json"),
    ]
    assert values(flattened.filter("position IS NOT NULL"), "listed_price") == [
        (0.0,),
        (0.0,),
    ]
    assert ("$.items[].?",) in values(profile_key_paths(payloads), "key_path")
