"""Extract product objects from a parsed response.

This step is sequential because whether an object is included depends on earlier objects in the response.
It returns raw field values; defaults, price units and stock rules are applied as Spark column expressions.
"""

from typing import Any

from shelfpulse.functions.json_tree import (
    CONTAINER_TYPES,
    as_text,
    get_nested,
    first_amount,
    first_truthy,
    number,
)
from shelfpulse.platforms import PayloadLayout

# Each out-of-stock flag is null if its key is missing; ``stock`` is null unless the raw value is a number.
PRODUCTS_TYPE = """array<struct<
    id: string, name: string, brand: string, category: string, amount: double, sale_amount: double,
    snake_out_flag: boolean, camel_out_flag: boolean, in_flag: boolean,
    has_stock: boolean, stock: double, status: string
>>"""


def _first_variation(item: dict) -> dict:
    variation = get_nested(item, "variations", 0) if "variations" in item else None
    return variation if isinstance(variation, dict) else {}


def extract_list_price(item: dict, layout: PayloadLayout) -> float | None:
    """Return an item's raw list price, which may be in cents or major currency units."""
    if not layout.price_objects:
        return number(first_truthy(item, layout.price_keys))
    variation = _first_variation(item)
    return first_amount(
        [
            *map(item.get, layout.price_keys),
            *map(variation.get, layout.variation_price_keys),
        ]
    )


def _extract_product_fields(item: dict, layout: PayloadLayout) -> tuple | None:
    """Convert an item to a ``PRODUCTS_TYPE`` element, or return None if it is not a product."""
    variation = _first_variation(item)
    product_id = first_truthy(item, layout.id_keys) or first_truthy(
        variation, layout.variation_id_keys
    )
    name = product_id and (
        first_truthy(item, layout.name_keys)
        or first_truthy(variation, layout.variation_name_keys)
    )
    if not name:
        return None
    amount = extract_list_price(item, layout)
    if amount is None and layout.price_objects:
        return None
    stock = item.get("stock")
    return (
        as_text(product_id),
        as_text(name),
        as_text(
            first_truthy(item, layout.brand_keys)
            or first_truthy(variation, layout.variation_brand_keys)
        ),
        as_text(first_truthy(item, layout.category_keys)),
        amount,
        number(first_truthy(item, layout.sale_price_keys)),
        bool(item["out_of_stock"]) if "out_of_stock" in item else None,
        bool(item["outOfStock"]) if "outOfStock" in item else None,
        any((item.get("inStock"), item.get("isAvailable"), variation.get("inStock"))),
        "stock" in item,
        None if isinstance(stock, str) else number(stock),
        as_text(item.get("status")),
    )


def _unwrap_node(node: dict, layout: PayloadLayout) -> dict:
    for key in layout.wrappers:
        if type(node.get(key)) is dict:
            return node[key]
    return node


def _search(roots: list, layout: PayloadLayout) -> dict[str, tuple]:
    """Search the roots depth-first and return the first product found for each id."""
    products_by_id = {}
    stack = [roots]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += [
                element
                for element in reversed(node)
                if type(element) in CONTAINER_TYPES
            ]
            continue
        item = _unwrap_node(node, layout)
        is_tile = layout.tile_keys and (
            item is not node or not any(map(node.keys().isdisjoint, layout.tile_keys))
        )
        product = (
            _extract_product_fields(item, layout)
            if is_tile or not layout.tile_keys
            else None
        )
        if product and product[0] not in products_by_id:
            products_by_id[product[0]] = product
        elif not is_tile:
            keys = [
                key for key, value in node.items() if type(value) in CONTAINER_TYPES
            ]
            if len(keys) > 1:
                keys = dict.fromkeys(
                    [key for key in layout.first_keys if key in keys] + keys
                )
            stack += [node[key] for key in reversed(keys)]
    return products_by_id


def _find_search_roots(document: Any) -> list:
    categories, cards = (
        get_nested(document, "data", key) for key in ("categories", "cards")
    )
    roots = [categories] if isinstance(categories, list) else []
    for entry in cards if isinstance(cards, list) else []:
        roots += [
            get_nested(entry, "card", "card"),
            get_nested(entry, "card", "gridElements"),
            entry,
        ]
    return roots


def find_products(response: dict | list | None, layout: PayloadLayout) -> list[tuple]:
    """Return the products in a response, deduplicated by id, as a ``PRODUCTS_TYPE`` value."""
    if not layout.envelopes:
        return list(_search([response], layout).values())
    products_by_id = {}
    for document in reversed(response) if isinstance(response, list) else [response]:
        products_by_id |= _search(_find_search_roots(document), layout) or _search(
            [document], layout
        )
    return list(products_by_id.values())
