"""Brute-force Python reference implementations for results SQL cannot express. They share no code with the library."""

import json
import re
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

SHORT_ID_KEYS = "id productId product_id"
SHORT_NAME_KEYS = "name productName product_name title"
EXTENDED_ID_KEYS = "id skuId itemId productId product_id"
EXTENDED_NAME_KEYS = "name displayName title productName product_name"
PRICE_KEYS = "offerPrice finalPrice mrp price sellingPrice originalPrice"
BRAND_KEYS = "brand brandName brand_name"
CATEGORY_KEYS = "categoryName category_name category"


def parse_strict_json(text):
    try:
        document = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return document if type(document) in (dict, list) else None


def parse_payloads(payloads, platform=None):
    """Deduplicate payloads by ID and return ``(row, document)`` for each strictly valid JSON object or array."""
    rows_by_id = {
        row["payload_id"]: row
        for row in payloads
        if platform in (None, row["platform_name"])
    }
    parsed = [(row, parse_strict_json(row["payload"])) for row in rows_by_id.values()]
    return [(row, document) for row, document in parsed if document is not None]


def walk_json(value, priority_keys="", path=()):
    """Return all ``(path, value)`` pairs in depth-first order, visiting ``priority_keys`` first."""
    entries = [(path, value)]
    child_keys = range(len(value)) if type(value) is list else []
    if type(value) is dict:
        child_keys = [
            key
            for key in dict.fromkeys([*priority_keys.split(), *value])
            if key in value
        ]
    for child_key in child_keys:
        entries += walk_json(value[child_key], priority_keys, (*path, child_key))
    return entries


def find_json_objects(value, priority_keys=""):
    return [
        (path, node)
        for path, node in walk_json(value, priority_keys)
        if type(node) is dict
    ]


def format_json_path(path, include_indices=True):
    return "$" + "".join(
        f".{part}" if type(part) is str else f"[{part if include_indices else ''}]"
        for part in path
    )


def get_truthy_values(node, keys):
    return [
        node[key] for key in keys.split() if node.get(key) not in (None, 0, "", [], {})
    ]


def get_child(node, key, expected_type=dict):
    return (
        node[key]
        if type(node) is dict and type(node.get(key)) is expected_type
        else expected_type()
    )


def parse_numeric(value):
    is_number = type(value) in (int, float) or re.fullmatch(
        r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", str(value)
    )
    return [float(value)] if is_number else []


def extract_amounts(node, keys):
    amounts = []
    for value in map(node.get, keys.split()):
        if type(value) is not dict:
            amounts += parse_numeric(value)
        else:
            amounts += [
                units + sum(parse_numeric(value.get("nanos"))) / 1e9
                for units in parse_numeric(value.get("units"))
            ]
            amounts += extract_amounts(
                value, "offerPrice value price mrp sellingPrice originalPrice"
            )
    return amounts


def get_first_variation(node):
    return next(
        (
            variation
            for variation in get_child(node, "variations", list)[:1]
            if type(variation) is dict
        ),
        {},
    )


def extract_item_amounts(node):
    return extract_amounts(node, PRICE_KEYS) + extract_amounts(
        get_first_variation(node), "price offerPrice mrp finalPrice sellingPrice"
    )


def normalize_amount(amount):
    return amount / 100 if amount > 100 else amount


def through(node, *wrapper_keys):
    return [*(node[key] for key in wrapper_keys if type(node.get(key)) is dict), node][
        0
    ]


def build_product_row(
    ids, names, brands, categories, listed_prices, sale_prices, in_stock
):
    if not (ids and names and listed_prices):
        return None
    return {
        "product_id": str(ids[0]),
        "product_name": str(names[0]),
        "brand_name": str([*brands, "Unknown"][0]),
        "category": str([*categories, "General"][0]),
        "listed_price": normalize_amount(listed_prices[0]),
        "discount_price": normalize_amount([*sale_prices, *listed_prices][0]),
        "stock_status": in_stock,
    }


def build_two_price_row(node, listed_keys, sale_keys, sold_out=False):
    listed_prices, sale_prices = (
        parse_numeric([*get_truthy_values(node, keys), None][0])
        for keys in (listed_keys, sale_keys)
    )
    in_stock = not (
        sold_out
        or get_truthy_values(node, "outOfStock out_of_stock")
        or node.get("stock") == 0
    )
    fields = (
        get_truthy_values(node, keys)
        for keys in (SHORT_ID_KEYS, SHORT_NAME_KEYS, BRAND_KEYS, CATEGORY_KEYS)
    )
    return build_product_row(*fields, [*listed_prices, 0.0], sale_prices, in_stock)


def layout_a_row(node):
    sale_keys = "sellingPrice selling_price discountPrice"
    return build_two_price_row(
        through(node, "info", "product"), "mrp originalPrice price", sale_keys
    )


def layout_c_row(node):
    node = through(node, "product", "info")
    variation = get_first_variation(node)
    in_stock_flags = [
        not node[key] for key in ("out_of_stock", "outOfStock") if key in node
    ]
    in_stock_hints = get_truthy_values(node, "inStock isAvailable") + get_truthy_values(
        variation, "inStock"
    )
    return build_product_row(
        get_truthy_values(node, EXTENDED_ID_KEYS)
        + get_truthy_values(variation, "skuId id spinId itemId productId"),
        get_truthy_values(node, EXTENDED_NAME_KEYS)
        + get_truthy_values(variation, "displayName name title"),
        get_truthy_values(node, BRAND_KEYS)
        + get_truthy_values(variation, "brandName brand"),
        get_truthy_values(node, CATEGORY_KEYS),
        extract_item_amounts(node),
        [],
        [
            *in_stock_flags,
            bool(in_stock_hints) or "stock" not in node or (node["stock"] or 0) > 0,
        ][0],
    )


def is_descendant_path(path, candidate_ancestors):
    return any(path[:length] in candidate_ancestors for length in range(len(path)))


def first_sightings(roots, priority_keys, parse_row):
    """Extract the first row per product ID in depth-first order, skipping descendants of extracted objects."""
    rows_by_id = {}
    for root in roots:
        extracted_paths = set()
        for path, node in find_json_objects(root, priority_keys):
            row = parse_row(node)
            if (
                row
                and row["product_id"] not in rows_by_id
                and not is_descendant_path(path, extracted_paths)
            ):
                rows_by_id[row["product_id"]] = row
                extracted_paths.add(path)
    return list(rows_by_id.values())


def deduplicate_by_product_id(rows):
    return list({row["product_id"]: row for row in reversed(rows) if row}.values())


def layout_a(document):
    return first_sightings(
        [document],
        "layout widgets items products gridElements cards data",
        layout_a_row,
    )


def layout_b(document):
    offers = {
        path: through(node, "product")
        for path, node in find_json_objects(document)
        if type(node.get("product")) is dict
        or all(
            set(keys.split()) & set(node)
            for keys in ("name", SHORT_ID_KEYS, "price mrp sellingPrice")
        )
    }
    listed_keys = "mrp originalPrice original_price price"
    sale_keys = "sellingPrice selling_price discountPrice discount_price"
    outermost = [
        node for path, node in offers.items() if not is_descendant_path(path, offers)
    ]
    return deduplicate_by_product_id(
        [
            build_two_price_row(
                n, listed_keys, sale_keys, n.get("status") == "OUT_OF_STOCK"
            )
            for n in outermost
        ]
    )


def layout_c(response):
    priority_keys = "categories subCategories items products skus widgets gridElements cards card cardList infoWithStyle"
    priority_keys += " itemCards info"
    rows = []
    for document in response if type(response) is list else [response]:
        roots = list(get_child(get_child(document, "data"), "categories", list))
        for entry in get_child(get_child(document, "data"), "cards", list):
            roots += [
                get_child(entry, "card").get("card"),
                get_child(entry, "card").get("gridElements"),
                entry,
            ]
        rows += first_sightings(roots, priority_keys, layout_c_row) or first_sightings(
            [document], priority_keys, layout_c_row
        )
    return deduplicate_by_product_id(rows)


LAYOUT_PARSERS = {"Quivvo": layout_a, "Tarrop": layout_b, "Nimbel Pantry": layout_c}


def flattened(payloads, platform):
    return [
        {"payload_id": row["payload_id"], **product}
        for row, document in parse_payloads(payloads, platform)
        for product in LAYOUT_PARSERS[platform](document)
    ]


def verdict(row):
    document = parse_strict_json(row["payload"])
    keyword_pattern = "product|catalog|layout|widgets|items|categories|variations|storeid|price|mrp|search|snippets"
    top_level_keys = {
        "Quivvo": {"layout", "widgets", "items", "data", "storeDetails"},
        "Tarrop": {"tabs", "sections", "merchant_id"},
        "Nimbel Pantry": {"data", "widgets", "storeId"},
    }.get(row["platform_name"])
    failure_checks = {
        "bad_status": row["http_status"] not in (200, 201),
        "bad_type": not re.search(
            "json|javascript", (row["content_type"] or "").lower()
        ),
        "bad_json": document is None,
        "irrelevant": not re.search(keyword_pattern, (row["payload"] or "").lower()),
        "unknown_layout": top_level_keys is None
        or (type(document) is dict and not top_level_keys & set(document)),
    }
    return next(
        (reason for reason, failed in failure_checks.items() if failed), "usable"
    )


def screened(payloads):
    deduplicated = {row["payload_id"]: row for row in payloads}.items()
    return [
        {
            "payload_id": payload_id,
            "platform_name": row["platform_name"],
            "verdict": verdict(row),
        }
        for payload_id, row in deduplicated
    ]


def extract_parsed_items(payloads):
    """Extract products from usable payloads as parsed items, assigning ``item_id`` in ``payload_id`` order."""
    sorted_payloads = sorted(
        parse_payloads(payloads), key=lambda pair: pair[0]["payload_id"]
    )
    products = [
        {
            **row,
            **product,
            **{
                name: repr(product[name]) for name in ("listed_price", "discount_price")
            },
        }
        for row, document in sorted_payloads
        if verdict(row) == "usable"
        for product in LAYOUT_PARSERS[row["platform_name"]](document)
    ]
    return [{**product, "item_id": index} for index, product in enumerate(products)]


def decoded_prices(payloads):
    return [
        {
            "payload_id": row["payload_id"],
            "json_path": format_json_path(path),
            "raw_amount": amount,
            "price": normalize_amount(amount),
        }
        for row, document in parse_payloads(payloads, "Nimbel Pantry")
        for path, node in find_json_objects(document)
        if set(node) & {*EXTENDED_ID_KEYS.split(), "variations"}
        for amount in extract_item_amounts(node)[:1]
    ]


def labels(node, keys):
    return [
        str(value)
        for value in get_truthy_values(node, keys)
        if type(value) in (str, int, float)
    ]


def product_like(payloads):
    return [
        {
            "payload_id": row["payload_id"],
            "json_path": format_json_path(path),
            "depth": len(path),
            "product_id": product_id,
            "product_name": name,
            "has_price": any(node.get(key) is not None for key in PRICE_KEYS.split()),
        }
        for row, document in parse_payloads(payloads)
        for path, node in find_json_objects(document)
        for product_id in labels(node, EXTENDED_ID_KEYS)[:1]
        for name in labels(node, EXTENDED_NAME_KEYS)[:1]
    ]


def summarize_occurrences(rows):
    run_times = [row["run_ts"] for row in rows]
    return {
        "payload_count": len({row["payload_id"] for row in rows}),
        "first_run": min(run_times),
        "last_run": max(run_times),
    }


def key_paths(payloads):
    type_names = {
        dict: "object",
        list: "list",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    groups = defaultdict(list)
    for row, document in parse_payloads(payloads):
        for path, value in walk_json(document)[1:]:
            groups[
                row["platform_name"],
                format_json_path(path, False),
                type_names.get(type(value), "number"),
            ].append(row)
    return [
        {
            "platform_name": platform,
            "key_path": path,
            "value_type": value_type,
            "value_count": len(rows),
            **summarize_occurrences(rows),
        }
        for (platform, path, value_type), rows in groups.items()
    ]


def own_stores(payloads):
    groups = defaultdict(list)
    for row, response in parse_payloads(payloads):
        platform = row["platform_name"]
        for node in (
            response if type(response) is list and platform != "Quivvo" else [response]
        ):
            if type(node) is not dict:
                continue
            store_key = [
                *(
                    key
                    for key in ("storeDetails", "store_details", "store")
                    if key in node
                ),
                None,
            ][0]
            ids_by_platform = {
                "Quivvo": labels(get_child(node, store_key), "storeId store_id"),
                "Tarrop": labels(node, "merchant_id store_id")
                + labels(get_child(node, "merchant"), "id"),
                "Nimbel Pantry": labels(node, "storeId store_id")
                + labels(get_child(node, "data"), "storeId store_id"),
            }
            for native_store_id in ids_by_platform.get(platform, [])[:1]:
                groups[platform, row["zone_code"], native_store_id].append(row)
    return [
        {
            "platform_name": platform,
            "zone_code": zone,
            "own_store_id": native_store_id,
            **summarize_occurrences(rows),
        }
        for (platform, zone, native_store_id), rows in groups.items()
    ]


def build_outlier_predicate(prices):
    """Return a predicate that tests whether a price is an outlier relative to ``prices``, using exact fractions."""
    prices = [Fraction(price) for price in prices]
    if len(prices) < 3 or (variance := statistics.pvariance(prices)) <= Fraction(
        1, 400
    ):
        return lambda price: False
    median = statistics.median(prices)
    return lambda price: (Fraction(price) - median) ** 2 > 9 * variance


def group_prices_by_product(history):
    """Return each product's non-null prices, keyed by observation time, platform and store."""
    prices = defaultdict(dict)
    for row in history:
        if row["discount_price"] is not None:
            prices[row["product_id"]][
                row["observed_at"], row["platform_name"], row["store_id"]
            ] = row["discount_price"]
    return prices


def clipped_baselines(history):
    rows = []
    for product_id, prices in group_prices_by_product(history).items():
        iterations = [list(prices.values())]
        while len(iterations) < 2 or iterations[-1] != iterations[-2]:
            is_outlier = build_outlier_predicate(iterations[-1])
            iterations.append(
                [price for price in iterations[-1] if not is_outlier(price)]
            )
        inliers = iterations[-1]
        rows.append(
            {
                "product_id": product_id,
                "rounds": len(iterations) - 2,
                "kept_count": len(inliers),
                "removed_count": len(prices) - len(inliers),
                "median_price": float(statistics.median(inliers)),
                "std_price": float(statistics.pstdev(inliers)),
            }
        )
    return rows


def replayed(items, history, row_errors):
    """Validate the backlog run by run; ``row_errors`` maps item IDs to failures that do not depend on history."""
    prices = group_prices_by_product(history)
    rows = []
    deduplicated = sorted({item["item_id"]: item for item in items}.items())
    for run_ts in sorted({item["run_ts"] for item in items}):
        batch = [item for _, item in deduplicated if item["run_ts"] == run_ts]
        outlier_checks = {
            product_id: build_outlier_predicate(prices[product_id].values())
            for product_id in {i["product_id"] for i in batch}
        }
        accepted = {}
        for item in batch:
            product_id, reason = item["product_id"], row_errors.get(item["item_id"])
            if reason is None:
                price = Decimal(item["discount_price"].strip())
                reason = (
                    "Z-Score outlier violation"
                    if outlier_checks[product_id](price)
                    else "Passed"
                )
            if reason == "Passed":
                store_id = f"{item['platform_name'].lower().replace(' ', '_')}_{item['zone_code']}"
                accepted.setdefault(
                    (product_id, (run_ts, item["platform_name"], store_id)), price
                )
            outcome = {"reason": reason, "history_count": len(prices[product_id])}
            rows.append({"item_id": item["item_id"], "run_ts": run_ts, **outcome})
        for (product_id, observation_key), price in accepted.items():
            prices[product_id][observation_key] = price.quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
    return rows
