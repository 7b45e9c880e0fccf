"""Schema-agnostic payload profiling for schema drift detection and data recovery.

These operators read every payload that is strict JSON, regardless of its status. Payloads are deduplicated
after parsing when the results are cheaper to shuffle than the raw bodies, and before parsing otherwise.
"""

from collections import Counter
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from shelfpulse.functions import json_tree
from shelfpulse.functions.arrow import map_values
from shelfpulse.functions.numbers import to_major_units
from shelfpulse.functions.product_search import extract_list_price
from shelfpulse.platforms import CARD_ENVELOPE_LAYOUT, PLATFORM_LAYOUTS, PayloadLayout

_TYPE_NAMES = {
    dict: "object",
    list: "list",
    str: "string",
    int: "number",
    float: "number",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}


def _occurrence_aggregates() -> list[Column]:
    """Return aggregates for the payload count and the first and last run. Expects one row per payload."""
    return [
        F.count("*").alias("payload_count"),
        F.min("run_ts").alias("first_run"),
        F.max("run_ts").alias("last_run"),
    ]


def extract_product_like_objects(
    payloads: DataFrame, layout: PayloadLayout = CARD_ENVELOPE_LAYOUT
) -> DataFrame:
    """Extract every object with an id and a name, at any depth. The default layout has the most key aliases."""

    def find_products(text: str | None) -> list[tuple]:
        return [
            (
                path,
                depth,
                product_id,
                name,
                any(node.get(key) is not None for key in layout.price_keys),
            )
            for path, depth, node in json_tree.iter_objects(json_tree.parse(text))
            if (product_id := json_tree.first_label(map(node.get, layout.id_keys)))
            and (name := json_tree.first_label(map(node.get, layout.name_keys)))
        ]

    result_schema = "array<struct<json_path:string,depth:int,product_id:string,product_name:string,has_price:boolean>>"
    return payloads.select(
        "payload_id", inline(map_values(find_products, result_schema, "payload"))
    ).distinct()


def extract_priced_objects(
    payloads: DataFrame, layout: PayloadLayout = CARD_ENVELOPE_LAYOUT
) -> DataFrame:
    """Extract the decoded price of every priced object that has an id key or variations."""
    item_keys = (*layout.id_keys, "variations")

    def find_prices(text: str | None) -> list[tuple]:
        return [
            (path, amount)
            for path, _, node in json_tree.iter_objects(json_tree.parse(text))
            if not node.keys().isdisjoint(item_keys)
            and (amount := extract_list_price(node, layout)) is not None
        ]

    amounts = map_values(
        find_prices, "array<struct<json_path:string,raw_amount:double>>", "payload"
    )
    priced_objects = payloads.select("payload_id", inline(amounts)).distinct()
    return priced_objects.withColumn("price", to_major_units(col("raw_amount")))


def _count_paths(text: str | None) -> list[tuple[str, str, int]]:
    path_types = []
    stack = [("$", json_tree.parse(text) or [])]
    while stack:
        path, node = stack.pop()
        is_object = type(node) is dict
        for key, value in node.items() if is_object else enumerate(node):
            child_path, value_type = (
                f"{path}.{key}" if is_object else f"{path}[]"
            ), type(value)
            path_types.append((child_path, _TYPE_NAMES[value_type]))
            if value_type in json_tree.CONTAINER_TYPES:
                stack.append((child_path, value))
    return [
        (json_tree.as_text(path), value_type, count)
        for (path, value_type), count in Counter(path_types).items()
    ]


def profile_key_paths(payloads: DataFrame) -> DataFrame:
    """Count each JSON path (e.g. ``$.tabs[].id``) per platform and value type, with its first and last run."""
    path_counts = map_values(
        _count_paths,
        "array<struct<key_path:string,value_type:string,n:bigint>>",
        "payload",
    )
    return (
        payloads.select("payload_id", "platform_name", "run_ts", "payload")
        .distinct()
        .select("platform_name", "run_ts", inline(path_counts))
        .groupBy("platform_name", "key_path", "value_type")
        .agg(F.sum("n").alias("value_count"), *_occurrence_aggregates())
    )


def _extract_native_store_id(document: dict, layout: PayloadLayout) -> str | None:
    containers = [document[key] for key in layout.store_holders if key in document]
    container = next(iter(containers), None) if layout.store_holders else document
    return json_tree.first_label(
        json_tree.get_nested(container, *path.split(".")) for path in layout.store_paths
    )


def map_zones_to_native_stores(
    payloads: DataFrame, layouts: Mapping[str, PayloadLayout] = PLATFORM_LAYOUTS
) -> DataFrame:
    """Map each scan zone to the platform-native stores that served it, with their first and last run."""

    def extract_store_ids(platform: str, text: str | None) -> list[str]:
        layout = layouts[platform]
        response = json_tree.parse(text)
        documents = (
            response if layout.bundles and isinstance(response, list) else [response]
        )
        return sorted(
            {
                _extract_native_store_id(doc, layout)
                for doc in documents
                if isinstance(doc, dict)
            }
            - {None}
        )

    zone_key = ["platform_name", "zone_code"]
    native_store_id = explode(
        map_values(extract_store_ids, "array<string>", "platform_name", "payload")
    )
    return (
        payloads.filter(col("platform_name").isin(*layouts))
        .select(
            "payload_id", "run_ts", *zone_key, native_store_id.alias("own_store_id")
        )
        .distinct()
        .groupBy(*zone_key, "own_store_id")
        .agg(*_occurrence_aggregates())
    )
