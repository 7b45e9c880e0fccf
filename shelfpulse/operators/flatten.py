"""Flatten storefront responses into product rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, posexplode_outer, when

from shelfpulse.functions import json_tree
from shelfpulse.functions.arrow import map_values
from shelfpulse.functions.numbers import CENTS_THRESHOLD, to_major_units
from shelfpulse.functions.product_search import PRODUCTS_TYPE, find_products
from shelfpulse.operators.screening import (
    OUTLINE_TYPE,
    USABLE,
    payload_if_headers_valid,
    extract_outline,
    verdict,
)
from shelfpulse.platforms import PLATFORM_LAYOUTS, PayloadLayout

DEFAULT_BRAND = "Unknown"
DEFAULT_CATEGORY = "General"


def _in_stock(layout: PayloadLayout) -> Column:
    snake_case_oos = col("snake_out_flag")
    camel_case_oos = col("camel_out_flag")
    stock = col("stock")
    if layout.availability_flags:
        available = (
            col("in_flag")
            | (~col("has_stock") & layout.stocked_by_default)
            | (stock > 0)
        )
        return coalesce(~snake_case_oos, ~camel_case_oos, available, lit(False))
    sold_out = (
        snake_case_oos
        | camel_case_oos
        | (stock == 0)
        | (col("status") == lit(layout.sold_out_status))
    )
    return coalesce(~sold_out, lit(True))


def _product_columns(in_stock: Column, cents_threshold: float) -> list[Column]:
    """Build the columns of a product row from the raw fields of a product object."""
    listed_price = coalesce(to_major_units(col("amount"), cents_threshold), lit(0.0))
    return [
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        coalesce("brand", lit(DEFAULT_BRAND)).alias("brand_name"),
        coalesce("category", lit(DEFAULT_CATEGORY)).alias("category"),
        listed_price.alias("listed_price"),
        coalesce(
            to_major_units(col("sale_amount"), cents_threshold), listed_price
        ).alias("discount_price"),
        in_stock.alias("stock_status"),
    ]


def flatten_payloads(
    payloads: DataFrame, layout: PayloadLayout, cents_threshold: float = CENTS_THRESHOLD
) -> DataFrame:
    """Return one row per payload and product id, for every payload that parses as strict JSON.

    Payloads are parsed map-side; only the product rows are shuffled, for deduplication.
    """
    products = map_values(
        lambda text: find_products(json_tree.parse(text), layout),
        PRODUCTS_TYPE,
        "payload",
    )
    raw_products = payloads.select("payload_id", inline(products))
    return raw_products.select(
        "payload_id", *_product_columns(_in_stock(layout), cents_threshold)
    ).distinct()


def screen_and_flatten(
    payloads: DataFrame,
    platforms: Mapping[str, PayloadLayout] = PLATFORM_LAYOUTS,
    cents_threshold: float = CENTS_THRESHOLD,
) -> DataFrame:
    """Validate payloads from all platforms and flatten the usable ones, with one parse and no shuffle.

    Each row has the payload's ``verdict``. A payload without products yields one row whose
    ``position`` and ``product_id`` are null. Duplicate payloads yield duplicate rows.
    """

    def parse_payload(platform: str, text: str | None) -> tuple:
        document = json_tree.parse(text)
        return extract_outline(document), (
            find_products(document, platforms[platform])
            if platform in platforms
            else []
        )

    body_type = f"struct<outline:{OUTLINE_TYPE},products:{PRODUCTS_TYPE}>"
    scan_cols = ["payload_id", "run_ts", "platform_name", "zone_code"]
    in_stock = [
        when(col("platform_name") == name, _in_stock(layout))
        for name, layout in platforms.items()
    ]
    usable_products = when(col("verdict") == USABLE, col("products"))
    return (
        payloads.withColumn(
            "body",
            map_values(
                parse_payload, body_type, "platform_name", payload_if_headers_valid()
            ),
        )
        .select(*scan_cols, verdict(col("body.outline"), platforms), "body.products")
        .select(
            *scan_cols,
            "verdict",
            posexplode_outer(usable_products).alias("position", "product"),
        )
        .select(*scan_cols, "verdict", "position", "product.*")
        .select(
            *scan_cols,
            "verdict",
            "position",
            *_product_columns(coalesce(*in_stock), cents_threshold),
        )
    )
