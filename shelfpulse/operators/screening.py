"""Payload validation that separates catalog responses from error pages, beacons and malformed JSON."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, lower, when

from shelfpulse.functions import json_tree
from shelfpulse.functions.arrow import map_values
from shelfpulse.platforms import PLATFORM_LAYOUTS, PayloadLayout

USABLE = "usable"
OK_STATUSES = (200, 201)
RATE_LIMITED_STATUS = 429

# A response must contain at least one of these keywords to count as catalog data.
CATALOG_KEYWORDS = (
    "product",
    "catalog",
    "layout",
    "widgets",
    "items",
    "categories",
    "variations",
    "storeid",
    "price",
    "mrp",
    "search",
    "snippets",
)

OUTLINE_TYPE = "struct<is_list:boolean,top_keys:array<string>>"


def extract_outline(document: dict | list | None) -> tuple[bool, list[str]] | None:
    """Return the top-level structure of a parsed JSON body as an ``OUTLINE_TYPE`` value."""
    if isinstance(document, dict):
        return False, [json_tree.as_text(key) for key in document]
    return None if document is None else (True, [])


def _header_rejection_reason() -> Column:
    is_valid_status = col("http_status").isin(*OK_STATUSES)
    is_valid_content_type = lower("content_type").rlike("json|javascript")
    return when(
        is_valid_status, when(is_valid_content_type, None).otherwise("bad_type")
    ).otherwise("bad_status")


def payload_if_headers_valid() -> Column:
    """Return the payload, or null if its HTTP status or content type fails validation."""
    return when(_header_rejection_reason().isNull(), col("payload"))


def verdict(
    outline: Column, platforms: Mapping[str, PayloadLayout] = PLATFORM_LAYOUTS
) -> Column:
    """Return a ``verdict`` column with the first rejection reason, or 'usable' if all checks pass."""
    layout_checks = [
        when(
            col("platform_name") == platform,
            outline["is_list"]
            | arrays_overlap(outline["top_keys"], lit(list(layout.top_keys))),
        )
        for platform, layout in platforms.items()
    ]
    body_verdict = (
        when(outline.isNull(), "bad_json")
        .when(~lower("payload").rlike("|".join(CATALOG_KEYWORDS)), "irrelevant")
        .when(coalesce(*layout_checks), USABLE)
        .otherwise("unknown_layout")
    )
    return coalesce(_header_rejection_reason(), body_verdict).alias("verdict")


def screen_payloads(
    payloads: DataFrame, platforms: Mapping[str, PayloadLayout] = PLATFORM_LAYOUTS
) -> DataFrame:
    """Return one verdict per payload. Deduplication runs last to avoid shuffling response bodies."""
    outline = map_values(
        lambda text: extract_outline(json_tree.parse(text)),
        OUTLINE_TYPE,
        payload_if_headers_valid(),
    )
    return payloads.select(
        "payload_id", "platform_name", verdict(outline, platforms)
    ).distinct()
