"""Plans for parsing and profiling raw storefront payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.operators import payload_profile
from shelfpulse.operators.flatten import flatten_payloads
from shelfpulse.operators.screening import screen_payloads
from shelfpulse.platforms import (
    CARD_ENVELOPE_LAYOUT,
    PLATFORM_LAYOUTS,
    TAB_SECTION_LAYOUT,
    WIDGET_TREE_LAYOUT,
    PayloadLayout,
)
from shelfpulse.sources.tables import read_payloads


def _read_payloads_for_layout(
    spark: SparkSession, data_dir: str, layout: PayloadLayout
) -> DataFrame:
    platforms = [
        name
        for name, platform_layout in PLATFORM_LAYOUTS.items()
        if platform_layout is layout
    ]
    return read_payloads(spark, data_dir).filter(col("platform_name").isin(platforms))


def payload_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payload is a valid catalog document and report the reason if it is not."""
    return screen_payloads(read_payloads(spark, data_dir))


def flatten_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Quivvo's widget trees into product rows, resolving aliases, price units and stock flags."""
    return flatten_payloads(
        _read_payloads_for_layout(spark, data_dir, WIDGET_TREE_LAYOUT),
        WIDGET_TREE_LAYOUT,
    )


def flatten_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Tarrop's tab and section trees into rows for single and bundled products."""
    return flatten_payloads(
        _read_payloads_for_layout(spark, data_dir, TAB_SECTION_LAYOUT),
        TAB_SECTION_LAYOUT,
    )


def flatten_layout_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products in Nimbel Pantry's category, card and widget envelopes, with their variations."""
    return flatten_payloads(
        _read_payloads_for_layout(spark, data_dir, CARD_ENVELOPE_LAYOUT),
        CARD_ENVELOPE_LAYOUT,
    )


def price_object_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per Nimbel Pantry item, from numbers, text, units with nanos or nested wrappers."""
    return payload_profile.extract_priced_objects(
        _read_payloads_for_layout(spark, data_dir, CARD_ENVELOPE_LAYOUT),
        CARD_ENVELOPE_LAYOUT,
    )


def flatten_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product-like objects from payloads of any structure to recover data after a layout change."""
    return payload_profile.extract_product_like_objects(read_payloads(spark, data_dir))


def payload_key_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key paths and value types in each platform's payloads to detect schema drift."""
    return payload_profile.profile_key_paths(read_payloads(spark, data_dir))


def dark_store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each scan zone to the platform-native stores that served it."""
    return payload_profile.map_zones_to_native_stores(read_payloads(spark, data_dir))
