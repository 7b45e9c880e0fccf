"""Refresh the analyst dashboard views, both overall and per city."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shelfpulse.functions.literals import typed_literal
from shelfpulse.operators.areas import AreaRules, explode_regions
from shelfpulse.operators.keyed import last_per_key
from shelfpulse.operators.price_index import inflation_index, staples_index
from shelfpulse.operators.spreads import (
    compute_city_spreads,
    is_alert,
    get_latest_listing_prices,
)
from shelfpulse.operators.stockouts import brand_rates, zone_velocity
from shelfpulse.operators.tiers import federate, source_label
from shelfpulse.schemas import PRICE_KEY
from shelfpulse.session import run_concurrently
from shelfpulse.sources.salvage import Tier
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.stored_table import StoredTable

_DISPLAY_COLUMNS = (
    "product_name",
    "category",
    "brand_name",
    "discount_price",
    "stock_status",
)
REQUIRED_COLUMNS = (*PRICE_KEY, *_DISPLAY_COLUMNS)


def _build_views(
    records: DataFrame, areas: AreaRules, skipped: list[str]
) -> dict[str, DataFrame]:
    regional_df = explode_regions(records)
    group_cols = ["region"]
    tier_counts = [
        count_if(col("tier") == tier).alias(f"{tier}_rows") for tier in ("hot", "cold")
    ]
    skipped_col = typed_literal(skipped, "array<string>").alias("skipped")
    return {
        "sources": records.agg(*tier_counts).select("*", source_label(), skipped_col),
        "brand_stockouts": brand_rates(regional_df, group_cols),
        "inflation_index": inflation_index(regional_df, group_cols),
        "staples_index": staples_index(regional_df, group_cols),
        "stockout_velocity": zone_velocity(regional_df, areas, group_cols),
        "regional_spreads": compute_city_spreads(
            get_latest_listing_prices(records, "city")
        ).withColumn("is_alert", is_alert()),
    }


def refresh_views(
    hot: Tier, cold: Tier, areas: AreaRules, cutoff: datetime, root: str
) -> dict[str, DataFrame]:
    """Write each view as a table under ``root`` and return the stored views by name.

    The tiers are federated once for all views. The ``sources`` view records which tiers contributed
    and lists missing tiers and unreadable files in its ``skipped`` column.
    """
    spark = hot.rows.sparkSession

    def write_view(name: str, view: DataFrame) -> DataFrame:
        table = StoredTable(spark, f"{root}/{name}", view.schema)
        table.overwrite(view)
        return table.read()

    records = areas.with_city(
        federate(hot.rows, cold.rows, cutoff, _DISPLAY_COLUMNS, cold.is_unique)
    )
    views = _build_views(
        materialize(records, "federated"), areas, [*hot.skipped, *cold.skipped]
    )
    stored_views = run_concurrently(
        spark,
        *(functools.partial(write_view, *named_view) for named_view in views.items()),
    )
    return dict(zip(views, stored_views))


def get_headline_metrics(views: dict[str, DataFrame]) -> DataFrame:
    """Return row counts and latest metrics per region. Spreads are cross-region, so the alert count is global."""

    def get_latest_per_region(view_name: str) -> DataFrame:
        return last_per_key(views[view_name], ["region"], "observed_date")

    zones_by_region = views["stockout_velocity"].groupBy("region")
    brand_counts = (
        views["brand_stockouts"].groupBy("region").agg(count("*").alias("brand_rows"))
    )
    latest_inflation = get_latest_per_region("inflation_index").withColumnRenamed(
        "index_value", "inflation_index"
    )
    return (
        zones_by_region.agg(
            F.sum("total_products").alias("record_count"), count("*").alias("zone_rows")
        )
        .join(brand_counts, "region", "left")
        .join(latest_inflation, "region")
        .join(
            get_latest_per_region("staples_index").withColumnRenamed(
                "observed_date", "latest_date"
            ),
            "region",
        )
        .select(
            "region",
            "record_count",
            coalesce("brand_rows", lit(0)).alias("brand_rows"),
            "zone_rows",
            "inflation_index",
            "inflation_dod",
            "latest_date",
            "index_value",
            "drift_dod",
            "volatility_7d",
            views["regional_spreads"]
            .agg(count_if("is_alert"))
            .scalar()
            .alias("alert_count"),
        )
    )
