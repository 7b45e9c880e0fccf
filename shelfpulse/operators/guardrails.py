"""Validation of scanned products: missing fields, price format, price bounds and outliers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, isnull, lit, when

from shelfpulse.functions.numbers import parse_number, percent
from shelfpulse.functions.text import is_blank
from shelfpulse.functions.zscore import OutlierRule, median_price, std_price, z_score
from shelfpulse.operators.keyed import lookup

PASSED = "Passed"
OUTLIER = "Z-Score outlier violation"

# Columns that must be non-null and columns that must be non-blank, in validation order.
REQUIRED_COLUMNS = ("product_name", "store_id", "discount_price", "parent_ticker")
NON_BLANK_COLUMNS = ("product_name", "store_id", "parent_ticker")

OUTLIER_STAT_COLUMNS = ("price", "median_price", "std_price", "z_score")


@dataclass(frozen=True)
class Guardrails:
    """Validation rules: a sale price must be above ``floor``, at or below ``ceiling``, and not an outlier."""

    floor: float = 0.0
    ceiling: float = 5000.0
    outliers: OutlierRule = OutlierRule()

    def fault(self, price: Column) -> Column:
        """Return the first failed row-level check, given the parsed sale price, or null if all pass."""
        checks = {
            **{
                f"Null or missing mandatory field: {name}": isnull(name)
                for name in REQUIRED_COLUMNS
            },
            **{f"Empty {name}": is_blank(name) for name in NON_BLANK_COLUMNS},
            "Empty product_id": coalesce("product_id", lit("")) == "",
            "Price must be a valid float": price.isNull()
            | parse_number("listed_price").isNull(),
            "Price floor violation": price <= self.floor,
            "Price ceiling violation": price > self.ceiling,
        }
        return coalesce(*(when(failed, reason) for reason, failed in checks.items()))

    def judge(self, products: DataFrame, baselines: DataFrame) -> DataFrame:
        """Validate rows with string prices, adding ``reason`` and the ``OUTLIER_STAT_COLUMNS``.

        ``reason`` is the first failed rule, or 'Passed'. The statistics are set only for rejected rows: the parsed
        sale price and, where the product has a baseline, its median, its standard deviation and the price's z-score.
        """
        price = F.col("price")
        reason = coalesce(
            self.fault(price), when(self.outliers.flags(price), OUTLIER), lit(PASSED)
        )
        parsed = products.withColumn("price", parse_number("discount_price"))
        validated = lookup(parsed, baselines, ["product_id"]).withColumn(
            "reason", reason
        )
        stats = zip(
            OUTLIER_STAT_COLUMNS, (price, median_price(), std_price(), z_score(price))
        )
        return validated.select(
            *products.columns,
            "reason",
            *(when(~passed(), col).alias(name) for name, col in stats),
        )


def passed() -> Column:
    """Return whether a validated row passed every rule."""
    return F.col("reason") == PASSED


def count_by_reason(validated_items: DataFrame) -> DataFrame:
    """Count validated items per run, platform and reason. The input must be deduplicated."""
    scan_cols = ["run_ts", "platform_name"]
    counts = validated_items.groupBy(*scan_cols, "reason").agg(
        count("*").alias("item_count"),
        count_distinct("product_id").alias("product_count"),
        F.min("item_id").alias("first_item_id"),
    )
    total_items = F.sum("item_count").over(Window.partitionBy(*scan_cols))
    return counts.withColumn("share_pct", percent("item_count", total_items))
