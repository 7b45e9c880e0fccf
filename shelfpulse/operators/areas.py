"""Derive zones, cities and regions from store ids using ordered substring rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    count,
    count_distinct,
    explode,
    lit,
)

from shelfpulse.operators.rules import MAX_COMPILED_RULES, SubstringMatcher, RuleSet

OTHER_AREA = "Other"
ALL_CITIES = "All Cities"


class AreaRules:
    """Applies the ``area_rules`` table to rows that have a ``store_id``.

    For each kind, the first rule whose ``needle`` is a substring of the lower-cased store id sets the area,
    which defaults to 'Other'. Zone and city are matched independently and may disagree.
    """

    def __init__(
        self, rules: DataFrame, max_compiled: int = MAX_COMPILED_RULES
    ) -> None:
        rules = rules.withColumnsRenamed({"needle": "phrase", "area_name": "label"})
        self._books = {
            kind: RuleSet(rules, [SubstringMatcher(kind, "store_id")], max_compiled)
            for kind in ("zone", "city")
        }

    def with_zone(self, df: DataFrame) -> DataFrame:
        """Add the column ``zone``."""
        return self._with_area(df, "zone")

    def with_city(self, df: DataFrame) -> DataFrame:
        """Add the column ``city``."""
        return self._with_area(df, "city")

    def _with_area(self, df: DataFrame, kind: str) -> DataFrame:
        tagged = self._books[kind].with_winner(df, kind)
        return tagged.withColumn(kind, coalesce(f"{kind}.label", lit(OTHER_AREA)))


def explode_regions(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``region``: 'All Cities' and its ``city``, if known.

    Grouping by ``region`` then computes every value of the region filter in one pass.
    """
    regions = array_remove(array(lit(ALL_CITIES), "city"), OTHER_AREA)
    return df.withColumn("region", explode(regions))


def build_store_directory(records: DataFrame, areas: AreaRules) -> DataFrame:
    """Return each store id with its zone, city, record count and product count."""
    stores = records.groupBy("store_id").agg(
        count("*").alias("record_count"),
        count_distinct("product_id").alias("product_count"),
    )
    with_areas = areas.with_city(areas.with_zone(stores))
    return with_areas.select(
        "store_id", "zone", "city", "record_count", "product_count"
    )
