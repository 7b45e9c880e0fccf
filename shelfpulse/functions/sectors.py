"""Define the sectors of the essentials basket and map free-text categories to them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, contains, lit, lower, when


@dataclass(frozen=True)
class Sector:
    """A basket sector with its label, index price column, weight and category keywords."""

    label: str
    price_column: str
    weight: float
    words: tuple[str, ...]


# Basket sectors in match priority order, with their index weights and category keywords.
BASKET = (
    Sector("Dairy & Bread", "dairy_avg_price", 0.4, ("dairy", "milk", "bread", "egg")),
    Sector("Fruits & Vegetables", "produce_avg_price", 0.3, ("fruit", "veg")),
    Sector(
        "Groceries",
        "staples_avg_price",
        0.3,
        ("grocery", "staple", "oil", "grain", "rice"),
    ),
)
OTHER_SECTOR = "Other"


def classify_sector(
    category: Column | str = "category", basket: Sequence[Sector] = BASKET
) -> Column:
    """Return the first sector with a keyword in the category, or 'Other', aliased as ``sector``.

    Keywords match as substrings, for consistency with the published series: 'veggies' contains
    'egg' and maps to dairy, while 'groceries' does not contain 'grocery' and maps to 'Other'.
    """
    category_lower = lower(category)
    matches = [
        when(contains(category_lower, lit(keyword)), s.label)
        for s in basket
        for keyword in s.words
    ]
    return coalesce(*matches, lit(OTHER_SECTOR)).alias("sector")
