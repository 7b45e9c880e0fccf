"""Predict sectors from product names, so that products without a usable category can be included in the basket.

The model is a decision list (Yarowsky, 1994): each unigram and bigram maps to its most frequent
sector, and a name is assigned the sector of its most reliable n-gram. Unlike a sum over all
words, this is robust to the marketing copy in a long name.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    when,
)

from shelfpulse.functions.sectors import BASKET, OTHER_SECTOR, classify_sector
from shelfpulse.functions.text import words
from shelfpulse.operators.flatten import DEFAULT_CATEGORY
from shelfpulse.operators.keyed import lookup
from shelfpulse.schemas import LISTING_KEY
from shelfpulse.sources.scratch import materialize

SECTORS = (OTHER_SECTOR, *(sector.label for sector in BASKET))

# Pseudo-count, in products, that smooths an n-gram's counts towards the training set's sector distribution.
PRIOR_WEIGHT = 1.0


def _extract_ngrams(column: str = "product_name") -> Column:
    """Return the distinct unigrams and bigrams of a text column."""
    normalized = array_join(words(lower(column)), " ")
    bigrams = regexp_extract_all(normalized, lit(r"(?<!\S)(?=(\S+ \S+))"), 1)
    return array_union(words(lower(column)), bigrams)


class SectorModel:
    """A decision list fitted to products with a ``product_name`` and a ``known_sector``."""

    def __init__(self, labelled: DataFrame) -> None:
        counts = [count_if(col("known_sector") == sector) for sector in SECTORS]
        totals = dict(zip(SECTORS, labelled.agg(*counts).first()))
        self.default_sector = max(totals, key=totals.get)

        prior_scale = PRIOR_WEIGHT / max(sum(totals.values()), 1)
        votes = [
            struct(
                (
                    (count + prior_scale * totals[sector])
                    / (F.count("*") + PRIOR_WEIGHT)
                ).alias("reliability"),
                lit(sector).alias("sector"),
            )
            for sector, count in zip(SECTORS, counts)
        ]
        examples = labelled.select(
            "known_sector", explode(_extract_ngrams()).alias("cue")
        )
        self.cues = examples.groupBy("cue").agg(greatest(*votes).alias("vote"))

    def predict(self, products: DataFrame) -> DataFrame:
        """Return distinct products with ``predicted_sector`` in place of ``product_name``."""
        group_cols = [name for name in products.columns if name != "product_name"]
        votes = lookup(
            products.select(*group_cols, explode_outer(_extract_ngrams()).alias("cue")),
            self.cues,
            ["cue"],
        )
        best_sector = coalesce(F.max("vote")["sector"], lit(self.default_sector))
        return votes.groupBy(*group_cols).agg(best_sector.alias("predicted_sector"))


def split_products(history: DataFrame, test_from: datetime) -> DataFrame:
    """Return each product's latest name and ``known_sector``, and assign its ``data_split``.

    Products first seen at or after ``test_from`` are held out, since the model targets new products.
    Aggregating strings makes Spark sort its input, so each listing is first reduced to one row per name
    and category, which aggregates only timestamps and needs no sort.
    """
    listing_variants = history.groupBy(*LISTING_KEY, "product_name", "category").agg(
        F.max("observed_at").alias("observed_at"),
        F.min("observed_at").alias("first_seen"),
    )
    recency = struct("observed_at", "platform_name", "store_id")
    products = listing_variants.groupBy("product_id").agg(
        max_by(struct("product_name", "category"), recency).alias("latest"),
        F.min("first_seen").alias("first_seen"),
    )
    is_labelled = ~col("latest.category").isin("", DEFAULT_CATEGORY)
    split = when(is_labelled & (col("first_seen") < test_from), "train").when(
        is_labelled, "test"
    )
    return products.select(
        "product_id",
        "latest.product_name",
        split.otherwise("unlabelled").alias("data_split"),
        when(is_labelled, classify_sector("latest.category")).alias("known_sector"),
    )


def classify_products(history: DataFrame, test_from: datetime) -> DataFrame:
    """Fit the model on the training split and predict the sector of every product."""
    products = materialize(split_products(history, test_from), "products")
    return SectorModel(products.filter(col("data_split") == "train")).predict(products)
