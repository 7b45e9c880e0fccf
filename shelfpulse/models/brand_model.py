"""Suggest tickers for brands that no rule matches, to be reviewed manually and turned into rules.

Two independent kinds of evidence are learned from the rows that the rules do resolve:

* products: the brand's products resolve to a ticker, by their name or in rows with another brand;
* spelling: the brand, or its leading words, is within edit distance 1 of a resolved brand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    transform,
    when,
)

from shelfpulse.functions.text import words
from shelfpulse.operators.flatten import DEFAULT_BRAND
from shelfpulse.operators.keyed import last_per_key, lookup
from shelfpulse.operators.tickers import (
    TickerRules,
    brand_key,
    aggregate_listing_variants,
)
from shelfpulse.sources.scratch import materialize

# Confidence of a spelling match on letters and digits, at edit distance 0 and 1.
SAME_SPELLING_CONFIDENCE = 0.9
ONE_EDIT_CONFIDENCE = 0.5
# In a name shorter than this, one edit is more likely a different brand than a typo.
MIN_LENGTH_FOR_EDIT = 6
# Suggestions below this threshold mostly come from name rules that match common words.
MIN_CONFIDENCE = 0.5


def _count_labelled_products(history: DataFrame, tickers: TickerRules) -> DataFrame:
    """Count records per brand, product and result of the brand and name rules."""
    resolved = tickers.makers_only().resolve(aggregate_listing_variants(history))
    ticker = when(isnotnull("rule_kind"), col("parent_ticker")).alias("ticker")
    return resolved.groupBy(brand_key(), "product_id", "rule_kind", ticker).agg(
        F.sum("records").alias("records")
    )


def _product_evidence(products: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count, per brand and ticker, the brand's products that most often resolve to that ticker.

    ``product_trust`` is their share of the brand's products, with 1 added to the denominator to discount small samples.
    """
    votes = resolved.groupBy("product_id", "ticker").agg(
        F.sum("records").alias("votes")
    )
    top_tickers = last_per_key(votes, ["product_id"], "votes", "ticker")
    total_products = F.sum("supporting_products").over(Window.partitionBy("brand_key"))
    return (
        lookup(
            products.select("brand_key", "product_id").distinct(),
            top_tickers,
            ["product_id"],
        )
        .groupBy("brand_key", "ticker")
        .agg(count("*").alias("supporting_products"))
        .withColumn("product_trust", col("supporting_products") / (total_products + 1))
        .filter(isnotnull("ticker"))
    )


def _deletion_variants(text: Column) -> Column:
    """Return the text and its single-character deletions. Strings one edit apart share at least one variant."""
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))
    )


def _spelling_evidence(brands: DataFrame, resolved: DataFrame) -> DataFrame:
    """Find, per brand and ticker, the best fuzzy match among the brands that a brand rule resolves to that ticker."""
    known_brands = resolved.filter(col("rule_kind") == "brand").select(
        "ticker",
        col("brand_key").alias("similar_brand"),
        array_join(words("brand_key"), "").alias("known"),
    )
    known_brands = known_brands.filter(col("known") != "").distinct()
    max_length = known_brands.agg(F.max(length("known"))).scalar()
    prefixes = (
        brands.select("brand_key", posexplode(words("brand_key")))
        .filter(col("pos") <= max_length)
        .select(
            "brand_key",
            array_join(F.slice(words("brand_key"), 1, col("pos") + 1), "").alias(
                "opening"
            ),
        )
        .filter(length("opening") <= max_length + 1)
    )
    edit_distance = levenshtein("opening", "known")
    is_near_match = (edit_distance == 1) & (length("known") >= MIN_LENGTH_FOR_EDIT)
    confidence = when(edit_distance == 0, SAME_SPELLING_CONFIDENCE).when(
        is_near_match, ONE_EDIT_CONFIDENCE
    )
    matches = (
        prefixes.withColumn("form", explode(_deletion_variants(col("opening"))))
        .join(
            known_brands.withColumn("form", explode(_deletion_variants(col("known")))),
            "form",
        )
        .select(
            "brand_key", "ticker", "similar_brand", confidence.alias("spelling_trust")
        )
        .filter(isnotnull("spelling_trust"))
    )
    return last_per_key(
        matches, ["brand_key", "ticker"], "spelling_trust", "similar_brand"
    )


def suggest_tickers(
    history: DataFrame, tickers: TickerRules, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the most likely ticker, if any, for each unresolved brand, with its evidence and impact.

    ``confidence`` is the probability that at least one kind of evidence is correct. ``record_count`` and
    ``product_count`` are the numbers of records and products that a new brand rule would resolve.
    """
    products = materialize(
        _count_labelled_products(history, tickers), "labelled-products"
    )
    resolved = products.filter(isnotnull("ticker"))
    unresolved = products.filter(
        isnull("ticker") & ~col("brand_key").isin("", DEFAULT_BRAND.lower())
    )
    brands = unresolved.groupBy("brand_key").agg(
        count("*").alias("product_count"), F.sum("records").alias("record_count")
    )
    candidates = (
        _product_evidence(products, resolved)
        .join(_spelling_evidence(brands, resolved), ["brand_key", "ticker"], "full")
        .fillna(0, ["supporting_products", "product_trust", "spelling_trust"])
        .join(brands, "brand_key")
        .select(
            "brand_key",
            col("ticker").alias("suggested_ticker"),
            (1 - (1 - col("product_trust")) * (1 - col("spelling_trust"))).alias(
                "confidence"
            ),
            "similar_brand",
            "supporting_products",
            "product_count",
            "record_count",
        )
    )
    confident_candidates = candidates.filter(col("confidence") >= min_confidence)
    return last_per_key(
        confident_candidates, ["brand_key"], "confidence", "suggested_ticker"
    )
