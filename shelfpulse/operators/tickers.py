"""Resolve brands and product names to the tickers of their listed parent companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    get,
    inline,
    isnull,
    lit,
    when,
)

from shelfpulse.functions.dates import observed_date
from shelfpulse.functions.numbers import mean_price, percent
from shelfpulse.functions.text import canonical_store_id, normalize_text_key
from shelfpulse.operators.rules import (
    MAX_COMPILED_RULES,
    SubstringMatcher,
    ExactMatcher,
    WholeWordMatcher,
    RuleSet,
)
from shelfpulse.operators.series import daily_change
from shelfpulse.schemas import RECORD_KEY
from shelfpulse.sources.scratch import materialize

UNLISTED = "UNLISTED"

# Brand and name rules identify the manufacturer. Platform and store rules fall back to the platform's owner.
MANUFACTURER_RULE_KINDS = ["brand", "name"]
MATCHERS = (
    ExactMatcher("brand", "brand_name"),
    WholeWordMatcher("name", "product_name"),
    SubstringMatcher("platform", "platform_name"),
    SubstringMatcher("store", "store_id"),
)
MATCHED_COLUMNS = [matcher.column for matcher in MATCHERS]


class TickerRules(RuleSet):
    """Rule set that resolves tickers using the ``ticker_rules`` table."""

    def __init__(
        self, rules: DataFrame, max_compiled: int = MAX_COMPILED_RULES
    ) -> None:
        super().__init__(
            rules.withColumnRenamed("ticker", "label"), MATCHERS, max_compiled
        )
        self.table = rules

    def resolve(self, df: DataFrame) -> DataFrame:
        """Set ``parent_ticker`` ('UNLISTED' if no rule matches) and add ``rule_rank`` and ``rule_kind``."""
        resolved_columns = {
            "parent_ticker": coalesce("rule.label", lit(UNLISTED)),
            "rule_rank": col("rule.rule_rank"),
            "rule_kind": col("rule.rule_kind"),
        }
        return self.with_winner(df, "rule").withColumns(resolved_columns).drop("rule")

    def makers_only(self) -> "TickerRules":
        """Return only the manufacturer rules, excluding the platform and store fallbacks."""
        return TickerRules(
            self.table.filter(col("rule_kind").isin(MANUFACTURER_RULE_KINDS)),
            self._max_compiled,
        )


def resolve_scanned(products: DataFrame, tickers: TickerRules) -> DataFrame:
    """Replace each scanned product's parsed store id and ticker with the canonical id and resolved ticker."""
    return tickers.resolve(products.withColumn("store_id", canonical_store_id()))


def restate(history: DataFrame, tickers: TickerRules) -> DataFrame:
    """Apply the current rules to the history, keeping each row's previous ticker as ``old_ticker``."""
    return tickers.resolve(history.withColumn("old_ticker", col("parent_ticker")))


def find_ticker_changes(restated: DataFrame) -> DataFrame:
    """Return the rows of a restated history whose ticker was null or has changed."""
    changed = restated.filter(~equal_null("old_ticker", "parent_ticker"))
    return changed.select(
        *RECORD_KEY, "old_ticker", col("parent_ticker").alias("new_ticker"), "rule_rank"
    )


def aggregate_listing_variants(history: DataFrame) -> DataFrame:
    """Aggregate to one row per listing and spelling variant, so rules are evaluated once per variant."""
    return history.groupBy(*MATCHED_COLUMNS, "product_id").agg(
        count("*").alias("records"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )


def audit_rules(history: DataFrame, tickers: TickerRules) -> DataFrame:
    """Count, per rule, the rows where it matches, ranks first, or is overridden by a rule for another ticker."""
    listings = tickers.with_matches(
        materialize(aggregate_listing_variants(history), "listings"), "rules"
    )
    matches = listings.select(
        "product_id", "records", get("rules", 0).alias("winner"), inline("rules")
    )
    is_top_match = col("rule_rank") == col("winner.rule_rank")
    is_overridden = col("label") != col("winner.label")
    aggregations = {
        "matched_rows": F.sum("records"),
        "won_rows": F.sum(when(is_top_match, col("records"))),
        "won_products": count_distinct(when(is_top_match, col("product_id"))),
        "overruled_rows": F.sum(when(is_overridden, col("records"))),
    }
    usage = matches.groupBy("rule_rank").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    rules = tickers.table.select("rule_rank", "rule_kind", "ticker")
    return rules.join(usage, "rule_rank", "left").fillna(0, list(aggregations))


def brand_key() -> Column:
    """Return the ``brand_key`` column: the brand with case and whitespace normalized, or '' if missing."""
    return coalesce(normalize_text_key("brand_name"), lit("")).alias("brand_key")


def find_unmatched_brands(history: DataFrame, tickers: TickerRules) -> DataFrame:
    """Aggregate rows with no matching manufacturer rule by brand, including their share of all history rows."""
    unmatched = (
        tickers.makers_only()
        .resolve(aggregate_listing_variants(history))
        .filter(isnull("rule_rank"))
    )
    brands = unmatched.groupBy(brand_key()).agg(
        F.sum("records").alias("record_count"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("store_id").alias("store_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return brands.withColumn(
        "share_pct", percent("record_count", history.agg(count("*")).scalar())
    )


def build_daily_panel(history: DataFrame, tickers: TickerRules) -> DataFrame:
    """Compute the stockout rate, its daily change, mean price and mean discount per listed company and date."""
    sale_price = col("discount_price").cast("double")
    list_price = col("listed_price").cast("double")
    discount_pct = when(
        (sale_price > 0) & (list_price > 0), 100 - percent(sale_price, list_price)
    )
    daily = (
        tickers.resolve(history)
        .filter(col("parent_ticker") != UNLISTED)
        .groupBy(col("parent_ticker").alias("ticker"), observed_date())
        .agg(
            count("*").alias("record_count"),
            count_distinct("product_id").alias("product_count"),
            percent(count_if(~col("stock_status")), count("*")).alias("oos_rate"),
            mean_price("discount_price").alias("avg_price"),
            avg(discount_pct).alias("avg_discount_pct"),
        )
    )
    return daily.select(
        "ticker",
        "observed_date",
        "record_count",
        "product_count",
        "oos_rate",
        daily_change("oos_rate", ["ticker"]).alias("oos_change"),
        "avg_price",
        "avg_discount_pct",
    )
