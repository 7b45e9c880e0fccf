"""Queries for resolving products to parent company tickers and maintaining the ticker rules."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.dates import observed_date
from shelfpulse.jobs.storage import restate_history
from shelfpulse.operators import tickers
from shelfpulse.operators.reports import get_latest_ticker_tags
from shelfpulse.plans.common import read_history, read_tickers
from shelfpulse.schemas import HISTORY
from shelfpulse.sources.scratch import new_scratch_path
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.sources.tables import read_table


def entity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed item's canonical store id and ticker, with the rule that was applied."""
    items = tickers.resolve_scanned(
        read_table(spark, data_dir, "parsed_items"), read_tickers(spark, data_dir)
    )
    return items.select(
        "item_id", "store_id", "parent_ticker", "rule_rank", "rule_kind"
    ).distinct()


def ticker_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history restated under the current rules and return the rows whose ticker changed."""
    table_path = new_scratch_path(spark, "restated-history")
    history = StoredTable(
        spark, table_path, HISTORY, observed_date(), seed=read_history(spark, data_dir)
    )
    return restate_history(history, read_tickers(spark, data_dir))


def ticker_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ticker rules are used, unused, or overridden by a rule for another company."""
    return tickers.audit_rules(
        read_history(spark, data_dir), read_tickers(spark, data_dir)
    )


def unresolved_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands that match no brand or name rule, as candidates for new rules."""
    return tickers.find_unmatched_brands(
        read_history(spark, data_dir), read_tickers(spark, data_dir)
    )


def ticker_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily panel per listed company: stockout rate, its change, mean price and mean discount."""
    return tickers.build_daily_panel(
        read_history(spark, data_dir), read_tickers(spark, data_dir)
    )


def recent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently observed records to spot-check their tickers."""
    return get_latest_ticker_tags(read_history(spark, data_dir))
