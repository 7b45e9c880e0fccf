"""Shared query helpers: default dates, table readers and trial warehouse setup."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.areas import AreaRules
from shelfpulse.operators.tickers import TickerRules
from shelfpulse.operators.tiers import VALUE_COLUMNS, federate, hot_cutoff
from shelfpulse.schemas import PRICE_KEY
from shelfpulse.sources.salvage import read_tiers
from shelfpulse.sources.scratch import new_scratch_path
from shelfpulse.sources.tables import read_table
from shelfpulse.sources.warehouse import Warehouse

# Default "now" for time-dependent queries. The system clock is never read, so results are reproducible.
NOW = datetime(2026, 3, 1, tzinfo=UTC)

# Each trial warehouse is new and loaded only once, so a constant load id is sufficient.
LOAD_ID = "trial"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog history, which has one observation per record key."""
    return read_table(spark, data_dir, "catalog_history")


def read_areas(spark: SparkSession, data_dir: str) -> AreaRules:
    """Read the rules that map store ids to zones and cities."""
    return AreaRules(read_table(spark, data_dir, "area_rules"))


def read_tickers(spark: SparkSession, data_dir: str) -> TickerRules:
    """Read the rules that map brands to listed companies."""
    return TickerRules(read_table(spark, data_dir, "ticker_rules"))


def read_history_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history and add the ``city`` of each row's store."""
    return read_areas(spark, data_dir).with_city(read_history(spark, data_dir))


def read_federated(
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    value_columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Read both price tiers into one DataFrame with the record key and the given ``value_columns``."""
    hot, cold = read_tiers(spark, data_dir, [*PRICE_KEY, *value_columns])
    return federate(hot.rows, cold.rows, hot_cutoff(now), value_columns, cold.is_unique)


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in a new shared scratch directory, seeded with the named tables from ``data_dir``."""
    seeds = {name: read_table(spark, data_dir, name) for name in table_names}
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), **seeds)
