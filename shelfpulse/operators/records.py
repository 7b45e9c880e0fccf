"""Convert scanned products to records and upsert them into the history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from shelfpulse.functions.numbers import parse_price
from shelfpulse.operators.baselines import compute_price_baselines
from shelfpulse.operators.flatten import screen_and_flatten
from shelfpulse.operators.guardrails import Guardrails, passed
from shelfpulse.operators.keyed import first_per_key, last_per_key
from shelfpulse.operators.screening import USABLE
from shelfpulse.operators.tickers import TickerRules, resolve_scanned
from shelfpulse.schemas import (
    LISTING_KEY,
    PRICES,
    RECORD,
    RECORD_KEY,
    conform_to_schema,
)
from shelfpulse.session import run_concurrently
from shelfpulse.sources.scratch import materialize

PRICE_COLUMNS = ("listed_price", "discount_price")


def parse_and_resolve_products(payloads: DataFrame, tickers: TickerRules) -> DataFrame:
    """Screen and flatten payloads, and resolve their products. Prices are cast to strings to match parser output.

    As in ``screen_and_flatten``, a payload without products yields one row with a null ``position``.
    The products are materialized first to avoid parsing a payload twice.
    """
    string_prices = {name: col(name).cast("string") for name in PRICE_COLUMNS}
    return resolve_scanned(
        materialize(
            screen_and_flatten(payloads).withColumns(string_prices), "products"
        ),
        tickers,
    )


def validate_against_history(
    history: DataFrame,
    prepare_items: Callable[[], DataFrame],
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Run ``prepare_items`` and compute the history's baselines concurrently, then validate the items."""
    items, baselines = run_concurrently(
        history.sparkSession,
        prepare_items,
        lambda: materialize(compute_price_baselines(history), "baselines"),
    )
    return guardrails.judge(items, baselines)


def get_accepted_records(validated: DataFrame, arrival_column: str) -> DataFrame:
    """Convert passing rows to records, deduplicated per key by the lowest ``arrival_column``, which is retained."""
    typed_columns = {
        "observed_at": col("run_ts"),
        "effective_at": col("run_ts"),
        **{name: parse_price(name) for name in PRICE_COLUMNS},
    }
    records = (
        validated.filter(passed())
        .withColumns(typed_columns)
        .select(*RECORD.names, arrival_column)
    )
    return first_per_key(records, RECORD_KEY, arrival_column)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each record key, by ``update_id``."""
    return last_per_key(updates, RECORD_KEY, "update_id")


def upsert_records(history: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into the history by record key. Expects one record per key."""
    return history.join(records, RECORD_KEY, "left_anti").unionByName(
        records, allowMissingColumns=True
    )


def to_price_rows(records: DataFrame) -> DataFrame:
    """Conform records to the price tier schema, where ``ts`` is always the observation time."""
    return conform_to_schema(records.withColumn("ts", col("observed_at")), PRICES)


def filter_to_run_range(history: DataFrame, scans: DataFrame) -> DataFrame:
    """Filter the history to the ``run_ts`` range of ``scans``, outside which no record key can match.

    The bounds are collected first because file skipping only works with literal predicates.
    """
    bounds = scans.agg(
        unix_micros(F.min("run_ts")), unix_micros(F.max("run_ts"))
    ).first()
    return history.filter(
        col("observed_at").between(*(timestamp_micros(lit(bound)) for bound in bounds))
    )


def compute_ingest_funnel(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Count rows at each ingest stage per run and platform, given validated ``parse_and_resolve_products`` output."""
    is_product = isnotnull("position")
    is_usable = col("verdict") == USABLE
    is_first_in_payload = coalesce("position", lit(0)) == 0
    stage_conditions = {
        "payloads": is_first_in_payload,
        "usable_payloads": is_first_in_payload & is_usable,
        "empty_payloads": is_usable & ~is_product,
        "products": is_product,
        "passed": passed(),
        "quarantined": is_product & ~passed(),
    }
    counts_per_key = (
        validated.select(
            "payload_id", "position", "verdict", "reason", "run_ts", *LISTING_KEY
        )
        .distinct()
        .groupBy(col("run_ts").alias("observed_at"), *LISTING_KEY)
        .agg(
            *(
                count_if(condition).alias(stage)
                for stage, condition in stage_conditions.items()
            )
        )
    )
    is_accepted = col("passed") > 0
    is_stored = isnotnull("stored")
    stored_keys = history.select(*RECORD_KEY, lit(True).alias("stored"))
    return (
        counts_per_key.join(stored_keys, RECORD_KEY, "left")
        .groupBy(col("observed_at").alias("run_ts"), "platform_name")
        .agg(
            *(F.sum(stage).alias(stage) for stage in stage_conditions),
            count_if(is_accepted & ~is_stored).alias("inserted"),
            count_if(is_accepted & is_stored).alias("updated"),
        )
    )
