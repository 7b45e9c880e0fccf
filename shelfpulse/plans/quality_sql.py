"""DuckDB queries for item validation and price statistics."""

from shelfpulse.plans.common_sql import (
    DAY,
    DISTINCT_ITEMS,
    RECORD_KEY,
    WHITESPACE_PATTERN,
)


def extract_number_text(column: str) -> str:
    """Build a SQL expression that returns the trimmed string if it is a decimal number, otherwise null."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"nullif(regexp_extract({column}, '^{WHITESPACE_PATTERN}*({number_pattern}){WHITESPACE_PATTERN}*$', 1), '')"


# Scale prices to integer micros so that threshold comparisons are exact.
_PRICE_MICROS = "CAST(discount_price * 1000000 AS HUGEINT)"
_STATISTICS = f"""count(discount_price) AS history_count, median(discount_price::DOUBLE) AS median_price,
    stddev_pop(discount_price) AS std_price,
    history_count * sum({_PRICE_MICROS} * {_PRICE_MICROS}) - sum({_PRICE_MICROS}) * sum({_PRICE_MICROS}) AS dispersion,
    coalesce(history_count >= 3 AND dispersion > 2500000000::HUGEINT * history_count * history_count, false)
        AS testable"""
_BASELINES = (
    f"(SELECT product_id, {_STATISTICS} FROM catalog_history GROUP BY product_id)"
)


def _is_outlier(price: str) -> str:
    scaled_deviation = f"(CAST(round(least(abs({price} - median_price), 1e9) * 1e6) AS HUGEINT) * history_count)"
    return f"(testable AND {price} IS NOT NULL AND {scaled_deviation} * {scaled_deviation} > 9 * dispersion)"


def with_verdict(items: str) -> str:
    """Build a subquery that adds each item's validation result as a ``reason`` column."""
    return f"""(
        SELECT items.*, CASE
            WHEN product_name IS NULL THEN 'Null or missing mandatory field: product_name'
            WHEN store_id IS NULL THEN 'Null or missing mandatory field: store_id'
            WHEN discount_price IS NULL THEN 'Null or missing mandatory field: discount_price'
            WHEN parent_ticker IS NULL THEN 'Null or missing mandatory field: parent_ticker'
            WHEN regexp_full_match(product_name, '{WHITESPACE_PATTERN}*') THEN 'Empty product_name'
            WHEN regexp_full_match(store_id, '{WHITESPACE_PATTERN}*') THEN 'Empty store_id'
            WHEN regexp_full_match(parent_ticker, '{WHITESPACE_PATTERN}*') THEN 'Empty parent_ticker'
            WHEN product_id IS NULL OR product_id = '' THEN 'Empty product_id'
            WHEN price IS NULL OR {extract_number_text("listed_price")} IS NULL THEN 'Price must be a valid float'
            WHEN price <= 0 THEN 'Price floor violation'
            WHEN price > 5000 THEN 'Price ceiling violation'
            WHEN {_is_outlier("price")} THEN 'Z-Score outlier violation'
            ELSE 'Passed' END AS reason
        FROM (SELECT *, {extract_number_text("discount_price")}::DOUBLE AS price FROM {items}) AS items
        LEFT JOIN {_BASELINES} USING (product_id)
    )"""


GUARDRAIL_VERDICTS = f"SELECT item_id, reason = 'Passed' AS is_valid, reason FROM {with_verdict(DISTINCT_ITEMS)}"

QUARANTINE_REPORT = f"""
    SELECT run_ts, platform_name, reason, count(*) AS item_count, count(DISTINCT product_id) AS product_count,
        min(item_id) AS first_item_id,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY run_ts, platform_name) AS share_pct
    FROM {with_verdict(DISTINCT_ITEMS)} GROUP BY run_ts, platform_name, reason
"""

QUARANTINE_DETAILS = f"""
    SELECT item_id, run_ts, product_id, product_name, discount_price, reason, median_price, std_price,
        abs(price - median_price) / nullif(std_price, 0) AS z_score
    FROM {with_verdict(DISTINCT_ITEMS)} LEFT JOIN {_BASELINES} USING (product_id) WHERE reason <> 'Passed'
"""

SKU_PRICE_STATS = f"""
    SELECT product_id, history_count AS price_count, median_price, std_price, testable FROM {_BASELINES}
"""

ZSCORE_OUTLIERS = f"""
    SELECT item_id, product_id, price, history_count, median_price, std_price,
        abs(price - median_price) / std_price AS z_score
    FROM (SELECT *, {extract_number_text("discount_price")}::DOUBLE AS price FROM {DISTINCT_ITEMS}) JOIN {_BASELINES} USING (product_id)
    WHERE {_is_outlier("price")}
"""

ROLLING_ZSCORE_OUTLIERS = f"""
    WITH prices AS (
        SELECT *, {DAY} AS observed_date FROM catalog_history WHERE discount_price IS NOT NULL
    ), baselines AS (
        SELECT product_id, later_date AS observed_date, {_STATISTICS}
        FROM (SELECT product_id, discount_price, observed_date + unnest(range(1, 31))::INT AS later_date FROM prices)
        GROUP BY product_id, later_date
    )
    SELECT {RECORD_KEY}, discount_price, history_count, median_price, std_price,
        abs(discount_price - median_price) / std_price AS z_score
    FROM prices JOIN baselines USING (product_id, observed_date) WHERE {_is_outlier("discount_price")}
"""
