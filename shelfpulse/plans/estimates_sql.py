"""DuckDB reference queries that compute the ground truth for evaluating the sketches and models."""

from shelfpulse.plans.common_sql import (
    DAY,
    LISTING_KEY,
    RECORD_KEY,
    SECTOR,
    WEEK,
    FULL_HISTORY,
)

PRODUCT_PRICES = """
    SELECT product_id, list(discount_price::DOUBLE) AS prices, stddev_pop(discount_price) AS std
    FROM catalog_history WHERE discount_price IS NOT NULL GROUP BY product_id
"""

CITY_SECTOR_PRICES = f"""
    SELECT {DAY} AS observed_date, city, {SECTOR} AS sector, list(discount_price::DOUBLE) AS prices
    FROM {FULL_HISTORY} WHERE stock_status AND discount_price > 0 GROUP BY observed_date, city, sector
"""

WEEKLY_BRAND_COUNTS = f"""
    SELECT {WEEK} AS week_start, brand_name, count(*) AS records, count(DISTINCT product_id) AS products,
        count(DISTINCT ({LISTING_KEY})) AS listings,
        count(DISTINCT ({LISTING_KEY})) FILTER (NOT stock_status) AS oos_listings
    FROM catalog_history WHERE brand_name IS NOT NULL GROUP BY week_start, brand_name
"""

PRODUCT_LABELS = f"""
    SELECT product_id, CASE WHEN known_sector IS NULL THEN 'unlabelled'
        WHEN first_seen < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'train' ELSE 'test' END AS data_split,
        known_sector
    FROM (
        SELECT product_id, min(observed_at) OVER product AS first_seen,
            CASE WHEN category NOT IN ('', 'General') THEN {SECTOR} END AS known_sector
        FROM catalog_history WINDOW product AS (PARTITION BY product_id)
        QUALIFY row_number() OVER (product ORDER BY observed_at DESC, platform_name DESC, store_id DESC) = 1
    )
"""

_FORECAST_START = "TIMESTAMPTZ '2026-02-15 00:00:00+00'"

FORECAST_OUTCOMES = f"""
    SELECT {RECORD_KEY}, NOT stock_status AS is_oos FROM catalog_history WHERE observed_at >= {_FORECAST_START}
"""

TRAINING_STOCKOUT_SHARE = f"""
    SELECT avg((NOT stock_status)::INT) AS share
    FROM catalog_history WHERE observed_at < {_FORECAST_START} AND effective_at < {_FORECAST_START}
"""
