"""DuckDB queries for loading parsed items."""

from shelfpulse.plans.common_sql import (
    LISTING_KEY,
    RECORD_COLUMNS,
    RECORD_KEY,
    RESOLVED_ITEMS,
)
from shelfpulse.plans.quality_sql import with_verdict, extract_number_text

LOAD_VERDICTS = f"SELECT * FROM {with_verdict(f'(SELECT * REPLACE (ticker AS parent_ticker) FROM {RESOLVED_ITEMS})')}"

PARSED_ITEMS_LOAD = f"""
    WITH winners AS (
        SELECT run_ts AS observed_at, run_ts AS effective_at, {LISTING_KEY}, product_name, category, brand_name,
            TRY_CAST({extract_number_text("listed_price")} AS DECIMAL(10, 2)) AS listed_price,
            TRY_CAST({extract_number_text("discount_price")} AS DECIMAL(10, 2)) AS discount_price,
            stock_status, parent_ticker
        FROM ({LOAD_VERDICTS}) WHERE reason = 'Passed'
        QUALIFY row_number() OVER (PARTITION BY run_ts, {LISTING_KEY} ORDER BY item_id) = 1
    )
    SELECT {RECORD_COLUMNS}, 'kept' AS load_action FROM catalog_history ANTI JOIN winners USING ({RECORD_KEY})
    UNION ALL SELECT {RECORD_COLUMNS}, 'updated' FROM winners SEMI JOIN catalog_history USING ({RECORD_KEY})
    UNION ALL SELECT {RECORD_COLUMNS}, 'inserted' FROM winners ANTI JOIN catalog_history USING ({RECORD_KEY})
"""

# These match the batch and streaming ingest results when the parsed items are the products from the payloads.
LOADED_HISTORY = f"SELECT {RECORD_COLUMNS} FROM ({PARSED_ITEMS_LOAD})"
LOADED_RECORDS = f"{LOADED_HISTORY} WHERE load_action <> 'kept'"
LOAD_REJECTIONS = f"""
    WITH usual AS (
        SELECT product_id, 'Z-Score outlier violation' AS reason,
            median(discount_price::DOUBLE) AS median_price, stddev_pop(discount_price) AS std_price
        FROM catalog_history GROUP BY product_id
    ), rejected AS (
        SELECT item_id, product_id, run_ts AS observed_at, platform_name, store_id, product_name, reason,
            TRY_CAST({extract_number_text("discount_price")} AS DOUBLE) AS price
        FROM ({LOAD_VERDICTS}) WHERE reason <> 'Passed'
    )
    SELECT *, abs(price - median_price) / std_price AS z_score FROM rejected LEFT JOIN usual USING (product_id, reason)
"""

PLATFORM_SUMMARY = """
    SELECT platform_name, count(*) AS total_records, count(*) FILTER (stock_status) AS in_stock_count,
        avg(discount_price) AS avg_discount_price, (SELECT count(*) FROM catalog_history) AS all_records
    FROM catalog_history GROUP BY platform_name
"""
