"""DuckDB queries for the expected output of the streaming jobs after all input has been processed."""

from shelfpulse.plans.common_sql import (
    DAY,
    LATEST_UPDATES,
    RECORD_KEY,
    meets_deadline,
    with_zone_and_city,
    spreads,
    utc_date,
    velocity,
)
from shelfpulse.plans.storage_sql import MERGED_HISTORY

_UPDATES = with_zone_and_city("(SELECT DISTINCT *, 0 AS grp FROM catalog_updates)")

STREAM_HISTORY_UPSERT = f"SELECT * FROM {MERGED_HISTORY}"

# Assumes all updates arrive in one micro-batch. Otherwise the stream may keep a different row for a key.
STREAM_RECORD_DEDUP = f"""
    SELECT {RECORD_KEY}, update_id, effective_at, discount_price, stock_status
    FROM catalog_updates WHERE effective_at <= observed_at + to_hours(30 * 24)
    QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY update_id) = 1
"""

STREAM_ZONE_STOCKOUT_RATE = f"""
    SELECT {DAY} AS observed_date, zone, count(*) FILTER (on_time) AS total_products,
        count(*) FILTER (on_time AND NOT stock_status) AS oos_products,
        100 * oos_products / nullif(total_products, 0) AS sr, count(*) FILTER (NOT on_time) AS late_rows
    FROM (SELECT *, {meets_deadline(DAY)} AS on_time FROM {_UPDATES}) GROUP BY observed_date, zone
"""

STREAM_STOCKOUT_VELOCITY = f"""
    SELECT observed_date, zone, total_products, in_stock_products, oos_products, sr, svv, svv_ema
    FROM {velocity(with_zone_and_city(LATEST_UPDATES), "zone")}
"""

STREAM_LATEST_SHELF = """
    SELECT platform_name, store_id, product_id, observed_at, update_id, product_name, discount_price, stock_status,
        min(observed_at) OVER listing AS first_observed_at
    FROM catalog_updates WINDOW listing AS (PARTITION BY platform_name, store_id, product_id)
    QUALIFY row_number() OVER (listing ORDER BY observed_at DESC, update_id DESC) = 1
"""

STREAM_SPREAD_ALERTS = f"SELECT * EXCLUDE (grp) FROM {spreads(_UPDATES, 'update_id')} WHERE spread_pct > 15"

STREAM_CLOSED_ZONE_VELOCITY = f"""
    WITH updates AS (SELECT *, {utc_date("effective_at")} > {DAY} + 2 AS late FROM {_UPDATES}), counted AS (
        SELECT * FROM updates WHERE NOT late QUALIFY update_id = max(update_id) OVER (PARTITION BY {RECORD_KEY})
    ), arrivals AS (
        SELECT {DAY} AS observed_date, zone, count(*) FILTER (NOT late) AS timely, count(*) FILTER (late) AS late_rows
        FROM updates GROUP BY observed_date, zone
    )
    SELECT observed_date, zone, coalesce(total_products, 0) AS total_products,
        coalesce(oos_products, 0) AS oos_products, timely - coalesce(total_products, 0) AS replaced_rows,
        late_rows, sr, svv, svv_ema,
        observed_date + 2 < (SELECT max({utc_date("effective_at")}) FROM updates) AS is_closed
    FROM arrivals LEFT JOIN {velocity("counted", "zone")} USING (observed_date, zone)
"""
