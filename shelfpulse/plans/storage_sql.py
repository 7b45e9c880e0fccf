"""DuckDB queries for the expected output of the storage jobs."""

from shelfpulse.plans.common_sql import (
    FEDERATED,
    HOT_CUTOFF,
    LATEST_UPDATES,
    PRICE_FIELDS,
    PRICE_KEY,
    RECORD_COLUMNS,
    RECORD_KEY,
    WEEK,
    utc_date,
)

PRICES_PROJECTION = f"SELECT observed_at AS ts, {PRICE_FIELDS} FROM catalog_history"

_MISSING_FROM_HOT = (
    f"SELECT * FROM ({PRICES_PROJECTION}) ANTI JOIN hot_prices USING ({PRICE_KEY})"
)

STORAGE_INITIALIZE = f"SELECT * FROM hot_prices UNION ALL {_MISSING_FROM_HOT}"

BACKFILL_MISSING = f"{_MISSING_FROM_HOT} WHERE ts >= {HOT_CUTOFF}"

HISTORY_SCHEMA_UPGRADE = f"""
    SELECT {RECORD_COLUMNS}, coalesce(ts, observed_at) AS ts,
        NULL::DECIMAL(10, 2) AS price_index_value, NULL::DECIMAL(10, 4) AS daily_drift_velocity
    FROM catalog_history
"""

MERGED_HISTORY = f"""(
    SELECT {RECORD_COLUMNS}, update_id AS last_update_id FROM {LATEST_UPDATES}
    UNION ALL SELECT {RECORD_COLUMNS}, NULL FROM catalog_history ANTI JOIN catalog_updates USING ({RECORD_KEY})
)"""

HISTORY_UPSERT = f"""
    SELECT {RECORD_COLUMNS}, coalesce(ts, observed_at) AS ts
    FROM {MERGED_HISTORY} LEFT JOIN (SELECT {RECORD_KEY}, ts FROM catalog_history) USING ({RECORD_KEY})
"""

PRICES_SYNC = f"""
    WITH changes AS (SELECT observed_at AS ts, {PRICE_FIELDS} FROM {LATEST_UPDATES})
    SELECT * FROM changes UNION ALL SELECT * FROM hot_prices ANTI JOIN changes USING ({PRICE_KEY})
"""

COLD_ARCHIVE_OFFLOAD = f"""
    WITH moved AS (SELECT * FROM hot_prices WHERE ts < {HOT_CUTOFF})
    SELECT 'hot' AS tier, * FROM hot_prices WHERE ts >= {HOT_CUTOFF}
    UNION ALL SELECT 'cold', * FROM moved
    UNION ALL SELECT DISTINCT 'cold', * FROM cold_prices ANTI JOIN moved USING ({PRICE_KEY})
"""

STORAGE_RECLAIM = f"""
    WITH synced AS ({PRICES_SYNC}), moved AS (SELECT * FROM synced WHERE ts < {HOT_CUTOFF}), tiers AS (
        SELECT if(ts < {HOT_CUTOFF}, 'cold', 'hot') AS tier, * FROM synced
        UNION ALL SELECT DISTINCT 'cold', * FROM cold_prices ANTI JOIN moved USING ({PRICE_KEY})
    )
    SELECT tier, {utc_date("ts")} AS observed_date, count(*) AS record_count,
        count(*) FILTER (NOT stock_status) AS oos_count,
        CAST(coalesce(sum(discount_price), 0) AS DECIMAL(24, 2)) AS price_sum, count(*) AS stored_rows
    FROM tiers GROUP BY tier, observed_date
"""

HOT_PRICE_LOOKUP = f"""
    WITH dates AS (FROM hot_prices WHERE {utc_date("ts")} IN ('2026-02-20', '2026-02-21')),
    store AS (FROM hot_prices WHERE store_id = 'tarrop_VLM_KET'),
    ticker AS (FROM hot_prices WHERE parent_ticker = 'TARROPHLD')
    SELECT 'dates' AS lookup, * FROM dates UNION ALL SELECT 'store', * FROM store
    UNION ALL SELECT 'ticker', * FROM ticker
    UNION ALL SELECT 'combined', * FROM (FROM dates INTERSECT FROM store INTERSECT FROM ticker)
"""

HISTORY_COMPACTION = f"""
    SELECT week_start, week_start + 7 <= DATE '2026-03-01' - 14 AS aged, count(*) AS record_count,
        count(*) FILTER (NOT stock_status) AS oos_count,
        CAST(coalesce(sum(discount_price), 0) AS DECIMAL(24, 2)) AS price_sum,
        min(observed_at) AS first_observed, max(observed_at) AS last_observed
    FROM (SELECT *, {WEEK} AS week_start FROM catalog_history) GROUP BY week_start
"""

FEDERATE_TIERS = f"SELECT * FROM {FEDERATED}"

FEDERATE_SOURCES = f"""
    WITH recent AS (SELECT {PRICE_KEY} FROM hot_prices WHERE ts >= {HOT_CUTOFF}),
    overdue AS (SELECT {PRICE_KEY} FROM hot_prices WHERE ts < {HOT_CUTOFF}),
    archived AS (SELECT {PRICE_KEY} FROM cold_prices),
    kinds AS (
        SELECT ts, 'hot' AS kind FROM recent
        UNION ALL SELECT ts, 'cold' FROM (FROM archived EXCEPT FROM recent)
        UNION ALL SELECT ts, 'overlap' FROM (FROM archived INTERSECT FROM recent)
        UNION ALL SELECT ts, 'hidden' FROM (FROM overdue EXCEPT FROM archived)
    )
    SELECT {utc_date("ts")} AS observed_date,
        count(*) FILTER (kind = 'hot') AS hot_rows, count(*) FILTER (kind = 'cold') AS cold_rows,
        count(*) FILTER (kind = 'overlap') AS overlap_rows, count(*) FILTER (kind = 'hidden') AS hidden_rows,
        CASE WHEN hot_rows > 0 AND cold_rows > 0 THEN 'federated' WHEN hot_rows > 0 THEN 'hot_only'
            WHEN cold_rows > 0 THEN 'cold_only' ELSE 'none' END AS source_label
    FROM kinds GROUP BY observed_date
"""

TIER_RECONCILE = f"""
    WITH mirror AS ({PRICES_PROJECTION}), kinds AS (
        SELECT *, 'history' AS kind FROM mirror
        UNION ALL SELECT *, 'hot' FROM hot_prices
        UNION ALL SELECT *, 'equal' FROM (FROM mirror INTERSECT FROM hot_prices)
        UNION ALL SELECT *, 'differing' FROM (FROM mirror EXCEPT FROM hot_prices)
            SEMI JOIN hot_prices USING ({PRICE_KEY})
        UNION ALL SELECT *, 'history_only' FROM ({_MISSING_FROM_HOT})
        UNION ALL SELECT *, 'hot_only' FROM hot_prices ANTI JOIN mirror USING ({PRICE_KEY})
        UNION ALL SELECT *, 'unarchived' FROM ({_MISSING_FROM_HOT}) ANTI JOIN cold_prices USING ({PRICE_KEY})
    )
    SELECT {utc_date("ts")} AS observed_date, platform_name,
        count(*) FILTER (kind = 'history') AS history_rows, count(*) FILTER (kind = 'hot') AS hot_rows,
        count(*) FILTER (kind = 'equal') AS equal_rows, count(*) FILTER (kind = 'differing') AS differing_rows,
        count(*) FILTER (kind = 'history_only') AS history_only, count(*) FILTER (kind = 'hot_only') AS hot_only,
        count(*) FILTER (kind = 'unarchived') AS unarchived
    FROM kinds GROUP BY observed_date, platform_name
"""
