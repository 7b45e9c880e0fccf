"""DuckDB reference queries for the exported feeds and the dashboard's headline metrics."""

from shelfpulse.plans.common_sql import (
    DAY,
    LISTING_KEY,
    RECORD_KEY,
    RECORDS_BY_REGION,
    basket_index,
    brand_stockout_rates,
    spreads,
)
from shelfpulse.plans.signals_sql import (
    BRAND_STOCKOUTS,
    FOOD_INFLATION_INDEX,
    STAPLES_INDEX,
)
from shelfpulse.plans.storage_sql import MERGED_HISTORY

# Expected audit of the signal export. File sizes are omitted because SQL cannot compute them.
DELIVERY_AUDIT = f"""
    SELECT feed, strftime(day, '%Y-%m-%d') AS observed_date,
        strftime(day, 'year=%Y/month=%m/day=%d') AS partition_path, count(*) AS row_count, sum(figure) AS value_sum
    FROM (
        SELECT 'brand_stockouts' AS feed, observed_date AS day, oos_rate AS figure FROM ({BRAND_STOCKOUTS})
        UNION ALL SELECT 'food_inflation_index', observed_date, index_value FROM ({FOOD_INFLATION_INDEX})
    )
    GROUP BY feed, day
"""

FEED_INCREMENTAL_REFRESH = f"""
    SELECT * REPLACE (CAST(rates.observed_date AS VARCHAR) AS observed_date),
        rates.observed_date IN (SELECT {DAY} FROM catalog_updates) AS refreshed
    FROM {brand_stockout_rates(MERGED_HISTORY)} AS rates
"""

NIGHTLY_INCREMENTAL_EXPORT = f"""
    WITH brands AS (
        SELECT observed_date, count(*) AS brand_rows, sum(total_products)::BIGINT AS total_products,
            sum(oos_products)::BIGINT AS oos_products, sum(oos_rate) AS oos_rate_sum
        FROM {brand_stockout_rates(MERGED_HISTORY)} GROUP BY observed_date
    ), dates AS (
        SELECT observed_date AS day, * EXCLUDE (observed_date)
        FROM brands FULL JOIN {basket_index(f"(SELECT *, 0 AS grp FROM {MERGED_HISTORY})")} USING (observed_date)
    )
    SELECT day::VARCHAR AS observed_date, coalesce(brand_rows, 0) AS brand_rows,
        coalesce(total_products, 0) AS total_products, coalesce(oos_products, 0) AS oos_products,
        coalesce(oos_rate_sum, 0) AS oos_rate_sum, dairy_avg_price, produce_avg_price, staples_avg_price, index_value,
        drift_dod AS inflation_dod, day IN (SELECT {DAY} FROM catalog_updates) AS has_updates
    FROM dates
"""

ALPHA_FEED = f"""
    SELECT ts, {RECORD_KEY}, category,
        TRY_CAST(index_value::VARCHAR AS DECIMAL(10, 2)) AS price_index_value,
        TRY_CAST(drift_dod::VARCHAR AS DECIMAL(10, 4)) AS daily_drift_velocity
    FROM (SELECT * REPLACE (coalesce(ts, observed_at) AS ts), {DAY} AS observed_date FROM catalog_history)
    LEFT JOIN ({STAPLES_INDEX}) USING (observed_date)
    ORDER BY ts DESC, observed_at DESC, {LISTING_KEY} LIMIT 100
"""

_LATEST_DATE_FILTER = (
    "QUALIFY observed_date = max(observed_date) OVER (PARTITION BY grp)"
)

DASHBOARD_REFRESH = f"""
    WITH regions AS MATERIALIZED {RECORDS_BY_REGION}, sizes AS (
        SELECT grp, count(*) AS record_count,
            count(DISTINCT ({DAY}, platform_name, brand_name)) FILTER (brand_name IS NOT NULL) AS brand_rows,
            count(DISTINCT ({DAY}, zone)) AS zone_rows
        FROM regions GROUP BY grp
    ), inflation AS (
        SELECT grp, index_value AS inflation_index, drift_dod AS inflation_dod
        FROM {basket_index("regions")} {_LATEST_DATE_FILTER}
    ), staples AS (
        SELECT grp, observed_date AS latest_date, index_value, drift_dod, volatility_7d
        FROM {basket_index("regions", "stock_status")} {_LATEST_DATE_FILTER}
    )
    SELECT grp AS region, * EXCLUDE (grp),
        (SELECT count(*) FROM {spreads("regions")} WHERE grp = 'All Cities' AND spread_pct > 15) AS alert_count
    FROM sizes JOIN inflation USING (grp) JOIN staples USING (grp)
"""
