"""DuckDB reference queries for the point-in-time views."""

from shelfpulse.plans.common_sql import (
    DAY,
    LISTING_KEY,
    RECORD_COLUMNS,
    RECORD_KEY,
    basket_index,
    meets_deadline,
)
from shelfpulse.plans.signals_sql import FOOD_INFLATION_INDEX

HISTORY_AS_OF = f"""
    SELECT {RECORD_COLUMNS}
    FROM (SELECT {RECORD_COLUMNS}, update_id FROM catalog_updates UNION ALL SELECT {RECORD_COLUMNS}, NULL FROM catalog_history)
    WHERE effective_at <= TIMESTAMPTZ '2026-03-05 01:30:00+00'
    QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY effective_at DESC, update_id DESC NULLS LAST) = 1
"""

BACKTEST_SHELF_SNAPSHOTS = f"""
    SELECT as_of, {LISTING_KEY}, observed_at, discount_price, stock_status, parent_ticker
    FROM (SELECT TIMESTAMPTZ '2025-12-08 01:30:00+00' + to_hours(168 * week) AS as_of FROM range(13) AS t(week))
    JOIN catalog_history ON effective_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, {LISTING_KEY} ORDER BY observed_at DESC) = 1
"""

_HISTORY_AS_OF_DEADLINES = f"""(
    SELECT * FROM (SELECT DISTINCT {DAY} AS grp FROM catalog_history) JOIN catalog_history ON {meets_deadline("grp")}
)"""

POINT_IN_TIME_INDEX = f"""
    SELECT observed_date, early.index_value AS first_index, early.drift_dod AS first_dod,
        today.index_value AS final_index, today.inflation_dod AS final_dod
    FROM {basket_index(_HISTORY_AS_OF_DEADLINES)} AS early
    LEFT JOIN ({FOOD_INFLATION_INDEX}) AS today USING (observed_date)
    WHERE observed_date = grp
"""

_HISTORY_WITH_LATENESS = f"""(
    SELECT *, {DAY} AS observed_date, {meets_deadline(DAY)} AS on_time,
        (epoch_us(effective_at) - epoch_us(observed_at)) / 1e6 AS lag_seconds
    FROM catalog_history
)"""

FEED_REVISIONS = f"""
    SELECT observed_date, platform_name, brand_name, count(*) FILTER (on_time) AS first_total,
        count(*) AS final_total, avg(if(stock_status, 0, 100)) FILTER (on_time) AS first_oos_rate,
        avg(if(stock_status, 0, 100)) AS final_oos_rate, final_oos_rate - first_oos_rate AS revision
    FROM {_HISTORY_WITH_LATENESS} WHERE brand_name IS NOT NULL
    GROUP BY observed_date, platform_name, brand_name HAVING NOT bool_and(on_time)
"""

DELIVERY_SLA_LATENESS = f"""
    SELECT observed_date, platform_name, count(*) AS record_count, count(*) FILTER (NOT on_time) AS late_count,
        100 * late_count / record_count AS late_pct, median(lag_seconds) AS median_lag_seconds,
        max(lag_seconds) AS max_lag_seconds, max(effective_at) AS complete_at
    FROM {_HISTORY_WITH_LATENESS} GROUP BY observed_date, platform_name
"""
