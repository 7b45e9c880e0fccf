"""DuckDB queries for daily market signals."""

from shelfpulse.plans.common_sql import (
    DAY,
    LISTING_KEY,
    RECORDS_BY_REGION,
    SECTOR,
    FULL_HISTORY,
    basket_index,
    brand_stockout_rates,
    drift,
    velocity,
)

BRAND_STOCKOUTS = f"SELECT * FROM {brand_stockout_rates('catalog_history')}"

BRAND_STOCKOUTS_DISTINCT = f"""
    SELECT {DAY} AS observed_date, platform_name, brand_name,
        count(DISTINCT product_id) AS total_products,
        count(DISTINCT product_id) FILTER (NOT stock_status) AS oos_products,
        total_products - count(DISTINCT product_id) FILTER (stock_status) AS sold_out_products,
        100 * oos_products / total_products AS oos_rate
    FROM catalog_history WHERE brand_name IS NOT NULL GROUP BY observed_date, platform_name, brand_name
"""

STOCKOUT_VELOCITY = f"""
    SELECT observed_date, zone, total_products, in_stock_products, oos_products, sr, svv, svv_ema
    FROM {velocity(FULL_HISTORY, "zone")}
"""

CALENDAR_FILLED_VELOCITY = f"""
    WITH scanned AS ({STOCKOUT_VELOCITY}), calendar AS (
        SELECT zone, unnest(generate_series(min(observed_date), max(observed_date), INTERVAL 1 DAY))::DATE AS day
        FROM scanned GROUP BY zone
    ), days AS (
        SELECT day, scanned.*, day > observed_date AS filled, if(filled, 0, svv) AS change
        FROM calendar ASOF JOIN scanned ON calendar.zone = scanned.zone AND day >= observed_date
    )
    SELECT day AS observed_date, zone, if(filled, 0, total_products) AS total_products,
        if(filled, 0, in_stock_products) AS in_stock_products, if(filled, 0, oos_products) AS oos_products,
        sr, change AS svv,
        list_reduce(list(change) OVER (PARTITION BY zone ORDER BY day), lambda ema, x: 0.5 * x + 0.5 * ema) AS svv_ema,
        filled
    FROM days
"""

STORE_BRAND_VELOCITY = f"""
    SELECT * EXCLUDE (in_stock_products) FROM {velocity("catalog_history", "store_id, brand_name")}
    WHERE brand_name IS NOT NULL
"""

TARGET_ZONE_VELOCITY = f"""
    WITH zones AS (
        SELECT *, zone IN ('Ketmoor Park', 'Jubrin Cross', 'Fazgate Docks') AS watched
        FROM {velocity(RECORDS_BY_REGION, "grp, zone")}
    )
    SELECT grp AS region, zone, observed_date, sr, svv, svv_ema
    FROM zones WHERE watched OR grp NOT IN (SELECT grp FROM zones WHERE watched)
"""

SECTOR_DAILY_PRICES = f"""
    SELECT {DAY} AS observed_date, {SECTOR} AS sector, count(*) AS record_count,
        count(discount_price) AS priced_count, avg(discount_price) AS avg_price,
        avg(discount_price) FILTER (stock_status) AS in_stock_avg_price
    FROM catalog_history GROUP BY observed_date, sector
"""

FOOD_INFLATION_INDEX = f"""
    SELECT * EXCLUDE (grp, drift_dod, volatility_7d), drift_dod AS inflation_dod FROM {basket_index(FULL_HISTORY)}
"""

STAPLES_INDEX = (
    f"SELECT * EXCLUDE (grp) FROM {basket_index(FULL_HISTORY, 'stock_status')}"
)

LATEST_SIGNAL = f"{STAPLES_INDEX} ORDER BY observed_date DESC LIMIT 1"

CITY_STAPLES_INDEX = f"""
    SELECT grp AS city, * EXCLUDE (grp) FROM {basket_index(RECORDS_BY_REGION, "stock_status")} WHERE grp <> 'All Cities'
"""

BASKET_VWAP = f"""
    WITH products AS (
        SELECT {DAY} AS observed_date, product_id, basket_weight, avg(discount_price) AS price
        FROM catalog_history JOIN basket_weights USING (product_id)
        WHERE discount_price IS NOT NULL AND {SECTOR} <> 'Other' AND basket_weight > 0 AND isfinite(basket_weight)
        GROUP BY observed_date, product_id, basket_weight
    ), days AS (
        SELECT observed_date, count(*) AS product_count, sum(basket_weight) AS weight_sum,
            sum(price * basket_weight) / weight_sum AS vwap
        FROM products GROUP BY observed_date
    )
    SELECT *, {drift("vwap", "ORDER BY observed_date")} AS drift_dod FROM days
"""

_DAILY_LISTING_PRICES = f"""
    SELECT {SECTOR} AS sector, {LISTING_KEY}, zone, {DAY} AS observed_date, avg(discount_price) AS price
    FROM {FULL_HISTORY} WHERE stock_status AND discount_price > 0
    GROUP BY sector, {LISTING_KEY}, zone, observed_date
"""

MATCHED_PRICE_INDEX = f"""
    WITH prices AS ({_DAILY_LISTING_PRICES}), dates AS (
        SELECT *, lag(observed_date) OVER (PARTITION BY sector ORDER BY observed_date) AS previous_date
        FROM (SELECT DISTINCT sector, observed_date FROM prices)
    ), earlier AS (
        SELECT sector, {LISTING_KEY}, observed_date AS previous_date, price AS old_price FROM prices
    ), links AS (
        SELECT sector, observed_date, count(old_price) AS matched_listings,
            coalesce(geomean(price / old_price), 1) AS daily_link
        FROM dates JOIN prices USING (sector, observed_date)
        LEFT JOIN earlier USING (sector, {LISTING_KEY}, previous_date)
        GROUP BY sector, observed_date
    )
    SELECT *, 100 * product(daily_link) OVER (PARTITION BY sector ORDER BY observed_date) AS index_value FROM links
"""

DRIFT_SPIKES = f"""
    SELECT *, CASE WHEN drift_dod > band + 1e-12 THEN 'up' WHEN drift_dod < -band - 1e-12 THEN 'down'
        ELSE 'none' END AS spike
    FROM (
        SELECT observed_date, drift_dod, 2 * lag(volatility_7d) OVER (ORDER BY observed_date) AS band
        FROM ({STAPLES_INDEX})
    )
"""

MACRO_BREAKOUT = f"""
    SELECT observed_date, zone, index_value, drift_dod, sr, svv, svv_ema
    FROM ({STOCKOUT_VELOCITY}) JOIN ({STAPLES_INDEX}) USING (observed_date)
    WHERE drift_dod > 1e-12 AND svv > 1e-12
"""

DRIFT_VELOCITY_LEAD_LAG = f"""
    WITH lagged AS (
        SELECT *, CAST(unnest(range(8)) AS INTEGER) AS lag_days FROM ({STOCKOUT_VELOCITY})
    ), pairs AS (
        SELECT zone, lag_days, if(drift_dod IS NULL, NULL, svv) AS x, drift_dod AS y
        FROM lagged LEFT JOIN (SELECT * FROM ({STAPLES_INDEX}) WHERE isfinite(drift_dod)) AS later
            ON later.observed_date = lagged.observed_date + lag_days
    )
    SELECT zone, lag_days, count(y) AS pair_count,
        CASE WHEN count(y) >= 3 AND max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12 THEN corr(x, y) END
            AS correlation
    FROM pairs GROUP BY zone, lag_days
"""

PRICE_RESPONSE_REGRESSION = f"""
    WITH prices AS ({_DAILY_LISTING_PRICES}), later AS (
        SELECT sector, {LISTING_KEY}, observed_date - 1 AS observed_date, price AS next_price FROM prices
    ), pairs AS (
        SELECT sector, svv AS x, 100 * ln(next_price / price) AS y
        FROM prices JOIN later USING (sector, {LISTING_KEY}, observed_date)
        JOIN ({STOCKOUT_VELOCITY}) USING (zone, observed_date)
    )
    SELECT sector, count(*) AS pair_count,
        CASE WHEN max(x) - min(x) > 1e-12 THEN regr_slope(y, x) END AS slope,
        CASE WHEN max(x) - min(x) > 1e-12 THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN max(x) - min(x) > 1e-12 AND max(y) - min(y) > 1e-12 THEN regr_r2(y, x) END AS r_squared
    FROM pairs GROUP BY sector
"""
