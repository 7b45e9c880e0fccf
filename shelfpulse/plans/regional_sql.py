"""DuckDB queries for regional and cross-platform price comparisons."""

from shelfpulse.plans.common_sql import DAY, FULL_HISTORY, spreads, text_key

STORE_AREAS = f"""
    SELECT store_id, zone, city, count(*) AS record_count, count(DISTINCT product_id) AS product_count
    FROM {FULL_HISTORY} GROUP BY store_id, zone, city
"""

REGIONAL_PRICE_MATRIX = f"""
    SELECT product_name, brand_name,
        max(discount_price) FILTER (city = 'Velmora') AS velmora_price,
        max(discount_price) FILTER (city = 'Oshkari') AS oshkari_price,
        max(discount_price) FILTER (city = 'Druvane') AS druvane_price,
        max(discount_price) FILTER (city = 'Other') AS other_price
    FROM (
        SELECT * FROM {FULL_HISTORY} WHERE brand_name IS NOT NULL AND discount_price IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_name, brand_name, city
            ORDER BY observed_at DESC, store_id DESC, platform_name DESC, product_id DESC
        ) = 1
    )
    GROUP BY product_name, brand_name
"""

REGIONAL_SPREADS = f"SELECT * EXCLUDE (grp) FROM {spreads(FULL_HISTORY)}"

SPREAD_ALERTS = f"""
    WITH ratios AS (
        SELECT *, CAST(spread * 100 AS BIGINT) * 10000 AS top, CAST(cheapest_price * 100 AS BIGINT) AS bottom
        FROM ({REGIONAL_SPREADS}) WHERE spread * 100 > cheapest_price * 15
    ), rounded AS (
        SELECT *, top // bottom + CASE WHEN 2 * (top % bottom) > bottom THEN 1
            WHEN 2 * (top % bottom) = bottom THEN (top // bottom) % 2 ELSE 0 END AS hundredths
        FROM ratios
    )
    SELECT product_name, brand_name, spread_pct,
        cheapest_city || ' (₹' || cheapest_price || ')' AS cheapest_label,
        dearest_city || ' (₹' || dearest_price || ')' AS dearest_label,
        '₹' || spread AS spread_label,
        printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS pct_label
    FROM rounded
"""

TOP_SPREADS = f"""
    SELECT CAST(row_number() OVER (ORDER BY spread_pct DESC, product_name, brand_name) AS INTEGER) AS spread_rank,
        *, spread_pct > 15 AS is_alert
    FROM ({REGIONAL_SPREADS}) QUALIFY spread_rank <= 15
"""

_DATES = f"(SELECT DISTINCT {DAY} AS grp FROM catalog_history)"
_HISTORY_BY_DATE = f"(SELECT * FROM (SELECT * EXCLUDE (grp) FROM {FULL_HISTORY}) JOIN {_DATES} ON {DAY} <= grp)"

DAILY_SPREAD_HISTORY = f"""
    WITH screens AS MATERIALIZED {spreads(_HISTORY_BY_DATE)}, dates AS (
        SELECT grp, lag(grp) OVER (ORDER BY grp) AS previous_date FROM {_DATES}
    ), earlier AS (
        SELECT grp AS previous_date, product_name, brand_name, true AS alerted FROM screens WHERE spread_pct > 15
    )
    SELECT grp AS observed_date, count(spread_pct) AS products_compared,
        count(*) FILTER (spread_pct > 15) AS alert_count,
        count(*) FILTER (spread_pct > 15 AND alerted IS NULL) AS new_alerts,
        avg(spread_pct) AS avg_spread_pct, max(spread_pct) AS max_spread_pct
    FROM dates LEFT JOIN screens USING (grp) LEFT JOIN earlier USING (previous_date, product_name, brand_name)
    GROUP BY grp
"""

CROSS_PLATFORM_GAPS = f"""
    WITH offers AS (
        SELECT {DAY} AS observed_date, city, {text_key("product_name")} AS name_key, platform_name,
            min(discount_price) AS price
        FROM {FULL_HISTORY} WHERE stock_status AND discount_price > 0 AND city <> 'Other'
        GROUP BY observed_date, city, name_key, platform_name
    )
    SELECT observed_date, city, name_key, count(*) AS platform_count,
        first(platform_name ORDER BY price, platform_name) AS cheapest_platform, min(price) AS cheapest_price,
        first(platform_name ORDER BY price DESC, platform_name) AS dearest_platform, max(price) AS dearest_price,
        100 * CAST(max(price) - min(price) AS DOUBLE) / CAST(min(price) AS DOUBLE) AS gap_pct
    FROM offers WHERE name_key <> '' GROUP BY observed_date, city, name_key HAVING count(*) >= 2
"""
