"""DuckDB reference queries for ticker resolution."""

from shelfpulse.plans.common_sql import (
    DAY,
    LISTING_KEY,
    RECORD_KEY,
    RESOLVED_ITEMS,
    RULE_MATCH_JOIN_CONDITION,
    with_resolved_ticker,
    rule_matches,
    text_key,
)

_RESOLVED_HISTORY = with_resolved_ticker("catalog_history")

ENTITY_RESOLVE = f"SELECT item_id, store_id, ticker AS parent_ticker, rule_rank, rule_kind FROM {RESOLVED_ITEMS}"

TICKER_RESTATEMENT = f"""
    SELECT {RECORD_KEY}, parent_ticker AS old_ticker, ticker AS new_ticker, rule_rank
    FROM {_RESOLVED_HISTORY} WHERE parent_ticker IS DISTINCT FROM ticker
"""

TICKER_RULE_AUDIT = f"""
    WITH matches AS (
        SELECT m.rule_rank, product_id, r.rule_rank = m.rule_rank AS won, r.ticker <> m.ticker AS overruled
        FROM {_RESOLVED_HISTORY} AS r JOIN {rule_matches("catalog_history")} AS m ON {RULE_MATCH_JOIN_CONDITION}
    )
    SELECT rule_rank, rule_kind, ticker, count(product_id) AS matched_rows, count(*) FILTER (won) AS won_rows,
        count(DISTINCT product_id) FILTER (won) AS won_products, count(*) FILTER (overruled) AS overruled_rows
    FROM ticker_rules LEFT JOIN matches USING (rule_rank) GROUP BY rule_rank, rule_kind, ticker
"""

UNRESOLVED_BRANDS = f"""
    SELECT coalesce({text_key("r.brand_name")}, '') AS brand_key, count(*) AS record_count,
        count(DISTINCT product_id) AS product_count, count(DISTINCT r.store_id) AS store_count,
        min(observed_at) AS first_seen, max(observed_at) AS last_seen,
        100 * count(*) / (SELECT count(*) FROM catalog_history) AS share_pct
    FROM catalog_history AS r
    ANTI JOIN (SELECT * FROM {rule_matches("catalog_history")} WHERE rule_kind IN ('brand', 'name')) AS m
        ON {RULE_MATCH_JOIN_CONDITION}
    GROUP BY brand_key
"""

TICKER_DAILY_SIGNALS = f"""
    WITH days AS (
        SELECT ticker, {DAY} AS observed_date, count(*) AS record_count, count(DISTINCT product_id) AS product_count,
            100 * count(*) FILTER (NOT stock_status) / count(*) AS oos_rate, avg(discount_price) AS avg_price,
            avg(CASE WHEN discount_price > 0 AND listed_price > 0
                THEN 100 * (1 - discount_price::DOUBLE / listed_price::DOUBLE) END) AS avg_discount_pct
        FROM {_RESOLVED_HISTORY} WHERE ticker <> 'UNLISTED' GROUP BY ticker, observed_date
    )
    SELECT ticker, observed_date, record_count, product_count, oos_rate,
        coalesce(oos_rate - lag(oos_rate) OVER (PARTITION BY ticker ORDER BY observed_date), 0) AS oos_change,
        avg_price, avg_discount_pct
    FROM days
"""

RECENT_TICKERS = f"""
    SELECT {RECORD_KEY}, product_name, brand_name, parent_ticker
    FROM catalog_history ORDER BY observed_at DESC, {LISTING_KEY} LIMIT 20
"""
