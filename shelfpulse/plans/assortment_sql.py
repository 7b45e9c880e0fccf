"""DuckDB reference queries for the listing and product histories."""

from shelfpulse.plans.common_sql import LISTING_KEY, WEEK, text_key


def _value_runs_sql(column: str) -> str:
    """Build a gaps-and-islands query over non-null values. The row number difference is constant within a run."""
    return f"""(
        SELECT *, lead(first_at) OVER in_order AS next_at, lag({column}) OVER in_order AS previous
        FROM (
            SELECT {LISTING_KEY}, {column}, min(observed_at) AS first_at, max(observed_at) AS last_at,
                count(*) AS observations
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {LISTING_KEY} ORDER BY observed_at)
                    - row_number() OVER (PARTITION BY {LISTING_KEY}, {column} ORDER BY observed_at) AS island
                FROM catalog_history WHERE {column} IS NOT NULL
            )
            GROUP BY {LISTING_KEY}, {column}, island
        )
        WINDOW in_order AS (PARTITION BY {LISTING_KEY} ORDER BY first_at)
    )"""


STOCKOUT_SPELLS = f"""
    SELECT {LISTING_KEY}, first_at AS started_at, last_at AS last_out_at, observations, next_at AS restocked_at,
        (epoch_us(next_at) - epoch_us(first_at)) / 3.6e9 AS hours_to_restock
    FROM {_value_runs_sql("stock_status")} WHERE NOT stock_status
"""

LISTING_PRICE_VERSIONS = f"""
    SELECT {LISTING_KEY}, first_at AS valid_from, next_at AS valid_to, discount_price, observations,
        100 * (discount_price - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS change_pct
    FROM {_value_runs_sql("discount_price")}
"""

ASSORTMENT_CHURN = f"""
    WITH weeks AS (
        SELECT platform_name, store_id, {WEEK} AS week_start, list(DISTINCT product_id) AS active
        FROM catalog_history GROUP BY platform_name, store_id, week_start
    ), compared AS (
        SELECT *, coalesce(lag(active) OVER in_order, []) AS previous,
            coalesce(flatten(list(active) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
                AS seen
        FROM weeks WINDOW in_order AS (PARTITION BY platform_name, store_id ORDER BY week_start)
    )
    SELECT platform_name, store_id, week_start, len(active) AS active_products,
        len([p FOR p IN active IF NOT list_contains(seen, p)]) AS new_products,
        len([p FOR p IN active IF list_contains(seen, p) AND NOT list_contains(previous, p)]) AS returned_products,
        len([p FOR p IN previous IF NOT list_contains(active, p)]) AS dropped_products
    FROM compared
"""

PRODUCT_IDENTITY_GROUPS = f"""
    WITH RECURSIVE names AS (
        SELECT DISTINCT product_id, nullif({text_key("product_name")}, '') AS name_key FROM catalog_history
    ), links AS (
        SELECT DISTINCT a.product_id AS reached, b.product_id AS neighbour FROM names a JOIN names b USING (name_key)
    ), reach AS (
        SELECT product_id, product_id AS reached FROM names
        UNION SELECT product_id, neighbour FROM reach JOIN links USING (reached)
    ), members AS (
        SELECT product_id, min(reached) AS group_id FROM reach GROUP BY product_id
    ), sizes AS (
        SELECT group_id, count(DISTINCT product_id) AS group_size, count(DISTINCT name_key) AS name_count
        FROM members JOIN names USING (product_id) GROUP BY group_id
    )
    SELECT * FROM members JOIN sizes USING (group_id)
"""
