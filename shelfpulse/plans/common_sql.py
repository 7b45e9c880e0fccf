"""Shared SQL fragments for the DuckDB reference queries.

The queries favor readability over speed and share no logic or constants with the Spark code, so that
a bug in one does not carry over to the other. Every ``relation`` argument and every returned relation
is a table name or a parenthesized subquery.
"""

RECORD_KEY = "observed_at, platform_name, store_id, product_id"
PRICE_KEY = "ts, platform_name, store_id, product_id"
LISTING_KEY = "platform_name, store_id, product_id"
VALUE_COLUMNS = "product_name, category, brand_name, listed_price, discount_price, stock_status, parent_ticker"
RECORD_COLUMNS = f"observed_at, effective_at, {LISTING_KEY}, {VALUE_COLUMNS}"
PRICE_FIELDS = """store_id, parent_ticker, platform_name, product_id, product_name, listed_price, discount_price,
    category, brand_name, stock_status"""

HOT_CUTOFF = "TIMESTAMPTZ '2026-01-30 00:00:00+00'"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
NON_WORD_PATTERN = r"[^\pL\pN_]"


def utc_date(column: str = "observed_at") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def meets_deadline(day: str) -> str:
    """Return a SQL predicate for rows that took effect by 01:30 UTC on the date after ``day``."""
    return f"(make_timestamp(epoch_us(effective_at)) <= {day} + INTERVAL '1 day 90 minutes')"


def text_key(column: str) -> str:
    """Return SQL that lowercases a text column and normalizes its whitespace."""
    return (
        f"trim(regexp_replace(lower({column}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


def drift(value: str, window: str) -> str:
    """Return SQL for the relative change from the previous row in a window."""
    previous = f"lag({value}) OVER ({window})"
    return f"""CASE WHEN {previous} IS NULL OR ({previous} = 0 AND {value} = 0) THEN 0
        WHEN {previous} = 0 THEN sign({value}) * 'infinity'::DOUBLE ELSE {value} / {previous} - 1 END"""


DAY = utc_date()
WEEK = f"CAST(date_trunc('week', {DAY}) AS DATE)"

SECTOR = """CASE WHEN regexp_matches(lower(category), 'dairy|milk|bread|egg') THEN 'Dairy & Bread'
    WHEN regexp_matches(lower(category), 'fruit|veg') THEN 'Fruits & Vegetables'
    WHEN regexp_matches(lower(category), 'grocery|staple|oil|grain|rice') THEN 'Groceries'
    ELSE 'Other' END"""


def with_zone_and_city(relation: str) -> str:
    """Return SQL that adds the zone and city of each row's store."""
    return f"""(
        SELECT * FROM {relation} JOIN (
            SELECT store_id,
                coalesce(arg_min(area_name, rule_rank) FILTER (rule_kind = 'zone'), 'Other') AS zone,
                coalesce(arg_min(area_name, rule_rank) FILTER (rule_kind = 'city'), 'Other') AS city
            FROM (SELECT DISTINCT store_id FROM {relation}) LEFT JOIN area_rules ON contains(lower(store_id), needle)
            GROUP BY store_id
        ) USING (store_id)
    )"""


def rule_matches(relation: str) -> str:
    """Return SQL that joins each distinct combination of the four match columns to every matching ticker rule."""
    pattern = rf"replace(regexp_escape(lower(phrase)), '\ ', '{WHITESPACE_PATTERN}+')"
    matchers = {
        "brand": (
            "brand_name",
            f"regexp_full_match(lower(text), '{WHITESPACE_PATTERN}*' || {pattern} || '{WHITESPACE_PATTERN}*')",
        ),
        "name": (
            "product_name",
            f"regexp_matches(lower(text), '(^|{NON_WORD_PATTERN})' || {pattern} || '({NON_WORD_PATTERN}|$)')",
        ),
        "platform": ("platform_name", "contains(lower(text), lower(phrase))"),
        "store": ("store_id", "contains(lower(text), lower(phrase))"),
    }
    match_queries = [f"""SELECT texts.*, rule_rank, rule_kind, ticker FROM texts JOIN (
            SELECT * FROM (SELECT DISTINCT {column} AS text FROM texts) JOIN ticker_rules ON rule_kind = '{kind}'
                AND CASE WHEN contains(lower(text), split_part(lower(phrase), ' ', 1)) THEN {predicate} END
        ) ON text = {column}""" for kind, (column, predicate) in matchers.items()]
    return f"""(
        WITH texts AS MATERIALIZED (SELECT DISTINCT brand_name, product_name, platform_name, store_id FROM {relation})
        {" UNION ALL ".join(match_queries)}
    )"""


RULE_MATCH_JOIN_CONDITION = """r.brand_name IS NOT DISTINCT FROM m.brand_name AND r.product_name IS NOT DISTINCT FROM m.product_name
    AND r.platform_name = m.platform_name AND r.store_id = m.store_id"""


def with_resolved_ticker(relation: str) -> str:
    """Return SQL that adds ``ticker``, ``rule_rank`` and ``rule_kind`` from each row's top-ranked matching rule."""
    return f"""(
        SELECT r.*, coalesce(m.ticker, 'UNLISTED') AS ticker, m.rule_rank, m.rule_kind
        FROM {relation} AS r LEFT JOIN (
            SELECT * FROM {rule_matches(relation)}
            QUALIFY row_number() OVER (
                PARTITION BY brand_name, product_name, platform_name, store_id ORDER BY rule_rank
            ) = 1
        ) AS m ON {RULE_MATCH_JOIN_CONDITION}
    )"""


STORE_ID = "replace(lower(platform_name), ' ', '_') || '_' || zone_code"
DISTINCT_ITEMS = "(SELECT DISTINCT * FROM parsed_items)"
RESOLVED_ITEMS = with_resolved_ticker(
    f"(SELECT * REPLACE ({STORE_ID} AS store_id) FROM {DISTINCT_ITEMS})"
)

LATEST_UPDATES = f"""(
    SELECT * FROM catalog_updates QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY update_id DESC) = 1
)"""

FEDERATED = f"""(
    SELECT ts AS observed_at, {LISTING_KEY}, {VALUE_COLUMNS}, tier
    FROM (
        SELECT *, 'hot' AS tier FROM hot_prices WHERE ts >= {HOT_CUTOFF}
        UNION ALL SELECT *, 'cold' FROM cold_prices
    )
    QUALIFY row_number() OVER (PARTITION BY {PRICE_KEY} ORDER BY tier DESC) = 1
)"""

# Time series use the ``grp`` column as their grouping key.
FULL_HISTORY = f"(SELECT *, 0 AS grp FROM {with_zone_and_city('catalog_history')})"
RECORDS_BY_REGION = f"""(
    SELECT *, 'All Cities' AS grp FROM {with_zone_and_city(FEDERATED)}
    UNION ALL SELECT *, city FROM {with_zone_and_city(FEDERATED)} WHERE city <> 'Other'
)"""


def basket_index(relation: str, predicate: str = "true") -> str:
    """Return SQL for the basket index per ``grp``, using the basket rows that satisfy ``predicate``."""

    def fill_missing(column: str) -> str:
        return f"""coalesce(
            last_value({column} IGNORE NULLS) OVER (dates ROWS UNBOUNDED PRECEDING),
            first_value({column} IGNORE NULLS) OVER (dates ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0
        ) AS {column}_avg_price"""

    return f"""(
        WITH sectors AS (
            SELECT grp, {DAY} AS observed_date, discount_price,
                CASE WHEN {predicate} THEN nullif({SECTOR}, 'Other') END AS own_sector
            FROM {relation}
        ), counted AS (
            SELECT *, if(count(own_sector) OVER (PARTITION BY grp) = 0, 'Groceries', own_sector) AS sector
            FROM sectors
        ), means AS (
            SELECT grp, observed_date,
                avg(discount_price) FILTER (sector = 'Dairy & Bread') AS dairy,
                avg(discount_price) FILTER (sector = 'Fruits & Vegetables') AS produce,
                avg(discount_price) FILTER (sector = 'Groceries') AS staples
            FROM counted WHERE sector IS NOT NULL GROUP BY grp, observed_date
        ), filled AS (
            SELECT grp, observed_date, {fill_missing("dairy")}, {fill_missing("produce")}, {fill_missing("staples")}
            FROM means WINDOW dates AS (PARTITION BY grp ORDER BY observed_date)
        ), levels AS (
            SELECT *, 0.4 * dairy_avg_price + 0.3 * produce_avg_price + 0.3 * staples_avg_price AS index_value
            FROM filled
        ), drifts AS (
            SELECT *, {drift("index_value", "PARTITION BY grp ORDER BY observed_date")} AS drift_dod FROM levels
        )
        SELECT *, coalesce(stddev_samp(if(isfinite(drift_dod), drift_dod, NULL))
            OVER (PARTITION BY grp ORDER BY observed_date ROWS 6 PRECEDING), 0) AS volatility_7d
        FROM drifts
    )"""


def velocity(relation: str, group_keys: str) -> str:
    """Return SQL for the daily stockout rate, its velocity and the velocity's EMA, grouped by ``group_keys``."""
    return f"""(
        WITH rates AS (
            SELECT {group_keys}, {DAY} AS observed_date, count(*) AS total_products,
                count(*) FILTER (stock_status) AS in_stock_products,
                count(*) FILTER (NOT stock_status) AS oos_products,
                100 * oos_products / total_products AS sr
            FROM {relation} GROUP BY {group_keys}, observed_date
        ), changes AS (
            SELECT *, coalesce(sr - lag(sr) OVER (PARTITION BY {group_keys} ORDER BY observed_date), 0) AS svv FROM rates
        )
        SELECT *, list_reduce(
            list(svv) OVER (PARTITION BY {group_keys} ORDER BY observed_date), lambda ema, x: 0.5 * x + 0.5 * ema
        ) AS svv_ema
        FROM changes
    )"""


def spreads(relation: str, final_tiebreaker: str = "grp") -> str:
    """Return SQL for the cross-city price spreads per ``grp``. The input must have a ``city`` column."""
    return f"""(
        WITH latest AS (
            SELECT grp, product_name, brand_name, city, discount_price AS price,
                list_position(['Velmora', 'Oshkari', 'Druvane'], city) AS city_rank
            FROM {relation}
            WHERE brand_name IS NOT NULL AND discount_price IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY grp, product_name, brand_name, city
                ORDER BY observed_at DESC, store_id DESC, platform_name DESC, product_id DESC, {final_tiebreaker} DESC
            ) = 1
        )
        SELECT grp, product_name, brand_name,
            first(city ORDER BY price, city_rank) AS cheapest_city, min(price) AS cheapest_price,
            first(city ORDER BY price DESC, city_rank) AS dearest_city, max(price) AS dearest_price,
            CAST(max(price) - min(price) AS DECIMAL(10, 2)) AS spread,
            CAST(10000 * (max(price) - min(price)) AS BIGINT) / CAST(100 * min(price) AS BIGINT) AS spread_pct
        FROM latest WHERE price > 0 AND city_rank > 0
        GROUP BY grp, product_name, brand_name HAVING count(*) >= 2
    )"""


def brand_stockout_rates(relation: str) -> str:
    """Return SQL for the brand stockout feed: stockout rates per date, platform and brand."""
    return f"""(
        SELECT {DAY} AS observed_date, platform_name, brand_name, count(*) AS total_products,
            count(*) FILTER (NOT stock_status) AS oos_products, 100 * oos_products / total_products AS oos_rate
        FROM {relation} WHERE brand_name IS NOT NULL GROUP BY observed_date, platform_name, brand_name
    )"""
