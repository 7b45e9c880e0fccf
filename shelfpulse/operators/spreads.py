"""Price spreads between cities and between platforms.

Products are matched across cities on exact name and brand, because platforms do not share product ids.
"""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfpulse.functions.dates import observed_date, with_observed_at
from shelfpulse.functions.numbers import cents, percent
from shelfpulse.functions.text import is_blank, normalize_text_key
from shelfpulse.operators.areas import OTHER_AREA
from shelfpulse.operators.keyed import last_per_key
from shelfpulse.operators.price_index import filter_purchasable
from shelfpulse.operators.series import (
    date_ordered_window,
    cumulative_window,
    full_series_window,
)
from shelfpulse.schemas import LISTING_KEY, PRICE
from shelfpulse.sizing import fits_one_task, get_task_count

# Cities to compare. Ties go to the one listed first.
CITIES = ("Velmora", "Oshkari", "Druvane")
ALERT_THRESHOLD_PCT = 15
TOP_COUNT = 15
CURRENCY_SIGN = "₹"

PRODUCT_KEY = ["product_name", "brand_name"]
# All rows in a run share a timestamp, so the remaining record key columns act as tie-breakers.
RECENCY_ORDER = ["observed_at", "store_id", "platform_name", "product_id"]
SPREAD_COLUMNS = [
    "cheapest_city",
    "cheapest_price",
    "dearest_city",
    "dearest_price",
    "spread",
    "spread_pct",
]

# Salt buckets per product, date and city, used to deduplicate when a product is too large for one task.
_SALT_BUCKETS = 32


def _price_column_name(city: str) -> str:
    return re.sub(r"\W+", "_", city.lower()) + "_price"


def filter_comparable(records: DataFrame) -> DataFrame:
    """Keep records with a non-null brand and price."""
    return with_observed_at(records).filter(
        isnotnull("brand_name") & isnotnull("discount_price")
    )


def _latest_price_aggregates(cities: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the latest price in each city."""
    recency = struct(*RECENCY_ORDER)
    return [
        max_by("discount_price", when(col("city") == city, recency)).alias(
            _price_column_name(city)
        )
        for city in cities
    ]


def get_latest_listing_prices(records: DataFrame, *by: str) -> DataFrame:
    """Return the latest comparable price per listing, product name, brand and ``by`` columns.

    Within a listing the timestamp alone identifies the latest record, so Spark can aggregate without
    sorting. Only the resulting rows need the city lookup and the tie-break on string columns.
    """
    listings = filter_comparable(records).groupBy(*PRODUCT_KEY, *LISTING_KEY, *by)
    return listings.agg(
        F.max("observed_at").alias("observed_at"),
        max_by("discount_price", "observed_at").alias("discount_price"),
    )


def build_price_matrix(
    records: DataFrame, cities: Sequence[str] = (*CITIES, OTHER_AREA)
) -> DataFrame:
    """Pivot each product's latest price by city, from records or ``get_latest_listing_prices`` rows with a ``city``."""
    return (
        filter_comparable(records)
        .groupBy(*PRODUCT_KEY)
        .agg(*_latest_price_aggregates(cities))
    )


def _with_spread(price_matrix: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Add the spread columns. The spread is null unless at least two cities have a positive price."""
    prices = [
        when(col(name) > 0, col(name)) for name in map(_price_column_name, cities)
    ]

    def find_first_city_with_price(column: str) -> Column:
        return coalesce(
            *(when(price == col(column), city) for city, price in zip(cities, prices))
        )

    priced_city_count = sum(price.isNotNull().cast("int") for price in prices)
    spread = when(
        priced_city_count >= 2, col("dearest_price") - col("cheapest_price")
    ).cast(PRICE)
    return (
        price_matrix.withColumns(
            {"cheapest_price": least(*prices), "dearest_price": greatest(*prices)}
        )
        .withColumn("cheapest_city", find_first_city_with_price("cheapest_price"))
        .withColumn("dearest_city", find_first_city_with_price("dearest_price"))
        .withColumn("spread", spread)
        .withColumn("spread_pct", percent(cents("spread"), cents("cheapest_price")))
    )


def compute_city_spreads(
    records: DataFrame, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Find each product's cheapest and most expensive city by latest price. Requires a ``city`` column.

    Cities whose latest price is not positive are excluded, as are products with fewer than two remaining cities.
    """
    spreads = _with_spread(build_price_matrix(records, cities), cities)
    return spreads.filter(isnotnull("spread")).select(*PRODUCT_KEY, *SPREAD_COLUMNS)


def is_alert(alert_pct: float = ALERT_THRESHOLD_PCT) -> Column:
    """Return whether the spread exceeds ``alert_pct`` percent. Uses decimals so an exact tie never alerts."""
    return col("spread") * 100 > col("cheapest_price") * Decimal(str(alert_pct))


def _exact_spread_pct() -> Column:
    """Return the spread percentage to 23 decimal places, enough to distinguish any two different price ratios."""
    return (col("spread") * 100).cast("decimal(22,12)") / col("cheapest_price")


def build_spread_alerts(
    spreads: DataFrame, alert_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return spreads above the threshold, with labels such as 'Velmora (₹45.00)' and '16.67%'."""
    label_format = f"%s ({CURRENCY_SIGN}%s)"
    return spreads.filter(is_alert(alert_pct)).select(
        *PRODUCT_KEY,
        "spread_pct",
        format_string(label_format, "cheapest_city", "cheapest_price").alias(
            "cheapest_label"
        ),
        format_string(label_format, "dearest_city", "dearest_price").alias(
            "dearest_label"
        ),
        format_string(f"{CURRENCY_SIGN}%s", "spread").alias("spread_label"),
        format_string("%s%%", bround(_exact_spread_pct(), 2)).alias("pct_label"),
    )


def get_top_spreads(
    spreads: DataFrame, count: int = TOP_COUNT, alert_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return the top ``count`` products by spread percentage, ranked from 1."""
    sort_order = [_exact_spread_pct().desc(), *PRODUCT_KEY]
    return (
        spreads.orderBy(*sort_order)
        .limit(count)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("spread_rank"),
            "*",
            is_alert(alert_pct).alias("is_alert"),
        )
    )


def _partition_by_product(records: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Repartition the comparable records in ``cities`` by product, keeping partition sizes bounded.

    If any product is too large for one task, reduce the skew first by keeping only the latest record
    per product, date, city and salt bucket.
    """
    offers = filter_comparable(records).filter(col("city").isin(*cities))
    offers = offers.select(*PRODUCT_KEY, *RECENCY_ORDER, "city", "discount_price")
    total_rows, max_product_rows = (
        offers.groupBy(*PRODUCT_KEY).count().agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = get_task_count(records.sparkSession, total_rows or 0)
    if not fits_one_task(max_product_rows or 0):
        salted_key = [*PRODUCT_KEY, "observed_date", "city", "lane"]
        salted = offers.select(
            "*",
            observed_date(),
            pmod(xxhash64(*RECENCY_ORDER), lit(_SALT_BUCKETS)).alias("lane"),
        )
        offers = last_per_key(
            salted.repartition(num_partitions, *salted_key), salted_key, *RECENCY_ORDER
        ).select(*offers.columns)
    return offers.repartition(num_partitions, *PRODUCT_KEY)


def compute_spread_history(
    records: DataFrame,
    cities: Sequence[str] = CITIES,
    alert_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute spread and alert summary metrics as of each observed date. Requires a ``city`` column.

    A product's spread is computed only on dates it was observed, then forward-filled until its next observation.
    The filled rows are generated and partially aggregated in the same task, so they are never shuffled.
    Only the calendar, which has one row per date, is broadcast.
    """
    calendar = records.select(observed_date()).distinct()
    calendar = calendar.withColumns(
        {
            "day": row_number().over(date_ordered_window()),
            "days": F.count("*").over(full_series_window()),
        }
    )
    filled_prices = {
        name: last(name, ignorenulls=True).over(cumulative_window(PRODUCT_KEY))
        for name in map(_price_column_name, cities)
    }
    daily_prices = (
        _partition_by_product(records, cities)
        .groupBy(*PRODUCT_KEY, observed_date())
        .agg(*_latest_price_aggregates(cities))
    )
    daily_spreads = _with_spread(
        daily_prices.join(broadcast(calendar), "observed_date").withColumns(
            filled_prices
        ),
        cities,
    )
    intervals = daily_spreads.withColumn(
        "alert", coalesce(is_alert(alert_pct), lit(False))
    ).select(
        col("day").alias("since"),
        coalesce(lead("day").over(date_ordered_window(PRODUCT_KEY)) - 1, "days").alias(
            "until"
        ),
        "spread_pct",
        "alert",
        (
            col("alert")
            & ~lag("alert", 1, False).over(date_ordered_window(PRODUCT_KEY))
        ).alias("raised"),
    )
    daily_metrics = (
        intervals.filter(isnotnull("spread_pct"))
        .withColumn("day", explode(sequence("since", "until")))
        .groupBy("day")
        .agg(
            F.count("*").alias("products_compared"),
            count_if("alert").alias("alert_count"),
            count_if(col("raised") & (col("day") == col("since"))).alias("new_alerts"),
            avg("spread_pct").alias("avg_spread_pct"),
            F.max("spread_pct").alias("max_spread_pct"),
        )
    )
    count_columns = ["products_compared", "alert_count", "new_alerts"]
    return (
        calendar.join(daily_metrics, "day", "left")
        .fillna(0, count_columns)
        .drop("day", "days")
    )


def compute_platform_gaps(records: DataFrame) -> DataFrame:
    """Find the cheapest and most expensive platform per date, city and product name, where at least two sell it."""
    valid_records = filter_purchasable(records).filter(
        (col("city") != OTHER_AREA) & ~is_blank("product_name")
    )
    platform_prices = valid_records.groupBy(
        observed_date(),
        "city",
        normalize_text_key("product_name").alias("name_key"),
        "platform_name",
    ).agg(F.min("discount_price").alias("price"))
    return (
        platform_prices.groupBy("observed_date", "city", "name_key")
        .agg(
            F.count("*").alias("platform_count"),
            min_by("platform_name", struct("price", "platform_name")).alias(
                "cheapest_platform"
            ),
            F.min("price").alias("cheapest_price"),
            min_by("platform_name", struct(-col("price"), "platform_name")).alias(
                "dearest_platform"
            ),
            F.max("price").alias("dearest_price"),
        )
        .filter(col("platform_count") >= 2)
        .withColumn(
            "gap_pct",
            percent(
                cents("dearest_price") - cents("cheapest_price"),
                cents("cheapest_price"),
            ),
        )
    )
