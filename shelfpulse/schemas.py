"""Keys and schemas of the tables that the library reads and writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
PRICE = DecimalType(10, 2)

# A listing is one product in one store; a record is one observation of a listing.
LISTING_KEY = ["platform_name", "store_id", "product_id"]
RECORD_KEY = ["observed_at", *LISTING_KEY]
PRICE_KEY = ["ts", *LISTING_KEY]

# The listing key reordered for window functions. Spark sorts fastest with a high-cardinality column first.
LISTING_SORT_KEY = ["product_id", "store_id", "platform_name"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one nullable field per keyword argument."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(base_schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``base_schema``, in the order given."""
    return StructType([base_schema[name] for name in names])


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to match ``target_schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL"
        for name in target_schema.names
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        )
    )


def create_empty_df(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1), target_schema).filter(lit(False))


def fill_missing_ts(history_df: DataFrame) -> DataFrame:
    """Fill null ``ts`` values in legacy history rows from ``observed_at``."""
    return history_df.withColumn("ts", coalesce("ts", "observed_at"))


# observed_at is when the listing was observed; effective_at is when the record became known.
RECORD = schema(
    observed_at=TIMESTAMP,
    effective_at=TIMESTAMP,
    platform_name=STRING,
    store_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    brand_name=STRING,
    listed_price=PRICE,
    discount_price=PRICE,
    stock_status=BOOLEAN,
    parent_ticker=STRING,
)

# The last three columns were added later and are read as null from older files.
HISTORY = schema(
    RECORD,
    ts=TIMESTAMP,
    price_index_value=PRICE,
    daily_drift_velocity=DecimalType(10, 4),
)

UPDATES = schema(schema(update_id=LONG), RECORD)

PRICES = schema(
    ts=TIMESTAMP,
    store_id=STRING,
    parent_ticker=STRING,
    platform_name=STRING,
    product_id=STRING,
    product_name=STRING,
    listed_price=PRICE,
    discount_price=PRICE,
    category=STRING,
    brand_name=STRING,
    stock_status=BOOLEAN,
)

PAYLOADS = schema(
    payload_id=LONG,
    run_ts=TIMESTAMP,
    landed_at=TIMESTAMP,
    platform_name=STRING,
    zone_code=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
    http_status=IntegerType(),
    content_type=STRING,
    payload=STRING,
)

# A product from a single scan, before validation. Prices are still strings.
SCANNED_PRODUCTS = schema(
    run_ts=TIMESTAMP,
    platform_name=STRING,
    zone_code=STRING,
    store_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    brand_name=STRING,
    listed_price=STRING,
    discount_price=STRING,
    stock_status=BOOLEAN,
    parent_ticker=STRING,
)

PARSED_ITEMS = schema(schema(item_id=LONG), SCANNED_PRODUCTS)

BASKET_WEIGHTS = schema(product_id=STRING, basket_weight=DOUBLE)
SCAN_CANDIDATES = schema(
    point_id=LONG, latitude=DOUBLE, longitude=DOUBLE, lat=DOUBLE, lng=DOUBLE
)
TICKER_RULES = schema(rule_rank=LONG, rule_kind=STRING, phrase=STRING, ticker=STRING)
AREA_RULES = schema(rule_rank=LONG, rule_kind=STRING, needle=STRING, area_name=STRING)
DENSITY_GRID = schema(cell_row=LONG, cell_col=LONG, people_per_km2=DOUBLE)
GEO_CLUSTERS = schema(
    cluster_id=LONG,
    cluster_kind=STRING,
    cluster_name=STRING,
    city=STRING,
    zone_code=STRING,
    lat=DOUBLE,
    lng=DOUBLE,
)

# The two customer feeds. In both, observed_date is a YYYY-MM-DD string.
BRAND_STOCKOUT_FEED = schema(
    observed_date=STRING,
    platform_name=STRING,
    brand_name=STRING,
    total_products=LONG,
    oos_products=LONG,
    oos_rate=DOUBLE,
)
INFLATION_FEED = schema(
    observed_date=STRING,
    dairy_avg_price=DOUBLE,
    produce_avg_price=DOUBLE,
    staples_avg_price=DOUBLE,
    index_value=DOUBLE,
    inflation_dod=DOUBLE,
)
