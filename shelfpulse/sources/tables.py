"""Readers for the input tables. All use explicit schemas to avoid opening files for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse import schemas
from shelfpulse.sources.files import HadoopFileSystem
from shelfpulse.sources.stored_table import StoredTable

# Tables in a data directory. Each is a Parquet file or folder named ``<name>.parquet``.
TABLE_SCHEMAS = {
    "catalog_history": schemas.HISTORY,
    "catalog_updates": schemas.UPDATES,
    "hot_prices": schemas.PRICES,
    "cold_prices": schemas.PRICES,
    "raw_payloads": schemas.PAYLOADS,
    "parsed_items": schemas.PARSED_ITEMS,
    "basket_weights": schemas.BASKET_WEIGHTS,
    "scan_candidates": schemas.SCAN_CANDIDATES,
    "ticker_rules": schemas.TICKER_RULES,
    "area_rules": schemas.AREA_RULES,
    "geo_clusters": schemas.GEO_CLUSTERS,
    "density_grid": schemas.DENSITY_GRID,
}

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` as Parquet, JSON Lines or any other format that Spark supports."""
    return spark.read.load(path, file_format, schema)


def _get_stored_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{data_dir}/{name}", TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its ``StoredTable`` if one exists and plain Parquet otherwise."""
    table = _get_stored_table(spark, data_dir, name)
    return (
        table.read()
        if table.exists()
        else read_files(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
    )


def is_stored_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` as a ``StoredTable``."""
    return _get_stored_table(spark, data_dir, name).exists()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def list_existing_tables(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return the ``names`` that exist in ``data_dir`` as either plain Parquet or a ``StoredTable``."""
    fs = HadoopFileSystem(spark)
    return [
        name
        for name in names
        if fs.exists(f"{data_dir}/{name}.parquet")
        or is_stored_table(spark, data_dir, name)
    ]


def repartition_payloads(payloads_df: DataFrame) -> DataFrame:
    """Repartition newly read payloads across all cores if their input splits would use at most half of them.

    Spark splits input by compressed size, which is a poor proxy for JSON parsing cost. Input larger
    than a few megabytes per core already has enough splits and is returned unchanged.
    """
    cores = payloads_df.sparkSession.sparkContext.defaultParallelism
    return (
        payloads_df.repartition(cores, "payload_id")
        if payloads_df.rdd.getNumPartitions() <= cores / 2
        else payloads_df
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payloads from ``data_dir``, partitioned for parallel parsing."""
    return repartition_payloads(read_table(spark, data_dir, "raw_payloads"))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a folder or glob pattern as a streaming file source."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.format(file_format).load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    # A plain path must be a folder, whereas a glob pattern can also match a single file.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", TABLE_SCHEMAS[name])
