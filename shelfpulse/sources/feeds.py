"""Customer feeds: plain Parquet partitioned as ``year=YYYY/month=MM/day=DD``."""

import logging
from collections.abc import Collection

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, format_string, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.functions.literals import is_in_strings
from shelfpulse.schemas import (
    BRAND_STOCKOUT_FEED,
    INFLATION_FEED,
    STRING,
    conform_to_schema,
    create_empty_df,
    schema,
)
from shelfpulse.sources.files import HadoopFileSystem
from shelfpulse.sources.scratch import materialize

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("year", "month", "day")
_PARTITION_PATH_TEMPLATE = "/".join(f"{column}=%s" for column in _PARTITION_COLUMNS)


def _collect_observed_dates(df: DataFrame) -> set[str]:
    return {day for (day,) in df.select("observed_date").distinct().collect()}


class Feed:
    """A customer feed written to ``<root>/<name>``. A ``daily`` feed has one row per date.

    Date partitions are overwritten, never dropped. In the rare case that corrections remove all rows for a
    delivered date, its files are overwritten with empty Parquet files, so any Parquet reader sees no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        feed_schema: StructType,
        daily: bool = False,
    ) -> None:
        self.name = name
        self.path = f"{root}/{name}"
        self._spark = spark
        self._columns = feed_schema
        self._daily = daily
        self._files = HadoopFileSystem(spark)

    def dates(self) -> list[str]:
        """Return the sorted dates that have rows, as YYYY-MM-DD strings."""
        return sorted(_collect_observed_dates(self.read()))

    def deliver_changes(self, df: DataFrame, dates: Collection[str]) -> None:
        """Given the full feed ``df``, write ``dates`` and any other dates that differ from the delivered data."""
        if not (partition_dirs := self._folders()):
            self.deliver(df)
            return
        df = materialize(conform_to_schema(df, self._columns), self.name)
        delivered_df = self._scan(ignoreCorruptFiles=True).select(*df.columns)
        unchanged_dates = (
            _collect_observed_dates(df)
            - _collect_observed_dates(
                df.exceptAll(delivered_df).union(delivered_df.exceptAll(df))
            )
            - set(dates)
        )
        self.deliver(
            df.where(~is_in_strings("observed_date", unchanged_dates)),
            partition_dirs.keys() - unchanged_dates,
        )

    def deliver(self, df: DataFrame, dates: Collection[str] | None = None) -> None:
        """Write ``df`` to the feed, overwriting the matching date partitions.

        ``df`` must contain the full feed, or all rows for the given ``dates``; other dates are left unchanged.
        """
        df = conform_to_schema(df, self._columns)
        partition_dirs = self._folders()
        dates_to_clear = {
            day for day in partition_dirs if dates is None or day in dates
        }
        if dates_to_clear:
            df = materialize(df, self.name)
            dates_to_clear -= _collect_observed_dates(df)

        partition_exprs = {
            column: split("observed_date", "-")[i]
            for i, column in enumerate(_PARTITION_COLUMNS)
        }
        output_df = df.withColumns(partition_exprs)
        num_cores = self._spark.sparkContext.defaultParallelism
        # Spark sizes tasks by bytes, so a single task would otherwise write all of a daily feed's small files.
        repartitioned_df = (
            output_df.repartition(num_cores, *_PARTITION_COLUMNS)
            if self._daily
            else output_df.hint("rebalance", *_PARTITION_COLUMNS)
        )
        writer = repartitioned_df.write.partitionBy(*_PARTITION_COLUMNS)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        for day in sorted(dates_to_clear):
            self._write_without_rows(partition_dirs[day])

    def read(self) -> DataFrame:
        """Read the delivered rows."""
        return self._scan().select(*self._columns.names)

    def files(
        self, *agg_exprs: Column, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Return the date, partition path, size, row count and any ``agg_exprs`` for each non-empty file.

        If ``dates`` is given, only those partitions are included.
        """
        df = (
            self._scan()
            if dates is None
            else self._scan().where(
                is_in_strings(concat_ws("-", *_PARTITION_COLUMNS), dates)
            )
        )
        grouped_by_file = df.groupBy(
            lit(self.name).alias("feed"),
            "observed_date",
            format_string(_PARTITION_PATH_TEMPLATE, *_PARTITION_COLUMNS).alias(
                "partition_path"
            ),
            col("_metadata.file_name").alias("file_name"),
            (col("_metadata.file_size") / 1024).alias("size_kb"),
        )
        return grouped_by_file.agg(count("*").alias("row_count"), *agg_exprs)

    def _folders(self) -> dict[str, str]:
        """Map every previously delivered date to its partition directory."""
        partitions = [()]
        for column in _PARTITION_COLUMNS:
            partitions = [
                (*parts, name)
                for parts in partitions
                for name in self._files.names("/".join((self.path, *parts)), column)
            ]
        return {
            "-".join(name.partition("=")[2] for name in parts): "/".join(
                (self.path, *parts)
            )
            for parts in partitions
        }

    def _write_without_rows(self, partition_dir: str) -> None:
        sink = pa.BufferOutputStream()
        pq.ParquetWriter(
            sink, to_arrow_schema(self._columns), store_schema=False
        ).close()
        empty_parquet = sink.getvalue().to_pybytes()
        for name in self._files.names(partition_dir, "part-"):
            if self._files.size(f"{partition_dir}/{name}")[1] != len(empty_parquet):
                log.warning(
                    "Feed %s has no rows any more in %s", self.name, partition_dir
                )
                self._files.write_bytes(f"{partition_dir}/{name}", empty_parquet)

    def _scan(self, **options: bool) -> DataFrame:
        read_schema = schema(self._columns, **dict.fromkeys(_PARTITION_COLUMNS, STRING))
        if not self._files.exists(self.path):
            return create_empty_df(self._spark, read_schema)
        return (
            self._spark.read.schema(read_schema).options(**options).parquet(self.path)
        )


class FeedDelivery:
    """The stockout and inflation customer feeds under a shared delivery directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.stockouts = Feed(spark, root, "brand_stockouts", BRAND_STOCKOUT_FEED)
        self.inflation = Feed(
            spark, root, "food_inflation_index", INFLATION_FEED, daily=True
        )
