"""Fault-tolerant reads of price tiers that skip missing or corrupt files and keep all readable ones."""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from shelfpulse.schemas import PRICES, create_empty_df
from shelfpulse.session import run_concurrently
from shelfpulse.sources.tables import is_stored_table, read_table

log = logging.getLogger(__name__)


class Tier(NamedTuple):
    """A tier's readable rows, its skipped files, and whether it is known to have no duplicates."""

    rows: DataFrame
    skipped: Sequence[str] = ()
    is_unique: bool = False


def _try_read[T](action: Callable[[], T]) -> T | None:
    """Return the result of ``action``, or None if files are missing or corrupt.

    Other errors, such as cluster failures, do not indicate a problem with the files and are re-raised.
    """
    try:
        return action()
    except (PySparkException, Py4JJavaError) as error:
        if not re.search("PATH_NOT_FOUND|FAILED_READ_FILE", str(error)):
            raise
        return None


def _scan(
    spark: SparkSession, files: Sequence[str], lenient: bool = False
) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in files]
    reader = spark.read.schema(PRICES).options(
        ignoreCorruptFiles=lenient, ignoreMissingFiles=lenient
    )
    return reader.parquet(*escaped_paths) if files else create_empty_df(spark, PRICES)


def _find_suspect_files(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Find, in one pass, files that decode to no rows or to fewer rows than their Parquet footers report."""
    if not files:
        return []
    grouped_by_file = _scan(spark, files, lenient=True).groupBy("_metadata.file_path")
    decoded_stats_df = grouped_by_file.agg(count("*"), F.max(xxhash64(*columns)))
    footer_counts, decoded_stats = run_concurrently(
        spark, lambda: dict(grouped_by_file.count().collect()), decoded_stats_df.collect
    )
    valid_paths = {
        urlsplit(uri).path
        for uri, row_count, _ in decoded_stats
        if row_count == footer_counts.get(uri)
    }
    return [uri for uri in files if urlsplit(uri).path not in valid_paths]


def _confirm_corrupt_files(
    spark: SparkSession, suspect_files: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the suspect files that also fail a strict read, ruling out empty files and transient storage errors."""
    if not suspect_files or _try_read(
        lambda: _scan(spark, suspect_files).agg(F.max(xxhash64(*columns))).collect()
    ):
        return []
    if len(suspect_files) == 1:
        return list(suspect_files)
    return _confirm_corrupt_files(
        spark, suspect_files[::2], columns
    ) + _confirm_corrupt_files(spark, suspect_files[1::2], columns)


def read_skipping_corrupt_files(
    spark: SparkSession,
    name: str,
    read_fn: Callable[[], DataFrame],
    columns: Sequence[str],
) -> Tier:
    """Read price rows from the files that ``read_fn`` scans, skipping files whose ``columns`` cannot be decoded."""
    df = _try_read(read_fn)
    if df is None:
        log.warning("Tier %s is missing and is treated as empty", name)
        return Tier(create_empty_df(spark, PRICES), [name])
    files = df.inputFiles()
    corrupt_files = sorted(
        _confirm_corrupt_files(
            spark, _find_suspect_files(spark, files, columns), columns
        )
    )
    if not corrupt_files:
        return Tier(df)
    log.warning("Tier %s is read without its unreadable files: %s", name, corrupt_files)
    return Tier(_scan(spark, sorted(set(files) - set(corrupt_files))), corrupt_files)


def read_tiers(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> list[Tier]:
    """Read the hot and cold tiers from ``data_dir``, skipping files whose ``columns`` cannot be decoded."""

    def read_tier(name: str) -> Tier:
        tier = read_skipping_corrupt_files(
            spark, name, lambda: read_table(spark, data_dir, name), columns
        )
        return tier._replace(is_unique=is_stored_table(spark, data_dir, name))

    return run_concurrently(
        spark, lambda: read_tier("hot_prices"), lambda: read_tier("cold_prices")
    )
