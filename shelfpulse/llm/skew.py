"""Salting, tiling and sampling helpers that keep a skewed key from overloading a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_set,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

NUM_SALTS = 1024


def _salt() -> Column:
    return pmod(F.hash("id"), lit(NUM_SALTS))


def collapse_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` with its minimum ``id`` (``node``), row count (``copies``) and distinct ``salts``.

    Other columns are passed through and must be constant within each key. Rows with a null id are dropped.
    """
    passthrough = [
        first(name).alias(name) for name in df.columns if name not in ("id", key)
    ]
    aggregates = [
        F.min("id").alias("node"),
        count("*").alias("copies"),
        collect_set(_salt()).alias("salts"),
    ]
    return df.filter(isnotnull("id")).groupBy(key).agg(*aggregates, *passthrough)


def join_to_duplicates(df: DataFrame, collapsed: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to per-key results derived from ``collapse_duplicates``, using a salted join key.

    Each collapsed row is replicated only for the salts present in its group, so hot keys are spread
    evenly and unique keys add no overhead.
    """
    salted = collapsed.withColumn("salt", explode("salts")).drop("salts")
    row_salt = when(isnotnull("id"), _salt())
    return (
        df.withColumn("salt", row_salt).join(salted, [key, "salt"], "left").drop("salt")
    )


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add group aggregates to rows with a non-null ``id``; a skew-safe alternative to a window aggregation."""
    return join_to_duplicates(
        df, df.groupBy(key).agg(collect_set(_salt()).alias("salts"), *aggregates), key
    )


def assign_chunk(
    member_column: str, group_size: Column, chunk_size: int
) -> tuple[Column, Column]:
    """Hash-partition a group into chunks of about ``chunk_size`` rows; return the chunk index and chunk count."""
    num_chunks = ceil(group_size / chunk_size)
    return pmod(xxhash64(member_column), greatest(num_chunks, lit(1))), num_chunks


def replicate_to_tiles(df: DataFrame, chunk: Column, num_chunks: Column) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) pairing its chunk with the first ``num_chunks`` chunks."""
    return (
        df.filter(num_chunks > 0)
        .withColumn("chunk", chunk)
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("other")
    )


def is_in_hash_sample(
    row_hash: Column, group_size: Column | int, sample_size: int
) -> Column:
    """Return whether a 64-bit hash is within a threshold that selects about 10% more than ``sample_size`` rows.

    Hashes are uniformly distributed, so the threshold draws a sample without sorting the whole group.
    """
    return (row_hash / 2.0**64 + 0.5) * group_size <= 1.1 * sample_size
