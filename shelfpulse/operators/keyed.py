"""Skew-tolerant deduplication and lookup joins by key."""

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, max_by, min_by, struct

from shelfpulse.sources.scratch import materialize


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(agg_func(values, struct(*order_by)).alias("picked"))
        .select(*key, "picked.*")
    )


def last_per_key(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns.

    This is an aggregation, so each task shuffles only one candidate row per key.
    """
    return _deduplicate_by_key(df, key, order_by, max_by)


def first_per_key(df: DataFrame, key: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits a skewed key
    across tasks. It can split only when both sides come directly from a shuffle, which is not the case for a
    table just aggregated by the join key. The null-safe comparison hashes differently from the aggregation,
    so Spark shuffles the lookup table again and the skew join optimization still applies.
    """
    key_aliases = {name: f"lookup_{name}" for name in key}
    join_condition = functools.reduce(
        operator.and_, (equal_null(*pair) for pair in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_skewed_keys(
    df: DataFrame, key: str, max_rows_per_key: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows; the latter is None if no key exceeds ``max_rows_per_key``.

    The non-skewed rows are safe to collect into one array per key. The key must not be null.
    """
    df = materialize(df, f"rows-by-{key}")
    skewed_keys = (
        df.groupBy(key).count().filter(col("count") > max_rows_per_key).select(key)
    )
    if skewed_keys.isEmpty():
        return df, None
    skewed_keys = materialize(skewed_keys, f"heavy-{key}")
    return df.join(skewed_keys, key, "left_anti"), materialize(
        df.join(skewed_keys, key, "left_semi"), "heavy-rows"
    )
