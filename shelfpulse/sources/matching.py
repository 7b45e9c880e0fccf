"""Prefilter stored rows by a batch's join keys to avoid shuffling rows that cannot match."""

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

# This many 8-byte hashes take about 250 MB, including hash table overhead.
MAX_BROADCAST_KEYS = 4_000_000

IS_CANDIDATE = "is_candidate"


class CandidateSplit(NamedTuple):
    """Stored rows split into candidate matches and non-matches.

    Each part requires its own scan. ``marked`` returns both in one scan, flagged by ``IS_CANDIDATE``.
    """

    candidates: DataFrame
    others: DataFrame
    marked: DataFrame


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``df``, with ``count`` rows, fits the broadcast limit. Assumes small column values."""
    return broadcast(df) if count * len(df.columns) <= MAX_BROADCAST_KEYS else df


def select_partitions_for_broadcast(
    stored_counts: Mapping[str, int], batch_counts: Mapping[str, int]
) -> list[str]:
    """Select partitions by ascending batch-to-stored row ratio while their batch keys fit in one broadcast."""
    ranked_partitions = sorted(
        stored_counts,
        key=lambda name: (batch_counts.get(name, 0) / stored_counts[name], name),
    )
    running_totals = itertools.accumulate(
        batch_counts.get(name, 0) for name in ranked_partitions
    )
    return [
        name
        for name, total in zip(ranked_partitions, running_totals, strict=True)
        if total <= MAX_BROADCAST_KEYS
    ]


def split_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str], batch_row_count: int
) -> CandidateSplit:
    """Split ``stored_df`` into rows that may match a key in ``batch_df`` and rows that cannot.

    The batch's key hashes are broadcast if ``batch_row_count`` is within the broadcast limit. Otherwise
    every stored row is a candidate, and matching is left to the caller's exact join.
    """
    if batch_row_count > MAX_BROADCAST_KEYS:
        return CandidateSplit(
            stored_df, stored_df.limit(0), stored_df.withColumn(IS_CANDIDATE, lit(True))
        )
    hashes_df = batch_df.select(xxhash64(*key).alias("key_hash"))
    join_condition = xxhash64(*key) == col("key_hash")
    candidates_df, unmatched_df = (
        stored_df.join(broadcast(hashes_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    joined_df = stored_df.join(broadcast(hashes_df.distinct()), join_condition, "left")
    return CandidateSplit(
        candidates_df,
        unmatched_df,
        joined_df.withColumn(IS_CANDIDATE, isnotnull("key_hash")).drop("key_hash"),
    )
