"""Find all fingerprints within a Hamming distance using an inverted index on (position, byte).

Two 64-bit values that differ in at most d bits match in at least 8 - d of their 8 bytes. A fingerprint is
indexed at each position that could hold a pair's first matching byte. In a short posting list, matching
bytes are counted for each pair, and pairs that reach the threshold are verified by exact Hamming distance.

A byte has only 256 values, so on any real corpus the lists are far too long for pairwise comparison. A long
list is therefore intersected with the lists of each later position. This increments the match count of all
its pairs at once and prunes pairs that can no longer reach the threshold without generating them. Spark
refines a list until it fits in a task, and the task continues until the list is short. Lists that are still
too long at the threshold (dense clusters of near-duplicates) are compared in tiles.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from shelfpulse.llm.batches import Columns, map_groups, find_run_starts, slice_by_size
from shelfpulse.llm.forest import UnionFind
from shelfpulse.llm.skew import assign_chunk, replicate_to_tiles
from shelfpulse.sources.matching import broadcast_if_small
from shelfpulse.sources.scratch import materialize

FINGERPRINT_BYTES = 8
# Posting list size limits: the maximum per task, and the maximum compared pairwise without further intersection.
MAX_POSTING_LIST_SIZE = 2**17
SHORT_POSTING_LIST_SIZE = 12
PAIR_BATCH_SIZE = 2**20

_POSTING_LIST_KEY = ["mask", "shared"]


def _find_run_ends(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end index and length of each row's run of equal keys."""
    starts = find_run_starts(*keys)
    lengths = np.diff(starts, append=len(keys[0]))
    return np.repeat(starts + lengths, lengths), np.repeat(lengths, lengths)


class _PostingListSearch:
    """Links near-duplicate fingerprints in a task's posting lists using union-find."""

    def __init__(self, postings: pa.Table, max_distance: int) -> None:
        self.bits = postings["fingerprint"].to_numpy().view(np.uint64)
        self.forest = UnionFind(postings["node"].to_numpy())
        self.max_distance = max_distance

    def _count_and_verify(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> None:
        """Compare each ``rows[i]`` with ``rows[starts[i]:stops[i]]`` and link pairs within ``max_distance``."""
        candidate_counts = stops - starts
        for span in slice_by_size(candidate_counts, PAIR_BATCH_SIZE):
            counts = candidate_counts[span]
            left = np.repeat(rows[span], counts)
            right = rows[
                np.repeat(stops[span] - np.cumsum(counts), counts)
                + np.arange(len(left))
            ]
            diff_bits = self.bits[left] ^ self.bits[right]
            matched_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                matched_bytes >= FINGERPRINT_BYTES - self.max_distance
            )
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= self.max_distance
            ]
            self.forest.link(left[matches], right[matches])

    def _search_dense(self, rows: np.ndarray, list_ends: np.ndarray) -> None:
        """Compare sorted neighbors to connect most of each list, then compare only pairs not yet connected."""
        rows = rows[np.lexsort((self.bits[rows], list_ends))]
        next_indices = np.arange(1, len(rows) + 1)
        self._count_and_verify(
            rows,
            next_indices,
            np.minimum(next_indices + SHORT_POSTING_LIST_SIZE, list_ends),
        )
        rows = rows[np.lexsort((self.forest.roots(rows), list_ends))]
        self._count_and_verify(
            rows, _find_run_ends(list_ends, self.forest.roots(rows))[0], list_ends
        )

    def search(self, rows: np.ndarray, list_ids: np.ndarray, mask: int) -> None:
        """Search postings sorted by ``list_ids``. Rows in the same list match on the bytes selected by ``mask``."""
        matched_bytes = mask.bit_count() // 8
        next_position = mask.bit_length() // 8
        is_short = _find_run_ends(list_ids)[1] <= SHORT_POSTING_LIST_SIZE
        self._count_and_verify(
            rows[is_short],
            np.arange(1, is_short.sum() + 1),
            _find_run_ends(list_ids[is_short])[0],
        )
        rows = rows[~is_short]
        list_ends = _find_run_ends(list_ids[~is_short])[0]
        if matched_bytes == FINGERPRINT_BYTES - self.max_distance:
            self._search_dense(rows, list_ends)
        elif len(rows):
            for position in range(next_position, matched_bytes + self.max_distance + 1):
                refined_ids = list_ends * 256 + (
                    self.bits[rows] >> np.uint64(8 * position)
                ).astype(np.uint8)
                order = np.argsort(refined_ids)
                self.search(rows[order], refined_ids[order], mask | 255 << 8 * position)


def _refine_postings(
    postings: DataFrame, matched_bytes: int, max_distance: int
) -> DataFrame:
    """Explode postings whose lists share ``matched_bytes`` bytes into one row per possible next matching position."""
    return (
        postings.withColumn(
            "position",
            explode(sequence(col("position") + 1, lit(matched_bytes + max_distance))),
        )
        .withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("shared", expr("fingerprint & mask"))
    )


def _build_bounded_postings(
    distinct_df: DataFrame, max_distance: int, max_list_size: int
) -> Iterator[DataFrame]:
    """Yield postings whose lists, or list tiles, are limited to roughly ``max_list_size`` rows."""
    default_tile = {"low": lit(0), "high": lit(0)}
    postings = distinct_df.select(
        "node",
        "fingerprint",
        lit(0).cast("long").alias("mask"),
        lit(-1).alias("position"),
    )
    for matched_bytes in range(FINGERPRINT_BYTES - max_distance):
        postings = _refine_postings(postings.drop("count"), matched_bytes, max_distance)
        oversized_lists = materialize(
            postings.groupBy(*_POSTING_LIST_KEY)
            .count()
            .filter(col("count") > max_list_size),
            "long-lists",
        )
        if not (oversized_count := oversized_lists.count()):
            yield postings.withColumns(default_tile)
            return
        oversized_lists = broadcast_if_small(oversized_lists, oversized_count)
        yield postings.join(
            oversized_lists, _POSTING_LIST_KEY, "left_anti"
        ).withColumns(default_tile)
        postings = postings.join(oversized_lists, _POSTING_LIST_KEY)
    yield replicate_to_tiles(
        postings, *assign_chunk("fingerprint", col("count"), max(1, max_list_size // 2))
    )


def find_spanning_edges(
    distinct_df: DataFrame,
    max_distance: int,
    max_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within Hamming distance ``max_distance``.

    ``distinct_df`` must have non-null integer ``node`` and ``fingerprint`` columns.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"Fingerprints share a byte only up to {FINGERPRINT_BYTES - 1} differing bits, not {max_distance}"
        )

    def search_postings(postings: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        list_ids = np.repeat(starts, np.diff(starts, append=len(postings)))
        masks = postings["mask"].to_numpy().view(np.uint64)
        searcher = _PostingListSearch(postings, max_distance)
        for mask in np.unique(masks):
            rows = np.flatnonzero(masks == mask)
            searcher.search(rows, list_ids[rows], int(mask))
        yield searcher.forest.stars()

    key_cols = [*_POSTING_LIST_KEY, "low", "high"]
    posting_dfs = [
        df.select(*key_cols, "node", "fingerprint")
        for df in _build_bounded_postings(distinct_df, max_distance, max_list_size)
    ]
    return map_groups(
        functools.reduce(DataFrame.union, posting_dfs),
        key_cols,
        search_postings,
        "node bigint, root bigint",
        MAX_POSTING_LIST_SIZE,
    )
