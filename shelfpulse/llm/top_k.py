"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair forms a tile,
which multiplies the two matrices and selects the top k per query. A tree aggregation then merges these
partial results. Neither side is broadcast, and no task holds more than one tile or ``fan_in`` lists per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
)
from pyspark.sql.types import IntegralType

from shelfpulse.llm.batches import Columns, to_list_array, map_groups, to_padded_matrix
from shelfpulse.llm.vectors import inner_products, is_finite

# Number of vector components per side of a tile, and number of scores a task holds in memory at once.
TILE_VALUES = 2**22
SCORE_BATCH_SIZE = 2**22

_LONG = np.iinfo(np.int64)


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without rounding or overflow."""
    max_product = math.prod(
        np.abs(matrix.astype(np.float64)).max(initial=0)
        for matrix in (queries, candidates)
    )
    bound = max_product * queries.shape[1]
    return (
        np.float64
        if queries.dtype.kind == "f" or bound < 2**53
        else np.int64 if bound < 2**62 else object
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest scores without sorting. Ties go to the lowest column index."""
    kth_index = max(0, scores.shape[1] - k)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    mask = scores >= threshold
    rows_over_k = np.flatnonzero(mask.sum(axis=1) > k)
    is_tied = scores[rows_over_k] == threshold[rows_over_k]
    remaining_slots = k - (mask[rows_over_k] & ~is_tied).sum(axis=1, keepdims=True)
    mask[rows_over_k] &= ~is_tied | (is_tied.cumsum(axis=1) <= remaining_slots)
    return mask


def _search_tile(tile: pa.Table, k: int, exclude_self: bool) -> Iterator[Columns]:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    if not len(queries) or not len(candidates):
        return
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    left = to_padded_matrix(queries["vector"])
    right = to_padded_matrix(candidates["vector"])
    score_dtype = left.dtype
    exact_dtype = _choose_exact_dtype(left, right)
    left = left.astype(exact_dtype)
    right = right.astype(exact_dtype)
    max_self_matches = (
        np.unique(candidate_ids, return_counts=True)[1].max() if exclude_self else 0
    )

    batch_size = max(1, SCORE_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        ids = query_ids[start : start + batch_size]
        scores = inner_products(left[start : start + batch_size], right)
        if exact_dtype is object:
            scores = scores.clip(_LONG.min + 1, _LONG.max).astype(np.int64)
        rows, columns = np.nonzero(_top_k_mask(scores, k + max_self_matches))
        if exclude_self:
            is_not_self = ids[rows] != candidate_ids[columns]
            rows = rows[is_not_self]
            columns = columns[is_not_self]
        offsets = np.searchsorted(rows, np.arange(len(ids) + 1))
        losses = to_list_array(-scores[rows, columns].astype(score_dtype), offsets)
        yield ids, np.full(len(ids), tile["shard"][0].as_py()), losses, to_list_array(
            candidate_ids[columns], offsets
        )


def _count_required_shards(df: DataFrame, tile_values: int) -> int:
    return math.ceil(
        (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / tile_values
    )


def _tree_merge(partials: DataFrame, num_shards: int, k: int, fan_in: int) -> DataFrame:
    """Merge each query's partial top-k lists, ``fan_in`` at a time, until one sorted list remains."""
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while True:
        partials = partials.groupBy(
            "query_id", floor(col("shard") / fan_in).alias("shard")
        ).agg(merged_top_k)
        if (num_shards := math.ceil(num_shards / fan_in)) == 1:
            return partials


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_values: int = TILE_VALUES,
    fan_in: int = 32,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Ties go to the smaller id. ``exclude_self`` skips candidates with the query's id. If both inputs have
    integer vectors, scores are exact bigints, clamped to that type's range; otherwise they are doubles.
    Shorter vectors are zero-padded. Rows with a null id, a null vector or a null or non-finite
    component are ignored. Duplicate rows count once.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    inputs = [
        df.select(id_column, vector_column).toDF("id", "vector")
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    queries, candidates = (
        df.filter(isnotnull("id") & is_finite("vector")).select(
            col("id").cast("bigint"), col("vector").cast(f"array<{element_type}>")
        )
        for df in inputs
    )

    num_blocks = _count_required_shards(queries, tile_values)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _count_required_shards(candidates, tile_values),
        math.ceil(parallelism / num_blocks),
    )

    def assign_partition(num_partitions: int) -> Column:
        return pmod(F.hash("id"), lit(num_partitions))

    def explode_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_tiles(tiles: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        for start, size in zip(starts, np.diff(starts, append=len(tiles))):
            yield from _search_tile(tiles.slice(start, size), k, exclude_self)

    tiles = (
        queries.distinct()
        .select(
            "*", lit(True), assign_partition(num_blocks), explode_partitions(num_shards)
        )
        .union(
            candidates.distinct().select(
                "*",
                lit(False),
                explode_partitions(num_blocks),
                assign_partition(num_shards),
            )
        )
        .toDF("id", "vector", "is_query", "block", "shard")
    )
    # Loss is the negated score, so an ascending sort orders by highest score, then smallest id.
    schema = f"query_id bigint, shard int, loss array<{element_type}>, id array<bigint>"
    partials = map_groups(tiles, ["block", "shard"], search_tiles, schema, chunk_rows=1)
    merged = _tree_merge(
        partials.withColumn("best", arrays_zip("loss", "id")), num_shards, k, fan_in
    )
    return merged.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias(id_column),
        (-col("col.loss")).alias("score"),
    )
