"""Find near-duplicate embeddings as connected components of a neighbour graph thresholded on cosine similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pi,
    sequence,
    sha2,
    size,
    unhex,
    when,
)

from shelfpulse.llm.batches import Columns, map_groups
from shelfpulse.llm.forest import UnionFind
from shelfpulse.llm.nn_descent import (
    CHUNK_ROWS,
    NNDescentConfig,
    audit_recall,
    summarize_neighbour_lists,
    iter_refined_graphs,
)
from shelfpulse.llm.skew import (
    assign_chunk,
    collapse_duplicates,
    join_to_duplicates,
    replicate_to_tiles,
    with_group_totals,
)
from shelfpulse.llm.vectors import cosine, is_finite, normalize_rows
from shelfpulse.operators.identity import connected_components
from shelfpulse.sources.scratch import materialize

TILE_SIZE = 2048
ROUNDING_MARGIN = 1e-9


def _cosines_within(
    tiles: pa.Table, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield both chunks' row indices and their cosine similarity matrix for each ``replicate_to_tiles`` tile."""
    unit_vectors = normalize_rows(tiles["vector"])
    chunk, low, high = (tiles[name].to_numpy() for name in ("chunk", "low", "high"))
    for rows in np.split(np.arange(len(tiles)), starts[1:]):
        left = rows[chunk[rows] == low[rows]]
        right = rows[chunk[rows] == high[rows]]
        yield left, right, unit_vectors[left] @ unit_vectors[right].T


def _count_links_in_tiles(
    members: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return partial ``linked`` counts per node that sum to the exact count within its component.

    All ``in_core`` members link to each other and need no comparison, so a tight cluster of near-duplicates
    takes linear time. The remaining members are compared with every member, tile by tile.
    """

    def count_tile_links(tiles: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        copies = tiles["copies"].to_numpy()
        counts = np.zeros(len(tiles), np.int64)
        for left, right, cosines in _cosines_within(tiles, starts):
            is_linked = (cosines >= threshold) & (left[:, None] != right)
            counts[left], counts[right] = (
                is_linked @ copies[right],
                copies[left] @ is_linked,
            )
        yield tiles["node"].to_numpy(), counts

    in_core = col("in_core")
    sized_members = with_group_totals(
        members.withColumnRenamed("node", "id"),
        "component_id",
        count_if(in_core).alias("core"),
        count_if(~in_core).alias("fringe"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
    )
    sized_members = materialize(
        sized_members.withColumnRenamed("id", "node"), "sized-components"
    )
    (core_chunk, n_core_chunks), (fringe_chunk, n_fringe_chunks) = (
        assign_chunk("node", col(name), tile_side) for name in ("core", "fringe")
    )
    chunk = when(in_core, n_fringe_chunks + core_chunk).otherwise(fringe_chunk)
    tiles = replicate_to_tiles(
        sized_members,
        chunk,
        when(in_core, n_fringe_chunks).otherwise(n_fringe_chunks + n_core_chunks),
    )
    tile_counts = map_groups(
        tiles,
        ["component_id", "low", "high"],
        count_tile_links,
        "node bigint, linked bigint",
        CHUNK_ROWS,
    )
    return tile_counts.union(
        sized_members.filter(in_core).select("node", col("core_copies") - col("copies"))
    )


def _assign_cross_tiles(
    left_df: DataFrame, right_df: DataFrame, key: str, tile_side: int
) -> DataFrame:
    """Replicate rows to the (``low``, ``high``) tiles that pair each left chunk with each right chunk per key."""
    is_left = col("inside")
    other_chunk = col("other")
    rows = left_df.withColumn("inside", lit(True))
    rows = rows.unionByName(
        right_df.withColumn("inside", lit(False)), allowMissingColumns=True
    )
    side_counts = count_if(is_left).alias("insiders"), count_if(~is_left).alias(
        "outsiders"
    )
    (left_chunk, n_left_chunks), (right_chunk, n_right_chunks) = (
        assign_chunk("node", col(side), tile_side) for side in ("insiders", "outsiders")
    )
    return (
        with_group_totals(rows.withColumn("id", col("node")), key, *side_counts)
        .filter("insiders > 0 AND outsiders > 0")
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(is_left, n_right_chunks).otherwise(n_left_chunks) - 1
                )
            ),
        )
        .withColumns(
            {
                "low": when(is_left, left_chunk).otherwise(other_chunk),
                "high": when(is_left, other_chunk).otherwise(right_chunk),
            }
        )
        .select(*rows.columns, "low", "high")
    )


def _cosines_across(
    tiles: pa.Table, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left and right row indices and their cosine similarity matrix for each ``_assign_cross_tiles`` tile."""
    unit_vectors = normalize_rows(tiles["vector"])
    is_left = tiles["inside"].to_numpy()
    for rows in np.split(np.arange(len(tiles)), starts[1:]):
        left = rows[is_left[rows]]
        right = rows[~is_left[rows]]
        yield left, right, unit_vectors[left] @ unit_vectors[right].T


def _find_cross_component_edges(
    nodes: DataFrame,
    components: DataFrame,
    members: DataFrame,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    """Return edges connecting the given dense members to all linked nodes in other components.

    By the triangle inequality, such a node's angle to the hub is at most the members' radius plus the threshold
    angle. Core and fringe are separate shells so that a long tail does not widen the core's search radius.
    """

    def find_candidates(tiles: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        ids, component, shell, min_cosine = (
            tiles[name].to_numpy()
            for name in ("node", "component_id", "shell", "reach")
        )
        for hub_rows, node_rows, cosines in _cosines_across(tiles, starts):
            hub_idx, node_idx = np.nonzero(
                (cosines >= min_cosine[hub_rows, None])
                & (component[hub_rows, None] != component[node_rows])
            )
            yield shell[hub_rows[hub_idx]], ids[node_rows[node_idx]]

    def find_edges(tiles: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        union_find = UnionFind(tiles["node"].to_numpy())
        for left_rows, right_rows, cosines in _cosines_across(tiles, starts):
            left_idx, right_idx = np.nonzero(cosines >= threshold)
            union_find.link(left_rows[left_idx], right_rows[right_idx])
        yield union_find.stars()

    members = members.withColumn("shell", concat_ws(":", "component_id", "in_core"))
    bounds = F.min("to_hub"), lit(threshold)
    radius, threshold_angle = (
        acos(greatest(bound - ROUNDING_MARGIN, lit(-1))) for bound in bounds
    )
    min_cosine = cos(least(radius + threshold_angle, pi())) - ROUNDING_MARGIN
    assigned_nodes = nodes.join(components, "node").select(
        "node", "space", "component_id", "vector"
    )
    hubs = (
        members.groupBy("shell", col("hub_id").alias("node"))
        .agg(min_cosine.alias("reach"))
        .join(assigned_nodes, "node")
    )
    tiles = _assign_cross_tiles(
        materialize(hubs, "hubs"), assigned_nodes, "space", tile_side
    )
    candidates = map_groups(
        tiles,
        ["space", "low", "high"],
        find_candidates,
        "shell string, node bigint",
        CHUNK_ROWS,
    )
    candidates = materialize(candidates, "within-reach").join(
        nodes.select("node", "vector"), "node"
    )
    tiles = _assign_cross_tiles(
        members.select("shell", "node", "vector"), candidates, "shell", tile_side
    )
    edges = map_groups(
        tiles,
        ["shell", "low", "high"],
        find_edges,
        "node bigint, neighbour bigint",
        CHUNK_ROWS,
    )
    return materialize(edges, "leaving-links")


def _find_dense_members(
    nodes: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of components that contain a crowded node, with their cosine similarity ``to_hub``.

    The hub is the crowded node with the smallest id. Core members are within half the threshold angle of it.
    """
    hubs = (
        components.filter("crowded")
        .groupBy("component_id")
        .agg(F.min("node").alias("node"))
    )
    hubs = hubs.join(nodes, "node").select(
        "component_id", col("node").alias("hub_id"), col("vector").alias("hub")
    )
    members = components.select(col("node").alias("id"), "component_id")
    hubs = (
        collapse_duplicates(members, "component_id")
        .select("component_id", "salts")
        .join(hubs, "component_id")
    )
    dense_members = (
        join_to_duplicates(members, hubs, "component_id")
        .dropna(subset="hub")
        .join(nodes, col("id") == col("node"))
        .select(
            "node",
            "component_id",
            "copies",
            "vector",
            "hub_id",
            cosine("vector", "hub").alias("to_hub"),
        )
        .withColumn(
            "in_core", col("to_hub") >= math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN
        )
    )
    return materialize(dense_members, "dense-components")


def _find_components(
    nodes: DataFrame,
    graph: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    tile_side: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``component_id`` and the members of the fully expanded dense components.

    NN-descent cannot traverse crowded nodes (those with saturated neighbour lists), so the neighbourhoods of
    their components are searched exactly. The search repeats for newly added members until convergence.
    """
    node_states = nodes.select("node").join(
        summarize_neighbour_lists(graph, threshold, descent), "node", "left"
    )
    is_crowded = col("crowded").eqNullSafe(True)
    component_id = coalesce("root", "node")
    edges = graph.filter(isnull("cosine")).select("node", "neighbour")
    visited = nodes.limit(0)
    while True:
        roots = connected_components(edges)
        components = node_states.join(roots, "node", "left")
        components = components.select(
            "node", is_crowded.alias("crowded"), component_id.alias("component_id")
        )
        components = materialize(components, "classes")
        dense_members = _find_dense_members(nodes, components, threshold)
        frontier = dense_members.join(visited, "node", "left_anti")
        if (
            frontier.isEmpty()
            or (
                new_edges := _find_cross_component_edges(
                    nodes, components, frontier, threshold, tile_side
                )
            ).isEmpty()
        ):
            return components, dense_members
        edges = roots.union(new_edges)
        visited = dense_members


def _count_links(
    nodes: DataFrame,
    graph: DataFrame,
    dense_members: DataFrame,
    threshold: float,
    tile_side: int,
) -> DataFrame:
    """Count the vectors ``linked`` to each node that has links, including exact duplicates of its neighbours.

    A saturated neighbour list may be incomplete, so its whole component is counted exactly, without storing pairs.
    """
    graph_counts = (
        graph.filter(col("cosine") >= threshold)
        .join(dense_members, "node", "left_anti")
        .join(
            nodes.select(col("node").alias("neighbour"), col("copies").alias("linked")),
            "neighbour",
        )
        .select("node", "linked")
    )
    counts = (
        graph_counts
        if dense_members.isEmpty()
        else graph_counts.union(
            _count_links_in_tiles(dense_members, threshold, tile_side)
        )
    )
    return counts.groupBy("node").agg(F.sum("linked").alias("linked"))


def _compute_approximate_results(
    nodes: DataFrame,
    graph: DataFrame,
    threshold: float,
    descent: NNDescentConfig,
    tile_side: int,
) -> DataFrame:
    """Return each node's ``component_id``, its ``linked`` vector count and whether its component is ``crowded``."""
    components, dense_members = _find_components(
        nodes, graph, threshold, descent, tile_side
    )
    results = (
        components.join(dense_members.select("node", "hub_id"), "node", "left")
        .join(
            _count_links(nodes, graph, dense_members, threshold, tile_side),
            "node",
            "left",
        )
        .select("node", "component_id", "linked", isnotnull("hub_id").alias("crowded"))
    )
    return materialize(results.fillna(0, "linked"), "verdicts")


def _compute_exact_results(
    nodes: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Compute results for nodes outside the dense components with a tiled all-pairs comparison per space."""

    def find_edges(tiles: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        union_find = UnionFind(tiles["node"].to_numpy())
        for left_rows, right_rows, cosines in _cosines_within(tiles, starts):
            left_idx, right_idx = np.nonzero(cosines >= threshold)
            union_find.link(left_rows[left_idx], right_rows[right_idx])
        yield union_find.stars()

    members = nodes.select(
        "node", col("space").alias("component_id"), "copies", "vector"
    )
    sized_members = with_group_totals(
        members.withColumn("id", col("node")), "component_id", count("*").alias("size")
    )
    tiles = replicate_to_tiles(
        sized_members, *assign_chunk("node", col("size"), tile_side)
    )
    edges = map_groups(
        tiles,
        ["component_id", "low", "high"],
        find_edges,
        "node bigint, neighbour bigint",
        CHUNK_ROWS,
    )
    return (
        _count_links_in_tiles(
            members.withColumn("in_core", lit(False)), threshold, tile_side
        )
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
        .join(connected_components(edges), "node", "left")
        .select(
            "node",
            coalesce("root", "node").alias("component_id"),
            "linked",
            lit(False).alias("crowded"),
        )
    )


def _compute_audited_results(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig, tile_side: int
) -> tuple[DataFrame, float]:
    """Return the results and audited recall of the first pass in which no space is below the target recall.

    Spaces still below target after the last pass fall back to exact comparison. If overall recall is below target,
    so do spaces with too few probes for a reliable estimate. Recall is then measured on a new sample.
    """
    nodes = nodes.select("node", "space", "copies", "vector")
    target_recall = descent.target_recall
    for pass_index, graph in enumerate(iter_refined_graphs(nodes, threshold, descent)):
        results = _compute_approximate_results(
            nodes, graph, threshold, descent, tile_side
        )
        node_results = nodes.join(results, "node")
        audit = audit_recall(node_results, threshold, descent, seed=pass_index)
        if not (low_recall_spaces := audit.short_spaces(target_recall)):
            return results, audit.recall
    space = col("space")
    needs_exact = (
        space.isin(low_recall_spaces)
        if audit.recall >= target_recall
        else ~space.isin(audit.proven_spaces(target_recall))
    )
    needs_exact &= ~col("crowded")
    exact_results = _compute_exact_results(
        node_results.filter(needs_exact), threshold, tile_side
    )
    results = materialize(
        node_results.filter(~needs_exact)
        .select(*exact_results.columns)
        .union(exact_results),
        "verdicts",
    )
    return (
        results,
        audit_recall(
            nodes.join(results, "node"), threshold, descent, seed=descent.max_passes
        ).recall,
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    descent: NNDescentConfig = NNDescentConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each input row's integer id, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Vectors are linked if they have the same dimension and label and a double-precision cosine similarity of at
    least ``threshold``; pass ``label_column=None`` to compare across labels. ``n_links`` counts the other directly
    linked rows. A component is identified by its smallest id, and that row is ``kept``. Every link is verified,
    but the search can miss links, and the misses vary between runs. Membership and counts are exact for components
    in which a vector's links saturate the largest neighbour list. ``audited_recall`` is the mean fraction of true
    links found for sampled vectors, measured inside and outside such components, whichever is lower. A label
    whose sampled recall stays below the target falls back to exact comparison, which takes quadratic time.

    Exact duplicates, including repeated rows, are always linked and searched only once. A row has no links
    if its id, label or vector is null, or its vector is empty, zero or has a null or non-finite element.
    A row with a null id has a null component and is kept. If different vectors share an id, only one is searched.
    """
    vector = col(vector_column)
    label = col(label_column).cast("string") if label_column else lit("")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    space = when(is_valid, concat(size(vector).cast("string"), lit(":"), label))
    rows = embeddings.select(col(id_column).cast("bigint"), space, vector).toDF(
        "id", "space", "vector"
    )
    rows = rows.withColumn(
        "digest", unhex(sha2(concat("space", col("vector").cast("string")), 256))
    )

    nodes = materialize(
        collapse_duplicates(rows.dropna(subset="space"), "digest").dropDuplicates(
            ["node"]
        ),
        "vectors",
    )
    results, recall = _compute_audited_results(nodes, threshold, descent, tile_side)
    results = nodes.select("node", "digest", "salts", "copies").join(results, "node")
    component_id = coalesce("component_id", "node", "id")
    return join_to_duplicates(rows.select("id", "digest"), results, "digest").select(
        col("id").alias(id_column),
        (coalesce(col("copies") - 1, lit(0)) + coalesce("linked", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )
