"""Cosine neighbour graph built with NN-descent (Dong, Moses and Li 2011), extended for threshold search.

A link is a pair of nodes whose cosine similarity meets the threshold. Neighbour lists are initialised from
the leaves of random projection trees. Each iteration then compares every vector's neighbours with each
other, since a neighbour's neighbour is likely a neighbour. A list is saturated when all of its entries are
links, at which point its capacity doubles. Recall is audited against brute force on a sample, and more
trees and iterations are run while it is below target.

Nodes are distinct vectors with columns ``node``, ``space`` and ``vector``. Only nodes in the same space are
compared. The graph has columns ``node``, ``neighbour``, ``cosine`` and ``fresh``, which flags rows added by
the last iteration. Rows with a null cosine are not list entries: they record connectivity, so a link that
does not fit in a list still merges its connected components.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfpulse.llm.batches import Columns, map_batches, map_groups, find_run_starts
from shelfpulse.llm.forest import UnionFind
from shelfpulse.llm.skew import is_in_hash_sample
from shelfpulse.llm.vectors import inner_products, normalize_rows
from shelfpulse.sources.scratch import materialize

log = logging.getLogger(__name__)

TREE_DEPTH = 64
CHUNK_ROWS = 4096
AUDIT_ROWS = 1024
NO_SIMILARITY_FLOOR = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for NN-descent.

    List capacity starts at ``neighbours`` and doubles up to ``doublings`` times. Each pass builds ``trees``
    trees with leaves of ``leaf_size``, then iterates until the fraction of new links is at most ``settled``,
    up to ``max_steps`` times. Passes repeat, up to ``max_passes``, until recall reaches ``target_recall``
    on samples of ``audit_probes`` vectors each from the crowded (saturated at maximum capacity) and other nodes.
    """

    neighbours: int = 4
    doublings: int = 3
    trees: int = 6
    leaf_size: int = 128
    settled: float = 0.001
    max_steps: int = 8
    audit_probes: int = 1024
    target_recall: float = 0.99
    max_passes: int = 8

    @property
    def capacities(self) -> list[int]:
        """The allowed neighbour list capacities, in ascending order."""
        return [self.neighbours << doubling for doubling in range(self.doublings + 1)]


def _compare_blocks(
    members: pa.Table, starts: np.ndarray, threshold: float, config: NNDescentConfig
) -> Iterator[Columns]:
    """Yield each node's top candidates in its block above its ``floor`` (lowest listed cosine), then connectivity rows."""
    ids = members["node"].to_numpy()
    min_cosines = members["floor"].to_numpy()
    unit_vectors = normalize_rows(members["vector"])
    capacities = np.array(config.capacities)
    block_sizes = np.diff(starts, append=len(members))
    union_find = UnionFind(ids)
    for size in np.unique(block_sizes[block_sizes > 1]):
        positions = np.arange(size)
        rows = starts[block_sizes == size, None] + positions
        cosines = unit_vectors[rows] @ unit_vectors[rows].transpose(0, 2, 1)
        cosines[:, positions, positions] = -np.inf
        is_linked = cosines >= threshold
        block, left, right = np.nonzero(is_linked)
        union_find.link(rows[block, left], rows[block, right])

        node_capacities = capacities[
            np.searchsorted(capacities[:-1], is_linked.sum(axis=2), "right")
        ]
        order = np.argsort(-cosines, axis=2)[..., : node_capacities.max()]
        top_cosines = np.take_along_axis(cosines, order, axis=2)
        is_candidate = (
            np.arange(top_cosines.shape[2]) < node_capacities[..., None]
        ) & (top_cosines > min_cosines[rows][..., None])
        block, left, _ = np.nonzero(is_candidate)
        yield ids[rows[block, left]], ids[
            rows[block, order[is_candidate]]
        ], top_cosines[is_candidate]
    nodes, roots = union_find.stars()
    yield nodes, roots, pa.nulls(len(nodes), pa.float64())


_CANDIDATE_SCHEMA = "node bigint, neighbour bigint, cosine double"


def _generate_leaf_candidates(
    nodes: DataFrame, trees: range, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Generate candidate pairs from nodes that share a leaf of a random projection tree.

    Sorting by hyperplane sign bits puts nodes in leaf order. Splitting that order into equal-sized blocks
    keeps leaves and tasks balanced, even for dense regions or large spaces.
    """

    def add_tree_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            unit_vectors = normalize_rows(batch["vector"])
            for tree in trees:
                hyperplanes = np.random.default_rng(tree).standard_normal(
                    (unit_vectors.shape[1], TREE_DEPTH)
                )
                paths = (
                    np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
                    .view(">i8")
                    .ravel()
                    .astype(np.int64)
                )
                yield *batch.columns, np.full(len(batch), tree), paths

    def compare_within_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            members = pa.Table.from_batches([batch])
            group_starts = find_run_starts(
                members["tree"].to_numpy(), members["space"].to_numpy()
            )
            positions = np.arange(len(batch)) - np.repeat(
                group_starts, np.diff(group_starts, append=len(batch))
            )
            yield from _compare_blocks(
                members,
                np.flatnonzero(positions % config.leaf_size == 0),
                threshold,
                config,
            )

    sort_keys = ["tree", "space", "path", "node"]
    nodes_with_paths = map_batches(
        nodes, add_tree_paths, f"{nodes.schema.toDDL()}, tree int, path bigint"
    )
    sorted_nodes = nodes_with_paths.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_nodes.withColumn("floor", lit(NO_SIMILARITY_FLOOR)),
        compare_within_leaves,
        _CANDIDATE_SCHEMA,
    )


def summarize_neighbour_lists(
    graph: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Return each node's link counts, similarity ``floor`` and ``crowded`` flag (saturated at maximum capacity)."""
    link_count = count_if(col("cosine") >= threshold)
    is_full = count("cosine").isin(config.capacities) & (count("cosine") > link_count)
    return graph.groupBy("node").agg(
        link_count.alias("links"),
        count_if(col("fresh") & (col("cosine") >= threshold)).alias("fresh_links"),
        when(is_full, F.min("cosine")).otherwise(NO_SIMILARITY_FLOOR).alias("floor"),
        (link_count >= config.capacities[-1]).alias("crowded"),
    )


def _generate_neighbour_candidates(
    nodes: DataFrame, graph: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Run the local join: compare each pivot's forward and reverse neighbours if any of them is new.

    Hubs are limited to their nearest neighbours. Crowded nodes are skipped as pivots, as their lists cannot gain links.
    """
    list_stats = summarize_neighbour_lists(graph, threshold, config)
    directions = [("node", "neighbour"), ("neighbour", "node")]
    symmetric_edges = inline(
        array(
            *(
                struct(col(a).alias("pivot"), col(b).alias("node"))
                for a, b in directions
            )
        )
    )
    pivot_window = Window.partitionBy("pivot")
    members = (
        graph.dropna(subset="cosine")
        .select(symmetric_edges, "cosine", "fresh")
        .withColumn(
            "place", row_number().over(pivot_window.orderBy(desc("cosine"), "node"))
        )
        .filter(col("place") <= 2 * config.capacities[-1])
        .groupBy("pivot", "node")
        .agg(F.max("fresh").alias("fresh"))
        .withColumn("fresh", F.max("fresh").over(pivot_window))
        .filter("fresh")
        .join(
            list_stats.filter("crowded").select(col("node").alias("pivot")),
            "pivot",
            "left_anti",
        )
        .join(nodes.join(list_stats, "node"), "node")
        .select("pivot", "node", "floor", "vector")
    )
    return map_groups(
        members,
        ["pivot"],
        lambda *blocks: _compare_blocks(*blocks, threshold, config),
        _CANDIDATE_SCHEMA,
        CHUNK_ROWS,
    )


def _update_graph(
    graph: DataFrame | None,
    candidates: DataFrame,
    threshold: float,
    config: NNDescentConfig,
) -> DataFrame:
    """Merge candidates into the graph, keeping each node's top entries up to the smallest unsaturated capacity."""
    entries = candidates.withColumn("fresh", lit(True))
    if graph is not None:
        entries = entries.unionByName(graph.withColumn("fresh", lit(False)))
    node_window = Window.partitionBy("node")
    *smaller_capacities, max_capacity = config.capacities
    capacity = coalesce(
        *(when(col("links") < size, size) for size in smaller_capacities),
        lit(max_capacity),
    )
    top_entries = (
        entries.repartition("node")
        .groupBy("node", "neighbour", isnull("cosine"))
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
        .withColumn(
            "place",
            row_number().over(
                node_window.orderBy(desc_nulls_last("cosine"), "neighbour")
            ),
        )
        .withColumn("links", count_if(col("cosine") >= threshold).over(node_window))
        .filter(isnull("cosine") | (col("place") <= capacity))
    )
    return materialize(
        top_entries.select("node", "neighbour", "cosine", "fresh"), "neighbours"
    )


def _has_converged(graph: DataFrame, threshold: float, config: NNDescentConfig) -> bool:
    unsaturated_lists = summarize_neighbour_lists(graph, threshold, config).filter(
        "NOT crowded"
    )
    new_links, total_links = unsaturated_lists.agg(
        F.sum("fresh_links"), F.sum("links")
    ).first()
    return not total_links or new_links <= config.settled * total_links


@dataclass(frozen=True)
class RecallAudit:
    """Per-probe recall keyed by ``(space, crowded)``. Probes with no true links are excluded."""

    shares: dict[tuple[str, bool], list[float]]

    def recall_of(self, crowded: bool) -> float:
        """Return the mean recall of the crowded or uncrowded probes, or 1 if none of them has a link."""
        return fmean(
            [
                recall
                for (_, is_crowded), recalls in self.shares.items()
                if is_crowded == crowded
                for recall in recalls
            ]
            or [1]
        )

    @property
    def recall(self) -> float:
        """The lower of crowded and uncrowded recall, so a very large cluster cannot mask misses in small ones."""
        return min(self.recall_of(True), self.recall_of(False))

    def short_spaces(self, target: float) -> list[str]:
        """Return the spaces where crowded or uncrowded recall is below the target."""
        return sorted(
            {
                space
                for (space, _), recalls in self.shares.items()
                if fmean(recalls) < target
            }
        )

    def proven_spaces(self, target: float) -> list[str]:
        """Return the spaces where uncrowded recall meets the target, with enough probes to detect a shortfall."""
        return [
            space
            for (space, crowded), recalls in self.shares.items()
            if not crowded
            and fmean(recalls) >= target
            and len(recalls) * (1 - target) >= 1
        ]


def audit_recall(
    node_results: DataFrame, threshold: float, config: NNDescentConfig, seed: int = 0
) -> RecallAudit:
    """Estimate recall by comparing separate samples of ``crowded`` and uncrowded nodes against all nodes.

    ``node_results`` holds the nodes with their ``copies``, ``component_id`` and ``linked`` vector count. A probe's
    recalled links are its reported link count, capped at the number of true links within its component.
    """
    sample_hash = xxhash64("node", lit(seed))
    sample_size = config.audit_probes
    samples = [
        node_results.filter(
            (col("crowded") == is_crowded)
            & is_in_hash_sample(sample_hash, row_count, sample_size)
        )
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
        for is_crowded, row_count in node_results.groupBy("crowded").count().collect()
    ]
    if not samples:
        return RecallAudit({})
    probes = pa.concat_tables(samples)
    ids = probes["node"].to_numpy()
    components = probes["component_id"].to_numpy()
    unit_vectors = normalize_rows(probes["vector"])
    spaces = probes["space"].combine_chunks()

    def encode_spaces(names: pa.Array) -> np.ndarray:
        return pc.index_in(names, spaces).fill_null(-1).to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        true_links, component_links = np.zeros((2, len(ids)), np.int64)
        for input_batch in batches:
            for batch in (
                input_batch.slice(start, AUDIT_ROWS)
                for start in range(0, len(input_batch), AUDIT_ROWS)
            ):
                node, component, copies = (
                    batch[name].to_numpy()
                    for name in ("node", "component_id", "copies")
                )
                is_linked = (
                    inner_products(unit_vectors, normalize_rows(batch["vector"]))
                    >= threshold
                )
                is_linked &= (
                    encode_spaces(spaces)[:, None] == encode_spaces(batch["space"])
                ) & (ids[:, None] != node)
                true_links += is_linked @ copies
                component_links += (
                    is_linked & (components[:, None] == component)
                ) @ copies
        yield np.flatnonzero(true_links), true_links[true_links > 0], component_links[
            true_links > 0
        ]

    ground_truth = map_batches(
        node_results, count_links, "place bigint, due bigint, within bigint"
    )
    probe_results = probes.select(["space", "crowded", "linked"]).to_pylist()
    recalls = {}
    for probe_index, true_links, component_links in (
        ground_truth.groupBy("place").sum("due", "within").collect()
    ):
        space, crowded, reported_links = probe_results[probe_index].values()
        recalls.setdefault((space, crowded), []).append(
            min(reported_links, component_links) / true_links
        )
    return RecallAudit(recalls)


def iter_refined_graphs(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> Iterator[DataFrame]:
    """Yield the graph after each pass. ``nodes`` is read repeatedly, so it should be materialised."""
    nodes = nodes.select("node", "space", "vector")
    graph = None
    for pass_index in range(config.max_passes):
        trees = range(pass_index * config.trees, (pass_index + 1) * config.trees)
        graph = _update_graph(
            graph,
            _generate_leaf_candidates(nodes, trees, threshold, config),
            threshold,
            config,
        )
        for _ in range(config.max_steps):
            graph = _update_graph(
                graph,
                _generate_neighbour_candidates(nodes, graph, threshold, config),
                threshold,
                config,
            )
            if _has_converged(graph, threshold, config):
                break
        yield graph


def build_neighbour_graph(
    nodes: DataFrame, threshold: float, config: NNDescentConfig = NNDescentConfig()
) -> tuple[DataFrame, float]:
    """Return the refined graph and its audited recall. Only uncrowded recall determines whether another pass runs."""
    nodes = nodes.select(
        "node", "space", "vector", lit(1).alias("copies"), lit(0).alias("component_id")
    )
    audit_columns = {
        "crowded": col("crowded").eqNullSafe(True),
        "linked": coalesce("links", lit(0)),
    }
    for pass_index, graph in enumerate(iter_refined_graphs(nodes, threshold, config)):
        node_results = nodes.join(
            summarize_neighbour_lists(graph, threshold, config), "node", "left"
        ).withColumns(audit_columns)
        audit = audit_recall(node_results, threshold, config, seed=pass_index)
        if (recall := audit.recall_of(crowded=False)) >= config.target_recall:
            return graph, audit.recall
    log.warning(
        "Recall is %.3f after %d passes, short of %.3f",
        recall,
        config.max_passes,
        config.target_recall,
    )
    return graph, audit.recall
