"""Entity resolution: link the ids of a product across platforms, renames and relaunches."""

from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
)

from shelfpulse.functions.arrow import map_chunks
from shelfpulse.functions.text import normalize_text_key
from shelfpulse.operators.keyed import lookup
from shelfpulse.sources.scratch import materialize

# A task holds about this many edges in memory at a time.
EDGES_PER_CHUNK = 500_000


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``: the minimum of ``node`` and all its neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("least")
    )
    return lookup(edges, min_neighbours, ["node"], "inner")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step over edges directed from the larger node to the smaller."""
    bidirectional = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional).filter(
        col("neighbour") > col("node")
    )
    large_star = _with_min_neighbour(
        larger_neighbours.select("neighbour", "least").toDF("node", "neighbour")
    )
    small_star = large_star.select(explode(array("node", "neighbour")), "least").toDF(
        "node", "neighbour"
    )
    return small_star.filter(col("node") != col("neighbour")).distinct()


def _union_find_stars(edges: pa.Table) -> pa.Table:
    """Reduce a chunk of edges to a star forest with the same connected components, using union-find."""
    parent = {}

    def find_root(node: Hashable) -> Hashable:
        while node in parent:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for endpoints in zip(*edges.to_pydict().values()):
        min_root, max_root = sorted(map(find_root, endpoints))
        if min_root != max_root:
            parent[max_root] = min_root
    nodes = list(parent)
    return pa.table([nodes, list(map(find_root, nodes))], schema=edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or(col("end") == 0).alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").isEmpty()


def connected_components(
    links: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``links`` has two columns. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): a path of n edges takes about log n iterations, and a
    node's neighbours are only ever aggregated or joined, never collected in one place. To save iterations,
    each task also contracts the paths that lie within a chunk of its own edges.
    """

    def contract_locally(edges: DataFrame) -> DataFrame:
        return materialize(
            map_chunks(edges, _union_find_stars, edges_per_chunk), "edges"
        )

    edges = contract_locally(
        links.toDF("node", "neighbour")
        .filter(col("node") != col("neighbour"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = contract_locally(_contract_edges(edges))
    return edges.toDF("node", "root")


def build_identity_groups(history: DataFrame) -> DataFrame:
    """Assign each product id to a group of ids transitively linked by shared names, ignoring case and spacing.

    An id is linked only to the smallest id for each of its names, so a name that many ids share produces
    one edge per id rather than one per pair.
    """
    raw_names = history.select("product_id", "product_name").distinct()
    name_key = nullif(normalize_text_key("product_name"), lit("")).alias("name_key")
    names = raw_names.select("product_id", name_key).distinct()
    owners = names.groupBy("name_key").agg(F.min("product_id").alias("owner"))
    names_with_owner = materialize(lookup(names, owners, ["name_key"]), "product-names")

    has_name = isnotnull("name_key")
    roots = connected_components(
        names_with_owner.filter(has_name).select("product_id", "owner")
    )
    # Every name has exactly one owner, so summing owned names over a group gives its distinct name count.
    owned_name_count = count_if(has_name & (col("owner") == col("product_id"))).alias(
        "owned_names"
    )
    members = (
        names_with_owner.groupBy("product_id")
        .agg(owned_name_count)
        .join(roots.withColumnRenamed("node", "product_id"), "product_id", "left")
        .withColumn("group_id", coalesce("root", "product_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("owned_names").alias("name_count")
    )
    return lookup(members.select("product_id", "group_id"), groups, ["group_id"])
