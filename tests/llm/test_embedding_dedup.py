"""Tests for NN-descent and the resulting connected components, compared against brute force."""

import numpy as np
import pytest

from shelfpulse.llm.embedding_dedup import find_near_duplicate_vectors
from shelfpulse.llm.nn_descent import (
    NNDescentConfig,
    audit_recall,
    build_neighbour_graph,
)
from shelfpulse.llm.tables import SCHEMAS
from tests.llm.support import find_connected_components, add_conflicting_columns


def brute_force_dedup(rows, threshold=0.98):
    ids, vectors, labels = zip(*rows)
    normed = np.array(vectors, np.float32).astype(np.float64)
    normed /= np.linalg.norm(normed, axis=1, keepdims=True)
    adjacency = (
        (normed @ normed.T >= threshold)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (node, degree, roots[node], roots[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1).tolist())
    ]


def make_clustered_vectors():
    """Generate noise, clusters of 2 to 300 near-duplicates, a loose cluster, a chain and duplicates, with two labels."""
    rng = np.random.default_rng(5)
    clusters = [rng.normal(size=(900, 32))]
    for size, spread in [
        *[(2, 0.08)] * 30,
        (5, 0.05),
        (12, 0.08),
        (25, 0.1),
        (300, 0.06),
        (150, 0.14),
        (40, 0),
    ]:
        clusters.append(rng.normal(size=32) + spread * rng.normal(size=(size, 32)))
    angles = np.arange(15)[:, None] * 0.17
    clusters += [
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        clusters[1],
        clusters[34][:9],
    ]
    vectors = rng.permutation(np.concatenate(clusters))
    return [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors)
    ]


def brute_force_dedup_in_blocks(vectors, threshold=0.98):
    """Like ``brute_force_dedup``, for single-label vectors with sequential IDs and too many edges to materialize."""
    normed = vectors.astype(np.float32).astype(np.float64)
    normed /= np.linalg.norm(normed, axis=1, keepdims=True)
    adjacency = np.concatenate(
        [
            np.packbits(block @ normed.T >= threshold, axis=1)
            for block in np.array_split(normed, 40)
        ]
    )
    roots = np.full(len(normed), -1)
    for root in range(len(normed)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            neighbour_mask = np.unpackbits(
                np.bitwise_or.reduce(adjacency[frontier]), count=len(normed)
            )
            frontier = np.flatnonzero(neighbour_mask & (roots < 0))
    degrees = (np.bitwise_count(adjacency).sum(axis=1) - 1).tolist()
    return [
        (node, degrees[node], root, root == node)
        for node, root in enumerate(roots.tolist())
    ]


def make_cluster_with_boundary_and_bridge():
    """Generate 20,000 near-duplicates, boundary vectors that each match one of them, and a bridge to 60 more.

    Some boundary vectors also connect an outer vector to the cluster.
    """
    rng = np.random.default_rng(3)
    centre = np.eye(64)[0]
    step = np.arccos(0.98) - 0.002
    offsets = 0.004 * rng.normal(size=(20_000, 64)) * (1 - centre)

    def rotate_from_centre(member_offsets, angle):
        norms = np.linalg.norm(member_offsets, axis=1, keepdims=True)
        angles = np.arctan(norms) + angle
        return np.cos(angles) * centre + np.sin(angles) * member_offsets / norms

    boundary = rotate_from_centre(offsets[:41], step)
    outer = rotate_from_centre(offsets[:10], 2 * step)
    second_cluster = rotate_from_centre(
        offsets[40:41], step + 0.03
    ) + 0.001 * rng.normal(size=(60, 64))
    return rng.permutation(
        np.concatenate(
            [
                centre + offsets,
                boundary,
                outer,
                second_cluster,
                rng.normal(size=(500, 64)),
            ]
        )
    )


def make_cluster_and_borderline_pairs():
    """Generate 3,000 near-duplicates, noise, 15 pairs just above the threshold, and a duplicate of one pair member."""
    rng = np.random.default_rng(4)
    anchors, orthogonals = np.linalg.qr(rng.normal(size=(32, 32)))[0][:30].reshape(
        2, 15, 32
    )
    rotated = np.cos(0.19) * anchors + np.sin(0.19) * orthogonals
    cluster = 1 + 0.01 * rng.normal(size=(3_000, 32))
    noise = rng.normal(size=(1_500, 32))
    return np.concatenate([cluster, noise, anchors, rotated, anchors[:1]])


def make_embeddings_df(spark, vectors):
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def make_nodes_df(spark, vectors):
    rows = [(node, "one", vector.tolist()) for node, vector in enumerate(vectors)]
    return (
        spark.createDataFrame(rows, "node bigint, space string, vector array<double>")
        .coalesce(2)
        .cache()
    )


def test_synthetic_clusters_match_brute_force(spark):
    rows = make_clustered_vectors()
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), tile_side=64
    )
    assert sorted(tuple(row[:4]) for row in result_df.collect()) == brute_force_dedup(
        rows
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate(
        [1 + 0.01 * rng.normal(size=(3_000, 32)), rng.normal(size=(6_000, 32))]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    # With tile_side=1, a pairwise comparison of the cluster would need millions of tiles.
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]), tile_side=1
    )
    summary = result_df.groupBy("n_links", "kept").count().collect()
    assert sorted(summary) == [
        (0, True, 6_000),
        (2_999, False, 2_999),
        (2_999, True, 1),
    ]


def test_boundary_and_bridged_vectors_merge_into_large_cluster(spark):
    vectors = make_cluster_with_boundary_and_bridge()
    actual = sorted(
        tuple(row[:4])
        for row in find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors)
        ).collect()
    )
    expected = brute_force_dedup_in_blocks(vectors)
    assert (
        sum(is_kept for *_, is_kept in actual)
        == sum(is_kept for *_, is_kept in expected)
        == 501
    )
    assert actual == expected


def test_nn_descent_improves_initial_recall_and_audit_estimates_it(spark):
    vectors = np.random.default_rng(1).normal(size=(1_000, 3))
    normed = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_edge_count = (normed @ normed.T >= 0.98).sum() - len(normed)
    recalls = []
    for steps in (0, 6):
        config = NNDescentConfig(trees=2, leaf_size=5, max_steps=steps, max_passes=1)
        graph, audited_recall = build_neighbour_graph(
            make_nodes_df(spark, vectors), 0.98, config
        )
        recalls.append(graph.filter("cosine >= 0.98").count() / true_edge_count)
        assert audited_recall == pytest.approx(recalls[-1], abs=0.05)
    assert recalls[0] < 0.6 and recalls[1] > 0.95


def test_exact_search_recovers_missed_pairs_despite_large_cluster(spark):
    vectors = make_cluster_and_borderline_pairs()
    config = NNDescentConfig(trees=1, leaf_size=40, max_steps=0, max_passes=1)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), descent=config, tile_side=512
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, 1.0) for row in brute_force_dedup_in_blocks(vectors)
    ]


def test_saturated_neighbour_list_is_audited_against_all_true_edges(spark):
    vectors = 1 + 0.01 * np.random.default_rng(6).normal(size=(100, 16))
    graph, audited_recall = build_neighbour_graph(
        make_nodes_df(spark, vectors), 0.98, NNDescentConfig(max_steps=0, max_passes=1)
    )
    assert audited_recall == pytest.approx(
        graph.filter("cosine >= 0.98").count() / (100 * 99)
    )


def test_audit_detects_split_components_and_stratifies_by_node_type_and_space(spark):
    split = [(node, "split", [1.0, 0.0], 1, node % 2, 100, True) for node in range(101)]
    connected = [
        (node, "mixed", [1.0, 0.0], 1, 200, 899, True) for node in range(200, 1_100)
    ]
    missed = [(node, "mixed", [0.0, 1.0], 1, node, 0, False) for node in (2_000, 2_001)]
    paired = [
        (node, "sound", [0.0, 1.0], 3, 3_000, 3, False) for node in (3_000, 3_001)
    ]
    columns = ["node", "space", "vector", "copies", "component_id", "linked", "crowded"]
    audit = audit_recall(
        spark.createDataFrame(split + connected + missed + paired, columns),
        0.98,
        NNDescentConfig(),
    )
    assert (audit.recall, audit.short_spaces(0.99), audit.proven_spaces(0.99)) == (
        0.5,
        ["mixed", "split"],
        [],
    )


def test_neighbour_list_grows_when_saturated(spark):
    rng = np.random.default_rng(2)
    clusters = [
        rng.normal(size=16) + 0.01 * rng.normal(size=(size, 16))
        for size in (1, 4, 5, 20, 50)
    ]
    graph, _ = build_neighbour_graph(
        make_nodes_df(spark, np.concatenate(clusters)), 0.98
    )
    neighbour_counts = dict(graph.dropna().groupBy("node").count().collect())
    assert [neighbour_counts[node] for node in (0, 1, 5, 10, 30)] == [4, 4, 8, 32, 32]


def test_invalid_or_incomparable_vectors_have_no_edges(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    duplicate_rows = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [3e38, 3e38], 1),
        (32, [1e-44, 1e-44], 1),
    ]
    embeddings = spark.createDataFrame(
        [*rows, *duplicate_rows, (None, [1.0, 1.0], 1)], SCHEMAS["embeddings"]
    )
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(
            embeddings, "id", "node", "vector", "kept", "component_id"
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, True)
    ]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicate_rows]
    assert sorted((tuple(row[:4]) for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )
