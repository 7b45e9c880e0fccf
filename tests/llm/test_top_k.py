"""Tests for exact top-k search, compared against brute force."""

import random

import duckdb
import pytest

from shelfpulse.llm.queries import nearest_vectors
from shelfpulse.llm.queries_sql import NEAREST_VECTORS
from shelfpulse.llm.top_k import top_k
from tests.llm.support import add_conflicting_columns, write_corpus

INTEGER_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, candidates, k, exclude_self):
    expected = []
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if not exclude_self or vec_id != query_id
        ]
        top_matches = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    ("largest", "exclude_self"), [(1, True), (1, False), (2**29, True)]
)
def test_matches_brute_force_with_multiple_tiles_and_ties(spark, largest, exclude_self):
    rng = random.Random(4)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(rng.choice([3, 4]))])
        for vec_id in range(600)
    ]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows + rows[:50], INTEGER_EMBEDDINGS_SCHEMA),
        "id",
        "score",
        "rank",
        "shard",
    )
    result_df = top_k(
        vectors.filter("vec_id % 7 = 0"),
        vectors,
        5,
        exclude_self,
        tile_values=250,
        fan_in=3,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows[::7], rows, 5, exclude_self
    )


def test_float_embeddings_are_scored_as_doubles(spark):
    rows = [(0, [0.5, 0.25]), (1, [2.0, -1.0]), (2, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted(top_k(vectors, vectors, 2).collect()) == brute_force_top_k(
        rows, rows, 2, exclude_self=False
    )


def test_invalid_vectors_are_excluded_and_overflowing_scores_are_clamped(
    spark, tmp_path
):
    nan, inf = float("nan"), float("inf")
    vectors = {0: [1.0, -0.001], 1: [0.5, 1.0], 2: [], 3: [3e38, 0.0], None: [1.0, 1.0]}
    vectors |= {50: None, 100: [nan, 1.0], 150: [None, 1.0], 200: [-inf, 1.0]}
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        embeddings=[(vec_id, vector, None) for vec_id, vector in vectors.items()],
    )
    assert sorted(nearest_vectors(spark, corpus_dir).collect()) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 32_512),
        (0, 3, 2, 0),
    ]


def test_single_row_with_exclude_self_returns_no_matches(spark):
    single_row_df = spark.createDataFrame([(0, [1, 2])], INTEGER_EMBEDDINGS_SCHEMA)
    assert top_k(single_row_df, single_row_df, 5, exclude_self=True).isEmpty()


def test_sample_vectors_match_sql(spark, large_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
    assert sorted(nearest_vectors(spark, large_dir).collect()) == sorted(
        conn.sql(NEAREST_VECTORS).fetchall()
    )
