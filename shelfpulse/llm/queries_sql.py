"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_FINITE_VECTORS = """
SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

NEAREST_VECTORS = f"""
WITH steps AS (SELECT vec_id, list_transform(v, lambda x: floor(256 * x)) AS v FROM ({_FINITE_VECTORS})),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM steps q JOIN steps c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
