"""Validation, conversion and similarity helpers for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, forall, transform, when

from shelfpulse.llm.batches import to_padded_matrix


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and every component is a finite number. Spark orders NaN above infinity."""
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    ).eqNullSafe(True)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), clamped to the bigint range. Non-finite vectors give null."""
    quantized = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_finite(vector), quantized)


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    # Scale by the largest component first so that the squares do not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two finite, non-zero vectors of the same dimension."""

    def compute_cosine(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", normalize_rows(left_batch), normalize_rows(right_batch)
            )
        )

    return arrow_udf(compute_cosine, "double")(left, right)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise inner products of the rows of ``left`` and ``right``, treating missing components as zero."""
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T
