"""Language identification with a nearest-centroid classifier on TF-IDF vectors of hashed character n-grams.

Spherical k-means fits several centroids per language, so different scripts, registers or spellings are
not averaged together. Texts that are far from every centroid are rejected. The rejection threshold
depends on text length, because short texts have low similarity to every centroid.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, try_element_at, xxhash64

from shelfpulse.functions.literals import typed_literal
from shelfpulse.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    slice_text_batches,
    texts_of,
)
from shelfpulse.llm.skew import is_in_hash_sample
from shelfpulse.llm.terms import SparseRows, character_grams, count_terms

HASH_BITS = 16
UNDETERMINED = "und"
# Caps the model size at 256 MB, given 4 bytes per hash bucket.
MAX_CENTROIDS = 1024
CLUSTERING_STEPS = 8
# Clusters smaller than this fraction of the language's mean cluster size are dropped as noise.
MIN_CLUSTER_FRACTION = 0.2

PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"


def _compute_tfidf_vectors(
    texts: list[bytes], idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the L2-normalised TF-IDF vector and n-gram count of each text."""
    counts = count_terms(texts, character_grams, HASH_BITS)
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    norms = np.sqrt(counts.sums(np.square(weights)))
    return counts._replace(values=weights / counts.spread(norms)), counts.sums(
        counts.values
    )


def _expected_cosine(ngram_counts: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Estimate the cosine between a distribution and a sample of it, with variance proportional to 1 / ngram_counts."""
    return np.sqrt(ngram_counts / (ngram_counts + noise))


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier. The columns of ``centroids`` align with ``languages`` and ``noise``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    noise: np.ndarray

    def _predict(self, texts: list[bytes], min_score_ratio: float) -> pa.Array:
        vectors, ngram_counts = _compute_tfidf_vectors(texts, self.idf)
        cosines = vectors.times(self.centroids)
        nearest = cosines.argmax(axis=1)
        has_letter = np.array(
            [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
        )
        scores = np.where(
            has_letter, cosines.max(axis=1).clip(0, 1).astype(np.float64), 0
        )
        languages = np.where(
            has_letter, np.array(self.languages, object)[nearest], UNDETERMINED
        )
        rejected = scores <= min_score_ratio * _expected_cosine(
            ngram_counts, self.noise[nearest]
        )
        columns = [pa.array(languages, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    def identify(self, text: Column | str, min_score_ratio: float = 0.4) -> Column:
        """Classify the full text and return a struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

        The score is the cosine similarity to the nearest centroid; ties are broken alphabetically by language.
        A text is rejected unless its score exceeds ``min_score_ratio`` times the expected score for that
        language and length. Rejected texts still report their nearest language. Null texts and texts without
        letters are rejected as ``und`` with score 0, as is every text if the model had no usable training data.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch([texts], ["text"])])
            return pa.concat_arrays(
                [self._predict(texts_of(batch), min_score_ratio) for batch in slices]
            )

        return arrow_udf(predict_batch, PREDICTION_TYPE)(text)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per hash bucket. Partitions emit partial counts, with the row count in an extra bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(2**HASH_BITS + 1, np.int64)
        for batch in slice_text_batches(batches):
            buckets = count_terms(texts_of(batch), character_grams, HASH_BITS).columns
            totals += np.bincount(buckets, minlength=len(totals))
            totals[-1] += len(batch)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts = map_batches(texts, count_partition, "bucket int, documents bigint")
    bucket_counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    totals = np.zeros(2**HASH_BITS + 1)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["documents"].to_numpy()
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: SparseRows, ngram_counts: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, float]:
    """Fit spherical k-means and return the centroids and the median noise implied by row-to-centroid distances.

    Distances are computed leave-one-out, so the noise estimate generalises to unseen texts.
    """
    assignments = np.arange(len(ngram_counts)) % num_clusters
    for _ in range(CLUSTERING_STEPS):
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)
        previous_assignments = assignments
        flat_indices = vectors.spread(assignments) << HASH_BITS | vectors.columns
        sums = np.bincount(
            flat_indices, vectors.values, num_clusters << HASH_BITS
        ).reshape(num_clusters, -1)
        active_clusters = np.flatnonzero(
            cluster_sizes >= MIN_CLUSTER_FRACTION * len(ngram_counts) / num_clusters
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums[active_clusters] / norms[active_clusters, None]).astype(
            np.float32
        )
        cosines = vectors.times(np.ascontiguousarray(centroids.T))
        assignments = active_clusters[cosines.argmax(axis=1)]

    assigned_norms = norms[assignments]
    in_centroid = assignments == previous_assignments
    dot_products = cosines.max(axis=1) * assigned_norms - in_centroid
    cosines_sq = np.square(dot_products) / np.maximum(
        assigned_norms**2 - in_centroid * (2 * dot_products + 1), 1e-3
    )
    return centroids, max(
        1.0, float(np.median(ngram_counts * (1 / cosines_sq.clip(1e-3, 1) - 1)))
    )


def fit_language_model(
    documents: DataFrame,
    num_clusters: int = 4,
    rows_per_language: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on the full text of documents with a non-null language.

    IDF is computed over all labelled documents. Each language's ``num_clusters`` centroids are fitted in
    one task on at most ``rows_per_language`` documents, sampled by id hash. Duplicate rows and texts without
    letters do not contribute to them. Raises ValueError if the centroid count would exceed ``MAX_CENTROIDS``.
    """
    labelled = documents.select(
        xxhash64(id_column), col(language_column).cast("string"), text_column
    )
    labelled = labelled.toDF("lot", "language", "text").dropna(subset="language")
    language_counts = dict(
        labelled.groupBy("language").count().limit(MAX_CENTROIDS + 1).collect()
    )
    if len(language_counts) * num_clusters > MAX_CENTROIDS:
        raise ValueError(
            f"There are too many languages for {num_clusters} centroids each"
        )
    idf = _inverse_document_frequencies(labelled.select("text"))

    def vectorize(texts: list[bytes]) -> Columns:
        vectors, ngram_counts = _compute_tfidf_vectors(texts, idf)
        return (
            to_list_array(vectors.columns, vectors.bounds),
            to_list_array(vectors.values, vectors.bounds),
            ngram_counts,
        )

    def fit_language(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("lot").slice(0, rows_per_language)
        vectors = SparseRows.of_lists(rows["columns"], rows["values"])
        centroids, noise = _fit_spherical_kmeans(
            vectors, rows["grams"].to_numpy(), num_clusters
        )
        common_fields = {"language": rows["language"][0].as_py(), "noise": noise}
        return pa.Table.from_pylist(
            [
                {**common_fields, "centroid": centroid.tobytes()}
                for centroid in centroids
            ]
        )

    row_count = try_element_at(
        typed_literal(language_counts, "map<string, bigint>"), col("language")
    )
    sample = labelled.filter(
        is_in_hash_sample(col("lot"), row_count, rows_per_language)
    )
    sample = sample.groupBy(struct("language", "lot").alias("key")).agg(
        F.max("text").alias("text")
    )
    vectors = map_texts(
        sample,
        "key",
        "text",
        vectorize,
        "columns array<int>, values array<float>, grams bigint",
    )
    centroid_rows = (
        vectors.filter("grams > 0")
        .select("key.*", "columns", "values", "grams")
        .groupBy("language")
        .applyInArrow(fit_language, "language string, noise double, centroid binary")
        .collect()
    )
    fallback_rows = [(UNDETERMINED, 1.0, np.zeros_like(idf).tobytes())]
    languages, noise, centroids = zip(*(sorted(centroid_rows) or fallback_rows))
    matrix = np.column_stack(
        [np.frombuffer(centroid, np.float32) for centroid in centroids]
    )
    return LanguageModel(idf, list(languages), matrix, np.array(noise))
