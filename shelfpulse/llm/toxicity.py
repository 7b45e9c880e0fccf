"""Toxicity scoring with a factorization machine over hashed words and word stems.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined with
the mention of a group, where each term is harmless alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    xxhash64,
)

from shelfpulse.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    slice_text_batches,
    texts_of,
)
from shelfpulse.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from shelfpulse.llm.simhash import fingerprints
from shelfpulse.llm.skew import is_in_hash_sample
from shelfpulse.llm.terms import SparseRows, count_terms, words_and_stems
from shelfpulse.sources.scratch import materialize

HASH_BITS = 22
THRESHOLD = 0.3
# Added to every text's term count so that a single word cannot dominate a short text.
PADDING_TERMS = 100
# Additive smoothing: the prior weight of every term in each class.
PRIOR_WEIGHT = 0.1
NEUTRAL_PRIOR_SCALE = 0.1
# Maximum SimHash Hamming distance for near-duplicate training texts. One in 10^8 unrelated pairs is this close.
NEAR_DUPLICATE_DISTANCE = 10


def _term_weights(texts: list[bytes]) -> SparseRows:
    """Weight each term by the square root of its relative frequency, so texts of any length have similar norms."""
    counts = count_terms(texts, words_and_stems, HASH_BITS)
    lengths = counts.spread(1 + counts.sums(counts.values) / PADDING_TERMS)
    return counts._replace(values=np.sqrt(counts.values / lengths).astype(np.float32))


def _extract_features(texts: list[bytes], buckets: np.ndarray) -> SparseRows:
    """Return the weights of the terms in ``buckets`` (sorted ascending), indexed by position in that array."""
    weights = _term_weights(texts)
    in_vocab = np.flatnonzero(np.isin(weights.columns, buckets, kind="table"))
    columns = np.searchsorted(buckets, weights.columns[in_vocab])
    return SparseRows(
        np.searchsorted(in_vocab, weights.bounds), columns, weights.values[in_vocab]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the hash buckets it uses as features."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic.

        Null texts and texts without words are scored from the bias alone. Identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            slices = map(
                texts_of, slice_text_batches([pa.record_batch([texts], ["text"])])
            )
            features = (
                _extract_features(text_slice, self.buckets) for text_slice in slices
            )
            return pa.array(
                np.concatenate([self.machine.probabilities(rows) for rows in features])
            )

        return arrow_udf(score_batch, "double")(text)


def _term_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum the weights and squared weights per bucket for a partition's clean and toxic texts."""
    totals = np.zeros((2, 2 << HASH_BITS), np.float32)
    for batch in slice_text_batches(batches):
        weights = _term_weights(texts_of(batch))
        indices = (
            weights.spread(batch["label"].to_numpy()) << HASH_BITS | weights.columns
        )
        for total, values in zip(totals, (weights.values, np.square(weights.values))):
            # Multiples of 1/64 sum without rounding error, so the model does not depend on the partitioning.
            np.add.at(total, indices, np.ceil(values * 64) / 64)
    totals = totals.reshape(4, -1)
    nonzero_buckets = np.flatnonzero(totals.any(axis=0))
    yield nonzero_buckets, *totals[:, nonzero_buckets]


def _select_terms(sample: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Select feature buckets, half by salience and half by frequency; return them sorted, with their salience.

    Salience is the absolute log ratio of a term's mean weights in the two classes, minus two standard errors
    to filter out noise. A frequent term with zero salience may still matter in pairwise interactions.
    """
    num_clean, num_toxic = sample.agg(
        *(count_if(col("label") == label) + 1 for label in (0, 1))
    ).first()
    sum_columns = ("clean", "toxic", "clean_squares", "toxic_squares")
    partials = map_batches(
        sample,
        _term_totals,
        "bucket int, " + ", ".join(f"{name} float" for name in sum_columns),
    )
    totals = partials.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    clean, toxic = (col(name) + PRIOR_WEIGHT for name in sum_columns[:2])
    clean_squares, toxic_squares = (
        col(name) + 2 * PRIOR_WEIGHT**2 for name in sum_columns[2:]
    )
    std_error = sqrt(clean_squares / clean**2 + toxic_squares / toxic**2)
    salience = greatest(
        F.abs(log(toxic / num_toxic * num_clean / clean)) - 2 * std_error, lit(0.0)
    )
    scored = totals.select(
        "bucket", salience.alias("salience"), (clean + toxic).alias("weight")
    )
    # Use few partitions: there is at most one row per hash bucket, and each partition sends its top rows to one task.
    scored = scored.coalesce(8)

    salient, frequent = (
        scored.orderBy(desc(key), "bucket").limit(max_terms // 2)
        for key in ("salience", "weight")
    )
    selected = salient.union(frequent).toArrow()
    buckets, first_indices = np.unique(selected["bucket"].to_numpy(), return_index=True)
    return buckets, selected["salience"].to_numpy()[first_indices]


def _key_by_id_and_label(sample: DataFrame) -> DataFrame:
    return sample.select(struct("id", "label").alias("key"), "text")


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates of any text with the same label and a smaller id. The sample must be bounded in size.

    Otherwise the model would learn every harmless word in a heavily duplicated toxic text as toxic.
    """
    table = (
        fingerprints(_key_by_id_and_label(sample), id_column="key")
        .select("key.*", "fingerprint")
        .toArrow()
        .sort_by("id")
    )
    hashes = table["fingerprint"].to_numpy().view(np.uint64)
    labels = table["label"].to_numpy()
    is_duplicate = np.zeros(len(table), bool)
    for i in range(len(table)):
        is_duplicate[i] = (
            labels[i]
            in labels[:i][
                np.bitwise_count(hashes[:i] ^ hashes[i]) <= NEAR_DUPLICATE_DISTANCE
            ]
        )
    if not is_duplicate.any():
        return sample
    duplicate_ids = sample.sparkSession.createDataFrame(
        table.select(["id"]).filter(is_duplicate)
    )
    return sample.join(broadcast(duplicate_ids), "id", "left_anti")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 8_000,
    max_terms: int = 4_096,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full text of documents labeled 0 or 1 in ``labels``; other labels are ignored.

    Training uses at most ``rows_per_label`` documents per label, sampled by id hash, and at most
    ``max_terms`` features. Their product bounds the data collected to the driver. Duplicate rows count
    once, as do near-duplicates with the same label. A document with conflicting labels takes the highest.
    With no labels, no text is scored as toxic.
    """
    labeled = (
        labels.select(id_column, col(label_column).cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    labeled = labeled.dropna().groupBy("id").agg(F.max("label").alias("label"))
    id_hash = xxhash64("id")
    counts = dict(labeled.groupBy("label").count().collect())

    def sample_label(label: int) -> DataFrame:
        candidates = labeled.filter(
            (col("label") == label)
            & is_in_hash_sample(id_hash, counts.get(label, 0), rows_per_label)
        )
        return candidates.orderBy(id_hash).limit(rows_per_label)

    texts = documents.select(id_column, text_column).toDF("id", "text")
    sample = texts.join(broadcast(sample_label(0).union(sample_label(1))), "id")
    sample = materialize(
        sample.groupBy("id", "label").agg(F.max("text").alias("text")),
        "toxicity-sample",
    )
    sample = _drop_near_duplicates(sample)
    buckets, salience = _select_terms(sample.select("label", "text"), max_terms)

    def featurize(texts: list[bytes]) -> Columns:
        features = _extract_features(texts, buckets)
        return to_list_array(features.columns, features.bounds), to_list_array(
            features.values, features.bounds
        )

    table = map_texts(
        _key_by_id_and_label(sample),
        "key",
        "text",
        featurize,
        "columns array<int>, values array<float>",
    )
    table = table.select("key.*", "columns", "values").toArrow().sort_by("id")
    features = SparseRows.of_lists(table["columns"], table["values"])
    prior_scale = np.square(salience) + NEUTRAL_PRIOR_SCALE
    return ToxicityModel(
        buckets,
        fit_factorization_machine(
            features, table["label"].to_numpy(), prior_scale, training
        ),
    )
