"""Near-duplicate detection with SimHash (Charikar 2002), using an inverted index over fingerprint bytes."""

import itertools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lower,
    lpad,
    struct,
    to_json,
    xxhash64,
)

from shelfpulse.llm.batches import map_texts, split_text_windows
from shelfpulse.llm.byte_index import MAX_POSTING_LIST_SIZE, find_spanning_edges
from shelfpulse.llm.skew import collapse_duplicates, join_to_duplicates
from shelfpulse.operators.identity import connected_components
from shelfpulse.operators.keyed import first_per_key
from shelfpulse.sources.matching import broadcast_if_small
from shelfpulse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles per text window. On bytes, ``lower`` and ``split`` handle only ASCII."""
    overlap, has_full_shingle = [], False
    for window in split_text_windows(text):
        words = overlap + window.lower().split()
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
        overlap = words[max(0, len(words) - shingle_words + 1) :]
    if overlap and not has_full_shingle:
        yield iter([b" ".join(overlap)])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        digests = b"".join(
            map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def fingerprints(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and 64-bit ``fingerprint``, the bitwise strict majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted. A
    text shorter than ``shingle_words`` forms one shingle; a null text or one without words has fingerprint zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[list[int]]:
        return [[_fingerprint(text, shingle_words) for text in texts]]

    return map_texts(
        documents, id_column, text_column, fingerprint_batch, "fingerprint bigint"
    )


def find_near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_posting_list_size: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return the integer id, hexadecimal ``fingerprint`` and ``component_id`` of every input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``;
    the search is exact. ``component_id`` is the smallest id in the connected component. Null and empty
    texts all have fingerprint zero, so they share a component, as do rows with the same id. Rows with
    a null id are never matched and get a null component.
    """
    fingerprinted = fingerprints(documents, shingle_words, id_column, text_column).toDF(
        "id", "fingerprint"
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    distinct = materialize(
        collapse_duplicates(fingerprinted, "fingerprint"), "distinct-fingerprints"
    )
    roots = connected_components(
        find_spanning_edges(distinct, max_distance, max_posting_list_size)
    )
    components = distinct.join(roots, "node", "left").select(
        "fingerprint", "salts", coalesce("root", "node").alias("component_id")
    )
    return join_to_duplicates(fingerprinted, components, "fingerprint").select(
        col("id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_representatives(
    documents: DataFrame, components: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep the documents whose id equals their ``component_id`` in ``components``, preserving all columns.

    Rows sharing such an id are deduplicated to the one with the smallest hash. Rows with a null id are all kept.
    Texts are shuffled only if there are too many ids to remove for a broadcast join.
    """
    is_representative = bool_and(col(id_column) == col("component_id")).alias("named")
    id_stats = (
        components.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(is_representative, count("*").alias("rows"))
    )
    duplicates = materialize(id_stats.filter("NOT named OR rows > 1"), "surplus-ids")
    num_ids, num_repeated_representatives = duplicates.agg(
        count("*"), count_if("named")
    ).first()

    deduplicated = documents.join(
        broadcast_if_small(duplicates.select(id_column), num_ids),
        id_column,
        "left_anti",
    )
    if num_repeated_representatives:
        repeated = documents.join(
            duplicates.filter("named").select(id_column), id_column, "left_semi"
        )
        record = struct("*")
        ranked = repeated.select(
            col(id_column), record, xxhash64(to_json(record))
        ).toDF("id", "row", "rank")
        deduplicated = deduplicated.union(
            first_per_key(ranked, ["id"], "rank").select("row.*")
        )
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))
