"""Tests for SimHash fingerprints and connected components, compared against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from shelfpulse.llm.byte_index import find_spanning_edges
from shelfpulse.llm.queries import simhash_duplicates
from shelfpulse.llm.simhash import (
    fingerprints,
    keep_representatives,
    find_near_duplicate_components,
)
from shelfpulse.llm.tables import read_corpus
from tests.llm.support import (
    find_connected_components,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(hashes_by_id, max_distance=4):
    ids = list(hashes_by_id)
    hashes = np.array(list(hashes_by_id.values()), np.uint64)
    edges = np.argwhere(
        np.triu(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance, 1)
    )
    return find_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])


def make_clustered_hashes():
    """Generate random hashes, chains of hashes a small Hamming distance apart, and one dense cluster."""
    rng, hashes = random.Random(3), set()
    for _ in range(700):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            hashes.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
    centre = rng.getrandbits(64)
    hashes.update(centre ^ rng.getrandbits(22) << 42 for _ in range(400))
    for positions in itertools.combinations(range(8), 4):
        value = rng.getrandbits(64)
        hashes.update(
            [value, value ^ sum(128 << 8 * position for position in positions)]
        )
    return dict(enumerate(sorted(hashes)))


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a b c",
        "a\x0bb\x0cc\rd",
        "ÄB c\x1cd \x85 İ",
        "x " * 9,
    ]
    texts += ["a" + " " * 600_000 + "b", "w" * 700_000, generate_text("gr", 80_000, 1)]
    actual = dict(fingerprints(make_documents_df(spark, texts)).collect())
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "list_limit"), [(4, 100_000), (4, 60), (2, 100_000), (6, 100_000)]
)
def test_byte_index_components_match_brute_force(spark, max_distance, list_limit):
    hashes = make_clustered_hashes()
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in hashes.items()
    ]
    edges = find_spanning_edges(
        spark.createDataFrame(signed_rows, "node bigint, fingerprint bigint"),
        max_distance,
        list_limit,
    )
    assert find_connected_components(hashes, edges.collect()) == brute_force_components(
        hashes, max_distance
    )


def test_rejects_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError):
        find_spanning_edges(
            spark.createDataFrame([], "node bigint, fingerprint bigint"), 8
        )


def test_sample_documents_match_brute_force(spark, data_dir):
    hashes = {
        row.doc_id: plain_fingerprint(row.text)
        for row in read_corpus(spark, data_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(hashes).items()
    ]
    assert sorted(simhash_duplicates(spark, data_dir).collect()) == sorted(expected)


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text("ka", 900, 1)
    other_text = generate_text("ka", 900, 2)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, text + " tail"),
        (7, other_text),
        (7, other_text),
        (1, None),
        (2, ""),
        (None, text),
    ]
    rows += [(100 + i, text) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    documents = add_conflicting_columns(
        documents, "id", "fingerprint", "component_id", "row", "rank", "salt", "named"
    )
    documents = documents.select(*reversed(documents.columns))

    components_df = find_near_duplicate_components(documents)
    actual = {row.doc_id: row.component_id for row in components_df.collect()}
    assert components_df.count() == len(rows)
    assert actual == {
        5: 3,
        3: 3,
        9: 3,
        7: 7,
        1: 1,
        2: 1,
        None: None,
        **{100 + i: 3 for i in range(300)},
    }
    deduplicated_df = keep_representatives(documents, components_df)
    assert deduplicated_df.columns == documents.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        3,
        7,
        None,
    ]
