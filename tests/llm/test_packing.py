"""Tests for best-fit bin packing with variable bin capacities."""

import random
from collections import Counter, defaultdict

from shelfpulse.llm.packing import SEQUENCE_LENGTHS, pack_sequences
from shelfpulse.llm.queries import packed_sequences, token_counts
from tests.llm.support import add_conflicting_columns

COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


def make_lengths_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")


def validate_and_collect_bins(plan):
    """Return each bin's capacity and document IDs, asserting that its chunks neither overlap nor overflow."""
    chunks_by_bin = defaultdict(list)
    for row in sorted(
        (row for row in plan if row.bin_id is not None),
        key=lambda row: (row.bin_id, row.bin_offset),
    ):
        assert row.bin_offset == sum(
            chunk.n_tokens for chunk in chunks_by_bin[row.bin_id]
        )
        chunks_by_bin[row.bin_id].append(row)
    for chunks in chunks_by_bin.values():
        assert (
            sum(chunk.n_tokens for chunk in chunks)
            == chunks[0].bin_tokens
            <= chunks[0].bin_capacity
        )
    return [
        (chunks[0].bin_capacity, [chunk.doc_id for chunk in chunks])
        for chunks in chunks_by_bin.values()
    ]


def validate_and_collect_lengths(plan):
    """Return each document's packed token count, asserting that its chunks are contiguous."""
    totals = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.token_start):
        assert row.token_start == totals[row.doc_id]
        totals[row.doc_id] += row.n_tokens
    return totals


def reference_best_fit(rows):
    bins = []
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    for index, (doc_id, size) in enumerate(sorted_rows):
        remaining_tokens = sum(size for _, size in sorted_rows[index:])
        if not any(bin_["room"] >= size for bin_ in bins):
            capacities = [length for length in COSTS if length >= size]
            bins.append(
                {
                    "room": min(
                        capacities, key=lambda n: COSTS[n] / min(n, remaining_tokens)
                    ),
                    "load": 0,
                    "ids": [],
                }
            )
        best_bin = min(
            (bin_ for bin_ in bins if bin_["room"] >= size),
            key=lambda bin_: bin_["room"],
        )
        best_bin.update(
            room=best_bin["room"] - size,
            load=best_bin["load"] + size,
            ids=[*best_bin["ids"], doc_id],
        )
    return [
        (min(length for length in COSTS if length >= bin_["load"]), bin_["ids"])
        for bin_ in bins
    ]


def test_single_shard_matches_reference_implementation(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice([rng.randint(1, 12), rng.randint(1, 32)]))
        for doc_id in range(300)
    ]
    assert validate_and_collect_bins(
        pack_sequences(make_lengths_df(spark, rows), COSTS).collect()
    ) == reference_best_fit(rows)


def test_bins_open_at_lowest_cost_per_token_and_shrink_to_fit(spark):
    rows = [(1, 7), (2, 7), (3, 7), (4, 3)]
    plan = pack_sequences(
        make_lengths_df(spark, rows), {8: 10.0, 10: 11.0, 40: 100.0}
    ).collect()
    assert validate_and_collect_bins(plan) == [(10, [1, 4]), (8, [2]), (8, [3])]


def test_multiple_shards_pack_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice([5, 32, 64, rng.randint(1, 100)]))
        for doc_id in range(1_500)
    ] + [(-1, 20_000)]
    plans = [
        pack_sequences(
            make_lengths_df(spark, rows).repartition(n), COSTS, shard_pieces=300
        ).collect()
        for n in (1, 5)
    ]
    assert sorted(plans[0]) == sorted(plans[1])
    assert validate_and_collect_lengths(plans[0]) == dict(rows)
    assert sum(
        capacity for capacity, _ in validate_and_collect_bins(plans[0])
    ) < 1.03 * sum(size for _, size in rows)


def test_heavily_duplicated_rows_do_not_skew_shards(spark):
    rows = (
        [(doc_id, 1 + doc_id % 32) for doc_id in range(1_000)]
        + [(-1, 5)] * 1_003
        + [(None, 7)] * 997
    )
    plan = pack_sequences(
        make_lengths_df(spark, rows), COSTS, shard_pieces=200
    ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in plan) == Counter(rows)
    assert sum(len(ids) for _, ids in validate_and_collect_bins(plan)) == len(rows)
    assert max(Counter(row.bin_id >> 32 for row in plan).values()) < 250


def test_handles_nulls_duplicates_and_non_positive_lengths(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 3), (4, 2), (4, 2)]
    plan = pack_sequences(
        add_conflicting_columns(make_lengths_df(spark, rows), "id", "shard", "bin_id"),
        COSTS,
    ).collect()
    assert validate_and_collect_bins(plan) == [(8, [None, 4, 4])]
    assert sorted((row.doc_id, row.n_tokens) for row in plan if row.bin_id is None) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_sample_documents_are_packed_with_high_utilization(spark, data_dir):
    plan = packed_sequences(spark, data_dir).collect()
    lengths = dict(token_counts(spark, data_dir).collect())
    capacities = [capacity for capacity, _ in validate_and_collect_bins(plan)]
    assert validate_and_collect_lengths(plan) == lengths
    assert len(set(capacities)) > 1 and set(capacities) <= set(SEQUENCE_LENGTHS)
    assert sum(lengths.values()) > 0.99 * sum(capacities)
