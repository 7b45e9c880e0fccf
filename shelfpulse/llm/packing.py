"""Pack documents into training sequences of several allowed lengths using best-fit-decreasing bin packing.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents that exceed the
maximum sequence length are split. Pieces are hash-partitioned into shards, so every shard reflects the
corpus's length distribution and no source or duplicate group can cause skew. Pieces of duplicate rows hash
identically, so they are counted and distributed round-robin. Shards are packed independently.
"""

import bisect
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfpulse.llm.batches import Columns, map_groups
from shelfpulse.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 20_000


def training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_span: float = 65_536,
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, length and a quadratic attention term.

    ``attention_span`` is the length at which attention costs as much as all other layers.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def _best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin and offset, and each bin's load. ``sizes`` must be sorted in descending order."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += size
        remaining_tokens -= size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_index))
    return bins, offsets, loads


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> Columns:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("id", "ascending"), ("token_start", "ascending")]
    )
    pieces = pieces.take(np.repeat(np.arange(len(pieces)), pieces["copies"].to_numpy()))
    sizes = pieces["n_tokens"].to_numpy()
    bins, offsets, loads = _best_fit(sizes[sizes > 0].tolist(), costs)
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    base_bin_id = pieces["shard"][0].as_py() << 32
    bin_columns = (
        [base_bin_id + bin_index for bin_index in bins],
        offsets,
        [loads[bin_index] for bin_index in bins],
    )
    bin_columns = *bin_columns, [capacities[bin_index] for bin_index in bins]
    null_padding = [None] * (len(sizes) - len(bins))
    piece_columns = [
        pieces[name].combine_chunks() for name in ("id", "token_start", "n_tokens")
    ]
    return *piece_columns, *(column + null_padding for column in bin_columns)


def _shard_pieces(
    documents: DataFrame, max_length: int, shard_pieces: int
) -> DataFrame:
    """Split documents into pieces and assign each a ``shard`` and the number of ``copies`` in that shard."""
    last_token_index = greatest(col("total") - 1, lit(0))
    copies = col("copies")
    shard_offset = col("turn")
    piece_count = documents.agg(
        F.sum(copies * (floor(last_token_index / max_length) + 1))
    ).first()[0]
    num_shards = lit(math.ceil((piece_count or 1) / shard_pieces))
    return (
        documents.withColumn(
            "token_start", explode(sequence(lit(0), last_token_index, lit(max_length)))
        )
        .withColumn("turn", explode(sequence(lit(0), least(copies, num_shards) - 1)))
        .select(
            "id",
            "token_start",
            least(col("total") - col("token_start"), lit(max_length)).alias("n_tokens"),
            (
                (
                    pmod(xxhash64("id", "total", "token_start"), num_shards)
                    + shard_offset
                )
                % num_shards
            ).alias("shard"),
            ceil((copies - shard_offset) / num_shards).alias("copies"),
        )
    )


def pack_sequences(
    document_lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each document piece to a bin. ``costs`` maps the allowed sequence lengths to their cost.

    Pieces are placed in descending order of length, each into the best-fitting open bin of any capacity. If
    none fits, a new bin is opened with the capacity that has the lowest cost per remaining token it can hold.
    Finally, every bin is downsized to the cheapest capacity that holds its contents.

    Each output row places ``n_tokens`` tokens, starting at the document's ``token_start``, at ``bin_offset`` in
    ``bin_id``, which uses ``bin_tokens`` of ``bin_capacity``. A document with a null or non-positive length
    gets one row with zero tokens and a null bin. Ties in length are broken by id, so the result does not
    depend on partitioning. Duplicate rows and rows with a null id are all packed.
    """
    costs = dict(costs or training_costs())
    if min(costs) < 1:
        raise ValueError("Sequence lengths must be positive")
    total_tokens = greatest(col(length_column).cast("bigint"), lit(0))
    documents = document_lengths.select(id_column, total_tokens).toDF("id", "total")
    documents = materialize(
        documents.groupBy("id", "total").agg(count("*").alias("copies")), "lengths"
    )
    pieces = _shard_pieces(documents, max(costs), shard_pieces)

    def pack_shards(table: pa.Table, starts: np.ndarray) -> Iterator[Columns]:
        for start, size in zip(starts, np.diff(starts, append=len(table))):
            yield _pack_shard(table.slice(start, size), costs)

    output_schema = (
        f"id {documents.dtypes[0][1]}, token_start bigint, n_tokens bigint,"
        " bin_id bigint, bin_offset int, bin_tokens int, bin_capacity int"
    )
    return map_groups(
        pieces, ["shard"], pack_shards, output_schema, shard_pieces
    ).withColumnRenamed("id", id_column)
