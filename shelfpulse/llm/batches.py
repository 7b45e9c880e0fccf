"""Pass rows to NumPy in bounded-size chunks, regardless of Spark's Arrow batch size."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfpulse

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(shelfpulse)

SLICE_BYTES = 2**19
SLICE_ROWS = 1024

Columns = Sequence[Sequence]

_WHITE_SPACE = re.compile(rb"\s")


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields plain columns in ``output_schema`` order."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def slice_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield slices of up to ``max_items`` items totaling at most ``max_size``. An oversized item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_by_size = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_size,
                "right",
            )
        )
        stop = max(start + 1, min(stop_by_size, start + (max_items or len(sizes))))
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of text each. The text column must be last."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        yield from (
            batch[span] for span in slice_by_size(sizes, slice_bytes, SLICE_ROWS)
        )


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    """Return the last column as UTF-8 bytes, replacing nulls with empty byte strings."""
    return batch.columns[-1].cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_texts(
    documents: DataFrame,
    passthrough_col: str,
    text_col: str,
    func: Callable[[list[bytes]], Columns],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to small batches of texts and return ``passthrough_col`` followed by the output columns."""
    input_df = documents.select(passthrough_col, col(text_col).cast("binary"))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [batch.column(0), *func(texts_of(batch))]
            for batch in slice_text_batches(batches)
        )

    return map_batches(
        input_df,
        process_partition,
        StructType([input_df.schema[0], *StructType.fromDDL(output_schema)]),
    )


def split_text_windows(text: bytes, window_bytes: int = SLICE_BYTES) -> Iterator[bytes]:
    """Split text into consecutive windows of about ``window_bytes`` bytes, breaking only at whitespace."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + window_bytes):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[Columns]],
    output_schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups, passing an Arrow table and each group's start index.

    Batching avoids a Python call per small group. Groups must be bounded in size and keys must be non-null.
    """

    def find_group_starts(table: pa.Table) -> np.ndarray:
        return find_run_starts(*(table[key].to_numpy() for key in key_cols))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered_batches = []
        for batch in filter(len, batches):
            buffered_batches.append(batch)
            table = pa.Table.from_batches(buffered_batches)
            if len(table) >= chunk_rows and len(starts := find_group_starts(table)) > 1:
                yield from func(table.slice(0, starts[-1]), starts[:-1])
                buffered_batches = table.slice(starts[-1]).to_batches()
        if buffered_batches:
            table = pa.Table.from_batches(buffered_batches)
            yield from func(table, find_group_starts(table))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        process_partition,
        output_schema,
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding shorter ones. The input must not contain nulls."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a newly built (unsliced) large string or large binary array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])
