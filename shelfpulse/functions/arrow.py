"""Arrow UDF helpers for the few steps that cannot be written as native Spark expressions."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import shelfpulse

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(shelfpulse)


def map_values(
    func: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` row by row to ``columns`` using an Arrow UDF. ``return_type`` is a DDL type string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return arrow_udf(process_batch, spark_type)(*columns)


def map_chunks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], chunk_size: int
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of about ``chunk_size`` rows. It must preserve the schema."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk, row_count = [first_batch], len(first_batch)
            while row_count < chunk_size and (batch := next(batches, None)) is not None:
                chunk.append(batch)
                row_count += len(batch)
            yield from func(pa.Table.from_batches(chunk)).to_batches()

    return df.mapInArrow(process_partition, df.schema)
