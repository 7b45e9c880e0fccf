"""Partition sizing for shuffles and scans based on row counts.

Spark sizes tasks by compressed bytes and by a fixed number of partitions. Price rows take ten times
their on-disk size in memory, so row count is a better limit for tasks that sort them.
"""

import contextlib
import math
import threading
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, monotonically_increasing_id

# Sorting this many history rows takes about 100 MB of memory.
ROWS_PER_TASK = 250_000
# Fewer rows do not justify the overhead of a separate task, even if cores are idle.
MIN_ROWS_PER_TASK = 20_000

MIN_PARTITIONS_CONF_KEY = "spark.sql.files.minPartitionNum"

_min_partitions_lock = threading.RLock()


def fits_one_task(row_count: int) -> bool:
    """Return whether ``row_count`` is small enough to sort in a single task."""
    return row_count <= ROWS_PER_TASK


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that scales with ``row_count`` to keep task size bounded."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), usable_cores, 1)


def task_index_within_split() -> Column:
    """Return each row's task index within its input split, assuming ``ROWS_PER_TASK`` consecutive rows per task."""
    # The lower 33 bits of the ID hold the row number within the split.
    return floor(monotonically_increasing_id() % 2**33 / ROWS_PER_TASK)


@contextlib.contextmanager
def bounded_scan(rows: DataFrame, row_count: int | None = None) -> Iterator[None]:
    """Temporarily size the input splits of ``rows`` so that a task can sort one without spilling.

    A split is never smaller than a row group. The minimum partition count is a session-wide setting, so
    blocks that raise it are serialized by a lock; each has enough tasks to use all cores. If ``row_count``
    is omitted, the rows are counted first.
    """
    spark = rows.sparkSession
    num_splits = get_task_count(spark, rows.count() if row_count is None else row_count)
    if num_splits <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _min_partitions_lock:
        previous_value = spark.conf.get(MIN_PARTITIONS_CONF_KEY, None)
        spark.conf.set(
            MIN_PARTITIONS_CONF_KEY, max(num_splits, int(previous_value or 0))
        )
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(MIN_PARTITIONS_CONF_KEY)
            else:
                spark.conf.set(MIN_PARTITIONS_CONF_KEY, previous_value)
