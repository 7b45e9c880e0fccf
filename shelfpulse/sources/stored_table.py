"""A partitioned Parquet table with atomic partition replacement.

Overwriting Parquet in place deletes the old files before the new ones exist, so a failure mid-write
loses data. Instead, Spark always writes to a new folder, and the write is committed by publishing a
small version file that lists the table's folders::

    <table>/data/<write id>/part=2026-01-05/*.parquet
    <table>/versions/v000000007.json

Readers see the previous snapshot until that file exists, and a DataFrame stays pinned to the version
it was read from. Writes never delete committed data. Concurrent writers are not supported.
"""

import bisect
import functools
import itertools
import operator
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfpulse.functions.literals import is_in_strings
from shelfpulse.schemas import conform_to_schema, create_empty_df
from shelfpulse.sizing import (
    MIN_ROWS_PER_TASK,
    bounded_scan,
    get_task_count,
    task_index_within_split,
)
from shelfpulse.sources.files import HadoopFileSystem
from shelfpulse.sources.matching import (
    IS_CANDIDATE,
    CandidateSplit,
    select_partitions_for_broadcast,
    split_by_batch_keys,
)

PARTITION_COLUMN = "part"
# Spark's folder name for a null partition value.
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Once a partition has this many folders, the next append compacts the smallest ones.
FOLD_FROM = 8
# Shuffle a partition whose fragments are smaller than this; otherwise each one would become a small file.
MIN_ROWS_PER_FILE = 10_000
# Writing a row costs several reads, so a merge materializes its shuffle input only if that avoids
# rescanning this many passthrough rows per shuffled row.
MIN_STAYING_PER_MOVING = 4


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _get_merge_sort_columns(key: Sequence[str]) -> list[str]:
    """Return the partition column followed by the key columns in reverse.

    The product is the last key column. Sorting by it first clusters similar rows, which improves compression.
    """
    return [PARTITION_COLUMN, *reversed(key)]


def _window_by_key(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*_get_merge_sort_columns(key))


def _has_null_key(key: Sequence[str]) -> Column:
    return functools.reduce(operator.or_, map(isnull, key))


def _should_keep_row(key: Sequence[str]) -> Column:
    """Return true for existing rows and ``incoming`` rows with a new key. As in a join, null keys never match."""
    return (
        ~col("incoming")
        | _has_null_key(key)
        | bool_and("incoming").over(_window_by_key(key))
    )


def _should_materialize_shuffled_rows(
    shuffle_count: int, passthrough_count: int
) -> bool:
    """Return whether an extra write of a merge's shuffle input is cheaper than rescanning the passthrough rows."""
    return passthrough_count >= max(
        MIN_ROWS_PER_TASK, MIN_STAYING_PER_MOVING * shuffle_count
    )


class StoredTable:
    """A versioned table at ``path``, partitioned by the date or numeric expression ``partition``.

    ``seed`` provides the table's contents until the first write, which persists the seed and applies
    the change in a single pass; after that the seed is ignored. Files are sorted by the ``order`` columns
    so that filters on them can skip row groups and pages. Set ``deduplicate_seed`` to drop duplicate
    rows from the seed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
        seed: DataFrame | None = None,
        compression: str = "snappy",
        order: Sequence[str] = (),
        deduplicate_seed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = lit(0) if partition is None else partition
        self._is_partitioned = partition is not None
        self._raw_seed = None if seed is None else conform_to_schema(seed, schema)
        self._deduplicate_seed = deduplicate_seed and seed is not None
        self._seed = (
            self._raw_seed.distinct() if self._deduplicate_seed else self._raw_seed
        )
        self._compression = compression
        self._order = order
        self._files = HadoopFileSystem(spark)
        self._own_folders: set[str] = set()

    def version(self) -> int:
        """Return the number of commits so far.

        Uses exponential search because a stream creates too many version files to list on every call.
        """

        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._version_file(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions written or emptied after ``version``."""
        return set(
            map(
                _parse_partition_value,
                set(self.folders()) ^ set(self._folders_at(version)),
            )
        )

    def folders(self) -> list[str]:
        """Return the current version's data folders, relative to the table path."""
        return self._folders_at(self.version())

    def superseded_folders(self) -> list[str]:
        """Return the folders not referenced by the current version, for use in the operator's retention policy."""
        write_ids = self._files.names(f"{self.path}/data")
        return sorted(
            {folder for write_id in write_ids for folder in self._folders_of(write_id)}
            - set(self.folders())
        )

    def size_of(self, folder: str) -> tuple[int, int]:
        """Return a data folder's file count and total size in bytes."""
        return self._files.size(f"{self.path}/{folder}")

    def reclaim(self) -> list[str]:
        """Delete the superseded folders written by this instance and return their paths.

        Folders from earlier runs are left for the operator to clean up. DataFrames read from the deleted
        folders are no longer usable.
        """
        unreferenced_folders = sorted(self._own_folders - set(self.folders()))
        self._discard(unreferenced_folders)
        return unreferenced_folders

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        return self._read(*self._latest(), partitions)

    def read_since(
        self, start: datetime | None, before: datetime | None = None
    ) -> DataFrame:
        """Read the full partitions that overlap ``[start, before)``. Either bound may be ``None``.

        The table must be partitioned by UTC date.
        """
        version, folders = self._latest()
        min_date = start.astimezone(UTC).date() if start else datetime.min.date()
        max_date = (
            (before.astimezone(UTC) - timedelta.resolution).date()
            if before
            else datetime.max.date()
        )
        if self._is_seed(version):
            return self._seed.filter(
                self._partition.between(min_date.isoformat(), max_date.isoformat())
            )
        return self.read_folders(
            [
                f
                for f in folders
                if min_date.isoformat()
                <= _parse_partition_value(f)
                <= max_date.isoformat()
            ]
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, whether committed or staged."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of ``df`` per table partition. Collects at most one entry per date."""
        counts = df.groupBy(self._partition.alias(PARTITION_COLUMN)).count()
        return dict(
            counts.select(col(PARTITION_COLUMN).cast("string"), "count").collect()
        )

    def stage(self, df: DataFrame, compression: str | None = None) -> list[str]:
        """Write ``df`` without committing it and return the staged folders."""
        return self._write(self._gathered(df), compression)

    def publish(self, folders: list[str]) -> None:
        """Commit staged folders as the table's entire contents."""
        self._commit(self.version() + 1, folders)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self._commit(self.version() + 1, self.stage(df))

    def create(self) -> None:
        """Create the table if it does not exist, populated from the seed if there is one."""
        if not self.exists():
            self._commit(1, [] if self._seed is None else self.stage(self._seed))

    def rewrite(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, without reading any other partition.

        A seed is passed to ``transform`` in full, so it must return rows from other partitions unchanged.
        """
        self._replace(
            partitions, lambda existing_df: self.stage(transform(existing_df))
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, periodically compacting small folders in the same write to limit the folder count."""
        version, folders = self._latest()
        to_compact = self._small_folders(folders)
        df = self._read(version, to_compact).unionByName(
            conform_to_schema(df, self.schema)
        )
        self._commit(
            version + 1,
            [f for f in folders if f not in to_compact] + self.stage(self.combine(df)),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Subclasses can override this to merge the rows that ``append`` writes together."""
        return df

    def upsert(
        self,
        batch_df: DataFrame,
        key: list[str],
        overrides: Mapping[str, Column] | None = None,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Replace existing rows that match on ``key`` and insert the rest. Keys in ``batch_df`` must be unique.

        ``overrides`` sets columns on the incoming rows. It may reference the struct ``before``, which holds
        the replaced row and is null for a new key. The key must determine the partition. Each row is shuffled
        at most once. Unchanged rows, including seed rows, are copied without a shuffle, except in partitions
        that are fragmented or have too many incoming keys to broadcast.

        Range partitioning reads its input twice, first to sample the boundaries. When most rows are unchanged,
        the scan that copies them therefore also materializes the merge candidates, and the shuffle reads only those.

        Pass ``counts`` if ``partitions_of(batch_df)`` has already been computed.
        """
        batch_df, columns = conform_to_schema(batch_df, self.schema), self.schema.names
        counts = self.partitions_of(batch_df) if counts is None else counts
        batch_size = sum(counts.values())
        is_incoming = col("incoming")
        row_struct = struct(*columns)

        def merge_rows(union_df: DataFrame) -> DataFrame:
            incoming_rows = collect_list(
                when(is_incoming & ~_has_null_key(key), row_struct)
            ).over(_window_by_key(key))
            incoming_row = explode_outer(
                when(is_incoming, array(row_struct)).otherwise(col("arrivals"))
            )
            return (
                union_df.withColumns(
                    {"kept": _should_keep_row(key), "arrivals": incoming_rows}
                )
                .filter("kept")
                .select(
                    PARTITION_COLUMN,
                    when(~is_incoming, row_struct).alias("before"),
                    incoming_row.alias("arrival"),
                )
                .select(
                    PARTITION_COLUMN,
                    "before",
                    "arrival.*",
                    isnotnull("arrival").alias("incoming"),
                )
                .withColumns(dict(overrides or {}))
                .select(
                    PARTITION_COLUMN,
                    when(is_incoming, row_struct)
                    .otherwise(col("before"))
                    .alias("after"),
                )
                .select("after.*", PARTITION_COLUMN)
            )

        def write_merged(
            split: CandidateSplit, shuffle_count: int, passthrough_count: int
        ) -> list[str]:
            if not _should_materialize_shuffled_rows(shuffle_count, passthrough_count):
                union_df = self._side_by_side(
                    split.candidates, batch_df, key, shuffle_count + batch_size
                )
                return self._write(
                    self._placed(split.others).union(merge_rows(union_df))
                )
            passthrough_folders, candidate_folders = self._copy_or_set_aside(
                split.marked
            )
            try:
                union_df = self._side_by_side(
                    self.read_folders(candidate_folders),
                    batch_df,
                    key,
                    shuffle_count + batch_size,
                )
                return passthrough_folders + self._write(merge_rows(union_df))
            finally:
                self._discard(candidate_folders)

        def merge_partitions(existing_df: DataFrame) -> list[str]:
            layout = self._layout(existing_df)
            with bounded_scan(existing_df, sum(size for _, size, _ in layout)):
                return write_merged(
                    *self._split(existing_df, layout, batch_df, key, counts)
                )

        if self._is_seed(self.version()) and self._deduplicate_seed:
            self._replace(
                counts,
                lambda _: self._write(
                    merge_rows(self._beside_seed(batch_df, key, batch_size))
                ),
            )
        else:
            self._replace(counts, merge_partitions)

    def insert_missing(self, batch_df: DataFrame, key: list[str]) -> None:
        """Append the rows whose key is not yet in the table. Keys in ``batch_df`` must be unique.

        Partitioning a seed already requires a shuffle, so the batch is matched against it in the same shuffle.
        """
        if self.exists():
            self.append(
                batch_df.join(self.read(self.partitions_of(batch_df)), key, "left_anti")
            )
        elif self._seed is None:
            self.append(batch_df)
        else:
            union_df = self._beside_seed(batch_df, key, batch_df.count()).withColumn(
                "kept", _should_keep_row(key)
            )
            self._commit(
                1, self._write(union_df.filter("kept").drop("kept", "incoming"))
            )

    def _split(
        self,
        existing_df: DataFrame,
        layout: list[Row],
        batch_df: DataFrame,
        key: list[str],
        counts: Mapping[str, int],
    ) -> tuple[CandidateSplit, int, int]:
        """Split existing rows into merge candidates to shuffle and passthrough rows, with estimated counts of each.

        ``counts`` holds the incoming row count per partition. Only rows in an existing partition can match,
        so keys for new dates, which make up most of a typical batch, are excluded from the broadcast.
        """
        # Even sorted data leaves a small fragment at each end of a partition.
        clustered_sizes = {
            name: size
            for name, size, fragments in layout
            if name and fragments <= 2 + size // MIN_ROWS_PER_FILE
        }
        broadcast_partitions = select_partitions_for_broadcast(clustered_sizes, counts)
        uses_broadcast = coalesce(
            is_in_strings(self._partition, broadcast_partitions), lit(False)
        )
        broadcast_key_count = sum(counts.get(name, 0) for name in broadcast_partitions)
        probe_row_count = sum(clustered_sizes[name] for name in broadcast_partitions)
        fallback_row_count = sum(size for _, size, _ in layout) - probe_row_count
        split = split_by_batch_keys(
            existing_df, batch_df.filter(uses_broadcast), key, broadcast_key_count
        )
        if fallback_row_count:
            split = CandidateSplit(
                split.candidates.filter(uses_broadcast).union(
                    existing_df.filter(~uses_broadcast)
                ),
                split.others.filter(uses_broadcast),
                split.marked.withColumn(
                    IS_CANDIDATE, col(IS_CANDIDATE) | ~uses_broadcast
                ),
            )
        return (
            split,
            broadcast_key_count + fallback_row_count,
            probe_row_count - broadcast_key_count,
        )

    def _copy_or_set_aside(self, flagged_df: DataFrame) -> tuple[list[str], list[str]]:
        """Write flagged rows in one scan and return the passthrough folders and the candidate folder, if any.

        Candidates are written to the null partition. Existing rows with a null partition are always candidates.
        """
        partition = when(~col(IS_CANDIDATE), self._partition)
        folders = self._write(
            flagged_df.select(*self.schema.names, partition.alias(PARTITION_COLUMN))
        )
        candidate_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) == NO_PARTITION
        ]
        return [
            folder for folder in folders if folder not in candidate_folders
        ], candidate_folders

    def _layout(self, df: DataFrame) -> list[Row]:
        """Return each partition's value, row count and approximate number of read tasks in a bounded scan."""
        tasks_df = df.select(
            self._partition.alias(PARTITION_COLUMN),
            spark_partition_id().alias("split"),
            task_index_within_split().alias("task"),
        )
        stats_df = tasks_df.groupBy(PARTITION_COLUMN).agg(
            count("*"), count_distinct("split", "task")
        )
        return stats_df.withColumn(
            PARTITION_COLUMN, col(PARTITION_COLUMN).cast("string")
        ).collect()

    def _side_by_side(
        self,
        existing_df: DataFrame,
        batch_df: DataFrame,
        key: list[str],
        row_count: int,
    ) -> DataFrame:
        """Union existing and ``incoming`` rows and range-partition them by table partition and key.

        ``row_count`` is the approximate total. A single shuffle both co-locates rows with the same key
        and clusters each table partition for writing.
        """
        old_df, new_df = (self._placed(df) for df in (existing_df, batch_df))
        union_df = old_df.withColumn("incoming", lit(False)).union(
            new_df.withColumn("incoming", lit(True))
        )
        return union_df.repartitionByRange(
            get_task_count(self.spark, row_count), *_get_merge_sort_columns(key)
        )

    def _beside_seed(
        self, batch_df: DataFrame, key: list[str], batch_size: int
    ) -> DataFrame:
        """Union and co-locate the seed and the batch. Seed deduplication, if enabled, reuses the same shuffle."""
        union_df = self._side_by_side(
            self._raw_seed, batch_df, key, self._raw_seed.count() + batch_size
        )
        if not self._deduplicate_seed:
            return union_df
        incoming_row_id = when(col("incoming"), monotonically_increasing_id())
        return union_df.withColumn("serial", incoming_row_id).distinct().drop("serial")

    def _placed(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            PARTITION_COLUMN, self._partition
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if the table is partitioned, rebalance on it.

        Rebalancing lets Spark split large partitions across tasks and coalesce small ones.
        """
        return (
            self._placed(df).hint("rebalance", PARTITION_COLUMN)
            if self._is_partitioned
            else self._placed(df)
        )

    def _write(self, df: DataFrame, compression: str | None = None) -> list[str]:
        write_id = uuid.uuid4().hex
        if self._order:
            df = df.sortWithinPartitions(PARTITION_COLUMN, *self._order)
        writer = df.write.partitionBy(PARTITION_COLUMN)
        writer.parquet(
            f"{self.path}/data/{write_id}", compression=compression or self._compression
        )
        folders = self._folders_of(write_id)
        self._own_folders.update(folders)
        return folders

    def _discard(self, folders: Collection[str]) -> None:
        """Delete the given folders, skipping any that this instance did not write."""
        for folder in self._own_folders.intersection(folders):
            fs, folder_path = self._files.locate(f"{self.path}/{folder}")
            fs.delete(folder_path, True)
            self._own_folders.remove(folder)

    def _replace(
        self, partitions: Collection[str], write_fn: Callable[[DataFrame], list[str]]
    ) -> None:
        if not partitions:
            self.create()
            return
        version, folders = self._latest()
        existing_df = (
            self._seed
            if self._is_seed(version)
            else self._read(version, folders, partitions)
        )
        unchanged_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._commit(version + 1, unchanged_folders + write_fn(existing_df))

    def _small_folders(self, folders: list[str]) -> list[str]:
        """Select the folders to compact in each partition that has at least ``FOLD_FROM`` folders.

        Picks the oldest folder that is no larger than all newer ones combined, along with those newer ones.
        A compacted row thus moves to a folder at least twice as large and is rewritten only O(log n) times.
        """
        to_compact = []
        for _, group in itertools.groupby(
            sorted(folders, key=_parse_partition_value), _parse_partition_value
        ):
            if len(partition_folders := list(group)) >= FOLD_FROM:
                sizes = [self.size_of(folder)[1] for folder in partition_folders]
                to_compact += next(
                    (
                        partition_folders[i:]
                        for i, size in enumerate(sizes)
                        if size <= sum(sizes[i + 1 :])
                    ),
                    [],
                )
        return to_compact

    def _is_seed(self, version: int) -> bool:
        return version == 0 and self._seed is not None

    def _read(
        self,
        version: int,
        folders: list[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        if self._is_seed(version):
            return (
                self._seed
                if partitions is None
                else self._seed.filter(is_in_strings(self._partition, partitions))
            )
        return self.read_folders(
            [
                f
                for f in folders
                if partitions is None or _parse_partition_value(f) in partitions
            ]
        )

    def _folders_of(self, write_id: str) -> list[str]:
        names = self._files.names(
            f"{self.path}/data/{write_id}", f"{PARTITION_COLUMN}="
        )
        return [f"data/{write_id}/{name}" for name in names]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/v{version:09d}.json"

    def _folders_at(self, version: int) -> list[str]:
        return (
            self._files.read_json(self._version_file(version))["folders"]
            if version
            else []
        )

    def _latest(self) -> tuple[int, list[str]]:
        version = self.version()
        return version, self._folders_at(version)

    def _commit(self, version: int, folders: list[str]) -> None:
        self._files.publish_json(self._version_file(version), {"folders": folders})
