"""Scratch directories in the cluster's shared checkpoint location."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources.files import HadoopFileSystem

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_materialized: ContextVar[list[str]] = ContextVar("materialized")


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="shelfpulse-")


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_get_shared_root(spark)}/shelfpulse/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a shared scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss and gives the query planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, mode="errorifexists")
    _materialized.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this scope.

    Use this around work that writes all of its results before the scope exits, such as a job or a micro-batch.
    """
    scratch_paths: list[str] = []
    token = _materialized.set(scratch_paths)
    try:
        yield
    finally:
        _materialized.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = HadoopFileSystem(spark).locate(path)
            fs.delete(hadoop_path, True)
