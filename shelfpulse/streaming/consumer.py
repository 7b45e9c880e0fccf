"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfpulse.sources.scratch import scratch_scope


class StreamConsumer(ABC):
    """Applies a stream to stored tables, keeping its checkpoint and its own tables under ``root``.

    Spark replays the unfinished micro-batch after a restart. ``apply`` must therefore be
    idempotent, which also makes duplicate rows from the source harmless.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream's ``foreachBatch`` writer. The caller sets the trigger and starts the query."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.root}/progress"
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
