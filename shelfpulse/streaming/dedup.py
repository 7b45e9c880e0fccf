"""Streaming deduplication that emits each observation once."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.dates import micros_between, utc_date
from shelfpulse.operators.keyed import first_per_key
from shelfpulse.operators.tiers import HOT_WINDOW
from shelfpulse.schemas import RECORD_KEY, UPDATES
from shelfpulse.session import run_concurrently
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.streaming.consumer import StreamConsumer

log = logging.getLogger(__name__)


class DeduplicationConsumer(StreamConsumer):
    """Writes the first update for each record key to the append-only ``output`` table.

    Updates that took effect more than ``max_delay`` after their observation are routed to ``set_aside``
    instead. The output doubles as the deduplication state, so duplicates are detected however late they arrive.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_delay: timedelta = HOT_WINDOW
    ) -> None:
        super().__init__(spark, root)
        self.output = StoredTable(
            spark, f"{root}/output", UPDATES, utc_date("observed_at")
        )
        self.set_aside = StoredTable(
            spark, f"{root}/set_aside", UPDATES, utc_date("effective_at")
        )
        self._too_late = micros_between(
            "observed_at", "effective_at"
        ) > max_delay // timedelta(microseconds=1)

    def set_aside_count(self) -> int:
        """Return the number of distinct updates that exceeded ``max_delay``."""
        return self.set_aside.read().count()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = first_per_key(
            batch_df.filter(~self._too_late), RECORD_KEY, "update_id"
        )
        late_df = materialize(
            batch_df.filter(self._too_late).distinct(), "late-updates"
        )
        run_concurrently(
            self.spark,
            lambda: self.output.insert_missing(deduplicated_df, RECORD_KEY),
            lambda: self.set_aside.insert_missing(late_df, ["update_id"]),
        )
        log.info(
            "Batch %d holds %d updates that are set aside as too late",
            batch_id,
            late_df.count(),
        )
