"""Streaming zone stockout metrics, updated incrementally as records, corrections and late rows arrive.

Each job maintains a narrow ledger table of the relevant updates, partitioned by date. A micro-batch
merges into the ledger and re-aggregates only the affected date partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from shelfpulse.functions.dates import is_on_time, observed_date, utc_date
from shelfpulse.operators.areas import AreaRules
from shelfpulse.operators.records import latest_updates
from shelfpulse.operators.series import full_series_window, replace_dates
from shelfpulse.operators.stockouts import (
    stockout_rate,
    with_velocity,
    count_stock_by_zone,
)
from shelfpulse.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    DOUBLE,
    RECORD_KEY,
    STRING,
    UPDATES,
    conform_to_schema,
    schema,
    select_fields,
)
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.streaming.consumer import StreamConsumer

_ZONE_DAY = schema(observed_date=DATE, zone=STRING, total_products=LONG)
DEADLINE_RATES = schema(_ZONE_DAY, oos_products=LONG, sr=DOUBLE, late_rows=LONG)
VELOCITY = schema(
    _ZONE_DAY,
    in_stock_products=LONG,
    oos_products=LONG,
    sr=DOUBLE,
    svv=DOUBLE,
    svv_ema=DOUBLE,
)
CLOSING_VELOCITY = schema(
    _ZONE_DAY,
    oos_products=LONG,
    replaced_rows=LONG,
    late_rows=LONG,
    last_effective_date=DATE,
    sr=DOUBLE,
    svv=DOUBLE,
    svv_ema=DOUBLE,
    is_closed=BOOLEAN,
)

GRACE_DAYS = 2


class DeadlineRateConsumer(StreamConsumer):
    """Maintains ``rates``: each zone's daily stockout rate over the updates that met the delivery deadline.

    Every distinct update is counted, with late updates counted separately. Lateness depends on the
    row's values rather than its arrival order, so no watermark is needed.
    """

    def __init__(self, spark: SparkSession, root: str, areas: AreaRules) -> None:
        super().__init__(spark, root)
        ledger_schema = select_fields(
            UPDATES,
            "update_id",
            "observed_at",
            "effective_at",
            "store_id",
            "stock_status",
        )
        self._ledger = StoredTable(
            spark, f"{root}/ledger", ledger_schema, utc_date("observed_at")
        )
        self._areas = areas
        self.rates = StoredTable(spark, f"{root}/rates", DEADLINE_RATES)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = self._ledger.partitions_of(batch)
        updates = conform_to_schema(batch, self._ledger.schema)
        self._ledger.rewrite(
            batch_dates, lambda existing: existing.union(updates).distinct()
        )

        on_time = is_on_time()
        counts = (
            self._areas.with_zone(self._ledger.read(batch_dates))
            .groupBy(observed_date(), "zone")
            .agg(
                count_if(on_time).alias("total_products"),
                count_if(on_time & ~col("stock_status")).alias("oos_products"),
                count_if(~on_time).alias("late_rows"),
            )
        )
        self.rates.overwrite(
            replace_dates(counts, self.rates.read(), batch_dates).withColumn(
                "sr", stockout_rate()
            )
        )


class ZoneVelocityConsumer(StreamConsumer):
    """Maintains ``series``: each zone's stockout rate, velocity and smoothed velocity by date.

    Updates are deduplicated by record key, keeping the highest ``update_id``. A late row also affects
    subsequent dates, so the series is recomputed from the stored daily counts (one row per zone and date).
    """

    def __init__(self, spark: SparkSession, root: str, areas: AreaRules) -> None:
        super().__init__(spark, root)
        ledger_schema = select_fields(UPDATES, *RECORD_KEY, "update_id", "stock_status")
        self._ledger = StoredTable(
            spark, f"{root}/ledger", ledger_schema, utc_date("observed_at")
        )
        self._areas = areas
        self.series = StoredTable(spark, f"{root}/series", VELOCITY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = self._ledger.partitions_of(batch)
        updates = conform_to_schema(batch, self._ledger.schema)
        self._ledger.rewrite(
            batch_dates, lambda existing: latest_updates(existing.union(updates))
        )

        counts = replace_dates(
            count_stock_by_zone(self._ledger.read(batch_dates), self._areas),
            self.series.read(),
            batch_dates,
        )
        self.series.overwrite(with_velocity(counts, ["zone"]))


class ClosingVelocityConsumer(StreamConsumer):
    """Maintains ``series``: each zone's stockout velocity over the updates effective before their date closed.

    A date closes ``grace_days`` after it ends. For each record key, the on-time update with the highest
    ``update_id`` is used and the other on-time updates are counted as ``replaced_rows``. Late updates are
    stored and counted as ``late_rows`` but do not affect the rates. A date is marked ``is_closed`` once
    the stream has seen any update effective after its close. Results are independent of row order and
    batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        areas: AreaRules,
        grace_days: int = GRACE_DAYS,
    ) -> None:
        super().__init__(spark, root)
        ledger_schema = select_fields(
            UPDATES, *RECORD_KEY, "update_id", "effective_at", "stock_status"
        )
        self._ledger = StoredTable(
            spark, f"{root}/ledger", ledger_schema, utc_date("observed_at")
        )
        self._areas = areas
        self._grace_days = grace_days
        self._is_late = utc_date("effective_at") > utc_date("observed_at") + grace_days
        self.series = StoredTable(spark, f"{root}/series", CLOSING_VELOCITY)

    def late_updates(self) -> DataFrame:
        """Return the updates that took effect after their date had closed."""
        return self._ledger.read().filter(self._is_late)

    def _recount(self, updates: DataFrame) -> DataFrame:
        records = updates.groupBy(*RECORD_KEY).agg(
            max_by("stock_status", when(~self._is_late, col("update_id"))).alias(
                "stock_status"
            ),
            count_if(~self._is_late).alias("timely_rows"),
            count_if(self._is_late).alias("late_rows"),
            F.max("effective_at").alias("effective_at"),
        )
        by_date_and_zone = self._areas.with_zone(records).groupBy(
            observed_date(), "zone"
        )
        return by_date_and_zone.agg(
            count("stock_status").alias("total_products"),
            count_if(~col("stock_status")).alias("oos_products"),
            (F.sum("timely_rows") - count("stock_status")).alias("replaced_rows"),
            F.sum("late_rows").alias("late_rows"),
            utc_date(F.max("effective_at")).alias("last_effective_date"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_dates = self._ledger.partitions_of(batch)
        updates = conform_to_schema(batch, self._ledger.schema)
        self._ledger.rewrite(
            batch_dates, lambda existing: existing.union(updates).distinct()
        )

        counts = replace_dates(
            self._recount(self._ledger.read(batch_dates)),
            self.series.read(),
            batch_dates,
        )
        max_effective_date = F.max("last_effective_date").over(full_series_window())
        # A date with only late rows has no rate and is excluded from its zone's velocity calculation.
        has_rate = col("total_products") > 0
        flags = {
            "is_closed": max_effective_date > col("observed_date") + self._grace_days,
            "has_rate": has_rate,
        }
        series = with_velocity(counts.withColumns(flags), ["zone", "has_rate"])
        self.series.overwrite(
            series.withColumns(
                {name: when(has_rate, col(name)) for name in ("svv", "svv_ema")}
            )
        )
