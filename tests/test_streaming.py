"""Test that streaming results are independent of ordering, batch boundaries, duplicates and restarts."""

import functools
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.operators.areas import AreaRules
from shelfpulse.plans import loads, storage_sql, streams, streams_sql
from shelfpulse.plans.common import read_areas, read_tickers
from shelfpulse.schemas import AREA_RULES, PAYLOADS, RECORD, RECORD_KEY, UPDATES
from shelfpulse.sources.tables import read_tables, stream_files
from shelfpulse.sources.warehouse import STORED_HISTORY, Warehouse
from shelfpulse.streaming.dedup import DeduplicationConsumer
from shelfpulse.streaming.history import PayloadConsumer, UpdateConsumer
from shelfpulse.streaming.shelf import LatestShelfConsumer, SpreadAlertConsumer
from shelfpulse.streaming.zones import (
    ClosingVelocityConsumer,
    DeadlineRateConsumer,
    ZoneVelocityConsumer,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    to_price_decimal,
    get_parquet_file_mtimes,
    payload,
    record,
    collect_rows,
    stop_before_commit,
    read_table_rows,
    values,
)


class LandingZone:
    """A landing directory read as a file stream, with one micro-batch per file."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = stream_files(spark, str(folder), schema, bytes_per_batch=1)

    def land(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing", UPDATES)


@pytest.fixture
def updates(awkward_dir):
    return read_table_rows(awkward_dir, "catalog_updates")


@pytest.fixture
def open_warehouse(spark, tmp_path, awkward_dir):
    return lambda: Warehouse(
        spark,
        str(tmp_path),
        *read_tables(spark, awkward_dir, "catalog_history", "hot_prices"),
    )


def run_with_failure_and_restart(create_consumer, get_failing_table, landing, rows):
    """Stream shuffled rows in three overlapping batches, failing the second before commit and then restarting."""
    rows = random.Random(5).sample(rows, len(rows))
    landing.land(rows[0::3])
    consumer = create_consumer()
    consumer.drain(landing.stream)

    landing.land(rows[1::3])
    with stop_before_commit(get_failing_table(consumer)), pytest.raises(
        StreamingQueryException
    ):
        consumer.drain(landing.stream)

    landing.land(rows[2::3] + rows[0::6])
    consumer = create_consumer()
    consumer.drain(landing.stream)
    return consumer


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (DeadlineRateConsumer, "rates", streams_sql.STREAM_ZONE_STOCKOUT_RATE),
        (ZoneVelocityConsumer, "series", streams_sql.STREAM_STOCKOUT_VELOCITY),
        (SpreadAlertConsumer, "alerts", streams_sql.STREAM_SPREAD_ALERTS),
    ],
    ids=["rates", "velocity", "alerts"],
)
def test_area_views(spark, tmp_path, awkward_dir, landing, updates, job, table, sql):
    areas = read_areas(spark, awkward_dir)
    consumer = run_with_failure_and_restart(
        lambda: job(spark, str(tmp_path), areas),
        lambda c: getattr(c, table),
        landing,
        updates,
    )
    assert_matches_sql(getattr(consumer, table).read(), awkward_dir, sql)


def test_latest_shelf(spark, tmp_path, awkward_dir, landing, updates):
    consumer = run_with_failure_and_restart(
        lambda: LatestShelfConsumer(spark, str(tmp_path)),
        lambda c: c.shelf,
        landing,
        updates,
    )
    assert_matches_sql(
        consumer.shelf.read(), awkward_dir, streams_sql.STREAM_LATEST_SHELF
    )


@pytest.mark.parametrize("stopped", ["history", "hot"])
def test_updates_are_upserted_into_history_and_hot_table(
    open_warehouse, awkward_dir, landing, updates, stopped
):
    run_with_failure_and_restart(
        lambda: UpdateConsumer(open_warehouse()),
        lambda c: getattr(c.warehouse, stopped),
        landing,
        updates,
    )
    history_df = open_warehouse().history.read().select(*RECORD.names, "last_update_id")
    assert_matches_sql(history_df, awkward_dir, streams_sql.STREAM_HISTORY_UPSERT)
    assert_matches_sql(
        open_warehouse().hot.read(), awkward_dir, storage_sql.PRICES_SYNC
    )


def test_streamed_payloads_match_single_batch_ingest(
    spark, tmp_path, open_warehouse, awkward_dir
):
    warehouse = run_with_failure_and_restart(
        lambda: PayloadConsumer(open_warehouse(), read_tickers(spark, awkward_dir)),
        lambda consumer: consumer.warehouse.hot,
        LandingZone(spark, tmp_path / "landing", PAYLOADS),
        read_table_rows(awkward_dir, "raw_payloads"),
    ).warehouse
    expected_df = streams.stream_ingest(spark, awkward_dir)
    assert values(
        warehouse.history.read().filter("payload_id IS NOT NULL"), *expected_df.columns
    ) == values(expected_df)
    rejected_keys = values(
        warehouse.rejected_products.read(), "payload_id", "product_id"
    )
    quarantined_count = sum(
        row.quarantined for row in loads.ingest_funnel(spark, awkward_dir).collect()
    )
    assert len(rejected_keys) == len(set(rejected_keys)) == quarantined_count


def test_refreshed_baselines_include_streamed_records(spark, tmp_path, awkward_dir):
    # Synthetic responses: three normal prices, then an outlier.
    bodies = [
        json.dumps({"items": [{"id": "p1", "name": "Milk", "mrp": price}]})
        for price in (9, 10, 11, 90)
    ]
    rows = [payload(n, body, zone_code=f"A{n}") for n, body in enumerate(bodies)]
    landing = LandingZone(spark, tmp_path / "landing", PAYLOADS)
    consumer = PayloadConsumer(
        Warehouse(spark, str(tmp_path)), read_tickers(spark, awkward_dir)
    )
    landing.land(rows[:3])
    consumer.drain(landing.stream)
    consumer.renew_baselines()
    landing.land(rows[3:])
    consumer.drain(landing.stream)
    assert values(consumer.warehouse.rejected_products.read(), "payload_id") == [(3,)]


def test_first_batch_is_scanned_once_and_later_batches_rewrite_only_changed_partitions(
    spark, tmp_path
):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    # Synthetic updates, each delivered twice; two have a null key column.
    first_batch = [
        record(0, 2, update_id=5),
        record(1, 3, update_id=6, store_id=None),
        record(price=4, update_id=7, observed_at=None),
    ]
    warehouse = Warehouse(spark, str(tmp_path), make_df(spark, [record(0, 1)]))
    consumer = UpdateConsumer(warehouse)
    consumer.apply(
        make_df(spark, first_batch * 2, UPDATES)
        .coalesce(1)
        .mapInArrow(count_scans, UPDATES),
        0,
    )
    assert scan_count.value == 1

    consumer.apply(
        make_df(spark, [record(0, 9, update_id=4), record(2, 5, update_id=8)], UPDATES),
        1,
    )
    consumer.apply(make_df(spark, [], UPDATES), 2)
    assert warehouse.history.changed_since(1) == {"2026-02-03"}
    for table in (warehouse.history, warehouse.hot):
        assert values(table.read(), "discount_price") == [(2,), (3,), (4,), (5,)]


def test_first_batch_does_not_overwrite_newer_seed_records(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_df(spark, [record(0, 1, last_update_id=9)], STORED_HISTORY),
    )
    UpdateConsumer(warehouse).apply(
        make_df(spark, [record(0, 2, update_id=3)], UPDATES), 0
    )
    for table in (warehouse.history, warehouse.hot):
        assert values(table.read(), "discount_price") == [(1,)]


def test_deduplication_emits_each_key_once(spark, tmp_path, landing, updates):
    on_time_update = record(3, update_id=-1, effective_at=at(33))
    late_update = record(4, update_id=-2, effective_at=at(34, microseconds=1))
    updates = [*updates, on_time_update]
    rows = updates + [late_update] * 9
    consumer = run_with_failure_and_restart(
        lambda: DeduplicationConsumer(spark, str(tmp_path)),
        lambda c: c.set_aside,
        landing,
        rows,
    )
    output_rows = collect_rows(consumer.output.read())
    input_rows = make_arrow_table(updates, UPDATES).to_pylist()
    assert all(row in input_rows for row in output_rows)
    assert values(consumer.output.read(), *RECORD_KEY) == sorted(
        {tuple(map(row.get, RECORD_KEY)) for row in updates}
    )
    assert consumer.set_aside_count() == 1
    assert consumer.output.superseded_folders() == []


def test_closing_velocity_accounts_for_every_update_with_large_rule_set(
    spark, tmp_path, data_dir, landing
):
    unused_rules = [
        {"rule_rank": -n, "rule_kind": "zone", "needle": f"none{n}", "area_name": "X"}
        for n in range(1, 1_002)
    ]
    areas = AreaRules(
        make_df(
            spark, read_table_rows(data_dir, "area_rules") + unused_rules, AREA_RULES
        )
    )
    updates = read_table_rows(data_dir, "catalog_updates")
    create_consumer = functools.partial(
        ClosingVelocityConsumer, spark, str(tmp_path), areas
    )
    consumer = run_with_failure_and_restart(
        create_consumer, lambda c: c.series, landing, updates
    )

    series_df = consumer.series.read().drop("last_effective_date")
    assert_matches_sql(series_df, data_dir, streams_sql.STREAM_CLOSED_ZONE_VELOCITY)
    product_count, replaced_count, late_count = (
        series_df.groupBy().sum("total_products", "replaced_rows", "late_rows").first()
    )
    assert product_count + replaced_count + late_count == len(
        {row["update_id"] for row in updates}
    )
    assert replaced_count > 0 and late_count == consumer.late_updates().count() > 0


def test_redelivery_is_idempotent_when_two_streams_share_a_warehouse(
    spark, tmp_path, awkward_dir
):
    warehouse = Warehouse(spark, str(tmp_path))
    payload_consumer = PayloadConsumer(warehouse, read_tickers(spark, awkward_dir))
    update_consumer = UpdateConsumer(warehouse)
    # A synthetic response.
    payload_df = make_df(
        spark,
        [payload(1, json.dumps({"items": [{"id": "p1", "name": "Milk", "mrp": 10}]}))],
        PAYLOADS,
    )
    for batch_id, (consumer, batch_df, expected_price) in enumerate(
        [
            (payload_consumer, payload_df, 10),
            (
                update_consumer,
                make_df(spark, [record(20, 12, update_id=9)], UPDATES),
                12,
            ),
            (payload_consumer, payload_df, 12),
            (
                update_consumer,
                make_df(spark, [record(20, 11, update_id=3)], UPDATES),
                12,
            ),
        ]
    ):
        consumer.apply(batch_df, batch_id)
        for table in (warehouse.history, warehouse.hot):
            assert values(table.read(), "discount_price") == [
                (to_price_decimal(expected_price),)
            ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [(LatestShelfConsumer, 1), (SpreadAlertConsumer, 2), (DeduplicationConsumer, 1)],
)
def test_rows_written_are_bounded_by_batch_size_not_state_size(
    spark, tmp_path, data_dir, job, tables
):
    consumer = job(
        spark,
        str(tmp_path),
        *[read_areas(spark, data_dir)] * (job is SpreadAlertConsumer),
    )
    updates = read_table_rows(data_dir, "catalog_updates")
    consumer.apply(make_df(spark, updates[:-100], UPDATES), 0)
    mtimes_before = get_parquet_file_mtimes(tmp_path)
    consumer.apply(make_df(spark, updates[-100:], UPDATES), 1)
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in get_parquet_file_mtimes(tmp_path).keys() - mtimes_before.keys()
    )
    assert 0 < rows_written <= 100 * tables
