"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from shelfpulse.errors import CheckFailedError, NoDataError
from shelfpulse.functions.dates import observed_date
from shelfpulse.jobs import archive, dashboard, export, heartbeat, ingest, storage
from shelfpulse.operators.stockouts import brand_rates
from shelfpulse.plans import loads
from shelfpulse.plans.common import read_areas, read_tickers
from shelfpulse.schemas import HISTORY, PARSED_ITEMS, PAYLOADS, PRICES, RECORD, UPDATES
from shelfpulse.sources.feeds import FeedDelivery
from shelfpulse.sources.salvage import Tier
from shelfpulse.sources.stored_table import StoredTable
from shelfpulse.sources.tables import read_table
from shelfpulse.sources.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    at,
    get_compression_codecs,
    make_df,
    make_item,
    to_price_decimal,
    get_parquet_file_mtimes,
    payload,
    record,
    stop_before_commit,
    values,
)


@pytest.fixture
def tickers(spark, awkward_dir):
    return read_tickers(spark, awkward_dir)


@pytest.fixture
def warehouse_of(spark, tmp_path):
    def make_warehouse(history=(), hot=(), cold=()):
        seed_dfs = (
            make_df(spark, history),
            make_df(spark, hot, PRICES),
            make_df(spark, cold, PRICES),
        )
        return Warehouse(spark, str(tmp_path), *seed_dfs)

    return make_warehouse


def make_payloads_df(spark, *amounts):
    """Build one synthetic payload per amount, each from a different zone and each included twice."""
    bodies = [
        json.dumps({"items": [{"id": "p1", "name": "Acme Milk", "mrp": amount}]})
        for amount in amounts
    ]
    return make_df(
        spark,
        [payload(n, body, zone_code=f"A{n}") for n, body in enumerate(bodies)] * 2,
        PAYLOADS,
    )


def test_retry_excludes_its_own_rows_from_baselines(spark, warehouse_of, tickers):
    # A price of 90 passes against the pre-merge history but would be an outlier after the merge.
    payloads = make_payloads_df(spark, *[10] * 20, 90, 0)
    warehouse = warehouse_of([record()])
    retry_delays = []

    def ingest_with_initial_failure():
        if retry_delays:
            return ingest.run_daily(warehouse, payloads, tickers, "tonight")
        with stop_before_commit(warehouse.hot):
            return ingest.run_daily(warehouse, payloads, tickers, "tonight")

    report = heartbeat.run_with_retries(
        spark,
        ingest_with_initial_failure,
        warehouse.heartbeat_path,
        sleep=retry_delays.append,
    )

    assert retry_delays == [120]
    assert (report.total_rows, report.delivered_rows) == (
        22,
        {"brand_stockouts": 2, "food_inflation_index": 1},
    )
    assert values(warehouse.hot.read().groupBy("parent_ticker").count()) == [
        ("ACME", 21)
    ]
    assert values(warehouse.rejected_products.read(), "payload_id", "reason") == [
        (21, "Price floor violation")
    ]
    heartbeat_df = heartbeat.read_heartbeat(spark, warehouse.heartbeat_path)
    assert values(heartbeat_df.drop("heartbeat_at")) == [("Quivvo", 22, 22, "SUCCESS")]


def test_run_without_valid_records_skips_merge_and_can_be_retried(
    spark, warehouse_of, tickers
):
    warehouse = warehouse_of([record()])
    with pytest.raises(NoDataError):
        ingest.run_daily(warehouse, make_payloads_df(spark, 0), tickers, "tonight")
    assert (
        warehouse.history.read().count(),
        warehouse.rejected_products.read().count(),
    ) == (1, 1)
    assert warehouse.delivery.stockouts.dates() == []

    assert (
        ingest.run_daily(
            warehouse, make_payloads_df(spark, 0, 10), tickers, "tonight"
        ).total_rows
        == 2
    )
    assert warehouse.rejected_products.read().count() == 1


def test_retry_validates_late_payloads_against_original_baselines(
    spark, warehouse_of, tickers
):
    warehouse = warehouse_of([record()])
    with stop_before_commit(warehouse.hot), pytest.raises(SimulatedJobFailure):
        ingest.run_daily(
            warehouse, make_payloads_df(spark, 9, 10, 11), tickers, "tonight"
        )
    assert (
        ingest.run_daily(
            warehouse, make_payloads_df(spark, 9, 10, 11, 90), tickers, "tonight"
        ).total_rows
        == 5
    )


def test_rejection_log_preserves_statistics_when_history_changes(
    spark, warehouse_of, tickers
):
    warehouse = warehouse_of(
        [record(day, price) for day, price in enumerate([9, 9, 11, 11])]
    )
    for load_id in ("tonight", "tonight", "again"):
        ingest.run_daily(
            warehouse, make_payloads_df(spark, 12, 90, 0), tickers, load_id
        )
    rejections = values(
        ingest.read_rejection_log(warehouse),
        "payload_id",
        "price",
        "median_price",
        "std_price",
        "z_score",
    )
    assert rejections == [(1, 90.0, 10.0, 1.0, 80.0), (2, 0.0, None, None, None)]


def test_baselines_since_excludes_older_prices(spark, warehouse_of, tickers):
    warehouse = warehouse_of(
        [record(day, price) for day, price in enumerate([90, 9, 10, 11])]
    )
    with pytest.raises(NoDataError):
        ingest.run_daily(
            warehouse,
            make_payloads_df(spark, 90),
            tickers,
            "tonight",
            baselines_since=at(1),
        )
    assert values(warehouse.rejected_products.read(), "reason") == [
        ("Z-Score outlier violation",)
    ]


def test_job_fails_after_three_retries_with_exponential_backoff(spark, tmp_path):
    path = tmp_path / "heartbeat.json"
    retry_delays = []
    with pytest.raises(SimulatedJobFailure):
        heartbeat.run_with_retries(
            spark,
            mock.Mock(side_effect=SimulatedJobFailure),
            str(path),
            sleep=retry_delays.append,
        )
    heartbeat_data = json.loads(path.read_text())
    assert retry_delays == [120, 240, 480]
    assert datetime.fromisoformat(
        heartbeat_data.pop("timestamp")
    ).utcoffset() == timedelta(hours=5, minutes=30)
    assert heartbeat_data == {
        "run_status": "FAILED",
        "total_rows_committed": 0,
        "platform_breakdown": {},
    }


def test_heartbeat_counts_all_rows_in_merged_history(spark, small_dir):
    platform_counts = values(
        loads.daily_ingest_run(spark, small_dir).groupBy("platform_name").count()
    )
    total = sum(row_count for _, row_count in platform_counts)
    heartbeat_df = loads.scheduled_run_heartbeat(spark, small_dir).drop("heartbeat_at")
    assert values(heartbeat_df) == [(*row, total, "SUCCESS") for row in platform_counts]


def test_rerunning_load_preserves_load_actions(spark, warehouse_of, tickers):
    warehouse = warehouse_of([record(0), record(1)])
    items = make_df(
        spark,
        [make_item(1, day=1), make_item(2, day=2), make_item(3, "x")],
        PARSED_ITEMS,
    )
    for _ in range(2):
        ingest.load_items(warehouse, items, tickers, "backlog")
    actions = values(
        ingest.with_load_action(warehouse.history.read(), "backlog"),
        "observed_at",
        "load_action",
    )
    assert actions == [(at(0), "kept"), (at(1), "updated"), (at(2), "inserted")]
    assert warehouse.rejected_items.read().count() == 1


def test_quarantined_items_are_deduplicated_and_stored_unchanged(spark, warehouse_of):
    warehouse = warehouse_of()
    items = make_df(
        spark,
        [make_item(1), make_item(2, " 12,50"), make_item(2, " 12,50")],
        PARSED_ITEMS,
    )
    for load_id in ("first", "again"):
        assert ingest.validate_and_route_items(warehouse, items, load_id).count() == 2
    rejected = warehouse.rejected_items.read().filter("quarantined_at IS NOT NULL")
    assert values(rejected, *PARSED_ITEMS.names) == values(items)[2:]


def test_item_is_never_both_accepted_and_quarantined(spark, warehouse_of):
    warehouse = warehouse_of(
        [record(day, price) for day, price in enumerate([9, 10, 11])]
    )
    items = make_df(spark, [make_item(1, "10"), make_item(2, "90")], PARSED_ITEMS)
    ingest.validate_and_route_items(warehouse, items, "first")
    warehouse.history.overwrite(
        make_df(spark, [record(day, price) for day, price in enumerate([89, 90, 91])])
    )
    rerun_results = ingest.validate_and_route_items(warehouse, items, "again")
    assert values(rerun_results, "item_id", "reason") == [
        (1, "Passed"),
        (2, "Z-Score outlier violation"),
    ]


def test_initialize_is_idempotent(warehouse_of):
    warehouse = warehouse_of(
        [record(0, 1, ts=None), record(1, 2, ts=at(9))], hot=[record(0, 5)]
    )
    for _ in range(2):
        storage.initialize(warehouse)
        assert values(warehouse.hot.read(), "ts", "discount_price") == [
            (at(0), to_price_decimal(5)),
            (at(1), to_price_decimal(2)),
        ]
        assert values(warehouse.history.read(), "ts") == [(at(0),), (at(9),)]


def test_history_upgrade_merges_old_and_new_schemas(spark, tmp_path):
    history_dir = tmp_path / "catalog_history.parquet"
    history_dir.mkdir()
    pq.write_table(make_arrow_table([record(0)], RECORD), history_dir / "old.parquet")
    pq.write_table(
        make_arrow_table(
            [record(1, ts=at(9), price_index_value=to_price_decimal(3))], HISTORY
        ),
        history_dir / "new.parquet",
    )
    warehouse = Warehouse(
        spark, str(tmp_path), read_table(spark, str(tmp_path), "catalog_history")
    )
    storage.upgrade_history(warehouse)

    StoredTable(spark, warehouse.history.path, RECORD, observed_date()).append(
        make_df(spark, [record(2)])
    )
    storage.upgrade_history(warehouse)
    expected = [(at(0), None), (at(2), None), (at(9), to_price_decimal(3))]
    assert values(warehouse.history.read(), "ts", "price_index_value") == expected


def test_backfill_does_not_restore_archived_rows(warehouse_of):
    warehouse = warehouse_of([record(0), record(1), record(2)], hot=[record(2)])
    assert values(storage.backfill(warehouse, at(1)), "ts") == [(at(1),)]
    assert storage.backfill(warehouse, at(1)).isEmpty()
    assert warehouse.hot.read().count() == 2


def test_restatement_updates_only_the_ticker(spark, tmp_path, tickers):
    rows = [record(0, ts=None, brand_name="Acme"), record(1)]
    table = StoredTable(
        spark, str(tmp_path), HISTORY, observed_date(), make_df(spark, rows)
    )
    assert values(storage.restate_history(table, tickers), "new_ticker") == [("ACME",)]
    assert values(table.read()) == values(
        make_df(spark, [{**rows[0], "parent_ticker": "ACME"}, rows[1]])
    )


@pytest.mark.parametrize("stopped_tier", ["cold", "hot"])
def test_archive_recovers_from_failed_commit(warehouse_of, stopped_tier):
    warehouse = warehouse_of(
        hot=[record(0, 1), record(1, 2)],
        cold=[record(-5, 7), record(-5, 7), record(0, 9)],
    )
    with stop_before_commit(getattr(warehouse, stopped_tier)), pytest.raises(
        SimulatedJobFailure
    ):
        archive.archive_hot_rows(warehouse, at(1))
    assert warehouse.hot.read().count() == 2

    assert [archive.archive_hot_rows(warehouse, at(1)) for _ in range(2)] == [1, 0]
    assert values(warehouse.hot.read(), "discount_price") == [(to_price_decimal(2),)]
    assert values(warehouse.cold.read(), "discount_price") == [
        (to_price_decimal(1),),
        (to_price_decimal(7),),
    ]
    assert get_compression_codecs(warehouse.cold.path) == {"GZIP"}


def test_hot_rows_are_not_purged_when_archive_verification_fails(warehouse_of):
    warehouse = warehouse_of(hot=[record(0, 1)], cold=[record(0, 9)])
    with mock.patch.object(warehouse.cold, "upsert"), pytest.raises(CheckFailedError):
        archive.archive_hot_rows(warehouse, at(1))
    assert warehouse.hot.read().count() == 1


@pytest.mark.parametrize("stopped_tier", ["cold", "hot"])
def test_vacuum_leaves_only_current_rows_on_disk(warehouse_of, stopped_tier):
    warehouse = warehouse_of(
        hot=[record(0, 1), record(1, 2)],
        cold=[record(-5, 7), record(-5, 7), record(0, 9)],
    )
    warehouse.hot.create()
    warehouse.cold.create()
    with stop_before_commit(getattr(warehouse, stopped_tier)), pytest.raises(
        SimulatedJobFailure
    ):
        archive.archive_and_vacuum(warehouse, at(1))

    report = archive.archive_and_vacuum(warehouse, at(1))
    assert report and all(
        entry.freed and entry.byte_count and not Path(entry.path).exists()
        for entry in report
    )
    assert archive.archive_and_vacuum(warehouse, at(1)) == []
    for table, prices in ((warehouse.hot, [2]), (warehouse.cold, [1, 7])):
        assert (
            sorted(pq.read_table(f"{table.path}/data")["discount_price"].to_pylist())
            == prices
        )


def test_vacuum_reports_but_retains_directories_from_earlier_runs(warehouse_of):
    warehouse_of(hot=[record(0), record(1)]).hot.create()
    reopened_warehouse = warehouse_of()
    (entry,) = archive.archive_and_vacuum(reopened_warehouse, at(1))
    assert not entry.freed and Path(entry.path).is_dir()
    inventory = values(
        archive.tier_inventory(reopened_warehouse),
        "tier",
        "record_count",
        "stored_rows",
    )
    assert inventory == [("cold", 1, 1), ("hot", 0, 1), ("hot", 1, 1)]


def test_compaction_uses_zstd_only_for_aged_partitions(spark, tmp_path):
    # 2026-02-01 is a Sunday, so its weekly partition ends six hours after that night's scan.
    weeks = storage.compact_history(
        make_df(spark, [record(0), record(1)]), str(tmp_path), at(14, hours=6)
    )
    assert [aged for _, aged in values(weeks, "week_start", "aged")] == [True, False]
    codecs_by_week = {
        partition.name: get_compression_codecs(partition)
        for partition in tmp_path.glob("data/*/part=*")
    }
    assert codecs_by_week == {
        "part=2026-01-26": {"ZSTD"},
        "part=2026-02-02": {"SNAPPY"},
    }


def test_export_of_empty_history_raises_and_writes_no_files(spark, tmp_path):
    with pytest.raises(NoDataError):
        export.export_feeds(make_df(spark, []), FeedDelivery(spark, str(tmp_path)))
    assert list(tmp_path.iterdir()) == []


def test_rerunning_export_overwrites_files(spark, tmp_path):
    delivery = FeedDelivery(spark, str(tmp_path))
    for price in (10, 20):
        export.export_feeds(
            make_df(spark, [record(0, price), record(1, category="Toys")]), delivery
        )
    assert values(export.audit_feeds(delivery).drop("size_kb")) == [
        ("brand_stockouts", "2026-02-01", "year=2026/month=02/day=01", 1, 0.0),
        ("brand_stockouts", "2026-02-02", "year=2026/month=02/day=02", 1, 0.0),
        ("food_inflation_index", "2026-02-01", "year=2026/month=02/day=01", 1, 8.0),
    ]
    assert delivery.inflation.dates() == ["2026-02-01"]


def test_incremental_export_matches_full_export(spark, tmp_path, warehouse_of):
    warehouse = warehouse_of([record(0, 10), record(1, 20), record(2, 30)])
    warehouse.history.create()
    export.export_changes(warehouse)
    first_day_mtimes = get_parquet_file_mtimes(
        Path(warehouse.delivery.stockouts.path, "year=2026/month=02/day=01")
    )

    storage.merge_into_history(
        warehouse, make_df(spark, [record(1, 40, stock_status=False)]), "correction"
    )
    with stop_before_commit(warehouse.daily_totals), pytest.raises(SimulatedJobFailure):
        export.export_changes(warehouse)
    assert export.get_undelivered_dates(warehouse) == {"2026-02-02"}
    export.export_changes(warehouse)
    assert export.get_undelivered_dates(warehouse) == set()
    export.export_changes(warehouse)

    full_export = FeedDelivery(spark, str(tmp_path / "whole"))
    export.export_feeds(warehouse.history.read(), full_export)
    assert values(warehouse.delivery.stockouts.read()) == values(
        full_export.stockouts.read()
    )
    assert values(warehouse.delivery.inflation.read()) == values(
        full_export.inflation.read()
    )
    assert (
        first_day_mtimes
        and first_day_mtimes.items()
        <= get_parquet_file_mtimes(warehouse.delivery.stockouts.path).items()
    )


def test_refresh_rewrites_or_clears_only_affected_partitions(spark, tmp_path):
    history = make_df(spark, [record(0), record(1), record(2)])
    feed = FeedDelivery(spark, str(tmp_path)).stockouts
    updates = [
        record(1, update_id=1, stock_status=False),
        record(2, update_id=2, brand_name=None),
    ]
    feed.deliver(brand_rates(history))
    first_day_mtimes = get_parquet_file_mtimes(
        Path(feed.path, "year=2026/month=02/day=01")
    )
    for _ in range(2):
        export.refresh_stockouts(history, make_df(spark, updates, UPDATES), feed)
        actual = values(spark.read.parquet(feed.path), "observed_date", "oos_rate")
        assert actual == [("2026-02-01", 0.0), ("2026-02-02", 100.0)]
    assert (
        first_day_mtimes
        and first_day_mtimes.items() <= get_parquet_file_mtimes(feed.path).items()
    )
    assert feed.dates() == ["2026-02-01", "2026-02-02"]

    feed.deliver(brand_rates(history))
    assert spark.read.parquet(feed.path).count() == 3


def test_corrections_to_both_feeds_are_visible_to_plain_parquet_readers(
    spark, tmp_path, warehouse_of
):
    warehouse = warehouse_of([record(day, 10 + day) for day in range(5)])
    warehouse.history.create()
    export.export_changes(warehouse)
    original_mtimes = get_parquet_file_mtimes(tmp_path / "delivery")

    # The update removes the second date's only row from both feeds, which changes the third date's inflation.
    updates = make_df(
        spark, [record(1, update_id=1, brand_name=None, category="Toys")], UPDATES
    )
    with stop_before_commit(warehouse.daily_totals), pytest.raises(SimulatedJobFailure):
        ingest.load_updates(warehouse, updates, "correction")
    assert ingest.load_updates(warehouse, updates, "correction") == {"2026-02-02"}

    full_export = FeedDelivery(spark, str(tmp_path / "whole"))
    export.export_feeds(warehouse.history.read(), full_export)
    for feed_name, unchanged_days in (("stockouts", "1345"), ("inflation", "145")):
        feed, expected = (
            getattr(warehouse.delivery, feed_name),
            getattr(full_export, feed_name).read(),
        )
        assert values(spark.read.parquet(feed.path), *expected.columns) == values(
            expected
        )
        assert pq.read_table(feed.path).num_rows == 4
        unchanged_files = [
            path
            for path, _ in get_parquet_file_mtimes(feed.path).items()
            & original_mtimes.items()
        ]
        assert sorted(path.parent.name for path in unchanged_files) == [
            f"day=0{day}" for day in unchanged_days
        ]


def test_subscriber_feed_is_single_json_file_sorted_newest_first(spark, tmp_path):
    export.publish_subscriber_feed(
        make_df(spark, [record(0, 0), record(2, 15), record(1, 10)]),
        str(tmp_path / "feed"),
    )
    (feed_file,) = tmp_path.glob("feed/*.json")
    rows = [json.loads(line) for line in feed_file.read_text().splitlines()]
    assert [
        (row["price_index_value"], row["daily_drift_velocity"]) for row in rows
    ] == [(6, 0.5), (4, None), (0, 0)]
    assert rows[0]["ts"] == "2026-02-03T18:00:00.000000Z"


def test_dashboard_records_source_tiers(spark, tmp_path, awkward_dir):
    hot = make_df(spark, [], PRICES)
    cold = make_df(spark, [record(0)], PRICES)
    views = dashboard.refresh_views(
        Tier(hot), Tier(cold), read_areas(spark, awkward_dir), at(1), str(tmp_path)
    )
    assert values(views["sources"]) == [(0, 1, "cold_only", [])]
    assert values(views["staples_index"], "region", "index_value") == [
        ("All Cities", 4.0),
        ("Velmora", 4.0),
    ]
    assert {view_dir.name for view_dir in tmp_path.iterdir()} == set(views)
