"""Tests for stored tables, scratch directories and input tables."""

import time
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from shelfpulse.functions.dates import observed_date
from shelfpulse.jobs import dashboard
from shelfpulse.plans import feeds, feeds_sql, storage, storage_sql
from shelfpulse.plans.common import read_areas
from shelfpulse.schemas import HISTORY, PRICES, RECORD_KEY
from shelfpulse.session import run_concurrently
from shelfpulse.sources import matching
from shelfpulse.sources.salvage import read_tiers
from shelfpulse.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfpulse.sources.stored_table import FOLD_FROM, StoredTable
from shelfpulse.sources.tables import read_table
from tests.support import (
    SimulatedJobFailure,
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    to_price_decimal,
    record,
    stop_before_commit,
    values,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    seed_df = make_df(
        spark, [record(0, 1), record(1, 2), record(1, 3, product_id="other")]
    )
    return StoredTable(
        spark, str(tmp_path / "catalog_history"), HISTORY, observed_date(), seed_df
    )


def prices(df):
    return [int(price) for (price,) in values(df, "discount_price")]


@pytest.mark.parametrize(
    "broadcast_limit", [1000, 0], ids=["small batch", "large batch"]
)
@pytest.mark.parametrize("created", [True, False], ids=["stored", "seed"])
def test_upsert_updates_and_inserts(
    spark, table, monkeypatch, created, broadcast_limit
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", broadcast_limit)
    if created:
        table.create()
    table.upsert(make_df(spark, [record(1, 20), record(2, 40)]), RECORD_KEY)
    assert prices(table.read()) == [1, 3, 20, 40]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.create()
    first_partition, second_partition = table.folders()
    table.upsert(make_df(spark, [record(1, 20)]), RECORD_KEY)
    assert first_partition in table.folders()
    assert table.superseded_folders() == [second_partition]


def test_writes_are_atomic_and_readers_keep_their_snapshot(spark, table):
    table.create()
    snapshot_df = table.read()
    with stop_before_commit(table), pytest.raises(SimulatedJobFailure):
        table.upsert(make_df(spark, [record(1, 20)]), RECORD_KEY)
    assert prices(table.read()) == [1, 2, 3]
    table.overwrite(make_df(spark, []))
    assert (prices(snapshot_df), prices(table.read())) == ([1, 2, 3], [])


def test_rewrite_fails_on_concurrent_commit(spark, table):
    def commit_concurrent_append(df):
        table.append(make_df(spark, [record(5, 50)]))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(["2026-02-01"], commit_concurrent_append)
    assert prices(table.read()) == [1, 2, 3, 50]


def test_each_commit_increments_version(table):
    for num_commits in range(20):
        assert table.version() == num_commits
        table.publish([])


def test_insert_missing_preserves_existing_rows(spark, table):
    for _ in range(2):
        table.insert_missing(make_df(spark, [record(1, 20), record(2, 40)]), RECORD_KEY)
    assert prices(table.read()) == [1, 2, 3, 40]


def test_small_appends_are_compacted_without_rewriting_large_directories(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), spark.range(0).schema)
    table.append(spark.range(100, 100_000, numPartitions=1))
    (large_dir,) = table.folders()
    for i in range(20):
        table.append(spark.range(i, i + 1, numPartitions=1))
        assert large_dir in table.folders() and len(table.folders()) <= FOLD_FROM
    assert values(table.read().filter("id < 100")) == [(i,) for i in range(20)]


def test_read_since_prunes_older_partitions(table):
    assert prices(table.read_since(at(1))) == [2, 3]
    table.create()
    assert {Path(uri).parent.name for uri in table.read_since(at(1)).inputFiles()} == {
        "part=2026-02-02"
    }


def test_read_table_prefers_stored_table_once_created(spark, table, tmp_path):
    input_dir = write_tables(tmp_path, catalog_history=[record(0, 9)])
    assert prices(read_table(spark, input_dir, "catalog_history")) == [9]
    table.create()
    assert prices(read_table(spark, input_dir, "catalog_history")) == [1, 2, 3]


@pytest.mark.parametrize(
    "damage",
    [None, b"made-up bytes that are no Parquet file"],
    ids=["missing", "damaged"],
)
def test_missing_or_corrupt_tier_is_treated_as_empty(spark, tmp_path, damage):
    intact_dir = write_tables(
        tmp_path / "whole", hot_prices=[record(price=to_price_decimal(7))]
    )
    (tmp_path / "hot_prices.parquet").write_bytes(
        Path(intact_dir, "hot_prices.parquet").read_bytes()
    )
    if damage:
        (tmp_path / "cold_prices.parquet").write_bytes(damage)
    assert_matches_sql(
        storage.federate_tiers(spark, str(tmp_path)),
        intact_dir,
        storage_sql.FEDERATE_TIERS,
    )


def test_corrupt_files_are_skipped_and_reported_while_valid_files_are_read(
    spark, tmp_path
):
    valid_rows = [record(-40, 7), record(-41, 8)]
    intact_dir = write_tables(tmp_path / "whole", cold_prices=valid_rows)
    archive_dir = tmp_path / "cold_prices.parquet"
    archive_dir.mkdir()
    pq.write_table(
        make_arrow_table(valid_rows, PRICES), archive_dir / "good [1] 100%.parquet"
    )
    pq.write_table(make_arrow_table([], PRICES), archive_dir / "without-rows.parquet")
    (tmp_path / "area_rules.parquet").write_bytes(
        Path(intact_dir, "area_rules.parquet").read_bytes()
    )

    # Simulate corruption: one file is not Parquet, and another has a valid footer but a corrupt last page.
    (archive_dir / "junk.parquet").write_bytes(b"junk" * 50)
    pq.write_table(
        make_arrow_table([record(-50), record(-51)], PRICES),
        archive_dir / "pages.parquet",
        row_group_size=1,
    )
    chunk = (
        pq.read_metadata(archive_dir / "pages.parquet")
        .row_group(1)
        .column(PRICES.names.index("discount_price"))
    )
    with open(archive_dir / "pages.parquet", "r+b") as corrupt_file:
        corrupt_file.seek(chunk.dictionary_page_offset)
        corrupt_file.write(b"\xff" * chunk.total_compressed_size)

    assert_matches_sql(
        storage.federate_tiers(spark, str(tmp_path)),
        intact_dir,
        storage_sql.FEDERATE_TIERS,
    )
    assert_matches_sql(
        feeds.dashboard_refresh(spark, str(tmp_path)),
        intact_dir,
        feeds_sql.DASHBOARD_REFRESH,
    )
    tiers = read_tiers(spark, str(tmp_path), dashboard.REQUIRED_COLUMNS)
    sources = dashboard.refresh_views(
        *tiers, read_areas(spark, intact_dir), at(), str(tmp_path / "views")
    )["sources"].first()
    assert [Path(path).name for path in sources.skipped] == [
        "hot_prices",
        "junk.parquet",
        "pages.parquet",
    ]


def test_initialize_creates_missing_tables(spark, tmp_path):
    assert storage.storage_initialize(spark, str(tmp_path)).collect() == []


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_is_never_local_on_cluster():
    assert new_scratch_path(make_session("yarn", "hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/shelfpulse/x-"
    )
    assert Path(new_scratch_path(make_session("local[2]", None), "x")).is_absolute()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn", None), "x")


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    unscoped_files = materialize(spark.range(1), "outside").inputFiles()
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "inside").inputFiles()
        )
    assert [
        Path(files[0].removeprefix("file://")).exists()
        for files in (unscoped_files, scoped_files)
    ] == [True, False]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(
            spark,
            mock.Mock(side_effect=SimulatedJobFailure),
            lambda: finished.append(time.sleep(0.2)),
        )
    assert finished
