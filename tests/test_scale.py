"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import contextlib
import io
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, least, lit, when

from shelfpulse.functions.dates import is_on_dates
from shelfpulse.jobs import archive, export, storage
from shelfpulse.models.sector_model import split_products
from shelfpulse.operators.keyed import lookup, split_skewed_keys
from shelfpulse.operators.listings import build_price_versions
from shelfpulse.operators.spreads import compute_spread_history
from shelfpulse.plans.catalog import QUERIES
from shelfpulse.plans.common import (
    read_history_with_city,
    read_history,
    create_trial_warehouse,
)
from shelfpulse.schemas import HISTORY, PRICES, UPDATES
from shelfpulse.sizing import MIN_PARTITIONS_CONF_KEY, bounded_scan
from shelfpulse.sources import matching, stored_table
from shelfpulse.sources.feeds import FeedDelivery
from shelfpulse.sources.matching import MAX_BROADCAST_KEYS, split_by_batch_keys
from shelfpulse.sources.tables import repartition_payloads
from shelfpulse.sources.warehouse import Warehouse
from shelfpulse.streaming.history import UpdateConsumer
from tests.support import (
    SimulatedJobFailure,
    at,
    get_compression_codecs,
    make_df,
    get_parquet_file_mtimes,
    record,
    session_settings,
    stop_before_commit,
    values,
    write_tables,
)

# Matches non-equi joins, row-at-a-time Python UDFs and global collect_set/collect_list aggregations.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|keys=\[\], functions=\[.*collect_(set|list)"
)

# These queries do their work in writes; the returned DataFrame only scans the output.
JOB_MODULES = ("feeds", "loads", "storage", "streams")
JOB_QUERIES = sorted(
    name for name, query in QUERIES.items() if query.__module__.endswith(JOB_MODULES)
)
ANALYTICAL_QUERIES = sorted(QUERIES.keys() - JOB_QUERIES)
IN_TASK_ITERATIVE_QUERIES = {"clipped_price_baselines", "guardrail_replay"}


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def make_df_with_scan_counter(spark, rows, schema=HISTORY):
    """Return a single-partition DataFrame built from dict rows and an accumulator that counts its scans."""
    scan_counter = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_counter.add(1)
        yield from batches

    return (
        make_df(spark, rows, schema).coalesce(1).mapInArrow(count_scan, schema),
        scan_counter,
    )


@pytest.fixture
def large_merges(monkeypatch):
    """Force merges to use the large-table code path."""
    monkeypatch.setattr(stored_table, "MIN_ROWS_PER_TASK", 1)


@pytest.fixture
def large_tables(spark):
    """Simulate large tables by disabling auto-broadcast and lowering the AQE skew threshold to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def shuffled_by_merges(spark, monkeypatch):
    """Capture the number of existing rows shuffled by each merge during the test."""
    df_class = type(spark.range(0))
    counts = []
    original_repartition = df_class.repartitionByRange

    def spy_repartition(df, *args):
        counts.append(df.filter("NOT incoming").count())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionByRange", spy_repartition)
    return counts


@pytest.mark.parametrize("name", ANALYTICAL_QUERIES)
def test_plan_has_only_equi_joins_and_at_most_one_arrow_pass(spark, small_dir, name):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
    needs_python = (
        QUERIES[name].__module__.endswith("payloads")
        or name in IN_TASK_ITERATIVE_QUERIES
    )
    assert plan.count("ArrowEvalPython") == needs_python


def test_job_and_stream_writes_use_scalable_plans(spark, small_dir, written_plans):
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: QUERIES[name](spark, small_dir), JOB_QUERIES))
    assert len(written_plans) > len(JOB_QUERIES)
    assert not list(filter(UNSCALABLE_PLAN_PATTERN.search, written_plans))


def test_stockout_refresh_pushes_down_date_filters(
    spark, small_dir, tmp_path, written_plans
):
    updates_df = make_df(
        spark, [record(day, update_id=day) for day in (0, 1, 9)], UPDATES
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        export.refresh_stockouts(
            read_history(spark, small_dir),
            updates_df,
            FeedDelivery(spark, str(tmp_path)).stockouts,
        )
    pushed_filters = re.findall(
        r"(GreaterThanOrEqual|LessThan)\(observed_at,", written_plans[-1]
    )
    assert pushed_filters == ["GreaterThanOrEqual", "LessThan"] * 2


@pytest.mark.parametrize("days", [[], [3], [0, 1, 2, 7], list(range(0, 100, 2))])
def test_date_filter_selects_exactly_the_requested_dates(spark, days):
    df = make_df(
        spark,
        [
            record(observed_at=at(day, hours=hours))
            for day in range(100)
            for hours in (-18, 5.99)
        ],
    )
    assert df.filter(
        is_on_dates("observed_at", [f"{at(day):%F}" for day in days])
    ).count() == 2 * len(days)


def test_price_lookup_prunes_partitions_and_reads_sorted_files(spark, small_dir):
    warehouse = create_trial_warehouse(spark, small_dir, "hot_prices")
    warehouse.hot.create()
    prices_df = storage.look_up_prices(
        warehouse, at(19, hours=-18), at(21, hours=-18), "a store", "A TICKER"
    )
    files = [Path(uri.removeprefix("file://")) for uri in prices_df.inputFiles()]
    assert {file.parent.name for file in files} == {
        "part=2026-02-20",
        "part=2026-02-21",
    }
    assert (
        "EqualTo(store_id,a store), EqualTo(parent_ticker,A TICKER)"
        in get_query_plan(prices_df, "formatted")
    )
    store_ids = pq.read_table(files[0])["store_id"].to_pylist()
    assert store_ids == sorted(store_ids)


def test_merge_does_not_shuffle_unchanged_rows(spark, small_dir, written_plans):
    warehouse = create_trial_warehouse(spark, small_dir, "catalog_history")
    warehouse.history.create()
    storage.merge_into_history(warehouse, make_df(spark, [record(3)]), "correction")
    plan_above_scan = written_plans[-1].partition("FileScan")[0]
    assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    stockouts_plan = get_query_plan(
        QUERIES["brand_stockouts"](spark, small_dir), "formatted"
    )
    assert (
        "struct<observed_at:timestamp,platform_name:string,brand_name:string,stock_status:boolean>"
        in stockouts_plan
    )
    assert "EqualTo(platform_name,Tarrop)" in get_query_plan(
        QUERIES["flatten_layout_b"](spark, small_dir), "formatted"
    )
    assert "GreaterThanOrEqual(ts," in get_query_plan(
        QUERIES["federate_tiers"](spark, small_dir), "formatted"
    )


def test_city_tagging_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_query_plan(read_history_with_city(spark, small_dir))


def test_lookup_uses_skew_join_for_skewed_key(spark, large_tables):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select("id", join_key.alias("key"))
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] > 1 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_batch_keys_are_broadcast_only_up_to_limit(spark, large_tables):
    df = spark.range(10)
    assert "Broadcast" in get_query_plan(
        split_by_batch_keys(df, df, ["id"], MAX_BROADCAST_KEYS)[0]
    )
    assert "Broadcast" not in get_query_plan(
        split_by_batch_keys(df, df, ["id"], MAX_BROADCAST_KEYS + 1)[0]
    )


def test_split_isolates_all_rows_of_skewed_keys(spark):
    df = spark.range(10).select(least("id", lit(3)).alias("key"))
    assert [split_df.count() for split_df in split_skewed_keys(df, "key", 6)] == [3, 7]
    assert split_skewed_keys(df, "key", 7)[1] is None


def test_payloads_with_enough_partitions_are_not_repartitioned(spark):
    payloads_df = spark.range(
        0, 100, numPartitions=spark.sparkContext.defaultParallelism
    ).toDF("payload_id")
    assert repartition_payloads(payloads_df) is payloads_df


def shuffle_count(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "broadcast_limit", [1000, 0], ids=["small batch", "large batch"]
)
def test_first_batch_shuffles_each_table_once(
    spark, tmp_path, monkeypatch, written_plans, broadcast_limit
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", broadcast_limit)
    existing = [record(0), record(1)]
    updates = [record(1, 20, update_id=1), record(2, 30, update_id=2)]
    warehouse = Warehouse(
        spark, str(tmp_path), make_df(spark, existing), make_df(spark, existing, PRICES)
    )
    UpdateConsumer(warehouse).apply(make_df(spark, updates, UPDATES), 0)
    assert list(map(shuffle_count, written_plans[-2:])) == [1, 1]
    for table in (warehouse.history, warehouse.hot):
        assert values(table.read(), "discount_price") == [(10,), (20,), (30,)]


def test_large_merge_shuffles_once_and_follows_join_semantics(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("shelfpulse.sizing.ROWS_PER_TASK", 2)
    existing = [
        record(0, 1, ts=at(8)),
        record(0, 1, ts=at(9)),
        record(0, 2, store_id=None),
        record(0, 3, store_id="b"),
    ]
    warehouse = Warehouse(spark, str(tmp_path), make_df(spark, existing))
    warehouse.history.create()
    storage.merge_into_history(
        warehouse,
        make_df(spark, [record(0, 4), record(0, 5, store_id=None), record(1, 6)]),
        "x",
    )
    assert shuffle_count(written_plans[-1]) == 1
    assert values(warehouse.history.read(), "discount_price", "ts", "load_action") == [
        (2, at(0), None),
        (3, at(0), None),
        (4, at(8), "updated"),
        (4, at(9), "updated"),
        (5, at(0), "inserted"),
        (6, at(1), "inserted"),
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffled"),
    [(4, 4), (3, 6)],
    ids=["corrections fit", "one date fits"],
)
@pytest.mark.parametrize("created", [True, False], ids=["stored", "seed"])
def test_large_batch_avoids_full_shuffle_of_partitions_with_few_updates(
    spark, tmp_path, monkeypatch, shuffled_by_merges, created, broadcast_limit, shuffled
):
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", broadcast_limit)
    existing = [
        record(day, 1, product_id=name, ts=at(9))
        for day in range(3)
        for name in "abcde"
    ]
    batch = [
        record(day, 2, product_id=name)
        for day, names in [(0, "a"), (1, "abc"), (5, "abcde")]
        for name in names
    ]
    warehouse = create_trial_warehouse(
        spark, write_tables(tmp_path, catalog_history=existing), "catalog_history"
    )
    if created:
        warehouse.history.create()
    storage.merge_into_history(warehouse, make_df(spark, batch), "x")
    assert shuffled_by_merges == [shuffled]
    expected = (
        [(1, at(9), None)] * 11
        + [(2, at(5), "inserted")] * 5
        + [(2, at(9), "updated")] * 4
    )
    assert (
        values(warehouse.history.read(), "discount_price", "ts", "load_action")
        == expected
    )
    merged_rows = values(warehouse.history.read())
    storage.merge_into_history(warehouse, make_df(spark, batch), "x")
    assert values(warehouse.history.read()) == merged_rows


def test_merge_compacts_only_fragmented_partitions_and_preserves_null_dates(
    spark, tmp_path, shuffled_by_merges
):
    fragmented_df = (
        make_df(spark, [record(0, 1, product_id=name) for name in "abcdefgh"])
        .coalesce(1)
        .repartition(4)
    )
    clustered_df = make_df(
        spark,
        [record(1, 2), record(1, 3, store_id=None), record(price=4, observed_at=None)],
    ).coalesce(1)
    warehouse = Warehouse(spark, str(tmp_path), fragmented_df.union(clustered_df))
    storage.merge_into_history(warehouse, make_df(spark, [record(2, 5)]), "x")
    assert shuffled_by_merges == [9]
    assert len(get_parquet_file_mtimes(tmp_path)) == 4
    assert values(warehouse.history.read(), "discount_price") == [(1,)] * 8 + [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_merge_copies_and_matches_existing_rows_in_one_scan(
    spark, tmp_path, large_merges, large_tables, written_plans
):
    seed_df, scans = make_df_with_scan_counter(
        spark, [record(day, 1, product_id=name) for day in range(3) for name in "abcde"]
    )
    warehouse = Warehouse(spark, str(tmp_path), seed_df)
    storage.merge_into_history(
        warehouse, make_df(spark, [record(1, 2, product_id="a"), record(5, 3)]), "x"
    )
    assert scans.value == 2
    plan_above_scan = written_plans[0].partition("MapInArrow")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert values(warehouse.history.read(), "discount_price") == [(1,)] * 14 + [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("created", [True, False], ids=["stored", "seed"])
@pytest.mark.parametrize("least_rows", [1, 1000], ids=["set aside", "one write"])
def test_merge_preserves_null_keys_and_duplicates(
    spark, tmp_path, monkeypatch, written_plans, created, least_rows
):
    monkeypatch.setattr(stored_table, "MIN_ROWS_PER_TASK", least_rows)
    # Synthetic rows with duplicates, null product names and null keys.
    base_rows = [
        record(0, 1, product_id=f"n{i}", product_name=None) for i in range(20)
    ] * 2
    edge_cases = [
        record(0, 2, ts=at(8)),
        record(0, 2, ts=at(9)),
        record(0, 3, store_id=None),
        record(0, 4, observed_at=None),
    ]
    warehouse = Warehouse(
        spark, str(tmp_path), make_df(spark, base_rows + edge_cases).coalesce(1)
    )
    if created:
        warehouse.history.create()
    expected_superseded = [
        folder
        for folder in warehouse.history.folders()
        if folder.endswith("2026-02-01")
    ]
    batch = [
        record(0, 5),
        record(0, 6, store_id=None),
        record(0, 6, store_id=None),
        record(1, 7),
    ]
    storage.merge_into_history(warehouse, make_df(spark, batch), "x")
    storage.merge_into_history(warehouse, make_df(spark, []), "y")
    assert values(warehouse.history.read(), "discount_price", "ts", "load_action") == [
        *[(1, at(0), None)] * 40,
        (3, at(0), None),
        (4, None, None),
        (5, at(8), "updated"),
        (5, at(9), "updated"),
        *[(6, at(0), "inserted")] * 2,
        (7, at(1), "inserted"),
    ]
    assert warehouse.history.superseded_folders() == expected_superseded
    assert not list(filter(UNSCALABLE_PLAN_PATTERN.search, written_plans))


def test_staged_rows_are_compacted_and_cleaned_up_on_failure(
    spark, tmp_path, large_merges
):
    fragmented_df = (
        make_df(spark, [record(0, 1, product_id=name) for name in "abcd"])
        .coalesce(1)
        .repartition(4)
    )
    clustered_df = make_df(
        spark, [record(1, 2, product_id=f"n{i}") for i in range(20)]
    ).coalesce(1)
    warehouse = Warehouse(spark, str(tmp_path), fragmented_df.union(clustered_df))
    batch_df = make_df(spark, [record(2, 3)])
    with stop_before_commit(warehouse.history), pytest.raises(SimulatedJobFailure):
        storage.merge_into_history(warehouse, batch_df, "x")
    assert sorted(file.parent.name for file in get_parquet_file_mtimes(tmp_path)) == [
        f"part={at(day):%F}" for day in range(3)
    ]
    storage.merge_into_history(warehouse, batch_df, "x")
    storage.merge_into_history(
        warehouse, make_df(spark, [record(1, 4)]), "nothing to set aside"
    )
    assert values(warehouse.history.read(), "discount_price") == [(1,)] * 4 + [
        (2,)
    ] * 20 + [(3,), (4,)]


def test_load_computes_partition_row_counts_once_for_both_tables(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    original_partitions_of = stored_table.StoredTable.partitions_of

    def spy_partitions_of(table, df):
        partition_counts.append(original_partitions_of(table, df))
        return partition_counts[-1]

    monkeypatch.setattr(stored_table.StoredTable, "partitions_of", spy_partitions_of)
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_df(spark, [record(0, 1)]),
        make_df(spark, [record(0, 1)] * 2, PRICES),
    )
    storage.load_records(
        warehouse,
        make_df(spark, [record(0, 2, ts=at(9)), record(price=3, observed_at=None)]),
        "x",
    )
    assert partition_counts == [{"2026-02-01": 1, None: 1}]
    assert values(warehouse.history.read(), "discount_price", "observed_at") == [
        (2, at(0)),
        (3, None),
    ]
    assert values(warehouse.hot.read(), "discount_price", "ts") == [
        (2, at(0)),
        (2, at(0)),
        (3, None),
    ]


def test_merge_repartitions_dates_interleaved_in_one_large_split(
    spark, tmp_path, monkeypatch, shuffled_by_merges
):
    monkeypatch.setattr("shelfpulse.sizing.ROWS_PER_TASK", 4)
    existing = [
        record(day, 1, product_id=f"n{i}") for i, day in enumerate([0, 1] * 6 + [2] * 4)
    ]
    warehouse = Warehouse(spark, str(tmp_path), make_df(spark, existing).coalesce(1))
    storage.merge_into_history(warehouse, make_df(spark, [record(3, 2)]), "x")
    assert shuffled_by_merges == [12]
    assert values(warehouse.history.read(), "discount_price") == [(1,)] * 16 + [(2,)]


def test_merged_history_files_are_sorted_by_product_name_and_zstd_compressed(
    spark, tmp_path
):
    seed_df = make_df(
        spark,
        [
            record(product_id=f"p{i}", product_name=name)
            for i, name in enumerate("cabca")
        ],
    )
    storage.merge_into_history(
        Warehouse(spark, str(tmp_path), seed_df.coalesce(1)),
        make_df(spark, [record(1)]),
        "x",
    )
    assert pq.read_table(min(get_parquet_file_mtimes(tmp_path)))[
        "product_name"
    ].to_pylist() == list("aabcc")
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_bounded_scan_scales_partitions_with_row_count_and_restores_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfpulse.sizing.ROWS_PER_TASK", 10)
    num_files = 3 * spark.sparkContext.defaultParallelism
    spark.range(0, 10 * num_files, numPartitions=num_files).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    with pytest.raises(SimulatedJobFailure), bounded_scan(df):
        assert df.select("id").rdd.getNumPartitions() == num_files
        raise SimulatedJobFailure
    assert spark.conf.get(MIN_PARTITIONS_CONF_KEY, None) is None
    assert df.select("id").rdd.getNumPartitions() < num_files


def test_initialize_shuffles_once_per_table(
    spark, tmp_path, large_tables, written_plans
):
    history_rows = [record(0, 1), record(1, 2), record(2, 3, store_id=None)]
    hot_rows = [record(0, 4), record(2, 5, store_id=None), record(3, 6)]
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_df(spark, history_rows),
        make_df(spark, hot_rows, PRICES),
    )
    storage.initialize(warehouse)
    assert list(map(shuffle_count, written_plans)) == [1, 1]
    assert values(warehouse.hot.read(), "discount_price") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


@pytest.mark.parametrize(
    ("rows_per_task", "tasks"),
    [(60, 2), (10, 12)],
    ids=["small products", "large products"],
)
def test_spread_history_sorts_in_tasks_of_bounded_size(
    spark, monkeypatch, rows_per_task, tasks
):
    monkeypatch.setattr("shelfpulse.sizing.ROWS_PER_TASK", rows_per_task)
    rows = [
        record(
            day,
            price if i == 9 else 99,
            store_id=city,
            product_name=name,
            product_id=f"{name}{i}",
        )
        for day, city, price in [
            (0, "Velmora", 10),
            (0, "Oshkari", 11),
            (2, "Oshkari", 20),
        ]
        for name in "abcd"
        for i in range(10)
    ]
    df = make_df(spark, [*rows, record(1, 1, store_id="Other", product_name="a")])
    totals_df = compute_spread_history(df.withColumn("city", col("store_id")))
    assert set(
        re.findall(
            r"hashpartitioning\(product_name.*, (\d+)\), ", get_query_plan(totals_df)
        )
    ) == {str(tasks)}
    assert [row[1:] for row in values(totals_df)] == [
        (4, 0, 0, 10, 10),
        (4, 0, 0, 10, 10),
        (4, 4, 4, 100, 100),
    ]


def test_archive_deduplicates_and_merges_in_one_shuffle(
    spark, tmp_path, large_tables, written_plans
):
    hot_rows = [record(0, 1), record(1, 2)]
    cold_rows = [record(-5, 7), record(0, 9)] * 2
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        None,
        make_df(spark, hot_rows, PRICES),
        make_df(spark, cold_rows, PRICES),
    )
    assert archive.archive_hot_rows(warehouse, at(1)) == 1
    assert shuffle_count(written_plans[0]) == 1
    assert values(warehouse.cold.read(), "discount_price") == [(1,), (7,)]


@pytest.mark.parametrize("days", [30, 120])
def test_price_version_partitions_scale_with_observation_count(
    spark, monkeypatch, days
):
    monkeypatch.setattr("shelfpulse.sizing.ROWS_PER_TASK", 10)
    versions_df = build_price_versions(
        make_df(spark, [record(day, 1 + day // 10) for day in range(days)])
    )
    assert (
        re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_query_plan(versions_df)
        )
        == [str(days // 10)] * 2
    )
    assert values(versions_df, "valid_from", "observations") == [
        (at(day), 10) for day in range(0, days, 10)
    ]


def test_split_products_does_not_sort_history(spark):
    rows = [
        record(0),
        record(1, product_name="Renamed"),
        record(2),
        record(2, store_id="a", product_name="Tied"),
    ]
    products_df = split_products(make_df(spark, rows), at(1))
    assert "Sort" not in get_query_plan(products_df).rpartition("Exchange")[2]
    assert values(products_df, "product_name", "data_split") == [
        ("Plain Milk 1L", "train")
    ]
