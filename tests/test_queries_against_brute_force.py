"""Compare queries that cannot be expressed in SQL against pure Python reference implementations."""

import functools
from collections import Counter

import pytest

from shelfpulse.operators.baselines import compute_clipped_baselines
from shelfpulse.operators.replay import replay_backlog
from shelfpulse.plans import loads, loads_sql, payloads, quality, quality_sql, streams
from shelfpulse.sources.tables import read_table, read_tables
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

PAYLOAD_QUERIES = {
    payloads.payload_screen: brute_force.screened,
    payloads.flatten_layout_a: functools.partial(
        brute_force.flattened, platform="Quivvo"
    ),
    payloads.flatten_layout_b: functools.partial(
        brute_force.flattened, platform="Tarrop"
    ),
    payloads.flatten_layout_c: functools.partial(
        brute_force.flattened, platform="Nimbel Pantry"
    ),
    payloads.price_object_decode: brute_force.decoded_prices,
    payloads.flatten_any_layout: brute_force.product_like,
    payloads.payload_key_paths: brute_force.key_paths,
    payloads.dark_store_directory: brute_force.own_stores,
}


@pytest.mark.parametrize("query", PAYLOAD_QUERIES, ids=lambda query: query.__name__)
def test_payload_query_matches_reference(spark, any_dir, query):
    expected = PAYLOAD_QUERIES[query](read_table_rows(any_dir, "raw_payloads"))
    assert expected
    assert_same_rows(collect_rows(query(spark, any_dir)), expected)


@pytest.fixture
def flattened_dir(any_dir, tmp_path):
    """Input directory for the reference SQL, with parsed_items built by the brute-force payload parser."""
    return write_tables(
        tmp_path,
        parsed_items=brute_force.extract_parsed_items(
            read_table_rows(any_dir, "raw_payloads")
        ),
        **{
            name: read_table_rows(any_dir, name)
            for name in ("catalog_history", "ticker_rules")
        },
    )


def test_daily_ingest_matches_reference(spark, any_dir, flattened_dir):
    assert_matches_sql(
        loads.daily_ingest_run(spark, any_dir), flattened_dir, loads_sql.LOADED_HISTORY
    )


def test_quarantine_log_matches_reference(spark, any_dir, flattened_dir):
    items = brute_force.extract_parsed_items(read_table_rows(any_dir, "raw_payloads"))
    payload_id_by_item = {item["item_id"]: item["payload_id"] for item in items}
    expected = run_sql(flattened_dir, loads_sql.LOAD_REJECTIONS).to_pylist()
    for row in expected:
        row["payload_id"] = payload_id_by_item[row.pop("item_id")]
    quarantine_df = loads.ingest_quarantine_log(spark, any_dir).filter(
        "quarantined_at IS NOT NULL"
    )
    assert expected
    assert_same_rows(collect_rows(quarantine_df.drop("quarantined_at")), expected)


def test_stream_ingest_matches_reference(spark, any_dir, flattened_dir):
    ingested_df = streams.stream_ingest(spark, any_dir).drop("payload_id")
    assert_matches_sql(ingested_df, flattened_dir, loads_sql.LOADED_RECORDS)


def test_ingest_funnel_matches_reference(spark, any_dir, flattened_dir):
    raw_payloads = read_table_rows(any_dir, "raw_payloads")
    nonempty_payload_ids = {
        product["payload_id"]
        for product in brute_force.extract_parsed_items(raw_payloads)
    }
    expected = Counter()
    for row in {row["payload_id"]: row for row in raw_payloads}.values():
        scan_key = (row["run_ts"], row["platform_name"])
        is_usable = brute_force.verdict(row) == "usable"
        expected[*scan_key, "payloads"] += 1
        expected[*scan_key, "usable_payloads"] += is_usable
        expected[*scan_key, "empty_payloads"] += (
            is_usable and row["payload_id"] not in nonempty_payload_ids
        )
    for row in run_sql(flattened_dir, loads_sql.LOAD_VERDICTS).to_pylist():
        expected[row["run_ts"], row["platform_name"], "products"] += 1
        expected[
            row["run_ts"],
            row["platform_name"],
            "passed" if row["reason"] == "Passed" else "quarantined",
        ] += 1
    for row in run_sql(flattened_dir, loads_sql.PARSED_ITEMS_LOAD).to_pylist():
        expected[row["observed_at"], row["platform_name"], row["load_action"]] += (
            row["load_action"] != "kept"
        )

    steps_df = loads.ingest_funnel(spark, any_dir).unpivot(
        ["run_ts", "platform_name"], None, "step", "n"
    )
    assert (
        Counter(
            {
                (r["run_ts"], r["platform_name"], r["step"]): r["n"]
                for r in collect_rows(steps_df)
            }
        )
        == expected
    )


def compute_expected_replay(input_dir):
    verdicts = run_sql(input_dir, quality_sql.GUARDRAIL_VERDICTS).to_pylist()
    errors = {
        row["item_id"]: row["reason"]
        for row in verdicts
        if not row["reason"].startswith(("Passed", "Z-"))
    }
    return brute_force.replayed(
        read_table_rows(input_dir, "parsed_items"),
        read_table_rows(input_dir, "catalog_history"),
        errors,
    )


def test_guardrail_replay_matches_reference(spark, any_dir):
    assert_same_rows(
        collect_rows(quality.guardrail_replay(spark, any_dir)),
        compute_expected_replay(any_dir),
    )


def test_replay_handles_skewed_products(spark, awkward_dir):
    items_df, history_df = read_tables(
        spark, awkward_dir, "parsed_items", "catalog_history"
    )
    assert_same_rows(
        collect_rows(replay_backlog(items_df, history_df, max_per_task=85)),
        compute_expected_replay(awkward_dir),
    )


def test_clipped_baselines_match_reference(spark, any_dir):
    expected = brute_force.clipped_baselines(
        read_table_rows(any_dir, "catalog_history")
    )
    assert max(row["rounds"] for row in expected) > 1
    assert_same_rows(
        collect_rows(quality.clipped_price_baselines(spark, any_dir)), expected
    )


def test_clipped_baselines_handle_skewed_products(spark, data_dir):
    baselines_df = compute_clipped_baselines(
        read_table(spark, data_dir, "catalog_history"), max_per_task=10
    )
    assert_same_rows(
        collect_rows(baselines_df),
        brute_force.clipped_baselines(read_table_rows(data_dir, "catalog_history")),
    )
