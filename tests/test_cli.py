"""End-to-end CLI tests, from an empty warehouse through the first nightly run. All input is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfpulse.cli import main
from shelfpulse.plans.catalog import QUERIES
from shelfpulse.schemas import UPDATES
from shelfpulse.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    at,
    make_item,
    payload,
    record,
    read_table_rows,
    values,
    write_tables,
)


@pytest.fixture
def folder(spark, tmp_path, awkward_dir):
    rules = {
        name: read_table_rows(awkward_dir, name)
        for name in ("ticker_rules", "area_rules")
    }
    pending_inputs = {
        "parsed_items": [make_item(1, day=21)],
        "catalog_updates": [record(22, update_id=1)],
    }
    return write_tables(
        tmp_path / "data", catalog_history=[record(-40)], **pending_inputs, **rules
    )


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_failed_reconciliation_returns_nonzero_exit_code(folder):
    assert main(["reconcile", "--data", folder]) == 1


def test_nightly_workflow_end_to_end(spark, folder, tmp_path):
    body = json.dumps({"items": [{"id": 7, "name": "Acme Milk", "mrp": 4500}]})
    landing_file = tmp_path / "landed.json"
    landing_file.write_text(
        json.dumps(payload(1, body), default=lambda ts: ts.isoformat())
    )
    stream_dir = tmp_path / "arrivals"
    stream_dir.mkdir()
    pq.write_table(
        make_arrow_table([record(23, update_id=2)], UPDATES),
        stream_dir / "first.parquet",
    )

    now_args = ["--now", "2026-03-01"]
    for command in (
        ["init"],
        [
            "nightly",
            "--load-id",
            "one",
            "--source",
            str(landing_file),
            "--format",
            "json",
            "--retries",
            "0",
        ],
        ["load-items", "--load-id", "two"],
        ["merge-updates", "--load-id", "three"],
        ["stream", "closing", str(stream_dir)],
        ["stream", "updates", str(stream_dir)],
        ["restate"],
        ["archive", *now_args],
        ["superseded", "--output", str(tmp_path / "superseded")],
        [
            "lookup",
            "--since",
            "2026-02-24",
            "--store",
            "quivvo_VLM_KET",
            "--output",
            str(tmp_path / "found"),
        ],
        ["backfill", *now_args],
        ["compact", *now_args],
        ["reconcile"],
        ["export"],
        ["subscriber-feed", *now_args],
        ["dashboard", *now_args],
        ["query", "platform_summary", "--output", str(tmp_path / "summary")],
    ):
        assert main([*command, "--data", folder]) == 0

    warehouse = Warehouse(spark, folder)
    assert values(warehouse.cold.read(), "ts") == [(at(-40),)]
    assert values(warehouse.hot.read(), "ts") == [
        (at(day),) for day in (20, 21, 22, 23)
    ]
    assert len(warehouse.delivery.stockouts.dates()) == 5
    assert values(spark.read.parquet(str(tmp_path / "summary")), "all_records") == [
        (5,)
    ]
    assert values(spark.read.parquet(str(tmp_path / "found")), "ts") == [(at(23),)]
    superseded_dirs = spark.read.parquet(str(tmp_path / "superseded")).collect()
    assert superseded_dirs and all(
        Path(row.path).is_dir() and row.byte_count > 0 for row in superseded_dirs
    )
