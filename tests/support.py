"""Helpers for building test data and comparing results."""

import contextlib
import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpulse import schemas
from shelfpulse.sources.tables import TABLE_SCHEMAS

START = datetime(2026, 2, 1, 18, tzinfo=UTC)


def at(day=0, **offset):
    """Return the nightly scan timestamp ``day`` days after 2026-02-01, plus an optional offset."""
    return START + timedelta(days=day, **offset)


def to_price_decimal(amount):
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def record(day=0, price=10, **overrides):
    """Build a synthetic history row."""
    observed_at = overrides.get("observed_at", at(day))
    return {
        "observed_at": observed_at,
        "effective_at": observed_at,
        "ts": observed_at,
        "platform_name": "Quivvo",
        "store_id": "quivvo_VLM_KET",
        "product_id": "p1",
        "product_name": "Plain Milk 1L",
        "category": "Dairy",
        "brand_name": "Plain",
        "listed_price": to_price_decimal(price),
        "discount_price": to_price_decimal(price),
        "stock_status": True,
        "parent_ticker": "UNLISTED",
        **overrides,
    }


def make_item(item_id, price="10.0", day=20, **overrides):
    """Build a synthetic parsed item."""
    item_fields = {
        "item_id": item_id,
        "run_ts": at(day),
        "zone_code": "VLM_KET",
        "store_id": "own-1",
    }
    return {
        **record(),
        **item_fields,
        "listed_price": "10.0",
        "discount_price": price,
        **overrides,
    }


def payload(payload_id, body, platform="Quivvo", **overrides):
    """Build a synthetic payload row representing a captured HTTP response."""
    return {
        "payload_id": payload_id,
        "run_ts": at(20),
        "landed_at": at(20),
        "platform_name": platform,
        "zone_code": "VLM_KET",
        "lat": 1.0,
        "lng": 2.0,
        "http_status": 200,
        "content_type": "application/json",
        "payload": body,
        **overrides,
    }


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stop_before_commit(table):
    """Make writes to the table fail after the data files are written but before the commit."""
    with mock.patch.object(table, "_commit", side_effect=SimulatedJobFailure):
        yield


@contextlib.contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_parquet_file_mtimes(directory):
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_compression_codecs(directory):
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_parquet_file_mtimes(directory)
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.HISTORY):
    """Create a DataFrame from dicts. Keys not in the schema are ignored, and missing fields are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    """Read a table from a data directory as a list of dicts, without using Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_rows(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = [
        tuple(row.values())
        for row in collect_rows(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two lists of dict rows are equal, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        names = sorted(row, key=lambda name: (name in float_columns, name))
        return [(row[name] is None, row[name]) for name in names]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(actual_row[name], expected_row[name], abs_tol=1e-9)
        }
        assert {**actual_row, **within_tolerance} == expected_row


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as the reference SQL result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())
