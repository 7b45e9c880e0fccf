"""Check that every query with DuckDB reference SQL returns exactly the same rows as that SQL.

Queries without reference SQL are also run against empty tables and must return no rows.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfpulse.errors import NoDataError
from shelfpulse.plans import feeds, feeds_sql
from shelfpulse.plans.catalog import QUERIES
from tests.support import assert_matches_sql

# These queries fail on empty input. The supervised run would also wait between retries.
QUERIES_REQUIRING_DATA = {
    "daily_ingest_run",
    "ingest_quarantine_log",
    "parsed_items_load",
    "signal_export",
}
SUPERVISED_QUERIES = {"scheduled_run_heartbeat"}


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


QUERIES_WITH_SQL = {name for name in QUERIES if get_reference_sql(name)}
CASES = [
    (folder, name)
    for folder in ("data_dir", "awkward_dir")
    for name in sorted(QUERIES_WITH_SQL)
]
CASES += [("empty_dir", name) for name in sorted(set(QUERIES) - SUPERVISED_QUERIES)]


def check(spark, folder, name, is_empty):
    if is_empty and name in QUERIES_REQUIRING_DATA:
        with pytest.raises(NoDataError):
            QUERIES[name](spark, folder)
    elif name in QUERIES_WITH_SQL:
        assert_matches_sql(
            QUERIES[name](spark, folder), folder, get_reference_sql(name)
        )
    else:
        assert QUERIES[name](spark, folder).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (folder, name): pool.submit(
            check, spark, request.getfixturevalue(folder), name, folder == "empty_dir"
        )
        for folder, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()


def test_delivery_audit_matches_reference(spark, any_dir):
    audit_df = feeds.signal_export(spark, any_dir)
    assert_matches_sql(audit_df.drop("size_kb"), any_dir, feeds_sql.DELIVERY_AUDIT)
    assert audit_df.filter("size_kb > 0").count() == audit_df.count()
