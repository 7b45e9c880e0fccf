"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import functools
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.errors import CheckFailedError, JobError
from shelfpulse.jobs import archive, dashboard, export, heartbeat, ingest, storage
from shelfpulse.operators.tiers import hot_cutoff
from shelfpulse.plans.catalog import QUERIES
from shelfpulse.plans.common import read_areas, read_tickers
from shelfpulse.schemas import PAYLOADS, UPDATES
from shelfpulse.session import build_session
from shelfpulse.sources import tables
from shelfpulse.sources.salvage import read_skipping_corrupt_files
from shelfpulse.sources.scratch import scratch_scope
from shelfpulse.sources.warehouse import Warehouse
from shelfpulse.streaming.dedup import DeduplicationConsumer
from shelfpulse.streaming.history import PayloadConsumer, UpdateConsumer
from shelfpulse.streaming.shelf import LatestShelfConsumer, SpreadAlertConsumer
from shelfpulse.streaming.zones import (
    ClosingVelocityConsumer,
    DeadlineRateConsumer,
    ZoneVelocityConsumer,
)

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 20
SAMPLE_ROWS = 5


class CommandContext:
    """The Spark session, parsed options and tables for a single CLI invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options

    @functools.cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse tables. Missing tables are seeded from the data directory where available."""
        data_dir = self.options.data
        names = tables.list_existing_tables(
            self.spark, data_dir, "catalog_history", "hot_prices", "cold_prices"
        )
        seeds = {name: tables.read_table(self.spark, data_dir, name) for name in names}
        return Warehouse(self.spark, self.options.warehouse or data_dir, **seeds)

    def source(self, name: str) -> DataFrame:
        """Read the job's input from ``--source``, falling back to the named table in the data directory."""
        if self.options.source:
            return tables.read_files(
                self.spark,
                self.options.source,
                tables.TABLE_SCHEMAS[name],
                self.options.format,
            )
        return tables.read_table(self.spark, self.options.data, name)

    def report(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory at ``--output``, or print its first rows if the option is not set."""
        if self.options.output:
            df.write.save(self.options.output, self.options.format)
        else:
            df.show(MAX_DISPLAY_ROWS, truncate=False)


def _query(call: CommandContext) -> None:
    """Run one of the predefined queries."""
    call.report(QUERIES[call.options.query](call.spark, call.options.data))


def _init(call: CommandContext) -> None:
    """Create or upgrade the warehouse tables and backfill the hot table."""
    storage.initialize(call.warehouse)


def _nightly(call: CommandContext) -> None:
    """Ingest raw payloads and deliver the feeds, with retries and a heartbeat."""

    def run_ingest() -> ingest.RunReport:
        payloads = tables.repartition_payloads(call.source("raw_payloads"))
        tickers = read_tickers(call.spark, call.options.data)
        since = call.options.baselines_since
        return ingest.run_daily(
            call.warehouse,
            payloads,
            tickers,
            call.options.load_id,
            baselines_since=since,
        )

    heartbeat.run_with_retries(
        call.spark, run_ingest, call.warehouse.heartbeat_path, call.options.retries
    )


def _load_items(call: CommandContext) -> None:
    """Validate and load items that are already parsed."""
    tickers = read_tickers(call.spark, call.options.data)
    ingest.load_items(
        call.warehouse, call.source("parsed_items"), tickers, call.options.load_id
    )


def _merge_updates(call: CommandContext) -> None:
    """Merge validated records and corrections, and refresh both feeds."""
    ingest.load_updates(
        call.warehouse, call.source("catalog_updates"), call.options.load_id
    )


def _restate(call: CommandContext) -> None:
    """Apply updated ticker rules to the history and hot tables, and report the reassigned records."""
    warehouse = call.warehouse
    tickers = read_tickers(call.spark, call.options.data)
    ticker_changes = storage.restate_history(warehouse.history, tickers)
    warehouse.hot.overwrite(tickers.resolve(warehouse.hot.read()))
    call.report(ticker_changes)


def _backfill(call: CommandContext) -> None:
    """Backfill rows missing from the last 30 days of the hot table, and report the inserted rows."""
    call.report(storage.backfill(call.warehouse, hot_cutoff(call.options.now)))


def _archive(call: CommandContext) -> None:
    """Move hot rows older than 30 days to the compressed archive, and report the tiers' superseded folders."""
    folders = archive.archive_and_vacuum(call.warehouse, hot_cutoff(call.options.now))
    call.report(call.spark.createDataFrame(folders, archive.SUPERSEDED_SCHEMA))


def _superseded(call: CommandContext) -> None:
    """Report the folders that the warehouse tables no longer reference, with file counts and sizes in bytes."""
    call.report(
        call.spark.createDataFrame(
            archive.superseded(*call.warehouse.tables()), archive.SUPERSEDED_SCHEMA
        )
    )


def _lookup(call: CommandContext) -> None:
    """Look up hot prices by time range, store or ticker, without a full table scan."""
    options = call.options
    call.report(
        storage.look_up_prices(
            call.warehouse, options.since, options.before, options.store, options.ticker
        )
    )


def _compact(call: CommandContext) -> None:
    """Compact the history into weekly partitions, compressing older weeks, and report weekly totals."""
    warehouse = call.warehouse
    call.report(
        storage.compact_history(
            warehouse.history.read(), f"{warehouse.root}/weekly", call.options.now
        )
    )


def _reconcile(call: CommandContext) -> None:
    """Reconcile the price tiers against the history and report the result; fail if the hot table is empty."""
    warehouse = call.warehouse
    passed, report = archive.check_tiers(
        warehouse.history.read(), warehouse.hot.read(), warehouse.cold.read()
    )
    call.report(report)
    if not passed:
        raise CheckFailedError("The hot price table is empty")


def _export(call: CommandContext) -> None:
    """Export both customer feeds, print a sample of each and report the audit results."""
    delivery = call.warehouse.delivery
    export.export_feeds(call.warehouse.history.read(), delivery)
    for feed in (delivery.stockouts, delivery.inflation):
        feed.read().show(SAMPLE_ROWS, truncate=False)
    call.report(export.audit_feeds(delivery))


def _subscriber_feed(call: CommandContext) -> None:
    """Publish the latest records with their daily index as JSON in a timestamped folder."""
    folder = f"{call.warehouse.root}/subscriber_feed/{call.options.now.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    export.publish_subscriber_feed(call.warehouse.history.read(), folder)


def _dashboard(call: CommandContext) -> None:
    """Refresh the dashboard views from both price tiers, and report the headline metrics."""
    spark = call.spark
    warehouse = call.warehouse
    cutoff = hot_cutoff(call.options.now)
    hot = read_skipping_corrupt_files(
        spark,
        "hot_prices",
        lambda: warehouse.hot.read_since(cutoff),
        dashboard.REQUIRED_COLUMNS,
    )
    cold = read_skipping_corrupt_files(
        spark, "cold_prices", warehouse.cold.read, dashboard.REQUIRED_COLUMNS
    )
    cold = cold._replace(is_unique=warehouse.cold.exists())
    areas = read_areas(spark, call.options.data)
    call.report(
        dashboard.get_headline_metrics(
            dashboard.refresh_views(
                hot, cold, areas, cutoff, f"{warehouse.root}/dashboard"
            )
        )
    )


# Consumer factories by streaming job name. Each takes the command context and the job's own root directory.
_STREAMS = {
    "payloads": lambda call, _: PayloadConsumer(
        call.warehouse, read_tickers(call.spark, call.options.data)
    ),
    "updates": lambda call, _: UpdateConsumer(call.warehouse),
    "first-sightings": lambda call, root: DeduplicationConsumer(call.spark, root),
    "shelf": lambda call, root: LatestShelfConsumer(call.spark, root),
    "deadline-rates": lambda call, root: DeadlineRateConsumer(
        call.spark, root, read_areas(call.spark, call.options.data)
    ),
    "velocity": lambda call, root: ZoneVelocityConsumer(
        call.spark, root, read_areas(call.spark, call.options.data)
    ),
    "closing": lambda call, root: ClosingVelocityConsumer(
        call.spark, root, read_areas(call.spark, call.options.data)
    ),
    "alerts": lambda call, root: SpreadAlertConsumer(
        call.spark, root, read_areas(call.spark, call.options.data)
    ),
}


def _stream(call: CommandContext) -> None:
    """Run a streaming job until all files in the landing folder are processed, or continuously with --every."""
    options = call.options
    consumer = _STREAMS[options.job](
        call, f"{call.warehouse.root}/streams/{options.job}"
    )
    schema = PAYLOADS if options.job == "payloads" else UPDATES
    stream_df = tables.stream_files(call.spark, options.landing, schema, options.format)
    if options.every:
        consumer.writer(stream_df).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        consumer.drain(stream_df)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "a name that the list command prints",
    },
    "job": {"choices": sorted(_STREAMS)},
    "landing": {"help": "the folder in which the stream's files land"},
    "--data": {
        "required": True,
        "help": "the data folder, which holds <table>.parquet",
    },
    "--warehouse": {
        "help": "the folder of the stored tables (default: the data folder)"
    },
    "--load-id": {
        "required": True,
        "help": "names the load, such as by its date; repeat it to resume the load",
    },
    "--source": {"help": "the files to load (default: the data folder's table)"},
    "--format": {
        "default": "parquet",
        "help": "the format of source and output files (default: parquet)",
    },
    "--output": {"help": "a new folder for the report (default: print its first rows)"},
    "--now": {
        "type": _parse_timestamp,
        "help": "an ISO 8601 time, UTC unless it says otherwise (default: the clock)",
    },
    "--baselines-since": {
        "type": _parse_timestamp,
        "help": "judge outliers by prices from this date on (default: all)",
    },
    "--since": {
        "type": _parse_timestamp,
        "help": "the first instant to look up (default: any)",
    },
    "--before": {
        "type": _parse_timestamp,
        "help": "the instant at which the lookup ends (default: none)",
    },
    "--store": {"help": "the exact store id to look up (default: all)"},
    "--ticker": {"help": "the exact stored ticker to look up (default: all)"},
    "--retries": {
        "type": int,
        "default": heartbeat.MAX_RETRIES,
        "help": "attempts after the first (default: 3)",
    },
    "--every": {
        "help": "keep running, with a micro-batch at this interval, such as '5 minutes'"
    },
}

_LOAD_OPTIONS = ("--warehouse", "--load-id", "--source", "--format")
_REPORT_OPTIONS = ("--warehouse", "--output", "--format")
_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], tuple[str, ...]]] = {
    "query": (_query, ("query", "--output", "--format")),
    "init": (_init, ("--warehouse",)),
    "nightly": (_nightly, (*_LOAD_OPTIONS, "--retries", "--baselines-since")),
    "load-items": (_load_items, _LOAD_OPTIONS),
    "merge-updates": (_merge_updates, _LOAD_OPTIONS),
    "restate": (_restate, _REPORT_OPTIONS),
    "backfill": (_backfill, (*_REPORT_OPTIONS, "--now")),
    "archive": (_archive, (*_REPORT_OPTIONS, "--now")),
    "superseded": (_superseded, _REPORT_OPTIONS),
    "lookup": (
        _lookup,
        (*_REPORT_OPTIONS, "--since", "--before", "--store", "--ticker"),
    ),
    "compact": (_compact, (*_REPORT_OPTIONS, "--now")),
    "reconcile": (_reconcile, _REPORT_OPTIONS),
    "export": (_export, _REPORT_OPTIONS),
    "subscriber-feed": (_subscriber_feed, ("--warehouse", "--now")),
    "dashboard": (_dashboard, (*_REPORT_OPTIONS, "--now")),
    "stream": (_stream, ("job", "landing", "--warehouse", "--format", "--every")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse", description="Price and stock signals on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("--data", *options):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, now=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfpulse {options.command}"
    )
    try:
        with scratch_scope(spark):
            options.run(CommandContext(spark, options))
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
