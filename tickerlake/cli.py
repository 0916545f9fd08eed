"""Run a job or a named query from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tickerlake.jobs import combine, ingest, raw_zone, refresh, sql_reports, upserts
from tickerlake.jobs.incremental import GRAINS, IncrementalTable
from tickerlake.jobs.repair import repair
from tickerlake.operators import filings, history, splits
from tickerlake.operators.combine import DATE_SOURCES
from tickerlake.operators.pages import DEFAULT_BASE_URL, page_filings, parse_pages
from tickerlake.plans import named_queries
from tickerlake.session import get_session
from tickerlake.sources.combined_table import TABLE_NAME
from tickerlake.sources.sql_results import read_result
from tickerlake.sources.tables import read_table, read_tables, overwrite_and_reload
from tickerlake.streaming import feeds, inbox, monitoring
from tickerlake.streaming.ingest import land_filing_stream, land_price_stream
from tickerlake.streaming.raw_files import mirror_raw_files

# Maps each streaming job name to its function and input tables.
_STREAMS = {
    "prices": (land_price_stream, ["provider_bars"]),
    "filings": (land_filing_stream, ["filing_pages"]),
    "raw-files": (mirror_raw_files, ["raw_objects"]),
    "new-filings": (feeds.announce_new_filings, ["raw_filings"]),
    "filing-day-prices": (feeds.match_filing_day_prices, ["raw_prices", "raw_filings"]),
    "quotes": (feeds.keep_latest_quotes, ["provider_bars"]),
    "health": (
        monitoring.track_fetch_health,
        ["price_fetches", "profile_payloads", "filing_pages"],
    ),
    "incidents": (monitoring.track_incidents, ["price_fetches", "filing_pages"]),
}

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--raw": {"required": True, "help": "root of the raw zone"},
    "--reports": {"required": True, "help": "folder for the run's reports"},
    "--combined": {"required": True, "help": "folder of the combined table"},
    "--output": {"required": True, "help": "folder that the job maintains"},
    "--table": {"default": TABLE_NAME, "help": "catalog name of the combined table"},
    "--base-url": {
        "default": DEFAULT_BASE_URL,
        "help": "put in front of every link on an index page",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "ignore versions written at or after this time",
    },
    "--date-source": {
        "choices": DATE_SOURCES,
        "default": "fetch",
        "help": "date prices by fetch or trading day",
    },
    "--coalesce-ticker": {
        "action": "store_true",
        "help": "keep the symbol of filings without a price",
    },
    "--dedupe": {
        "action": "store_true",
        "help": "keep only the latest record of each bar and filing",
    },
    "--ticker-buckets": {
        "type": int,
        "help": "split each month into so many buckets of tickers, for lookups",
    },
    "--grain": {
        "choices": GRAINS,
        "default": "month",
        "help": "partition length; the same in every run",
    },
    "--create": {
        "action": "store_true",
        "help": "first build the table anew from the archive",
    },
    "--sql": {
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "SQL"),
        "help": "replaces the standing reports",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files arrive, under the name of their table",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {
        "help": "keep running with this interval, like '1 hour'; by default stop when caught up"
    },
    "--batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "--save": {
        "help": "new folder to write the result to; by default its first rows are shown"
    },
    "increment": {
        "help": "the increment's name; applying it a second time changes nothing"
    },
    "job": {"choices": _STREAMS},
    "name": {"help": "one of the names that 'queries' lists"},
}


def ingest_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest requested price bars into hourly raw zone partitions."""
    inputs = read_tables(
        spark,
        args.data,
        "ingest_requests",
        "price_fetches",
        "provider_bars",
        "profile_payloads",
    )
    ingest.ingest_prices(*inputs, args.raw, args.reports).statuses.show(truncate=False)


def ingest_filings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest filings from requested index pages into daily raw zone partitions."""
    requests_df = read_table(spark, args.data, "ingest_requests")
    pages_df = read_table(spark, args.data, "filing_pages")
    ingest.ingest_filings(
        requests_df, pages_df, args.raw, args.reports, args.base_url
    ).statuses.show(truncate=False)


def restore_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore raw zone files from the version log."""
    restored_count = raw_zone.restore_files(
        read_table(spark, args.data, "raw_objects"), args.raw, before=args.before
    )
    print(f"Restored {restored_count} files")


def build_combined(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the combined table by joining the raw zone's prices and filings."""
    options = {
        name: getattr(args, name)
        for name in ("date_source", "coalesce_ticker", "dedupe")
    }
    for name, value in (
        combine.rebuild_table(spark, args.raw, args.combined, **options)
        .asDict()
        .items()
    ):
        print(f"{name}: {value}")


def refresh_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the combined table, and list its columns and partitions."""
    refresh_result = refresh.refresh_catalog(spark, args.combined, args.table)
    print(
        f"Columns: {', '.join(refresh_result.columns)}\nPartition keys: {', '.join(refresh_result.partition_keys)}"
    )
    refresh_result.partitions.orderBy(*refresh_result.partition_keys).show()


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run SQL reports on the combined table and store their results."""
    if not spark.catalog.tableExists(args.table):
        refresh.refresh_catalog(spark, args.combined, args.table)
    outcomes = sql_reports.run_reports(
        spark, args.reports, dict(args.sql or sql_reports.DEFAULT_REPORTS), args.table
    )
    for outcome in outcomes:
        print(f"{outcome.name}: {outcome.location or 'failed'}")
        if outcome.location:
            read_result(spark, outcome.location).show(truncate=False)
    return int(any(outcome.error for outcome in outcomes))


def refresh_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both ingestion jobs, the combine job and the catalog refresh, and log any failures."""
    inputs = refresh.Traffic.read(spark, args.data)
    report_dir = f"{args.raw}/reports"
    refresh.refresh_all(
        inputs, args.raw, args.combined, report_dir, args.table, args.base_url
    ).show()
    refresh.read_failure_log(spark, report_dir).groupBy(
        "stage", "reason"
    ).count().show()


def repair_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw zone from the version log, restoring, salvaging or skipping corrupt files."""
    repair(read_table(spark, args.data, "raw_objects"), args.raw).groupBy(
        "action"
    ).count().show()


def adjust_splits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write split-adjusted daily closes for each symbol in the archive."""
    adjusted_df = overwrite_and_reload(
        splits.adjusted_history(read_table(spark, args.data, "raw_prices")), args.output
    )
    adjusted_df.filter("is_break").show()


def screen_bars(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate fetched bars and split them into accepted and quarantined records."""
    _, quarantined_df = ingest.screen_bars(
        read_table(spark, args.data, "provider_bars"), args.output
    )
    quarantined_df.groupBy("reason").count().show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the archive's combined table partitioned by month, and validate its row counts."""
    inputs = read_tables(spark, args.data, "raw_prices", "raw_filings")
    combine.compact(*inputs, args.output, args.ticker_buckets).orderBy("month").show()


def apply_increment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw records from a directory into an incrementally maintained combined table."""
    inputs = read_tables(spark, args.data, "raw_prices", "raw_filings")
    IncrementalTable(spark, args.output, args.grain).apply(args.increment, *inputs)


def merge_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert fetched bars into the daily price history."""
    table = upserts.PriceHistory(spark, args.output)
    if args.create:
        table.create(history.daily_bars(read_table(spark, args.data, "raw_prices")))
    table.merge(read_table(spark, args.data, "provider_bars")).groupBy(
        "action"
    ).count().show()


def merge_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert filings from fetched pages into the filing index."""
    table = upserts.FilingIndex(spark, args.output)
    if args.create:
        table.create(filings.filing_index(read_table(spark, args.data, "raw_filings")))
    parsed_df = parse_pages(read_table(spark, args.data, "filing_pages"), args.base_url)
    table.merge(page_filings(parsed_df)).groupBy("action").count().show()


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the inbox directory."""
    job, tables = _STREAMS[args.job]
    streams = [
        inbox.read_inbox_stream(spark, args.inbox, table, args.batch_bytes)
        for table in tables
    ]
    options = {"base_url": args.base_url} if job is land_filing_stream else {}
    writer = job(*streams, args.output, **options)
    if args.every:
        writer.trigger(processingTime=args.every).start(
            checkpointLocation=args.checkpoint
        ).awaitTermination()
    else:
        inbox.process_available(writer, args.checkpoint)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    result = named_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


_COMMANDS: dict[Callable, Sequence[str]] = {
    ingest_prices: ("--data", "--raw", "--reports"),
    ingest_filings: ("--data", "--raw", "--reports", "--base-url"),
    restore_raw: ("--data", "--raw", "--before"),
    build_combined: (
        "--raw",
        "--combined",
        "--date-source",
        "--coalesce-ticker",
        "--dedupe",
    ),
    refresh_catalog: ("--combined", "--table"),
    report: ("--combined", "--reports", "--table", "--sql"),
    refresh_all: ("--data", "--raw", "--combined", "--table", "--base-url"),
    repair_raw: ("--data", "--raw"),
    adjust_splits: ("--data", "--output"),
    screen_bars: ("--data", "--output"),
    compact: ("--data", "--output", "--ticker-buckets"),
    apply_increment: ("increment", "--data", "--output", "--grain"),
    merge_history: ("--data", "--output", "--create"),
    merge_index: ("--data", "--output", "--create", "--base-url"),
    stream: (
        "job",
        "--inbox",
        "--output",
        "--checkpoint",
        "--every",
        "--batch-bytes",
        "--base-url",
    ),
    query: ("name", "--data", "--save"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query_fn in named_queries().items():
            print(f"{name:26} {query_fn.__doc__.splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in named_queries():
        parser.error(f"there is no query named {args.name!r}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerlake").setLevel(logging.INFO)
    return args.run(get_session(args.master), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser
