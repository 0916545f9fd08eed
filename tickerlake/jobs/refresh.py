"""End-to-end pipeline: price and filing ingestion, the combine job and the catalog refresh."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.jobs.combine import rebuild_table
from tickerlake.jobs.ingest import ingest_parsed_filings, ingest_prices
from tickerlake.operators import failures
from tickerlake.operators.pages import DEFAULT_BASE_URL, parse_pages
from tickerlake.operators.profiles import company_profiles
from tickerlake.operators.requests import FILING_JOB, PRICE_JOB, work_items
from tickerlake.sources import catalog, files
from tickerlake.sources.combined_table import TICKER_DAY_PARTITION_SCHEMA, TABLE_NAME
from tickerlake.sources.scratch import temporary_dir
from tickerlake.sources.tables import (
    bind_to_session,
    read_parquet_or_empty,
    read_tables,
    overwrite_and_reload,
)

COVERAGE_BY_SOURCE_SQL = """
    SELECT ticker, data_source, count(*) AS records, count(filing_url) AS filing_records,
           min(date) AS earliest, max(date) AS latest
    FROM IDENTIFIER(:table)
    GROUP BY ticker, data_source
"""


class Traffic(NamedTuple):
    """The requests and provider responses for one run. Field names match the input table names."""

    ingest_requests: DataFrame
    price_fetches: DataFrame
    provider_bars: DataFrame
    profile_payloads: DataFrame
    filing_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Traffic":
        return cls(*read_tables(spark, data_dir, *cls._fields))


def refresh_catalog(
    spark: SparkSession, location: str, table: str = TABLE_NAME
) -> catalog.RefreshResult:
    """Sync the combined table's catalog entry with the files at ``location``.

    Partitions left without files by a rebuild are logged to ``<location>_vanished``.
    """
    vanished_log_path = f"{location.rstrip('/')}_vanished"
    return catalog.refresh_table(
        spark,
        table,
        location,
        TICKER_DAY_PARTITION_SCHEMA,
        schemas.COMBINED_SCHEMA,
        vanished_log_path,
    )


def refresh_all(
    inputs: Traffic,
    raw_root: str,
    location: str,
    report_dir: str,
    table: str = TABLE_NAME,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Run every stage in order and return the coverage of ``table`` by ticker and source.

    Failed requests, symbols, pages and profiles do not abort the run. The ``prices`` and ``filings`` ingestion
    reports and the ``failures`` log are written under ``report_dir``. Every stage overwrites its output and each
    failure is logged only once, so a run interrupted at any point is safe to retry.
    """
    requests, fetches, bars, payloads, pages = inputs
    spark = requests.sparkSession
    ingest_prices(
        requests, fetches, bars, payloads, raw_root, f"{report_dir}/{PRICE_JOB}"
    )
    with temporary_dir(spark, "pages") as temp_dir:
        parsed_pages = overwrite_and_reload(
            parse_pages(pages, base_url), f"{temp_dir}/parsed"
        )
        ingest_parsed_filings(
            requests, parsed_pages, raw_root, f"{report_dir}/{FILING_JOB}"
        )
        new_failures = _build_failure_log(inputs, parsed_pages).join(
            read_failure_log(spark, report_dir), failures.KEY, "left_anti"
        )
        new_failures.write.parquet(f"{report_dir}/failures", "append")
    rebuild_table(spark, raw_root, location)
    refresh_catalog(spark, location, table)
    return bind_to_session(
        spark,
        files.with_batched_listing(spark).sql(COVERAGE_BY_SOURCE_SQL, {"table": table}),
    )


def read_failure_log(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the failures logged by all runs, with their reasons and timestamps."""
    return read_parquet_or_empty(spark, f"{report_dir}/failures", failures.SCHEMA)


def _build_failure_log(inputs: Traffic, parsed_pages: DataFrame) -> DataFrame:
    requests, fetches, bars, payloads, _ = inputs
    price_items = work_items(requests, PRICE_JOB)
    stage_failures = [
        failures.failed_requests(requests),
        failures.failed_price_calls(price_items, fetches, bars),
        failures.failed_profiles(
            price_items, fetches, payloads, company_profiles(payloads)
        ),
        failures.failed_pages(work_items(requests, FILING_JOB), parsed_pages),
    ]
    return reduce(DataFrame.unionByName, stage_failures)
