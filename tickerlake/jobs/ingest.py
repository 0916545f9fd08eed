"""Price and filing ingestion: turn requests and provider responses into raw zone files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickerlake.functions.slots import FILINGS, PRICES
from tickerlake.operators import landing, reports
from tickerlake.operators.pages import DEFAULT_BASE_URL, parse_pages, rejected_pages
from tickerlake.operators.prices import check_bars
from tickerlake.operators.profiles import company_profiles, profile_versions
from tickerlake.operators.requests import (
    FILING_JOB,
    PRICE_JOB,
    filter_requested,
    parse_requests,
    work_items,
)
from tickerlake.sources import files
from tickerlake.sources.raw_zone import write_slots
from tickerlake.sources.scratch import temporary_dir
from tickerlake.sources.tables import read_parquet_or_empty, overwrite_and_reload

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run: number of slots written, result per requested symbol and status per request."""

    slots: int
    results: DataFrame
    statuses: DataFrame


def land_prices(requests: DataFrame, bars: DataFrame, raw_root: str) -> int:
    """Write the requested bars to their hourly slots and return the number of slots written."""
    requested_bars = filter_requested(bars, work_items(requests, PRICE_JOB))
    slot_count = write_slots(landing.price_files(requested_bars), raw_root, PRICES)
    log.info("Landed %d price slots under %s", slot_count, raw_root)
    return slot_count


def land_filings(requests: DataFrame, parsed_pages: DataFrame, raw_root: str) -> int:
    """Write the requested pages' filings to their daily slots and return the number of slots written."""
    requested_pages = filter_requested(parsed_pages, work_items(requests, FILING_JOB))
    slot_count = write_slots(landing.filing_files(requested_pages), raw_root, FILINGS)
    log.info("Landed %d filing slots under %s", slot_count, raw_root)
    return slot_count


def ingest_prices(
    requests: DataFrame,
    fetches: DataFrame,
    bars: DataFrame,
    payloads: DataFrame,
    raw_root: str,
    report_dir: str,
) -> IngestReport:
    """Ingest prices and write ``results`` (with each symbol's profile) and ``statuses`` under ``report_dir``."""
    slot_count = land_prices(requests, bars, raw_root)
    results = reports.price_results(
        work_items(requests, PRICE_JOB), fetches, bars, company_profiles(payloads)
    )
    return _write_ingest_report(slot_count, requests, PRICE_JOB, results, report_dir)


def ingest_filings(
    requests: DataFrame,
    pages: DataFrame,
    raw_root: str,
    report_dir: str,
    base_url: str = DEFAULT_BASE_URL,
) -> IngestReport:
    """Ingest filings and write ``results``, ``statuses`` and ``rejected_pages`` under ``report_dir``."""
    with temporary_dir(pages.sparkSession, "pages") as temp_dir:
        parsed_pages = overwrite_and_reload(
            parse_pages(pages, base_url), f"{temp_dir}/parsed"
        )
        return ingest_parsed_filings(requests, parsed_pages, raw_root, report_dir)


def ingest_parsed_filings(
    requests: DataFrame, parsed_pages: DataFrame, raw_root: str, report_dir: str
) -> IngestReport:
    """Ingest filings as in ``ingest_filings``, from pages that are already parsed and materialized."""
    slot_count = land_filings(requests, parsed_pages, raw_root)
    overwrite_and_reload(rejected_pages(parsed_pages), f"{report_dir}/rejected_pages")
    results = reports.filing_results(work_items(requests, FILING_JOB), parsed_pages)
    return _write_ingest_report(slot_count, requests, FILING_JOB, results, report_dir)


def write_profile_history(payloads: DataFrame, location: str) -> DataFrame:
    """Write profile versions with their validity intervals. Price ingestion only includes profiles in its report."""
    return overwrite_and_reload(profile_versions(payloads), location)


def screen_bars(bars: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and validate bars, write them to ``verdict=accepted`` or ``verdict=quarantined``, and return both.

    Quarantined bars keep their original values and include a ``reason``. A single write produces both partitions.
    """
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    checked_bars = check_bars(bars.distinct()).withColumn("verdict", verdict)
    files.validate_output_dir(bars.sparkSession, location, "verdict=")
    checked_bars.write.option("partitionOverwriteMode", "static").parquet(
        location, "overwrite", partitionBy="verdict"
    )
    stored_bars = read_parquet_or_empty(
        bars.sparkSession, location, checked_bars.schema
    )
    return (
        stored_bars.filter(col("verdict") == "accepted").drop("verdict", "reason"),
        stored_bars.filter(col("verdict") == "quarantined").drop("verdict"),
    )


def _write_ingest_report(
    slot_count: int, requests: DataFrame, job: str, results: DataFrame, report_dir: str
) -> IngestReport:
    results = overwrite_and_reload(
        reports.mark_unwritable_symbols(results), f"{report_dir}/results"
    )
    statuses = reports.request_statuses(
        parse_requests(requests.filter(col("job") == job)), results
    )
    return IngestReport(
        slot_count, results, overwrite_and_reload(statuses, f"{report_dir}/statuses")
    )
