"""Queries for the individual filing ingestion steps and the end-to-end job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, transform

from tickerlake.functions import html_text
from tickerlake.functions.slots import FILINGS
from tickerlake.jobs.ingest import ingest_filings
from tickerlake.jobs.raw_zone import landed_filings
from tickerlake.operators import landing, pages, reports
from tickerlake.operators.requests import FILING_JOB, work_items
from tickerlake.sources.raw_zone import write_slots
from tickerlake.sources.scratch import create_scratch_dir
from tickerlake.sources.tables import read_table


def extract_company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company name from each fetched page, or null if it is missing."""
    company_name = pages.company_name(col("html")).alias("company_name")
    return (
        _load_fetched_pages(spark, data_dir)
        .select("page_id", "symbol", company_name)
        .distinct()
    )


def filter_filing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell text of each filing row, including rows on pages rejected downstream."""
    cells = transform("cells", html_text.text).alias("cells")
    return (
        _load_filing_rows(spark, data_dir)
        .select("page_id", "filing_pos", cells)
        .distinct()
    )


def extract_filing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the filing type and filing date from each filing row."""
    rows_df = _load_filing_rows(spark, data_dir).withColumn(
        "row", pages.row_fields(col("cells"))
    )
    return rows_df.select(
        "page_id", "filing_pos", "row.filing_type", "row.filing_date"
    ).distinct()


def build_filing_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each filing row, or null if the row has no link."""
    url = pages.row_fields(col("cells")).filing_url.alias("filing_url")
    return (
        _load_filing_rows(spark, data_dir)
        .select("page_id", "filing_pos", url)
        .distinct()
    )


def extract_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract filing records from all index pages that pass validation."""
    return pages.page_filings(_load_parsed_pages(spark, data_dir)).drop("fetched_at")


def extract_malformed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract filing records from pages that were never ingested because of malformed HTML."""
    return pages.page_filings(
        pages.parse_pages(read_table(spark, data_dir, "malformed_pages"))
    ).drop("fetched_at")


def reject_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages rejected in full, with the rejection reason and the number of dropped rows."""
    return pages.rejected_pages(_load_parsed_pages(spark, data_dir))


def sink_filings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write filings from all pages, requested or not, to the raw zone and read the records back."""
    raw_root = create_scratch_dir(spark, "raw-zone")
    write_slots(
        landing.filing_files(_load_parsed_pages(spark, data_dir)), raw_root, FILINGS
    )
    return landed_filings(spark, raw_root)


def filing_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filing ingestion job, including its reports, and read back the written records."""
    root = create_scratch_dir(spark, "filing-ingest")
    requests_df = read_table(spark, data_dir, "ingest_requests")
    ingest_filings(
        requests_df,
        read_table(spark, data_dir, "filing_pages"),
        root,
        f"{root}/reports",
    )
    return landed_filings(spark, root)


def filing_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion result for each requested symbol, with its filings in page order."""
    work_items_df = work_items(
        read_table(spark, data_dir, "ingest_requests"), FILING_JOB
    )
    return reports.filing_results(
        work_items_df, _load_parsed_pages(spark, data_dir)
    ).drop(*reports.AUDIT_COLUMNS)


def _load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(read_table(spark, data_dir, "filing_pages"))


def _load_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_pages").filter(
        col("fetch_error").isNull()
    )


def _load_filing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded_rows = posexplode(pages.data_rows(col("html"))).alias(
        "filing_pos", "cells"
    )
    return _load_fetched_pages(spark, data_dir).select("page_id", exploded_rows)
