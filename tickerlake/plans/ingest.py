"""Price ingestion steps, the end-to-end job, and reports on price and filing ingestion requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickerlake.functions import dates
from tickerlake.functions.slots import FILINGS, PRICES, can_name_folder
from tickerlake.jobs import ingest
from tickerlake.jobs.raw_zone import landed_prices
from tickerlake.operators import landing, prices, profiles, reports, requests
from tickerlake.operators.pages import parse_pages
from tickerlake.operators.requests import FILING_JOB, PRICE_JOB, work_items
from tickerlake.schemas import BAR_COLUMNS
from tickerlake.sources.raw_zone import write_slots
from tickerlake.sources.scratch import create_scratch_dir
from tickerlake.sources.tables import read_table, read_tables


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode requests into one work item per symbol, applying defaults."""
    return work_items(read_table(spark, data_dir, "ingest_requests"))


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched bars that match a valid price request."""
    ingest_requests, bars = read_tables(
        spark, data_dir, "ingest_requests", "provider_bars"
    )
    return requests.filter_requested(bars, work_items(ingest_requests, PRICE_JOB))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each fetched bar to the price record schema."""
    records = prices.normalize_bars(read_table(spark, data_dir, "provider_bars"))
    return records.select("symbol", "date", *BAR_COLUMNS, "fetch_timestamp")


def format_bar_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched bar's timestamp and the formatted string stored in its record."""
    bars = read_table(spark, data_dir, "provider_bars")
    return bars.select(
        "fetch_id", "bar_time", dates.format_bar_time(col("bar_time")).alias("date")
    )


def stamp_fetch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price fetch's timestamp and the formatted string stored in its records."""
    fetch_timestamp = dates.format_fetch_time(col("fetched_at")).alias(
        "fetch_timestamp"
    )
    return read_table(spark, data_dir, "price_fetches").select(
        "fetch_id", "fetched_at", fetch_timestamp
    )


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distinct bar's percent change from the previous bar in the same fetch."""
    with_returns = prices.with_fetch_returns(
        read_table(spark, data_dir, "provider_bars")
    )
    return with_returns.select(
        "fetch_id", "bar_time", "symbol", "close", "daily_return"
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct fetched bar to a price record with its return and fetch timestamp."""
    return prices.price_history(read_table(spark, data_dir, "provider_bars"))


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars quarantined to avoid corrupting prices and returns, with the rejection reason."""
    bars = read_table(spark, data_dir, "provider_bars")
    _, quarantined = ingest.screen_bars(
        bars, f"{create_scratch_dir(spark, 'screening')}/bars"
    )
    return quarantined.select("fetch_id", "bar_time", "symbol", "reason")


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six profile attributes from each payload, keeping failures as rows."""
    return profiles.company_profiles(read_table(spark, data_dir, "profile_payloads"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each symbol's name, sector and industry."""
    payloads = read_table(spark, data_dir, "profile_payloads")
    return ingest.write_profile_history(
        payloads, f"{create_scratch_dir(spark, 'profiles')}/history"
    )


def landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target raw file path for each price fetch and filing page.

    The path is null if the symbol is not a valid partition value.
    """
    symbol = col("symbol")
    valid_symbol = when(can_name_folder(symbol), symbol)
    price_paths, filing_paths = (
        landing.with_slot_keys(read_table(spark, data_dir, table), zone).select(
            lit(zone.name).alias("zone"),
            "fetched_at",
            zone.path(valid_symbol).alias("path"),
            *zone.keys,
        )
        for table, zone in (("price_fetches", PRICES), ("filing_pages", FILINGS))
    )
    return price_paths.unionByName(filing_paths, allowMissingColumns=True)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch per hourly partition, with counts of the fetches and bars lost to overwrites."""
    return landing.slot_overwrites(read_table(spark, data_dir, "provider_bars"))


def pack_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each hourly partition to a JSON array, skipping symbols that are not valid partition values."""
    return landing.price_files(
        read_table(spark, data_dir, "provider_bars").filter(
            can_name_folder(col("symbol"))
        )
    )


def sink_prices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all fetches, requested or not, to the raw zone and read the records back."""
    raw_root = create_scratch_dir(spark, "raw-zone")
    write_slots(pack_json_batches(spark, data_dir), raw_root, PRICES)
    return landed_prices(spark, raw_root)


def price_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run price ingestion end to end, including its reports, and read the records back from the raw zone."""
    root = create_scratch_dir(spark, "price-ingest")
    inputs = read_tables(
        spark,
        data_dir,
        "ingest_requests",
        "price_fetches",
        "provider_bars",
        "profile_payloads",
    )
    ingest.ingest_prices(*inputs, raw_root=root, report_dir=f"{root}/reports")
    return landed_prices(spark, root)


def price_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price ingestion result and company profile for each requested symbol."""
    ingest_requests, fetches, bars = read_tables(
        spark, data_dir, "ingest_requests", "price_fetches", "provider_bars"
    )
    results = reports.price_results(
        work_items(ingest_requests, PRICE_JOB),
        fetches,
        bars,
        company_profiles(spark, data_dir),
    )
    return results.drop(*reports.AUDIT_COLUMNS)


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per price or filing request: status code, message and records, or an error."""
    ingest_requests, fetches, bars = read_tables(
        spark, data_dir, "ingest_requests", "price_fetches", "provider_bars"
    )
    pages = parse_pages(read_table(spark, data_dir, "filing_pages"))
    return reports.request_statuses(
        requests.parse_requests(ingest_requests),
        reports.price_results(work_items(ingest_requests, PRICE_JOB), fetches, bars),
        reports.filing_results(work_items(ingest_requests, FILING_JOB), pages),
    )


def request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requested symbols with provider calls to expose failures reported as successes."""
    provider_calls = read_tables(spark, data_dir, "price_fetches", "filing_pages")
    return requests.reconcile(expand_requests(spark, data_dir), *provider_calls)


def retry_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry requests for work items whose provider calls all failed or were never made."""
    provider_calls = read_tables(spark, data_dir, "price_fetches", "filing_pages")
    return requests.build_requests(
        requests.find_unfulfilled_items(
            expand_requests(spark, data_dir), *provider_calls
        )
    )
