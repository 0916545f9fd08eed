"""Queries that build and summarize the combined table over the full archive without persisting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from tickerlake.functions.dates import read_day
from tickerlake.functions.slots import ZONES
from tickerlake.operators import coverage, sketches
from tickerlake.operators.combine import (
    combine,
    prepare_filing_side,
    join_sides,
    preview,
    prepare_price_side,
)
from tickerlake.operators.raw_files import current_files, parse_files
from tickerlake.sources.scratch import materialize
from tickerlake.sources.tables import read_table, read_tables


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw prices to the ten typed columns on the price side of the join."""
    return prepare_price_side(read_table(spark, data_dir, "raw_prices"))


def project_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw filings to the six typed columns on the filing side of the join."""
    return prepare_filing_side(read_table(spark, data_dir, "raw_filings"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's date string and its parsed date, which is null if parsing fails."""
    prices, filings = (
        read_table(spark, data_dir, f"raw_{dataset}").select(
            lit(dataset).alias("dataset"),
            "record_id",
            col(date_column).alias("written"),
            read_day(col(date_column)).alias("day"),
        )
        for dataset, date_column in (("prices", "date"), ("filings", "filing_date"))
    )
    return prices.union(filings)


def coalesce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys from both sides and the coalesced date for each joined row."""
    prices, filings = _read_raw_tables(spark, data_dir)
    joined = join_sides(
        prepare_price_side(prices).select("ticker", "date"),
        prepare_filing_side(filings).select("ticker", "date"),
    )
    return joined.select(
        "price_ticker", "filing_ticker", "price_date", "filing_date", "date"
    )


def combine_prices_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join prices and filings on ticker and date, tagging each row with its source."""
    return combine(*_read_raw_tables(spark, data_dir))


def combine_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated prices and filings on ticker and trading date, keeping the ticker of unmatched filings."""
    return combine(
        *_read_raw_tables(spark, data_dir),
        date_source="bar",
        coalesce_ticker=True,
        dedupe=True,
    )


def project_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fifteen combined columns from the raw zone's current files, parsing each file once."""
    raw_objects = read_table(spark, data_dir, "raw_objects")
    return combine(
        *[
            materialize(parse_files(current_files(raw_objects, zone), zone), "records")
            for zone in ZONES
        ]
    )


def tag_data_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combined row's source tag and the two columns it is derived from."""
    return combine_prices_filings(spark, data_dir).select(
        "ticker", "date", "close", "filing_type", "data_source"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each input and of the joined result."""
    return preview(*_read_raw_tables(spark, data_dir))


def combine_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combine job's summary statistics as a dry run."""
    return coverage.statistics(_load_expected_records(spark, data_dir))


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combined rows."""
    return combine_statistics(spark, data_dir).select("total_records")


def unique_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tickers, including null as one value."""
    return combine_statistics(spark, data_dir).select("unique_companies")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the combined table."""
    return combine_statistics(spark, data_dir).select("earliest", "latest")


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined row count and date range per ticker."""
    return coverage.ticker_coverage(_load_expected_records(spark, data_dir))


def records_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combined rows per ticker."""
    return ticker_coverage(spark, data_dir).select("ticker", "records")


def date_range_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates per ticker."""
    return ticker_coverage(spark, data_dir).select("ticker", "earliest", "latest")


def ticker_counts_limit(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return full row counts for the first ``count`` tickers in sort order, as a smoke test of the setup."""
    return (
        records_per_ticker(spark, data_dir)
        .toDF("ticker", "count")
        .orderBy(asc_nulls_last("ticker"))
        .limit(count)
    )


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every (ticker, date) partition with its row count."""
    return coverage.partition_sizes(_load_expected_records(spark, data_dir))


def source_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row counts by month and source, and count matched rows, which the source tag does not identify."""
    return coverage.source_mix(*_read_raw_tables(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (ticker, date) keys where refetched prices and filings cause join fan-out."""
    return coverage.fanout(*_read_raw_tables(spark, data_dir))


def unmatched_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filing rows that match no price, and so get a null ticker, by symbol and reason."""
    return coverage.unmatched_filings(*_read_raw_tables(spark, data_dir))


def approx_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and filing counts per month and overall, in bounded memory."""
    return sketches.table_statistics(*_read_raw_tables(spark, data_dir))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "raw_prices", "raw_filings")


def _load_expected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.expected_records(*_read_raw_tables(spark, data_dir))
