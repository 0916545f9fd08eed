"""Queries that backfill the streaming jobs from the input tables.

Each table is replayed out of order in multiple batches. The job stops after each batch and resumes
from its checkpoint, and the query returns the final persisted output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.jobs.raw_zone import landed_filings, landed_prices
from tickerlake.sources.scratch import create_scratch_dir
from tickerlake.sources.tables import read_parquet_or_empty, read_table
from tickerlake.streaming import feeds, inbox, ingest, monitoring, raw_files


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream provider responses into hourly partitions and read back the final files."""
    return landed_prices(
        spark, _backfill(spark, data_dir, ingest.land_price_stream, "provider_bars")
    )


def stream_filing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream filings from index pages into daily partitions and read back the final files."""
    return landed_filings(
        spark, _backfill(spark, data_dir, ingest.land_filing_stream, "filing_pages")
    )


def stream_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync raw zone files to typed tables and return an inventory of their contents by path."""
    return raw_files.read_inventory(
        spark, _backfill(spark, data_dir, raw_files.mirror_raw_files, "raw_objects")
    )


def stream_new_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings across daily fetches, emitting each filing once."""
    output_dir = _backfill(spark, data_dir, feeds.announce_new_filings, "raw_filings")
    return read_parquet_or_empty(spark, output_dir, feeds.NEW_FILINGS_SCHEMA)


def stream_filing_day_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the price and filing streams, emitting each price record fetched on a filing date."""
    output_dir = _backfill(
        spark, data_dir, feeds.match_filing_day_prices, "raw_prices", "raw_filings"
    )
    return read_parquet_or_empty(spark, output_dir, feeds.FILING_DAY_PRICES_SCHEMA)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote for each symbol as provider responses arrive."""
    output_dir = _backfill(spark, data_dir, feeds.keep_latest_quotes, "provider_bars")
    return feeds.get_quote_table(spark, output_dir).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track call counts and failure rates per provider feed in hourly tumbling windows."""
    fetch_tables = ("price_fetches", "profile_payloads", "filing_pages")
    return read_parquet_or_empty(
        spark,
        _backfill(spark, data_dir, monitoring.track_fetch_health, *fetch_tables),
        monitoring.HEALTH_SCHEMA,
    )


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming fetch failures into incidents per feed and symbol."""
    output_dir = _backfill(
        spark, data_dir, monitoring.track_incidents, "price_fetches", "filing_pages"
    )
    return monitoring.get_incident_table(spark, output_dir).read().drop("spans")


def _backfill(
    spark: SparkSession, data_dir: str, job: inbox.StreamJob, *table_names: str
) -> str:
    output_dir = create_scratch_dir(spark, "stream")
    inbox.replay(
        {name: read_table(spark, data_dir, name) for name in table_names},
        job,
        output_dir,
    )
    return output_dir
