"""Restore the raw zone from its file version log and read its records."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerlake.functions.dates import read_time
from tickerlake.functions.slots import FILINGS, PRICES, ZONES, Zone
from tickerlake.operators.pages import FILING_FIELDS
from tickerlake.operators.raw_files import current_files, parse_files
from tickerlake.schemas import BAR_COLUMNS
from tickerlake.sources.raw_zone import read_slots, write_slots
from tickerlake.sources.scratch import create_scratch_dir


def restore_files(
    file_versions: DataFrame,
    raw_root: str,
    zones: Sequence[Zone] = ZONES,
    before: datetime | None = None,
) -> int:
    """Restore each file's latest version, optionally ``before`` a cutoff, and return the number of files written."""
    if before is not None:
        file_versions = file_versions.filter(
            col("written_at") < lit(before.isoformat()).cast("timestamp_ntz")
        )
    return sum(
        write_slots(current_files(file_versions, zone), raw_root, zone)
        for zone in zones
    )


def restore_to_temp_dir(file_versions: DataFrame, zones: Sequence[Zone] = ZONES) -> str:
    """Restore the current files to a new scratch directory and return its path."""
    raw_root = create_scratch_dir(file_versions.sparkSession, "raw-zone")
    restore_files(file_versions, raw_root, zones)
    return raw_root


def read_records(
    spark: SparkSession,
    raw_root: str,
    zone: Zone,
    symbols: Sequence[str] | None = None,
    fetched: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a zone's raw records with their slot keys, ``position`` and ``damaged`` flag.

    If given, ``symbols`` limits which files are listed, and the inclusive date range ``fetched`` which are read.
    """
    slots = read_slots(spark, raw_root, zone, symbols)
    return parse_files(
        slots.filter(col("fetch_date").between(*fetched)) if fetched else slots, zone
    )


def landed_prices(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read the price records as ingested, with ``fetch_timestamp`` parsed as a timestamp."""
    return read_records(spark, raw_root, PRICES).select(
        *PRICES.keys, "date", *BAR_COLUMNS, "daily_return", _parse_fetch_timestamp()
    )


def landed_filings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Read the filing records as ingested, with each record's position in its file as ``filing_pos``."""
    return read_records(spark, raw_root, FILINGS).select(
        *FILINGS.keys,
        col("position").alias("filing_pos"),
        *FILING_FIELDS,
        _parse_fetch_timestamp()
    )


def _parse_fetch_timestamp() -> Column:
    return read_time(col("fetch_timestamp")).alias("fetch_timestamp")
