"""Typed price and filing tables kept in sync with the raw zone as its files are written and overwritten."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, rank
from pyspark.sql.streaming import DataStreamWriter

from tickerlake.functions.slots import FILINGS, PRICES, ZONES, Zone
from tickerlake.operators.raw_files import (
    VERSION_RECENCY_COLUMNS,
    current_files,
    parse_files,
    typed_filings,
    typed_prices,
)
from tickerlake.sources.partitioned import MergeTable

_FILE_SCHEMA = "path string, version_id bigint, written_at timestamp_ntz, damaged boolean, position int, symbol string"
_RECORD_SCHEMAS_BY_ZONE = {
    PRICES.name: (
        "hour int, bar_time timestamp_ntz, open double, high double, low double, close double,"
        " volume bigint, daily_return double"
    ),
    FILINGS.name: "company_name string, filing_type string, filing_date string, filing_day date, filing_url string",
}
_PARSERS_BY_ZONE = {PRICES.name: typed_prices, FILINGS.name: typed_filings}


def mirror_raw_files(versions: DataFrame, location: str) -> DataStreamWriter:
    """Maintain tables containing exactly the records from the latest version of each path.

    A version with no records leaves a tombstone row with a null ``position``, so that a late-arriving
    older version is recognized as stale.
    """

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        for zone in ZONES:
            records = _PARSERS_BY_ZONE[zone.name](
                parse_files(current_files(batch, zone), zone, keep_empty=True)
            )
            _table(batch.sparkSession, location, zone).merge(
                records, _get_latest_version_per_path
            )

    return versions.writeStream.foreachBatch(merge_batch)


def read_records(spark: SparkSession, location: str, zone: Zone) -> DataFrame:
    """Read the typed records of one zone."""
    return (
        _table(spark, location, zone)
        .read()
        .filter(col("position").isNotNull())
        .drop("damaged")
    )


def read_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per mirrored path, with its current version and stored record count."""
    file_columns = ["path", "zone", "version_id", "damaged"]
    prices, filings = (
        _table(spark, location, zone)
        .read()
        .withColumn("zone", lit(zone.name))
        .select(*file_columns, "position")
        for zone in ZONES
    )
    return (
        prices.union(filings)
        .groupBy(*file_columns)
        .agg(count("position").alias("records"))
    )


def _table(spark: SparkSession, location: str, zone: Zone) -> MergeTable:
    schema = f"{_FILE_SCHEMA}, {_RECORD_SCHEMAS_BY_ZONE[zone.name]}, fetch_timestamp timestamp_ntz, fetch_date date"
    return MergeTable(spark, f"{location}/{zone.name}", schema, "fetch_date")


def _get_latest_version_per_path(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = stored.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    recency_window = Window.partitionBy("path").orderBy(
        *[desc(column) for column in (*VERSION_RECENCY_COLUMNS, "is_new")]
    )
    return combined.withColumn("rank", rank().over(recency_window)).filter(
        col("rank") == 1
    )
