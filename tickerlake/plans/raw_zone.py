"""Raw zone scan and audit queries. Scans first restore the directory tree from the file version log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerlake.functions.slots import FILINGS, PRICES, ZONES
from tickerlake.jobs.raw_zone import read_records, restore_to_temp_dir
from tickerlake.jobs.repair import repair
from tickerlake.operators import raw_files
from tickerlake.schemas import BAR_COLUMNS
from tickerlake.sources.raw_zone import read_slots
from tickerlake.sources.scratch import create_scratch_dir
from tickerlake.sources.tables import read_table


def read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw price files as typed rows, with both the partition's fetch time and the record's bar time."""
    raw_root = restore_to_temp_dir(read_table(spark, data_dir, "raw_objects"), [PRICES])
    return raw_files.typed_prices(read_records(spark, raw_root, PRICES)).select(
        *PRICES.keys,
        "bar_time",
        *BAR_COLUMNS,
        "daily_return",
        "fetch_timestamp",
        "damaged"
    )


def read_raw_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw filing files as typed rows, with both the original and the parsed filing date."""
    raw_root = restore_to_temp_dir(
        read_table(spark, data_dir, "raw_objects"), [FILINGS]
    )
    filing_columns = (
        "company_name",
        "filing_type",
        "filing_date",
        "filing_day",
        "filing_url",
    )
    return raw_files.typed_filings(read_records(spark, raw_root, FILINGS)).select(
        *FILINGS.keys, *filing_columns, "fetch_timestamp", "damaged"
    )


def scan_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive partition values from the path of every raw file, including empty files, without opening it."""
    raw_root = restore_to_temp_dir(read_table(spark, data_dir, "raw_objects"))
    prices_df, filings_df = (
        read_slots(spark, raw_root, zone).select(
            lit(zone.name).alias("zone"), *zone.keys
        )
        for zone in ZONES
    )
    return prices_df.unionByName(filings_df, allowMissingColumns=True)


def raw_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw files, overwritten versions, bytes, records, and empty or corrupt files per day."""
    return raw_files.audit(read_table(spark, data_dir, "raw_objects"))


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the raw JSON, with the frequency and date range of each field and type."""
    return raw_files.schema_drift(read_table(spark, data_dir, "raw_objects"))


def raw_zone_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the raw zone and report each file as kept, restored, salvaged or lost."""
    return repair(
        read_table(spark, data_dir, "raw_objects"),
        create_scratch_dir(spark, "repaired"),
    )
