"""Read and write the combined table in its two partition layouts: by ticker and date, and by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.functions.numbers import hash_bucket
from tickerlake.sources import files
from tickerlake.sources.partitioned import (
    read_many_partitions,
    write_many_partitions,
    write_partitioned,
)
from tickerlake.sources.tables import read_parquet_or_empty

# The table name used by the predefined SQL reports, and the partition columns of each layout.
TABLE_NAME = "combined_finance_data"
TICKER_DAY_PARTITION_SCHEMA = "ticker string, date date"
MONTH_PARTITION_SCHEMA = "month date"
# Prefix of an empty marker file whose name ends with the ticker bucket count. Only bucketed tables have one.
_BUCKETS_MARKER = "_ticker-buckets-"


def write_by_ticker_day(combined_df: DataFrame, location: str) -> None:
    """Overwrite the table, partitioned by ticker and date. Null keys go to the default partition."""
    write_many_partitions(combined_df, location, ["ticker", "date"])


def read_by_ticker_day(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = schemas.COMBINED_COLUMNS,
    where: Column | None = None,
) -> DataFrame:
    """Read the given columns, pruning partitions with ``where``, a predicate on ticker and date."""
    keys = ["ticker", "date"]
    full_schema = StructType.fromDDL(schemas.COMBINED_SCHEMA)
    schema = StructType(
        [field for field in full_schema if field.name in (*keys, *columns)]
    )
    return read_many_partitions(spark, location, schema, keys, where).select(*columns)


def write_by_month(
    combined_df: DataFrame, location: str, replace: str = "table"
) -> None:
    """Write the table partitioned by month and sorted by ticker and date."""
    with_month_df = combined_df.withColumn("month", trunc("date", "month"))
    write_partitioned(with_month_df, location, ["month"], ["ticker", "date"], replace)


def write_by_month_and_bucket(
    combined_df: DataFrame, location: str, ticker_buckets: int
) -> None:
    """Overwrite the table, partitioned by month and ticker hash bucket."""
    keys = {
        "month": trunc("date", "month"),
        "ticker_bucket": hash_bucket(ticker_buckets, "ticker"),
    }
    write_partitioned(
        combined_df.withColumns(keys), location, list(keys), ["ticker", "date"]
    )
    files.touch(
        combined_df.sparkSession, f"{location}/{_BUCKETS_MARKER}{ticker_buckets}"
    )


def read_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Read the monthly table, including its ``month`` partition column."""
    return read_parquet_or_empty(
        spark, location, f"{schemas.COMBINED_SCHEMA}, {MONTH_PARTITION_SCHEMA}"
    )


def read_matching_buckets(
    location: str, tickers_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Read an inclusive date range from the monthly table, pruning buckets that none of the tickers hash to."""
    spark = tickers_df.sparkSession
    predicate = col("month").between(start_date.replace(day=1), end_date) & col(
        "date"
    ).between(start_date, end_date)
    for name in files.children(spark, location):
        if name.startswith(_BUCKETS_MARKER):
            buckets_df = tickers_df.select(
                hash_bucket(int(name.removeprefix(_BUCKETS_MARKER)), "ticker")
            ).distinct()
            predicate &= col("ticker_bucket").isin(
                [bucket for (bucket,) in buckets_df.collect()]
            )
    monthly_df = read_parquet_or_empty(
        spark,
        location,
        f"{schemas.COMBINED_SCHEMA}, {MONTH_PARTITION_SCHEMA}, ticker_bucket int",
    )
    return monthly_df.filter(predicate).drop("month", "ticker_bucket")
