"""Build, compact and query the combined table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tickerlake.functions.slots import ZONES
from tickerlake.jobs.raw_zone import read_records
from tickerlake.operators import coverage
from tickerlake.operators.combine import combine, combine_sides, prepare_join_sides
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.sources import combined_table
from tickerlake.sources.scratch import materialize, temporary_dir
from tickerlake.sources.tables import overwrite_and_reload

log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when a stored table's row count differs from the count expected from its source."""


def rebuild_table(
    spark: SparkSession,
    raw_root: str,
    location: str,
    date_source: str = "fetch",
    coalesce_ticker: bool = False,
    dedupe: bool = False,
) -> Row:
    """Overwrite the table at ``location`` with the joined prices and filings from the raw zone.

    See ``combine`` for the options. Returns the record count, distinct ticker count and date range, computed
    from the join inputs to avoid listing the table's many partition directories again.
    """
    join_sides = prepare_join_sides(
        *(read_records(spark, raw_root, zone) for zone in ZONES), date_source, dedupe
    )
    # The join inputs are read three times, so materialize them to open and parse the raw files only once.
    with temporary_dir(spark, "records") as temp_dir:
        prices, filings = (
            overwrite_and_reload(df, f"{temp_dir}/{zone.name}")
            for df, zone in zip(join_sides, ZONES)
        )
        combined_table.write_by_ticker_day(
            combine_sides(prices, filings, coalesce_ticker), location
        )
        statistics = coverage.statistics(
            coverage.expected_records_from_sides(prices, filings, coalesce_ticker)
        ).first()
    log.info("Combined table at %s: %s", location, statistics.asDict())
    return statistics


def compact(
    prices: DataFrame,
    filings: DataFrame,
    location: str,
    ticker_buckets: int | None = None,
) -> DataFrame:
    """Join the raw records, write them partitioned by month, and return a monthly summary of the output.

    ``ticker_buckets`` splits each month by ticker hash, for ``read_watchlist_rows``. Raises
    ``RowCountMismatchError`` if any month's row count differs from that expected from the inputs' key counts.
    """
    if ticker_buckets:
        combined_table.write_by_month_and_bucket(
            combine(prices, filings), location, ticker_buckets
        )
    else:
        combined_table.write_by_month(combine(prices, filings), location)
    stored_table = combined_table.read_by_month(prices.sparkSession, location)
    summary = materialize(coverage.monthly_summary(stored_table), "months")
    check_monthly_counts(summary, coverage.expected_records(prices, filings))
    return summary


def check_monthly_counts(summary: DataFrame, expected_counts: DataFrame) -> None:
    """Raise ``RowCountMismatchError`` if any month's row count differs from the expected count."""
    mismatches = (
        summary.select("month", "records")
        .union(expected_counts.select(trunc("date", "month"), -col("records")))
        .groupBy("month")
        .agg(F.sum("records").alias("surplus"))
        .filter(col("surplus") != 0)
        .collect()
    )
    if mismatches:
        raise RowCountMismatchError(
            ", ".join(f"{row.month}: {row.surplus:+d} rows" for row in mismatches)
        )


def read_watchlist_rows(
    location: str, watchlist: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Read the monthly table's rows for the watchlist's ``symbol`` values from ``start_date`` to ``end_date``.

    Partitions are pruned to the matching months and, if the table has ticker buckets, the watchlist's buckets.
    """
    tickers = watchlist.select(col("symbol").alias("ticker")).distinct()
    candidate_rows = combined_table.read_matching_buckets(
        location, tickers, start_date, end_date
    )
    return skew_splittable_join(candidate_rows, tickers, ["ticker"], "left_semi")
