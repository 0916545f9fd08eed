"""Coverage statistics for the combined table, computed from row counts per join key without building it.

A key with m price rows and n filing rows has max(m, 1) * max(n, 1) combined rows, so one aggregation over
a few columns replaces the full many-to-many join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    grouping,
    least,
    lit,
    trunc,
    when,
)

from tickerlake.functions.dates import read_day
from tickerlake.operators.combine import (
    FILING_SOURCE,
    PRICE_SOURCE,
    UNKNOWN_SOURCE,
    prepare_filing_side,
    prepare_price_side,
)

_JOIN_KEY = ["ticker", "date"]


def key_counts(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Count each side's raw rows and the resulting combined ``records`` per symbol (``ticker``) and date."""
    return _key_counts_of_sides(
        prepare_price_side(prices), prepare_filing_side(filings)
    )


def _key_counts_of_sides(prices: DataFrame, filings: DataFrame) -> DataFrame:
    price_rows = prices.select(
        *_JOIN_KEY,
        lit(True).alias("is_price"),
        col("close").isNotNull().alias("has_close"),
    )
    has_type = col("filing_type").isNotNull().alias("has_type")
    filing_rows = filings.select(*_JOIN_KEY, lit(False).alias("is_price"), has_type)
    return (
        price_rows.unionByName(filing_rows, allowMissingColumns=True)
        .groupBy(*_JOIN_KEY)
        .agg(
            count_if("is_price").alias("price_rows"),
            count_if("has_close").alias("rows_with_close"),
            count_if(~col("is_price")).alias("filing_rows"),
            count_if("has_type").alias("rows_with_type"),
        )
        .withColumn(
            "records", greatest("price_rows", lit(1)) * greatest("filing_rows", lit(1))
        )
    )


def expected_records(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the combined table's ``ticker``, ``date`` and expected row count, ``records``, for each join key."""
    return expected_records_from_sides(
        prepare_price_side(prices), prepare_filing_side(filings)
    )


def expected_records_from_sides(
    prices: DataFrame, filings: DataFrame, coalesce_ticker: bool = False
) -> DataFrame:
    """Compute ``expected_records`` from join inputs that are already typed."""
    ticker = (
        col("ticker") if coalesce_ticker else when(col("price_rows") > 0, col("ticker"))
    )
    return _key_counts_of_sides(prices, filings).select(
        ticker.alias("ticker"), "date", "records"
    )


def stored_records(combined: DataFrame) -> DataFrame:
    """Return ``ticker``, ``date`` and a ``records`` count of 1 for each row of an existing combined table."""
    return combined.select(*_JOIN_KEY, lit(1).alias("records"))


def statistics(records: DataFrame) -> DataFrame:
    """Return one row with the total record count, distinct ticker count (including null) and date range."""
    return ticker_coverage(records).agg(
        coalesce(F.sum("records"), lit(0)).alias("total_records"),
        count("*").alias("unique_companies"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def ticker_coverage(records: DataFrame) -> DataFrame:
    """Return the record count and date range for each ticker, including the null ticker."""
    return records.groupBy("ticker").agg(
        F.sum("records").alias("records"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
    )


def partition_sizes(records: DataFrame) -> DataFrame:
    """Count the records in each (ticker, date) partition."""
    return records.groupBy(*_JOIN_KEY).agg(F.sum("records").alias("records"))


def source_mix(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Count total and matched combined rows by month and ``data_source``, with subtotals."""
    price_rows = col("price_rows")
    filing_rows = col("filing_rows")
    rows_without_close = greatest(price_rows, lit(1)) - col("rows_with_close")
    filing_fanout = greatest(filing_rows, lit(1))
    rows_by_source = create_map(
        *(lit(PRICE_SOURCE), col("rows_with_close") * filing_fanout),
        *(lit(FILING_SOURCE), rows_without_close * col("rows_with_type")),
        *(
            lit(UNKNOWN_SOURCE),
            rows_without_close * (filing_fanout - col("rows_with_type")),
        ),
    )
    details = (
        key_counts(prices, filings)
        .select(
            trunc("date", "month").alias("month"),
            (least(price_rows, filing_rows) > 0).alias("paired"),
            explode(rows_by_source).alias("data_source", "rows"),
        )
        .filter(col("rows") > 0)
    )
    # A rollup over empty input has no grand total, so always add a zero-count placeholder row.
    placeholder = prices.sparkSession.range(0, 1, 1, 1).toDF("rows")
    level = (
        when(grouping("month") == 1, "total")
        .when(grouping("data_source") == 1, "month")
        .otherwise("detail")
    )
    return (
        details.unionByName(placeholder, allowMissingColumns=True)
        .rollup("month", "data_source")
        .agg(
            level.alias("level"),
            F.sum("rows").alias("records"),
            F.sum(when(col("paired"), col("rows")).otherwise(0)).alias(
                "paired_records"
            ),
        )
        .filter((col("records") > 0) | (col("level") == "total"))
        .select("level", "month", "data_source", "records", "paired_records")
    )


def fanout(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the join keys that produce multiple matched rows, with their distinct bar and filing counts."""
    price_counts = prices.groupBy(col("symbol").alias("ticker"), "fetch_date").agg(
        count("*").alias("price_rows"),
        count_distinct(read_day(col("date"))).alias("distinct_bars"),
    )
    filing_counts = (
        prepare_filing_side(filings)
        .groupBy(*_JOIN_KEY)
        .agg(
            count("*").alias("filing_rows"),
            count_distinct("filing_url").alias("distinct_urls"),
        )
    )
    return (
        price_counts.withColumnRenamed("fetch_date", "date")
        .join(filing_counts, _JOIN_KEY)
        .withColumn("joined_rows", col("price_rows") * col("filing_rows"))
        .filter(col("joined_rows") > 1)
        .select(
            *_JOIN_KEY,
            "price_rows",
            "filing_rows",
            "joined_rows",
            "distinct_bars",
            "distinct_urls",
        )
    )


def unmatched_filings(prices: DataFrame, filings: DataFrame) -> DataFrame:
    """Count filing rows that match no price, and so get a null ticker, by symbol and ``reason``."""
    by_ticker = Window.partitionBy("ticker")
    price_date = when(col("price_rows") > 0, col("date"))
    first_date = F.min(price_date).over(by_ticker)
    last_date = F.max(price_date).over(by_ticker)
    reason = (
        when(col("date").isNull(), "bad_date")
        .when(first_date.isNull(), "no_prices")
        .when(~col("date").between(first_date, last_date), "outside_history")
        .otherwise("no_fetch_that_day")
    )
    unmatched_keys = (
        key_counts(prices, filings)
        .withColumn("reason", reason)
        .filter(col("price_rows") == 0)
        .select(col("ticker").alias("symbol"), col("date").alias("day"), "reason")
    )
    return (
        prepare_filing_side(filings)
        .join(
            unmatched_keys,
            [col("ticker") == col("symbol"), col("date").eqNullSafe(col("day"))],
        )
        .groupBy("symbol", "reason")
        .agg(count("*").alias("records"), count_distinct("filing_url").alias("filings"))
    )


def monthly_summary(by_month: DataFrame) -> DataFrame:
    """Count the compacted table's rows, tickers and replaced (ticker, date) partitions per month."""
    partition_counts = by_month.groupBy("month", *_JOIN_KEY).agg(
        count("*").alias("records"), count("filing_url").alias("filing_records")
    )
    return partition_counts.groupBy("month").agg(
        F.sum("records").alias("records"),
        count_distinct("ticker").alias("tickers"),
        count("*").alias("ticker_days"),
        F.sum("filing_records").alias("filing_records"),
    )
