"""Feeds for downstream consumers: new filings, prices on filing days, and latest quotes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc, when
from pyspark.sql.streaming import DataStreamWriter

from tickerlake.functions.dates import read_day
from tickerlake.functions.numbers import is_positive, percent_change
from tickerlake.operators.joins import skew_splittable_join
from tickerlake.operators.ranking import latest_per_key
from tickerlake.sources.change_log import ChangeLogTable
from tickerlake.sources.partitioned import read_partitions, write_partitioned
from tickerlake.streaming.dedupe import deduplicate_stream
from tickerlake.streaming.inbox import with_materialized_batch

NEW_FILINGS_SCHEMA = (
    "symbol string, filing_url string, filing_type string, filing_date date"
)
FILING_DAY_PRICES_SCHEMA = "record_id bigint, filing_url string, ticker string, date date, hour int, close double"
QUOTES_SCHEMA = (
    "symbol string, bar_time timestamp_ntz, fetch_id bigint, fetched_at timestamp_ntz, close double,"
    " volume double, change_from_open double"
)


def announce_new_filings(filings: DataFrame, location: str) -> DataStreamWriter:
    """Append filings that have a valid date and no null fields, deduplicated across fetches."""
    parsed = filings.select(
        "symbol",
        "filing_url",
        "filing_type",
        read_day(col("filing_date")).alias("filing_date"),
    )
    return (
        deduplicate_stream(parsed.dropna())
        .writeStream.format("parquet")
        .option("path", location)
    )


def match_filing_day_prices(
    prices: DataFrame, filings: DataFrame, location: str
) -> DataStreamWriter:
    """Join price records to filings by ticker and fetch date, writing each pair once regardless of arrival order.

    The streaming query is stateless. Both sides are stored under ``_seen``, partitioned by month, and each batch's
    new rows are joined with the matching partitions. As a batch join, it lets adaptive execution split skewed days.
    Each batch writes to its own directory and depends only on earlier batches, so replays are idempotent.
    """
    ticker = col("symbol").alias("ticker")
    join_keys = ["ticker", "date"]
    price_rows = prices.select(
        "record_id", ticker, col("fetch_date").alias("date"), "hour", "close"
    )
    filing_rows = filings.select(
        ticker, read_day(col("filing_date")).alias("date"), "filing_url"
    ).dropna()

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        is_filing = col("filing_url").isNotNull()
        price_state = _JoinSideState(
            batch.filter(~is_filing).select(*price_rows.columns),
            batch_id,
            f"{location}/_seen/prices",
        )
        filing_state = _JoinSideState(
            batch.filter(is_filing).select(*filing_rows.columns),
            batch_id,
            f"{location}/_seen/filings",
        )
        new_prices = price_state.add_new()
        new_filings = filing_state.add_new()
        new_price_matches = skew_splittable_join(
            new_prices,
            filing_state.earlier_near(new_prices).unionByName(new_filings),
            join_keys,
        )
        old_price_matches = skew_splittable_join(
            price_state.earlier_near(new_filings), new_filings, join_keys
        )
        matches = new_price_matches.unionByName(old_price_matches).distinct()
        matches.write.parquet(f"{location}/batch={batch_id}", "overwrite")

    return price_rows.unionByName(
        filing_rows, allowMissingColumns=True
    ).writeStream.foreachBatch(with_materialized_batch(join_batch))


@dataclass(frozen=True)
class _JoinSideState:
    """State for one side of a join: the current batch and a month-partitioned table of all distinct rows seen."""

    rows: DataFrame
    batch_id: int
    location: str

    def add_new(self) -> DataFrame:
        """Append the rows not seen in earlier batches and read them back."""
        months = _collect_distinct_months(self.rows)
        new_rows = self.rows.distinct().subtract(
            self._read(months, col("batch") < self.batch_id)
        )
        state_rows = new_rows.withColumns(
            {"batch": lit(self.batch_id).cast("long"), "month": trunc("date", "month")}
        )
        write_partitioned(
            state_rows, self.location, ["month"], ["date"], replace="nothing"
        )
        return self._read(months, col("batch") == self.batch_id)

    def earlier_near(self, other_side: DataFrame) -> DataFrame:
        """Return rows from earlier batches for the months present in ``other_side``."""
        return self._read(
            _collect_distinct_months(other_side), col("batch") < self.batch_id
        )

    def _read(self, months: list[date], batch_filter: Column) -> DataFrame:
        schema = f"{self.rows.schema.toDDL()}, batch long, month date"
        stored = read_partitions(
            self.rows.sparkSession, self.location, schema, "month", months
        )
        return stored.filter(batch_filter).select(*self.rows.columns)


def _collect_distinct_months(df: DataFrame) -> list[date]:
    return [row[0] for row in df.select(trunc("date", "month")).distinct().collect()]


def get_quote_table(spark: SparkSession, location: str) -> ChangeLogTable:
    return ChangeLogTable(spark, location, QUOTES_SCHEMA, ["symbol"])


def keep_latest_quotes(bars: DataFrame, location: str) -> DataStreamWriter:
    """Upsert each symbol's latest valid bar into the quote table, which is the job's only state."""

    def get_latest_quotes(quotes: DataFrame) -> DataFrame:
        return latest_per_key(
            quotes, ["symbol"], ["bar_time", "fetched_at", "fetch_id"]
        )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        table = get_quote_table(batch.sparkSession, location)
        table.merge(
            get_latest_quotes(batch),
            lambda stored, incoming: get_latest_quotes(stored.unionByName(incoming)),
        )

    change_from_open = when(
        is_positive(col("open")), percent_change(col("close"), col("open"))
    )
    quotes = bars.filter(is_positive(col("close"))).select(
        "symbol",
        "bar_time",
        "fetch_id",
        "fetched_at",
        "close",
        "volume",
        change_from_open.alias("change_from_open"),
    )
    return quotes.writeStream.foreachBatch(upsert_batch)
