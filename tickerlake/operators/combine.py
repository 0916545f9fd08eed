"""The combined table: raw price and filing records joined on ticker and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, coalesce, col, lit, when

from tickerlake.functions.dates import read_day, read_time
from tickerlake.functions.numbers import whole_number
from tickerlake.operators.joins import ROWS_PER_CELL, spread_join, spread_one_to_many
from tickerlake.operators.ranking import latest_per_key, top_per_key
from tickerlake.schemas import COMBINED_COLUMNS, PRICE_COLUMNS
from tickerlake.sources.scratch import materialize

# The values of data_source: the price feed, the filing feed, or neither.
PRICE_SOURCE = "yahoo"
FILING_SOURCE = "edgar"
UNKNOWN_SOURCE = "unknown"

DATE_SOURCES = ("fetch", "bar")


def combine(
    prices: DataFrame,
    filings: DataFrame,
    date_source: str = "fetch",
    coalesce_ticker: bool = False,
    dedupe: bool = False,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Full outer join price and filing records on symbol and date.

    The defaults preserve the output that existing consumers expect. Each option fixes a known issue:

    * ``date_source="bar"`` uses a price's trading date instead of its fetch date;
    * ``coalesce_ticker`` keeps the symbol of an unmatched filing, whose ticker is otherwise null;
    * ``dedupe`` keeps only the latest record of each bar and filing, so refetches do not fan out the join.

    The join first counts rows per key, so a deduplicated side is materialized unless it has one row per key.
    """
    price_rows, filing_rows = prepare_join_sides(prices, filings, date_source, dedupe)
    one_price_per_key = dedupe and date_source == "bar"
    if dedupe:
        filing_rows = materialize(filing_rows, "latest-filings")
        price_rows = (
            price_rows
            if one_price_per_key
            else materialize(price_rows, "latest-prices")
        )
    return combine_sides(
        price_rows, filing_rows, coalesce_ticker, rows_per_cell, one_price_per_key
    )


def prepare_join_sides(
    prices: DataFrame, filings: DataFrame, date_source: str, dedupe: bool
) -> list[DataFrame]:
    """Build the typed, optionally deduplicated join inputs. This is the first step of ``combine``."""
    if dedupe:
        prices = _deduplicate_refetches(prices, read_day(col("date")))
        filings = _deduplicate_refetches(filings, col("filing_url"))
    return [prepare_price_side(prices, date_source), prepare_filing_side(filings)]


def combine_sides(
    prices: DataFrame,
    filings: DataFrame,
    coalesce_ticker: bool = False,
    rows_per_cell: int = ROWS_PER_CELL,
    one_price_per_key: bool = False,
) -> DataFrame:
    """Join the typed inputs and select the output columns. This is the second step of ``combine``."""
    joined = join_sides(prices, filings, rows_per_cell, one_price_per_key)
    return with_ticker_and_source(joined, coalesce_ticker).select(*COMBINED_COLUMNS)


def join_sides(
    prices: DataFrame,
    filings: DataFrame,
    rows_per_cell: int = ROWS_PER_CELL,
    one_price_per_key: bool = False,
) -> DataFrame:
    """Full outer join the typed inputs. ``date`` is the price date, falling back to the filing date."""
    join_fn = spread_one_to_many if one_price_per_key else spread_join
    joined = join_fn(
        prices.withColumnsRenamed(
            {
                "ticker": "price_ticker",
                "date": "price_date",
                "fetch_timestamp": "market_data_timestamp",
            }
        ),
        filings.withColumnsRenamed(
            {
                "ticker": "filing_ticker",
                "date": "filing_date",
                "fetch_timestamp": "filing_timestamp",
            }
        ),
        {"price_ticker": "filing_ticker", "price_date": "filing_date"},
        "full_outer",
        rows_per_cell,
    )
    return joined.withColumn("date", coalesce("price_date", "filing_date"))


def prepare_price_side(prices: DataFrame, date_source: str = "fetch") -> DataFrame:
    """Select and parse the raw price columns used in the combined table."""
    if date_source not in DATE_SOURCES:
        raise ValueError(
            f"date_source must be one of {DATE_SOURCES}, not {date_source!r}"
        )
    return prices.select(
        col("symbol").alias("ticker"),
        (col("fetch_date") if date_source == "fetch" else read_day(col("date"))).alias(
            "date"
        ),
        *PRICE_COLUMNS,
        whole_number(col("volume")).alias("volume"),
        "daily_return",
        read_time(col("fetch_timestamp")).alias("fetch_timestamp"),
        "hour",
    )


def prepare_filing_side(filings: DataFrame) -> DataFrame:
    """Select and parse the raw filing columns used in the combined table. ``date`` is the filing date."""
    return filings.select(
        col("symbol").alias("ticker"),
        read_day(col("filing_date")).alias("date"),
        "company_name",
        "filing_type",
        "filing_url",
        read_time(col("fetch_timestamp")).alias("fetch_timestamp"),
    )


def with_ticker_and_source(
    joined: DataFrame, coalesce_ticker: bool = False
) -> DataFrame:
    """Add ``ticker`` and ``data_source``. The price feed takes precedence when a row has data from both feeds."""
    ticker = (
        coalesce("price_ticker", "filing_ticker")
        if coalesce_ticker
        else col("price_ticker")
    )
    source = (
        when(col("close").isNotNull(), PRICE_SOURCE)
        .when(col("filing_type").isNotNull(), FILING_SOURCE)
        .otherwise(UNKNOWN_SOURCE)
    )
    return joined.withColumns({"ticker": ticker, "data_source": source})


def preview(prices: DataFrame, filings: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of each input and of their join, ordered by ticker, date, close and URL."""
    join_key = ["ticker", "date"]
    preview_cols = ["ticker", "date", "close", "filing_url"]
    sort_order = [asc_nulls_last(column) for column in preview_cols]

    def take_first(df: DataFrame, dataset: str) -> DataFrame:
        return (
            df.select(lit(dataset).alias("dataset"), *preview_cols)
            .orderBy(*sort_order)
            .limit(count)
        )

    price_rows = prepare_price_side(prices).withColumn(
        "filing_url", lit(None).cast("string")
    )
    filing_rows = prepare_filing_side(filings).withColumn(
        "close", lit(None).cast("double")
    )
    price_preview = materialize(take_first(price_rows, "prices"), "preview")
    # Every price yields at least one combined row, and unmatched filings sort last, so joining only the
    # previewed prices is enough. Unmatched filings appear only if the preview already includes every price.
    price_lookup = price_preview.select(
        *join_key, "close", col("ticker").alias("price_ticker")
    )
    joined = filing_rows.select(*join_key, "filing_url").join(
        broadcast(price_lookup), join_key, "left"
    )
    matched_keys = (
        joined.filter(col("price_ticker").isNotNull()).select(*join_key).distinct()
    )
    combined = joined.unionByName(
        price_lookup.join(matched_keys, join_key, "left_anti"), allowMissingColumns=True
    )
    combined_preview = take_first(
        combined.withColumn("ticker", col("price_ticker")), "combined"
    )
    previews = price_preview.union(take_first(filing_rows, "filings")).union(
        combined_preview
    )
    return top_per_key(previews, ["dataset"], sort_order, count).select(
        "dataset", "place", *preview_cols
    )


def _deduplicate_refetches(records: DataFrame, dedupe_key: Column) -> DataFrame:
    """Return the latest record for each symbol and non-null ``dedupe_key``."""
    # Loaded records have a record_id. Those read directly from files use their fetch date, hour and position.
    tiebreakers = (
        ["record_id"]
        if "record_id" in records.columns
        else ["fetch_date", "hour", "position"]
    )
    keyed = records.withColumns(
        {"subject": dedupe_key, "fetched_at": read_time(col("fetch_timestamp"))}
    )
    order_cols = [
        "fetched_at",
        *[column for column in tiebreakers if column in records.columns],
    ]
    return latest_per_key(
        keyed.filter(col("subject").isNotNull()), ["symbol", "subject"], order_cols
    )
