"""Time-based joins between daily bars and current filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    struct,
    unix_date,
)

from tickerlake.operators.filings import ANNUAL_REPORT, FILING_KEY, QUARTERLY_REPORT
from tickerlake.operators.history import BAR_KEY, symbol_date_window, with_returns
from tickerlake.operators.joins import as_of_join, days_leading_to, skew_splittable_join

MAX_DAYS_TO_TRADING = 7


def with_filing_days(
    bars: DataFrame, tolerance_days: int = MAX_DAYS_TO_TRADING
) -> DataFrame:
    """Explode each bar into one row per ``filing_date`` for which it is the first trading day on or after."""
    filing_dates = days_leading_to(col("date"), col("previous_date"), tolerance_days)
    with_previous_date = bars.withColumn(
        "previous_date", lag("date").over(symbol_date_window())
    )
    return with_previous_date.withColumn("filing_date", explode(filing_dates)).drop(
        "previous_date"
    )


def next_trading_day(
    filings: DataFrame, bars: DataFrame, tolerance_days: int = MAX_DAYS_TO_TRADING
) -> DataFrame:
    """Left join each filing to the first bar on or after its filing date, at most ``tolerance_days`` later."""
    bars_by_filing_date = with_filing_days(
        bars.select(*BAR_KEY, "close"), tolerance_days
    )
    return skew_splittable_join(
        filings, bars_by_filing_date, ["symbol", "filing_date"], "left"
    ).select(
        *FILING_KEY,
        "filing_type",
        "filing_date",
        col("date").alias("trade_date"),
        "close",
        datediff("date", "filing_date").alias("days_waited"),
    )


def event_returns(
    filings: DataFrame, bars: DataFrame, max_offset: int = 5
) -> DataFrame:
    """Compute mean returns by form type and offset, up to ``max_offset`` bars either side of a filing's first bar."""
    events = filings.select("symbol", "filing_type", "filing_date").dropna().distinct()
    window_returns = array(
        *[
            lead("daily_return", offset).over(symbol_date_window())
            for offset in range(-max_offset, max_offset + 1)
        ]
    )
    event_windows = with_filing_days(
        with_returns(bars).select(*BAR_KEY, window_returns.alias("around"))
    )
    return (
        events.join(event_windows, ["symbol", "filing_date"])
        .select("filing_type", posexplode("around").alias("position", "daily_return"))
        .filter(col("daily_return").isNotNull())
        .groupBy("filing_type", (col("position") - max_offset).alias("bar_offset"))
        .agg(
            count("*").alias("events"),
            avg("daily_return").alias("mean_return"),
            avg(F.abs("daily_return")).alias("mean_abs_return"),
        )
    )


def bars_with_last_report(bars: DataFrame, filings: DataFrame) -> DataFrame:
    """As-of join each bar to the latest dated quarterly or annual report filed on or before its date."""
    reports = (
        filings.filter(col("filing_type").isin(QUARTERLY_REPORT, ANNUAL_REPORT))
        .groupBy("symbol", "filing_date")
        .agg(
            min_by("filing_type", "filing_url").alias("filing_type"),
            F.min("filing_url").alias("filing_url"),
        )
        .select(
            "symbol",
            col("filing_date").alias("date"),
            "filing_type",
            "filing_date",
            "filing_url",
        )
    )
    joined = as_of_join(bars.select(*BAR_KEY, "close"), reports, ["symbol"], "date")
    return joined.withColumn("days_since", datediff("date", "filing_date"))


def company_snapshot(
    profiles: DataFrame, bars: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return one row per symbol with its current profile, latest bar and latest dated filing."""
    latest_bars = bars.groupBy("symbol").agg(
        F.max("date").alias("last_date"), max_by("close", "date").alias("last_close")
    )
    latest_filings = filings.groupBy("symbol").agg(
        count("*").alias("filings"),
        F.max("filing_date").alias("last_filing_date"),
        min_by("filing_type", struct(-unix_date("filing_date"), "filing_url")).alias(
            "last_filing_type"
        ),
    )
    return (
        profiles.select("symbol", "name", "sector", "market_cap")
        .join(latest_bars, "symbol", "full_outer")
        .join(latest_filings, "symbol", "full_outer")
        .fillna({"filings": 0})
    )
